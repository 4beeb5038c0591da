"""Language identification by error-correcting output codes.

Every language has a codeword; one linear classifier on character n-grams predicts each of its
bits. A text gets the language whose codeword costs the least, each bit weighted by how well its
classifier did in training, so a few wrong bits are outvoted. A close second marks it ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.llm.stages import id_and_text
from sporeline.llm.words import text_slices

FEATURES = 1 << 12
#: Documents per language that the classifiers learn from; the sample is drawn by a hash of the id.
TRAINING_DOCS = 1200
#: Longest codeword; up to five languages get every distinct split of the languages instead.
CODE_BITS = 31
AMBIGUOUS = 0.6
#: Texts whose features are held at once.
BLOCK = 200
_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def ngram_features(column: pa.Array) -> np.ndarray:
    """Per text, the square roots of the shares of its hashed one- to three-byte runs, in lower case."""
    rows = [np.zeros((0, FEATURES), np.float32)]
    for _, data, offsets in text_slices(pc.utf8_lower(column), 1 << 17):
        n = len(offsets) - 1
        row = np.repeat(np.arange(n), np.diff(offsets)) * FEATURES
        code, counts = np.zeros(len(data), np.uint32), np.zeros(n * FEATURES)
        for k in range(3):
            code = code[:len(data) - k] + data[k:].astype(np.uint32) * _FACTORS[k] if len(data) > k else code[:0]
            whole = row[:len(code)] == row[k:] if k else slice(None)
            slot = ((code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(20)
            counts += np.bincount((row[:len(code)] + slot)[whole], minlength=n * FEATURES)
        counts = counts.reshape(n, FEATURES)
        rows.append(np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32))
    return np.concatenate(rows)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A codeword of +1 and -1 per language; the rows of the best of many random codes, or all splits."""
    if languages <= 5:
        splits = range(1, 1 << languages - 1) if languages > 1 else [0]
        return np.array([[1 if split >> k & 1 else -1 for split in splits] for k in range(languages)])
    rng, best, apart = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (languages, CODE_BITS))
        product = code @ code.T
        np.fill_diagonal(product, -CODE_BITS)
        least = CODE_BITS - int(product.max())
        if least > apart and (np.abs(code.sum(0)) < languages).all():
            best, apart = code, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Per text and language, a probability from the weighted losses of the codeword's bits."""
        margin = np.clip(features @ self.weights + self.bias, -30, 30)
        loss = (np.log1p(np.exp(-margin)) * self.trust) @ (self.code.T == 1) \
            + (np.log1p(np.exp(margin)) * self.trust) @ (self.code.T == -1)
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        return chance / chance.sum(1, keepdims=True)


def _fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 150, rate: float = 0.5, decay: float = 1e-5):
    """Logistic regressions for all bits at once (Adam on the whole sample)."""
    w = np.zeros((x.shape[1] + 1, y.shape[1]), np.float32)
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = x @ w[:-1] + w[-1]
        slope = (-y / (1 + np.exp(np.clip(y * margin, -30, 30)))).astype(np.float32) / len(x)
        grad = np.vstack([x.T @ slope, slope.sum(0)]) + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], w[-1]


def _features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = ngram_features(batch.column(1)).astype(np.float16)
        yield pa.record_batch({"lang": batch.column(0), "x": pa.array([row.tobytes() for row in x], pa.binary())})


def fit_languages(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text",
                  docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from a bounded sample of each language's documents; rows without text or language are left out.

    Without any labelled row the model knows no language, and every text is ``und``.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"), docs[lang_col].alias("lang"))
    rows = rows.where("lang is not null and text is not null and text <> ''")
    # Hashes spread evenly, so the lowest of a language lie in a known share of their range; only
    # those rows are ranked. The totals have a row per language, as the model does.
    totals = rows.groupBy("lang").agg(F.count("*").alias("total"))
    draw = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (rows.select("doc_id", "lang").join(F.broadcast(totals), "lang")
              .where(f"xxhash64(doc_id) / pow(2, 64) + 0.5 <= {2 * docs_per_language} / total")
              .withColumn("k", F.row_number().over(draw))
              .where(F.col("k") <= docs_per_language).select("doc_id", "lang"))
    sample = (rows.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text")
              .mapInArrow(_features_of, "lang string, x binary").toArrow())
    order = pc.sort_indices(sample, [("lang", "ascending"), ("x", "ascending")]).to_pylist()
    names = sample["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        none = np.zeros((FEATURES, 0), np.float32)
        return LanguageModel([], np.zeros((0, 0)), none, none[0], none[0])
    code = codewords(len(languages))
    # Features are widened row by row: the driver holds the narrow and the wide ones once each.
    found, x = sample["x"], np.empty((len(order), FEATURES), np.float32)
    for k, i in enumerate(order):
        x[k] = np.frombuffer(found[i].as_buffer(), np.float16)
    del sample, found
    y = code[[languages.index(names[i]) for i in order]].astype(np.float32)
    weights, bias = _fit_bits(x, y)
    right = ((x @ weights + bias) * y > 0).mean(0)
    return LanguageModel(languages, code, weights, bias, np.maximum(2 * right - 1, 0.05) / max(1, code.shape[1]) * 4)


def _predict(model):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: LanguageModel = model.value
        for batch in batches:
            texts = batch.column(1)
            has_letter = np.array([bool(t.is_valid and _LETTER.search(t.as_py())) for t in texts], bool)
            for at in range(0, len(texts), BLOCK):
                part = has_letter[at:at + BLOCK]
                lang, score, close = ["und"] * len(part), np.zeros(len(part)), np.ones(len(part), bool)
                if known.languages and part.any():
                    p = known.probabilities(ngram_features(texts.slice(at, BLOCK)))
                    lang = [known.languages[k] if ok else "und" for k, ok in zip(p.argmax(1), part)]
                    score = np.where(part, p.max(1), 0.0)
                    close = score < AMBIGUOUS
                yield pa.record_batch({"doc_id": batch.column(0).slice(at, BLOCK), "lang_pred": pa.array(lang, pa.string()),
                                       "score": pa.array(score, pa.float64()), "ambiguous": pa.array(close)})
    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every text: id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

    Null texts and texts without a letter are ``und`` with score 0, and ambiguous.
    """
    texts = id_and_text(docs, id_col, text_col)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return texts.mapInArrow(_predict(shared), f"doc_id {id_type}, lang_pred string, score double, ambiguous boolean")
