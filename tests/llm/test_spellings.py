"""Spelling groups over invented words, against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from sporeline.llm import spellings


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def plain_groups(counts):
    found = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        found[word] = (best if best and counts[best] >= 10 * n else None, n, len(near))
    out = []
    for word, (form, n, near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        out.append((word, form, root, n, near, counts.get(form)))
    return sorted(out, key=lambda r: r[0])


@pytest.mark.parametrize("cell_words", [spellings.CELL_WORDS, 12])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spellings, "CELL_WORDS", cell_words)
    # Made-up words over few letters, accents included, so that many lie close to each other; some are very long.
    rng, words = random.Random(4), ["x" * 900, "x" * 901, "aaaaaaaa", "àaaaaaaa", "ÿaaaaaaa"]
    for _ in range(60):
        word = "".join(rng.choice("abcdeß") for _ in range(rng.choice([7, 8, 9, 12])))
        words.append(word)
        for _ in range(4):
            k = rng.randrange(len(word))
            word = rng.choice([word[:k] + word[k + 1:], word[:k] + "e" + word[k:], word[:k] + "é" + word[k + 1:]])
            words.append(word)
    text = [w for w in words for _ in range(rng.choice([1, 2, 3, 30, 400]))]
    rng.shuffle(text)
    counts = {w: n for w, n in Counter(text).items() if n > 1 and len(w) > 6}
    docs = [(i, " ".join(text[i::50])) for i in range(50)] + [(None, None), (51, ""), (52, "short words 12")]
    found = spellings.spelling_variants(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == plain_groups(counts)


def test_words_are_whole_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "ÀÉtudeSS, don'tbelong under_scores Straße1Straßen\n漢字abcdefgh"), (2, None)], "doc_id long, text string")
    assert [r["word"] for r in spellings.words_of(docs).collect()] == ["ÀÉtudess", "tbelong", "straßen", "abcdefgh"]
    assert spellings.spelling_variants(docs.where("false")).count() == 0
