"""From raw documents to packed training sequences, in stages that each write their result.

Run it with ``run(spark, data_dir)``; the folder holds the ``documents`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.llm import decontaminate, jaccard, language, packing, secrets
from sporeline.llm.encode import tokenizer_path
from sporeline.session import stored
from sporeline.sources.tables import read_table

#: A text whose best language is less likely than this has no recognisable one.
LEAST_LANGUAGE_SCORE = 0.35


def with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows and the column that tells them apart: ``doc_id``, or a new one if ids are missing or repeated.

    Only in the latter case the table is written with its keys, so that they stay the same.
    """
    ids = docs.agg(F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")).first()
    if len(set(ids)) == 1:
        return docs, "doc_id"
    key = "row_key"
    while key in docs.columns:
        key += "_"
    return stored(docs.withColumn(key, F.monotonically_increasing_id()), "keyed"), key


def without(rows: DataFrame, key: str, rejected: DataFrame, columns: list[str]) -> DataFrame:
    """The rows whose key is not among the rejected ones (``rejected`` has one column)."""
    rejected = stored(rejected.toDF("rejected"), "rejected")
    return rows.join(rejected, rows[key] == rejected["rejected"], "left_anti").select(columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no recognisable language.

    If no document names its language, none can be recognised, and all texts with letters stay.
    """
    rows, key = with_row_keys(docs)
    model = language.fit_languages(rows, id_col=key)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.identify_languages(rows, model, id_col=key)
    rejected = found.where((F.col("lang_pred") == "und") | (F.col("score") < LEAST_LANGUAGE_SCORE))
    return without(rows, key, rejected.select("doc_id"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near duplicates.

    Texts without words, null and empty ones included, have no duplicates and stay.
    """
    rows, key = with_row_keys(docs)
    groups = jaccard.near_duplicate_components(rows, id_col=key, size=5, percent=80)
    linked = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("member"), "component_id")
    linked = linked.unionByName(linked.select(F.col("component_id").alias("member"), "component_id").distinct())
    named = rows.select(rows[key].alias("member"), rows["doc_id"].alias("name"))
    first = F.min(F.struct(F.col("name").isNull().alias("unnamed"), "name", "member"))
    kept = linked.join(named, "member").groupBy("component_id").agg(first.alias("first")).select("first.member")
    return without(rows, key, linked.select("member").join(kept, "member", "left_anti"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, whole or edited; null and empty texts stay."""
    rows, key = with_row_keys(docs)
    leaks = decontaminate.find_benchmark_leaks(rows, read_table(spark, data_dir, "benchmark"), id_col=key)
    return without(rows, key, leaks.select("doc_id").distinct(), docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays, and null texts stay null.

    A column ``n_chars`` gets the new length.
    """
    clean = secrets.redact_secrets(docs)
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the remaining documents in training sequences; null and empty texts take the end token alone."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("identify language", keep_known_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mask secrets", mask_secrets),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each writes its result for the next to read."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
