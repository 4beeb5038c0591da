"""Exact copies in invented rows, against plain grouping."""

import hashlib
import re

from pyspark.sql import functions as F

from sporeline.llm import exact_copies

# Odd rows: nulls, white space of all kinds, repeated ids, a large group, wide spaces that count as text.
ROWS = [(5, "a b"), (3, "a  b"), (9, "a\t\nb"), (4, "a b"), (None, "a b"), (2, ""), (1, None), (8, " "), (7, "\n\x0b"),
        (11, "x"), (11, "x"), (11, "y"), (None, "only"), (None, "only"), (20, "z" * 100_000), (21, "z" * 100_000)]
ROWS += [(i, "hot  text") for i in range(100, 3000)]


def check(found):
    groups = {}
    for i, text in ROWS:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    want = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        sha = hashlib.sha256(text.encode()).hexdigest()
        kept = [True] + [False] * (len(ids) - 1)
        want += [(i, keep, len(ids), k, sha) for i, k in zip(sorted(ids, key=lambda i: (i is None, i)), kept)]
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, want))


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(6)
    check(exact_copies.find_exact_copies(docs.withColumn("row", F.lit("x")).withColumn("hash", F.lit(1))))
    assert exact_copies.find_exact_copies(docs.where("false")).count() == 0


def test_texts_with_colliding_hashes_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_copies, "content_hash", lambda digest: F.substring(digest, 1, 0))
    check(exact_copies.find_exact_copies(spark.createDataFrame(ROWS, "doc_id long, text string")))
