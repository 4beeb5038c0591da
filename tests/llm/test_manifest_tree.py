"""Merkle trees over invented rows, against a plain construction."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sporeline.llm import manifest_tree


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_proofs(nodes):
    """The root of a list of digests, and per digest the (before, after) pairs on its way up."""
    steps, level = [[] for _ in nodes], [(d, [i]) for i, d in enumerate(nodes)]
    while len(level) > 1:
        above = []
        for at in range(0, len(level), 3):
            run = level[at:at + 3]
            for k, (_, below) in enumerate(run):
                for i in below:
                    steps[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
            above.append((digest(*(d for d, _ in run)), [i for _, below in run for i in below]))
        level = above
    return level[0][0], steps


@pytest.fixture(scope="module")
def rows():
    # Odd rows: a missing source, missing and repeated ids, one large source, sizes around powers of three.
    sizes = {None: 1, "": 3, "a": 4, "b": 81, "c": 82, "hot": 800, "é": 2, "z": 243}
    out = [(i, source, f"text {source} {i}\n") for source, n in sizes.items() for i in range(n)]
    return out + [(7, "a", "again"), (7, "a", "again"), (None, "a", None)]


def test_roots_and_proofs_match_a_plain_construction(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    leaves = docs.withColumn("leaf", manifest_tree.row_digest("doc_id", "source", "text")).withColumn("tree", F.lit(1))
    found = manifest_tree.prove_rows(leaves, keep=["text", "tree"]).collect()
    assert len(found) == len(rows)

    def encoded(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for i, source, text in rows:
        trees.setdefault(source, []).append((i is not None, i, digest(encoded(i), encoded(source), encoded(text))))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    proofs = {s: plain_proofs([d for *_, d in sorted(trees[s])]) for s in order}
    root, above = plain_proofs([proofs[s][0] for s in order])
    want = sorted((d, proofs[s][0], root, str(steps + above[order.index(s)]))
                  for s in order for (*_, d), steps in zip(sorted(trees[s]), proofs[s][1]))
    assert sorted((r["leaf"], r["subroot"], r["root"], str([tuple(s) for s in r["steps"]])) for r in found) == want


def test_a_changed_row_no_longer_leads_to_the_root(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    leaves = docs.select("*", manifest_tree.row_digest("text").alias("leaf"), manifest_tree.row_digest(F.upper("text")).alias("other"))
    found = manifest_tree.prove_rows(leaves, keep=["text", "other"])
    checks = found.select(*[(manifest_tree.recomputed_root("steps", c) == F.col("root")).alias(c) for c in ("leaf", "other")], "text")
    assert {(r["leaf"], r["other"]) for r in checks.collect() if r["text"]} == {(True, False)}


def test_one_row_is_its_own_root_and_an_empty_table_has_none(spark):
    one = spark.createDataFrame([(1, None, "d")], "doc_id long, source string, leaf string")
    row = manifest_tree.prove_rows(one).first()
    assert row["root"] == row["subroot"] == "d" and row["steps"] == []
    assert manifest_tree.prove_rows(one.where("false")).count() == 0
