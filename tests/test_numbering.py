"""Numbering of rows by ranges, against plain sorting."""

from collections import defaultdict

from pyspark.sql import functions as F

from sporeline.operators.numbering import number_rows


def test_positions_follow_the_order_in_each_group(spark):
    rows = [("a" if i % 3 else None, i * 7919 % 1000, i) for i in range(3000)] + [("hot", 5, i) for i in range(4000)]
    df = spark.createDataFrame(rows, "kind string, key long, id long").repartition(7)
    found = defaultdict(list)
    for r in number_rows(df, ["key"], ["kind"]).collect():
        found[r["kind"]].append((r["position"], r["key"], r["group_rows"]))
    for kind in (None, "a", "hot"):
        own = sorted(found[kind])
        assert [p for p, _, _ in own] == list(range(len(own))) and {n for _, _, n in own} == {len(own)}
        assert [k for _, k, _ in own] == sorted(k for g, k, _ in rows if g == kind)


def test_equal_keys_spread_over_ranges_and_an_empty_table_stays_empty(spark):
    same = spark.range(20000).select(F.lit(1).alias("key"))
    assert sorted(r["position"] for r in number_rows(same, ["key"]).collect()) == list(range(20000))
    assert number_rows(same.where("key > 1"), ["key"]).count() == 0
