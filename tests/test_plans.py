"""Physical-plan checks for the properties the jobs rely on at scale."""

import os

import pytest

from sporeline.operators import curate, store
from sporeline.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return read_table(spark, folder, "occurrence"), read_table(spark, folder, "multimedia"), folder


def test_url_dedup_limits_groups_before_the_exchange(tables, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(curate.dedup_media_urls(tables[1]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    partial = plan.find("WindowGroupLimit")
    exchange = plan.find("Exchange hashpartitioning(identifier")
    assert partial != -1 and exchange != -1
    # the tree string lists parents first: the partial limit sits below (after) the exchange
    assert "Partial" in plan[plan.find("WindowGroupLimit", exchange):]


def test_latest_versions_limit_before_the_exchange(tables, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(curate.latest_records(tables[0]))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchange = plan.find("Exchange hashpartitioning(gbifID")
    assert exchange != -1 and "Partial" in plan[plan.find("WindowGroupLimit", exchange):]


def test_class_list_is_a_top_k_broadcast(tables, spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(curate.curate_manifest(tables[0], tables[1], k=20))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_scans_read_only_needed_columns(tables, spark):
    import re
    occ, mm, _ = tables
    summary = curate.manifest_split_summary(curate.curate_manifest(occ, mm))
    scans = [line for line in _plan(summary).splitlines() if "FileScan parquet" in line]
    columns = [re.sub(r"#\d+L?", "", re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)).split(",")
               for line in scans]
    assert ["gbifID", "identifier", "line_no"] in columns
    for cols in columns:
        assert "eventDate" not in cols and "basisOfRecord" not in cols and "license" not in cols


def test_store_index_is_narrow(spark, tables):
    files = read_table(spark, tables[2], "stored_files")
    plan = store.index_stored_images(files)._jdf.queryExecution().toString()
    assert "modificationTime" not in plan.split("ReadSchema")[-1].splitlines()[0]
