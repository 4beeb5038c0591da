import html
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from sporeline.operators import catalog as cat
from sporeline.operators import curate
from sporeline.plans.catalog_job import catalog_round_trip
from sporeline.sources.catalog_json import (read_catalog_keyed, read_catalog_records, write_catalog_keyed,
                                            write_catalog_records)
from sporeline.sources.tables import read_table
from tests.conftest import assert_same, duck_views, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    occ = read_table(spark, folder, "occurrence")
    mm = read_table(spark, folder, "multimedia")
    manifest_lines = curate.curate_manifest_with_lines(occ, mm).cache()
    feats = read_table(spark, folder, "image_features")
    return {"folder": folder, "lines": manifest_lines, "manifest": manifest_lines.drop("line_no"),
            "catalog": cat.build_species_catalog(manifest_lines), "features": feats,
            "con": duck_views(folder)}


def test_catalog_and_urls(ctx):
    assert_same(ctx["catalog"], ctx["con"], cat.SPECIES_CATALOG_SQL)
    assert_same(cat.taxon_page_urls(ctx["catalog"]), ctx["con"], cat.TAXON_PAGE_URLS_SQL)


def test_classes_and_distribution(ctx):
    assert_same(cat.distinct_classes(ctx["manifest"]), ctx["con"], cat.DISTINCT_CLASSES_SQL)
    assert_same(cat.taxon_distribution(ctx["manifest"]), ctx["con"], cat.TAXON_DISTRIBUTION_SQL)


def test_label_indexes(ctx):
    sidx = cat.species_label_index(ctx["features"])
    gidx = cat.genus_label_index(ctx["catalog"])
    assert_same(sidx, ctx["con"], cat.SPECIES_LABEL_INDEX_SQL)
    assert_same(gidx, ctx["con"], cat.GENUS_LABEL_INDEX_SQL)
    assert_same(cat.attach_label_ids(ctx["features"], sidx, ctx["catalog"], gidx), ctx["con"],
                cat.ATTACH_LABEL_IDS_SQL)
    assert_same(cat.catalog_genus_gaps(ctx["features"], ctx["catalog"]), ctx["con"], cat.CATALOG_GENUS_GAPS_SQL)
    assert_same(cat.dataset_summary(ctx["features"]), ctx["con"], cat.DATASET_SUMMARY_SQL)


def _expected_name(status, page):
    m = re.search(r"(?is)<title(?:\s[^>]*)?>(.*?)</title\s*>", page)
    if status != 200 or m is None:
        return ""
    return html.unescape(m.group(1)).split(" (", 1)[0]


def test_common_names_against_python(ctx, spark):
    pages = read_table(spark, ctx["folder"], "taxon_pages")
    got = dict(rows_of(cat.parse_common_names(pages)))
    want = {r.taxon_id: _expected_name(r.status_code, r.html) for r in pages.collect()}
    assert got == want


def test_common_name_cases(spark):
    # made-up pages for the title rules
    pages = spark.createDataFrame([
        (1, 200, "<html><title>Fly Agaric (A m) (x)</title></html>"),
        (2, 200, "<title>A &amp; B</title>"),
        (3, 200, "<p>none</p>"),
        (4, 404, "<title>Page unavailable</title>"),
        (5, 200, "<TITLE lang='en'>\n  Wood &#8211; Ear  (X y)</TITLE>"),
    ], "taxon_id long, status_code int, html string")
    assert dict(rows_of(cat.parse_common_names(pages))) == {
        1: "Fly Agaric", 2: "A & B", 3: "", 4: "", 5: "\n  Wood – Ear "}


def test_enrich_and_json_round_trip(ctx, spark, tmp_path):
    pages = read_table(spark, ctx["folder"], "taxon_pages")
    summaries = read_table(spark, ctx["folder"], "species_summaries")
    enriched = cat.enrich_species_catalog(ctx["catalog"], cat.parse_common_names(pages), summaries)
    assert enriched.count() == ctx["catalog"].count()
    assert enriched.where(F.col("commonName").isNull() | F.col("desc").isNull()).count() == 0
    back = catalog_round_trip(spark, ctx["catalog"], str(tmp_path / "keyed"))
    assert rows_of(back) == rows_of(ctx["catalog"])


def test_coverage_adds_up_in_each_rank(ctx, spark):
    pages, summaries = (read_table(spark, ctx["folder"], t) for t in ("taxon_pages", "species_summaries"))
    enriched = cat.enrich_species_catalog(ctx["catalog"], cat.parse_common_names(pages), summaries).cache()
    known = {r["species"]: r for r in enriched.collect()}
    want = {}
    for r in ctx["features"].select("species").distinct().collect():
        record = known.get(r["species"])
        for rank in cat.RANKS:
            counts = want.setdefault((rank, record and record[rank]), [0, 0, 0, 0])
            named, described = (bool(record and record[c] != "") for c in ("commonName", "desc"))
            for k, holds in enumerate((True, named, described, named and described)):
                counts[k] += holds
    found = cat.catalog_coverage(ctx["features"], enriched).collect()
    assert {(r["rank"], r["name"]): list(r)[2:] for r in found} == want


@pytest.mark.parametrize("files", [1, 5])
def test_catalog_files_form_one_json_object(spark, tmp_path, files):
    # Made-up species with signs that JSON has to escape.
    names = [f'Species "{i:04d}"\n é' for i in range(500)]
    table = spark.createDataFrame([(n, i, None, i, "p", "c", None, "f", "g") for i, n in enumerate(names)],
                                  "species string, gbifOccID long, gbifSpeciesID long, inatSpeciesID long, phylum string, "
                                  "`class` string, `order` string, family string, genus string")
    for rows in (table, table.limit(0)):
        folder = tmp_path / f"{files}-{rows.count()}"
        write_catalog_keyed(rows, str(folder / "keyed"), files=files)
        write_catalog_records(rows, str(folder / "records"), files=files)
        parts = sorted((folder / "keyed").glob("part-*"))
        whole = json.loads("".join(p.read_text() for p in parts))
        assert len(whole) == rows.count() and (not whole or len(parts) == files and whole[names[3]]["gbifOccID"] == 3)
        assert len(json.loads("".join(p.read_text() for p in sorted((folder / "records").glob("part-*"))))) == rows.count()
        assert rows_of(read_catalog_keyed(spark, str(folder / "keyed"))) == rows_of(rows)
        assert rows_of(read_catalog_records(spark, str(folder / "records"), table.schema)) == rows_of(rows)


def test_genus_index_example(spark):
    catalog = spark.createDataFrame([("a", "Russula"), ("b", "Amanita"), ("c", "Boletus"), ("d", None)],
                                    "species string, genus string")
    assert rows_of(cat.genus_label_index(catalog)) == [("Amanita", 0), ("Boletus", 1), ("Russula", 2)]


def test_class_drift_report(ctx):
    assert_same(cat.class_drift_report(ctx["manifest"]), ctx["con"], cat.CLASS_DRIFT_SQL)
