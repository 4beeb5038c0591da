import pytest
from pyspark.sql import functions as F

from sporeline.operators import curate
from sporeline.sources.tables import read_table
from tests.conftest import assert_same, duck_views, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark, data_root):
    import os
    folder = os.path.join(data_root, request.param)
    return (read_table(spark, folder, "occurrence"), read_table(spark, folder, "multimedia"),
            duck_views(folder))


def test_current_occurrences_matches_sql(tables):
    occ, _, con = tables
    assert_same(curate.latest_records(occ), con, curate.CURRENT_OCCURRENCES_SQL)


def test_normalize_matches_sql(tables):
    occ, _, con = tables
    assert_same(curate.normalize_null_tokens(occ), con, curate.NORMALIZED_OCCURRENCE_SQL)


def test_filter_split_frequency_top(tables):
    occ, _, con = tables
    clean = curate.filter_observations(occ)
    assert_same(clean, con, curate.CLEAN_OBSERVATIONS_SQL)
    split = curate.assign_temporal_split(clean)
    assert_same(split.select("gbifID", "year", "split"), con, curate.TEMPORAL_SPLIT_SQL)
    freq = curate.species_frequency(split)
    assert_same(freq, con, curate.SPECIES_FREQUENCY_SQL)
    assert_same(curate.top_species(freq), con, curate.TOP_SPECIES_SQL)


def test_media_manifest_summary(tables):
    occ, mm, con = tables
    assert_same(curate.dedup_media_urls(mm), con, curate.FIRST_MEDIA_PER_URL_SQL)
    manifest = curate.curate_manifest(occ, mm)
    assert_same(manifest, con, curate.MANIFEST_SQL)
    assert_same(curate.manifest_split_summary(manifest), con, curate.MANIFEST_SPLIT_SUMMARY_SQL)


def test_quarantine_and_orphans(tables):
    occ, mm, con = tables
    assert_same(curate.quarantine_rejected_records(occ), con, curate.REJECTED_RECORDS_SQL)
    assert_same(curate.orphan_media_rows(mm, occ), con, curate.ORPHAN_MEDIA_SQL)
    kept = {r[0] for r in curate.filter_observations(occ).select("gbifID").collect()}
    dropped = {r[0] for r in curate.quarantine_rejected_records(occ).select("gbifID").collect()}
    current = {r[0] for r in curate.latest_records(occ).select("gbifID").collect()}
    assert not kept & dropped and kept | dropped == current


def test_small_cases(spark):
    # made-up rows for the rules: tie to the species seen first, exact k cut,
    # null tokens, the URL whose first row belongs to a dropped record
    cols = ["gbifID", "catalogNumber", "year", "month", "continent", "countryCode", "stateProvince",
            "decimalLatitude", "decimalLongitude", "taxonID", "phylum", "class", "order", "family",
            "genus", "taxonKey", "speciesKey", "species", "eventDate", "basisOfRecord"]

    def rec(gid, species, line, year="2020", country="SE", phylum="Basidiomycota", ts="2024-01-01"):
        values = dict.fromkeys(cols, "x")
        values.update(gbifID=gid, species=species, year=year, countryCode=country, phylum=phylum)
        return tuple(values[c] for c in cols) + (ts, line)

    rows = [rec("1", "b", 1), rec("2", "a", 2), rec("3", "c", 3), rec("4", "a", 4), rec("5", "b", 5),
            rec("6", "d", 6, country="NA"), rec("7", "b", 7, year="2024"),
            rec("8", "b", 8, phylum="Mycetozoa"), rec("1", "b", 9, ts="2023-01-01")]
    schema = ", ".join(f"`{c}` string" for c in cols) + ", lastInterpreted string, line_no long"
    occ = spark.createDataFrame(rows, schema).withColumn("lastInterpreted", F.to_timestamp("lastInterpreted"))
    top = curate.top_species(curate.species_frequency(curate.assign_temporal_split(curate.filter_observations(occ))), k=1)
    assert rows_of(top) == [("b", 2, 1)]
    mm = spark.createDataFrame([("8", "u", 1), ("1", "u", 2), ("1", "abc", 3), ("7", "NA", 4)],
                               "gbifID string, identifier string, line_no long")
    mm = mm.withColumn("type", F.lit("StillImage"))
    manifest = curate.curate_manifest(occ, mm, k=1)
    assert rows_of(manifest.select("split", "gbifID", "identifier", "uniqueID")) == [
        ("train", "1", "abc", "900150983cd24fb0d6963f7d28e17f72")]


def test_manifest_tsv_round_trip(spark, tmp_path):
    from sporeline.plans.curation import manifest_round_trip
    from sporeline.sources.manifest_tsv import MANIFEST_FILE_COLUMNS
    # made-up values that stress the text format: edge spaces, tabs, quotes, line breaks
    tricky = [" lead", "trail ", "tab\there", 'quote"d', "line\nbreak", "nbsp x", "Café", "x" * 400]
    rows = []
    for i, v in enumerate(tricky):
        values = [v if j % 3 == i % 3 else f"v{i}{j}" for j in range(len(MANIFEST_FILE_COLUMNS))]
        rows.append(tuple(["train" if i % 2 else "test", *values]))
    schema = "split string, " + ", ".join(f"`{c}` string" for c in MANIFEST_FILE_COLUMNS)
    df = spark.createDataFrame(rows, schema)
    back = manifest_round_trip(spark, df, str(tmp_path / "m"))
    assert rows_of(back) == rows_of(df)


def test_release_diff_matches_sql_and_turns_one_manifest_into_the_other(tables):
    occ, mm, con = tables
    old, new = (curate.curate_manifest(o, mm) for o in (occ.where("lastInterpreted < '2025-01-01'"), occ))
    changes = curate.manifest_release_diff(old, new)
    assert_same(changes, con, curate.RELEASE_DIFF_SQL)
    result = {r["uniqueID"]: (r["species"], r["split"]) for r in old.collect()}
    for r in changes.collect():
        result.pop(r["uniqueID"], None)
        if r["change"] != "removed":
            result[r["uniqueID"]] = (r["new_species"], r["new_split"])
    assert result == {r["uniqueID"]: (r["species"], r["split"]) for r in new.collect()}
    assert curate.manifest_release_diff(new, new).count() == 0
