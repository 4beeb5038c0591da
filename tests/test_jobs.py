import os

from pyspark.sql import functions as F

from sporeline.operators import catalog as cat
from sporeline.operators import curate
from sporeline.plans.catalog_job import run_catalog
from sporeline.plans.curation import run_curation
from sporeline.sources.catalog_json import CATALOG_RECORD, read_catalog_keyed, read_catalog_records
from sporeline.sources.manifest_tsv import read_manifest_tsv
from sporeline.sources.tables import read_table
from tests.conftest import rows_of


def test_curation_and_catalog_jobs_write_their_outputs(spark, data_root, tmp_path):
    from pyspark.sql import types as T
    d = os.path.join(data_root, "sf0.01")
    occ, mm = read_table(spark, d, "occurrence"), read_table(spark, d, "multimedia")
    out = run_curation(spark, occ, mm, str(tmp_path / "curation"))
    manifest = curate.curate_manifest(occ, mm)
    assert rows_of(read_manifest_tsv(spark, out["manifest"])) == rows_of(manifest)
    assert {"split=test", "split=train"} <= set(os.listdir(out["manifest"]))
    quarantined = spark.read.parquet(out["quarantine"])
    assert quarantined.count() == curate.quarantine_rejected_records(occ).count()

    lines = curate.curate_manifest_with_lines(occ, mm)
    report = run_catalog(spark, lines, read_table(spark, d, "taxon_pages"), read_table(spark, d, "species_summaries"),
                         str(tmp_path / "catalog"))
    catalog = cat.build_species_catalog(lines)
    assert report["n_species"] == catalog.count()
    assert rows_of(read_catalog_keyed(spark, str(tmp_path / "catalog" / "catalog_keyed"))) == rows_of(catalog)
    schema = T.StructType([T.StructField("species", T.StringType()), *CATALOG_RECORD.fields,
                           T.StructField("commonName", T.StringType()), T.StructField("desc", T.StringType())])
    enriched = read_catalog_records(spark, str(tmp_path / "catalog" / "catalog_enriched"), schema)
    assert enriched.count() == report["n_species"]
    assert enriched.where(F.col("desc") == "").count() == report["n_missing_desc"]
