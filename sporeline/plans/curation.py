"""Curation job: raw exports to a manifest on disk, plus what curation set aside."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sporeline.operators import curate, places
from sporeline.sources.manifest_tsv import read_manifest_tsv, write_manifest_tsv


def run_curation(spark: SparkSession, occurrence: DataFrame, multimedia: DataFrame, out_dir: str,
                 k: int = curate.TOP_K, holdout_years: Sequence[str] = curate.HOLDOUT_YEARS) -> dict:
    """Write the manifest (one TSV folder per split) and the quarantined records beside it."""
    manifest = curate.curate_manifest(occurrence, multimedia, k, holdout_years)
    manifest_dir = os.path.join(out_dir, "manifest")
    write_manifest_tsv(manifest, manifest_dir)
    quarantine_dir = os.path.join(out_dir, "quarantine")
    curate.quarantine_rejected_records(occurrence).write.mode("overwrite").parquet(quarantine_dir)
    return {"manifest": manifest_dir, "quarantine": quarantine_dir}


def manifest_round_trip(spark: SparkSession, manifest: DataFrame, out_dir: str) -> DataFrame:
    """Write the manifest as TSV folders and read it back."""
    write_manifest_tsv(manifest, out_dir)
    return read_manifest_tsv(spark, out_dir)


# ---------------------------------------------------------------- jobs over a data folder
# Each takes (spark, data_dir) and returns the job's result as a DataFrame.

def _exports(spark: SparkSession, data_dir: str):
    from sporeline.sources.tables import read_table
    return read_table(spark, data_dir, "occurrence"), read_table(spark, data_dir, "multimedia")


def current_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest delivered version of each observation record."""
    occ, _ = _exports(spark, data_dir)
    return curate.latest_records(occ)


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with null tokens of the kept columns mapped to NULL."""
    occ, _ = _exports(spark, data_dir)
    return curate.normalize_null_tokens(occ)


def filter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current, complete records of the target phyla."""
    occ, _ = _exports(spark, data_dir)
    return curate.filter_observations(occ)


def assign_temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test label per clean record by observation year."""
    occ, _ = _exports(spark, data_dir)
    return curate.assign_temporal_split(curate.filter_observations(occ)).select("gbifID", "year", "split")


def species_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train records per species and where each species first appears."""
    occ, _ = _exports(spark, data_dir)
    return curate.species_frequency(curate.assign_temporal_split(curate.filter_observations(occ)))


def top_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k most observed train species (the class list)."""
    return curate.top_species(species_frequency(spark, data_dir))


def dedup_media_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """First media row per image URL."""
    _, mm = _exports(spark, data_dir)
    return curate.dedup_media_urls(mm)


def curate_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test image manifest of the top classes."""
    occ, mm = _exports(spark, data_dir)
    return curate.curate_manifest(occ, mm)


def curate_manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    occ, mm = _exports(spark, data_dir)
    return curate.curate_manifest_with_lines(occ, mm)


def manifest_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Images and classes per manifest split."""
    return curate.manifest_split_summary(curate_manifest(spark, data_dir))


def manifest_tsv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest written as TSV folders per split and read back."""
    from sporeline.session import scratch_path
    return manifest_round_trip(spark, curate_manifest(spark, data_dir), scratch_path(spark, "manifest-tsv"))


def quarantine_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records that curation drops, with the reason."""
    occ, _ = _exports(spark, data_dir)
    return curate.quarantine_rejected_records(occ)


def orphan_media_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Media rows pointing to records absent from the observation export."""
    occ, mm = _exports(spark, data_dir)
    return curate.orphan_media_rows(mm, occ)


def manifest_release_diff(spark: SparkSession, data_dir: str, cutoff: str = "2025-01-01 00:00:00 UTC") -> DataFrame:
    """What records processed since the cutoff changed in the manifest."""
    occ, mm = _exports(spark, data_dir)
    before = occ.where(F.col("lastInterpreted") < F.lit(cutoff).cast("timestamp"))
    return curate.manifest_release_diff(curate.curate_manifest(before, mm), curate.curate_manifest(occ, mm))


def suggest_local_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five species most often observed around each place in each month."""
    return places.suggest_local_species(filter_observations(spark, data_dir))
