"""Approximate summaries of the exports and the manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporeline.operators import approx, curate
from sporeline.sources.tables import read_table


def approx_species_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavily observed train species with approximate counts."""
    occ = read_table(spark, data_dir, "occurrence")
    return approx.approx_species_frequency(curate.assign_temporal_split(curate.filter_observations(occ)))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct URLs and records with media, per media type."""
    return approx.approx_distinct_urls(read_table(spark, data_dir, "multimedia"))


def approx_class_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of train images per class."""
    from sporeline.plans.curation import curate_manifest
    return approx.approx_class_size_quantiles(curate_manifest(spark, data_dir))
