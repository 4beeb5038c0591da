"""Catalog job: catalog from the test manifest, enrichment, and the JSON files training reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sporeline.operators import catalog as cat
from sporeline.sources.catalog_json import (read_catalog_keyed, write_catalog_keyed,
                                            write_catalog_records)


def run_catalog(spark: SparkSession, manifest_with_lines: DataFrame, taxon_pages: DataFrame,
                summaries: DataFrame, out_dir: str) -> dict:
    """Write the keyed catalog, the flat record list and the enriched list; report counts."""
    catalog = cat.build_species_catalog(manifest_with_lines).cache()
    write_catalog_keyed(catalog, os.path.join(out_dir, "catalog_keyed"))
    write_catalog_records(catalog, os.path.join(out_dir, "catalog_records"))
    enriched = cat.enrich_species_catalog(catalog, cat.parse_common_names(taxon_pages), summaries).cache()
    write_catalog_records(enriched, os.path.join(out_dir, "catalog_enriched"))
    report = {"n_species": catalog.count(), "n_missing_desc": cat.count_missing_descriptions(enriched)}
    catalog.unpersist()
    enriched.unpersist()
    return report


def catalog_round_trip(spark: SparkSession, catalog: DataFrame, out_dir: str) -> DataFrame:
    """Write the keyed catalog and read it back as flat records."""
    write_catalog_keyed(catalog, out_dir)
    return read_catalog_keyed(spark, out_dir)


# ---------------------------------------------------------------- jobs over a data folder

def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from sporeline.plans.curation import curate_manifest_lines
    return cat.build_species_catalog(curate_manifest_lines(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    from sporeline.sources.tables import read_table
    return read_table(spark, data_dir, "image_features")


def build_species_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One taxonomy record per species of the test manifest."""
    return _catalog(spark, data_dir)


def parse_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common name per crawled taxon page."""
    from sporeline.sources.tables import read_table
    return cat.parse_common_names(read_table(spark, data_dir, "taxon_pages"))


def taxon_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxon page address of each catalog species."""
    return cat.taxon_page_urls(_catalog(spark, data_dir))


def enrich_species_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog with common names and descriptions."""
    from sporeline.sources.tables import read_table
    return cat.enrich_species_catalog(_catalog(spark, data_dir), parse_common_names(spark, data_dir),
                                      read_table(spark, data_dir, "species_summaries"))


def catalog_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog written as a keyed JSON object and read back as records."""
    from sporeline.session import scratch_path
    return catalog_round_trip(spark, _catalog(spark, data_dir), scratch_path(spark, "catalog-json"))


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct species and genera of the manifest."""
    from sporeline.plans.curation import curate_manifest
    return cat.distinct_classes(curate_manifest(spark, data_dir))


def taxon_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train images per class within a phylum, with shares."""
    from sporeline.plans.curation import curate_manifest
    return cat.taxon_distribution(curate_manifest(spark, data_dir))


def species_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense species ids of the image set."""
    return cat.species_label_index(_features(spark, data_dir))


def genus_label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the catalog's sorted genera."""
    return cat.genus_label_index(_catalog(spark, data_dir))


def attach_label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species and genus ids per image."""
    feats = _features(spark, data_dir)
    catalog = _catalog(spark, data_dir)
    return cat.attach_label_ids(feats, cat.species_label_index(feats), catalog, cat.genus_label_index(catalog))


def catalog_genus_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image-set species missing from the catalog."""
    return cat.catalog_genus_gaps(_features(spark, data_dir), _catalog(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples and classes per split of the featurized image set."""
    return cat.dataset_summary(_features(spark, data_dir))


def class_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class, train images by observation year and their share."""
    from sporeline.plans.curation import curate_manifest
    return cat.class_drift_report(curate_manifest(spark, data_dir))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Image-set species with a common name and a description, per taxon of each rank."""
    return cat.catalog_coverage(_features(spark, data_dir), enrich_species_catalog(spark, data_dir))
