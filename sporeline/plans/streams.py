"""Streaming jobs over the tables of a data folder, each table read as a stream source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sporeline.session import scratch_path
from sporeline.sources.tables import SCHEMAS, table_path
from sporeline.streaming import jobs as S


def _stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return S.read_stream(spark, table_path(data_dir, table), SCHEMAS[table])


def stream_manifest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manifest kept current from observation and media streams."""
    return S.stream_manifest_refresh(_stream(spark, data_dir, "occurrence"), _stream(spark, data_dir, "multimedia"),
                                     scratch_path(spark, "stream-manifest"))


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-epoch metrics maintained from a batch-log stream."""
    return S.stream_epoch_metrics(_stream(spark, data_dir, "batch_log"), scratch_path(spark, "stream-epochs"))


def stream_fetch_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current outcome per fetched URL from a stream of attempts."""
    return S.stream_fetch_status(_stream(spark, data_dir, "fetch_responses"),
                                 scratch_path(spark, "stream-fetch"))


def stream_image_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class image counts of the store from a stream of file listings."""
    return S.stream_image_inventory(_stream(spark, data_dir, "stored_files"),
                                    scratch_path(spark, "stream-inventory"))
