"""Declared schemas of the raw exports and a reader that applies them.

Exports are read with declared schemas rather than inferred ones, so a column
that happens to look numeric in one delivery (a year, a taxon id) stays text
and keeps its exact characters, leading zeros and spaces included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 18 observation columns the curation job keeps, in export order.
KEPT_OCCURRENCE_COLUMNS = [
    "gbifID", "catalogNumber", "year", "month", "continent", "countryCode",
    "stateProvince", "decimalLatitude", "decimalLongitude", "taxonID",
    "phylum", "class", "order", "family", "genus", "taxonKey", "speciesKey",
    "species",
]

OCCURRENCE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in KEPT_OCCURRENCE_COLUMNS]
    + [
        T.StructField("eventDate", T.StringType()),
        T.StructField("basisOfRecord", T.StringType()),
        T.StructField("lastInterpreted", T.TimestampType()),
        T.StructField("line_no", T.LongType()),
    ]
)

MULTIMEDIA_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in [
        "gbifID", "type", "format", "identifier", "references", "created",
        "creator", "license", "rightsHolder"]]
    + [T.StructField("line_no", T.LongType())]
)

STORED_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modificationTime", T.TimestampType()),
])

FETCH_RESPONSES_SCHEMA = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.BinaryType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
])

BATCH_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("phase", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("loss", T.DoubleType()),
    T.StructField("species_loss", T.DoubleType()),
    T.StructField("genus_loss", T.DoubleType()),
    T.StructField("n_correct", T.IntegerType()),
    T.StructField("lr", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
])

SCHEMAS = {
    "occurrence": OCCURRENCE_SCHEMA,
    "multimedia": MULTIMEDIA_SCHEMA,
    "stored_files": STORED_FILES_SCHEMA,
    "fetch_responses": FETCH_RESPONSES_SCHEMA,
    "batch_log": BATCH_LOG_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its declared schema when it has one."""
    from sporeline.session import ship_package
    ship_package(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def all_string_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_export_tsv(spark: SparkSession, path: str, columns: list[str], map_tokens: bool = False,
                    multiline: bool = False) -> DataFrame:
    """Read a headered tab-separated export with a declared all-string schema.

    Doubled quotes are read as one quote and white space is kept; an empty cell
    reads as NULL (the empty string is a null token anyway). Spark knows a single
    null text, so the other spreadsheet null tokens are mapped afterwards when
    ``map_tokens`` is set. ``multiline`` admits quoted line breaks but makes each
    file one task, so it stays opt-in.
    """
    from sporeline.functions.nulls import map_null_tokens
    df = (spark.read.schema(all_string_schema(columns))
          .options(sep="\t", header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                   ignoreTrailingWhiteSpace="false", nullValue="\u0000never\u0000", emptyValue="",
                   multiLine=str(multiline).lower(), enforceSchema="false")
          .csv(path))
    return map_null_tokens(df, columns) if map_tokens else df
