"""Manifest as headered tab-separated text, one folder per split.

The writer keeps leading and trailing white space (Spark trims it by default)
and quotes any value that holds a tab, quote or line break. Reading back uses a
declared all-string schema and ``multiLine`` so quoted line breaks survive; no
null-token mapping happens on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sporeline.sources.tables import KEPT_OCCURRENCE_COLUMNS

MANIFEST_FILE_COLUMNS = [*KEPT_OCCURRENCE_COLUMNS, "identifier", "uniqueID"]

_TSV = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_manifest_tsv(manifest: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write one headered TSV folder per split (``split=<name>``), columns in manifest order."""
    (manifest.select("split", *MANIFEST_FILE_COLUMNS)
     .write.mode(mode).partitionBy("split")
     .options(**_TSV, quoteAll="false", emptyValue='""')
     .csv(path))


def read_manifest_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Read every split folder back, with ``split`` taken from the folder name."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in MANIFEST_FILE_COLUMNS]
                          + [T.StructField("split", T.StringType())])
    df = (spark.read.schema(schema).options(**_TSV, multiLine="true", nullValue="\u0000never\u0000",
                                            emptyValue="")
          .csv(path))
    return df.select("split", *MANIFEST_FILE_COLUMNS)


def scan_image_folder(spark: SparkSession, root: str, pattern: str = "*.jpg") -> DataFrame:
    """List a ``root/<split>/<class>/<file>`` tree as labelled rows with the file bytes.

    The class is the parent folder and the split the folder above it, both as
    plain text (spaces kept). Spark's binary-file source skips names that start
    with '.' or '_'; an empty class folder is invisible to a scan.
    """
    from pyspark.sql import functions as F
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(root))
    parts = F.split(F.col("path"), "/")
    name = F.element_at(parts, -1)
    return files.select(
        "path", F.element_at(parts, -3).alias("split"), F.element_at(parts, -2).alias("species"),
        F.regexp_replace(name, r"\.[^.]*$", "").alias("uniqueID"), "length", "content")
