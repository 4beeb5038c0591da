"""Species catalog as JSON: an object keyed by species, or an array of records.

A catalog is as large as the taxonomy, so it is written in ordered part files with one species per
line. Joined in the order of their names, they are one JSON document, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sporeline.operators.numbering import number_rows

CATALOG_RECORD = T.StructType([
    T.StructField("gbifOccID", T.LongType()),
    T.StructField("gbifSpeciesID", T.LongType()),
    T.StructField("inatSpeciesID", T.LongType()),
    T.StructField("phylum", T.StringType()),
    T.StructField("class", T.StringType()),
    T.StructField("order", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("genus", T.StringType()),
])
_JSON_OPTS = {"ignoreNullFields": "false"}


def _write_document(entries: DataFrame, path: str, brackets: str, files: int | None) -> None:
    """Write ``entry`` by ``species`` as one document; each line begins with the sign that joins it to those before."""
    first, last = brackets
    if entries.isEmpty():
        lines = entries.sparkSession.createDataFrame([(f"{first}\n{last}",)], "value string")
    else:
        lines = number_rows(entries, ["species", "entry"])
        end = F.when(F.col("position") == F.col("group_rows") - 1, F.lit(f"\n{last}")).otherwise(F.lit(""))
        lines = lines.select("position", F.concat(F.when(F.col("position") == 0, F.lit(first)).otherwise(F.lit(",")), "entry", end).alias("value"))
        lines = lines.repartitionByRange(files, "position") if files else lines.repartitionByRange("position")
        lines = lines.sortWithinPartitions("position").select("value")
    lines.write.mode("overwrite").text(path)


def _read_entries(spark: SparkSession, path: str, brackets: str) -> DataFrame:
    """The entries of a document's lines as JSON text."""
    lines = spark.read.text(path).where(F.left("value", F.lit(1)).isin(brackets[0], ","))
    return lines.select(F.expr("substring(value, 2)").alias("entry")).where("entry <> ''")


def write_catalog_keyed(catalog: DataFrame, path: str, value_fields: list[str] | None = None, files: int | None = None) -> None:
    """Write ``{species: {field: value, ...}, ...}``; Spark chooses the number of files unless told."""
    fields = value_fields or [f.name for f in CATALOG_RECORD.fields]
    whole = F.to_json(F.create_map("species", F.struct(*fields)), _JSON_OPTS)
    _write_document(catalog.select("species", whole.alias("entry")).selectExpr("species", "substring(entry, 2, length(entry) - 2) as entry"),
                    path, "{}", files)


def read_catalog_keyed(spark: SparkSession, path: str, record: T.StructType = CATALOG_RECORD) -> DataFrame:
    """Read keyed documents back and flatten them into records with a species field."""
    whole = F.concat(F.lit("{"), "entry", F.lit("}"))
    parsed = _read_entries(spark, path, "{}").select(
        F.explode(F.from_json(whole, T.MapType(T.StringType(), record))).alias("species", "r"))
    return parsed.select("species", *[F.col("r")[f.name].alias(f.name) for f in record.fields])


def write_catalog_records(catalog: DataFrame, path: str, files: int | None = None) -> None:
    """Write ``[{"species": ..., ...}, ...]`` (the flat record list)."""
    _write_document(catalog.select("species", F.to_json(F.struct(*catalog.columns), _JSON_OPTS).alias("entry")), path, "[]", files)


def read_catalog_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a record list back as rows."""
    return _read_entries(spark, path, "[]").select(F.from_json("entry", schema).alias("r")).select("r.*")
