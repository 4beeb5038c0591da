"""What is seen where and when: species counts around a place, to judge a suggestion by."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.operators.curate import CLEAN_OBSERVATIONS_SQL
from sporeline.session import stored

NEAREST = (-1, 0, 1)


def _counts_per_cell(clean: DataFrame) -> DataFrame:
    """Records per one-degree cell, month and species; rows without a usable place or month are left out."""
    lat, lon = (F.expr(f"try_cast({c} AS DECIMAL(18, 12))") for c in ("decimalLatitude", "decimalLongitude"))
    placed = clean.select(lat.alias("lat"), lon.alias("lon"), F.expr("try_cast(month AS INT)").alias("month"), "species")
    placed = placed.where("lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND month BETWEEN 1 AND 12")
    return placed.groupBy(F.least(F.floor("lat"), F.lit(89)).cast("int").alias("lat_cell"),
                          F.when(F.col("lon") == 180, -180).otherwise(F.floor("lon")).cast("int").alias("lon_cell"),
                          "month", "species").agg(F.count("*").alias("n"))


def suggest_local_species(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` species most often observed in a cell, its neighbours and the adjacent months, ties by name.

    Cells are one degree square and meet at the date line, months meet at the turn of the year. Every
    cell with a record gets all twelve months, as far as any species was seen there. Counts are summed per
    cell before they spread to the neighbours, so crowded places cost no more than others.
    """
    counts = stored(_counts_per_cell(clean), "species-per-cell")
    near = counts
    for column, moved in (("month", "pmod(month - 1 + step, 12) + 1"), ("lat_cell", "lat_cell + step"),
                          ("lon_cell", "pmod(lon_cell + 180 + step, 360) - 180")):
        steps = near.withColumn("step", F.explode(F.array(*map(F.lit, NEAREST))))
        near = steps.withColumn(column, F.expr(moved))
    # The globe has 64,800 such cells, whatever the number of records.
    cells = F.broadcast(counts.select("lat_cell", "lon_cell").distinct())
    sums = near.join(cells, ["lat_cell", "lon_cell"], "left_semi").groupBy("lat_cell", "lon_cell", "month", "species").agg(
        F.sum("n").alias("n_records"))
    best = Window.partitionBy("lat_cell", "lon_cell", "month").orderBy(F.desc("n_records"), "species")
    return (sums.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("lat_cell", "lon_cell", "month", "rank", "species", "n_records"))


LOCAL_SPECIES_SQL = f"""
WITH p AS (SELECT try_cast(decimalLatitude AS DECIMAL(18, 12)) AS lat, try_cast(decimalLongitude AS DECIMAL(18, 12)) AS lon,
                  try_cast(month AS INT) AS month, species FROM ({CLEAN_OBSERVATIONS_SQL})),
c AS (SELECT least(floor(lat), 89)::INT AS lat_cell, CASE WHEN lon = 180 THEN -180 ELSE floor(lon) END::INT AS lon_cell,
             month, species, count(*) AS n
      FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND month BETWEEN 1 AND 12 GROUP BY ALL),
w AS (SELECT lat_cell, lon_cell, m.month::INT AS month
      FROM (SELECT DISTINCT lat_cell, lon_cell FROM c), (SELECT unnest(range(1, 13)) AS month) m),
s AS (SELECT w.*, species, sum(n)::BIGINT AS n_records FROM w JOIN c
      ON abs(c.lat_cell - w.lat_cell) <= 1 AND abs(c.lon_cell - w.lon_cell) IN (0, 1, 359) AND abs(c.month - w.month) IN (0, 1, 11)
      GROUP BY ALL)
SELECT lat_cell, lon_cell, month,
       row_number() OVER (PARTITION BY lat_cell, lon_cell, month ORDER BY n_records DESC, species)::INT AS rank, species, n_records
FROM s QUALIFY rank <= 5
"""
