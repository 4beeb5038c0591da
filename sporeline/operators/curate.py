"""Curation: from raw observation and media exports to a labelled image manifest.

The plan is one lazy DataFrame: latest version per record, null-token mapping,
taxon filter, temporal split, class choice on the train split, URL dedup and
the media join. Exchanges happen on the record id (latest version, media
join) and on the URL (dedup); the class list is a broadcast semi-join whose
size is bounded by ``k``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.functions.hashing import url_id
from sporeline.functions.nulls import DEFAULT_NULL_TOKENS, map_null_tokens, null_if_token, tokens_sql_list
from sporeline.sources.tables import KEPT_OCCURRENCE_COLUMNS

TARGET_PHYLA = ("Basidiomycota", "Ascomycota")
HOLDOUT_YEARS = ("2024",)
TOP_K = 1000
# Class lists up to this many names are broadcast to the scan side of the semi-join.
BROADCAST_CLASS_LIMIT = 200_000

MANIFEST_COLUMNS = ["split", *KEPT_OCCURRENCE_COLUMNS, "identifier", "uniqueID"]


# ---------------------------------------------------------------- records

def latest_records(occurrence: DataFrame) -> DataFrame:
    """One row per gbifID: the greatest lastInterpreted, then the greatest line_no.

    Columns are returned unchanged. Because the winner is a pure function of
    the set of delivered rows, merging a delivery twice, or in another order,
    gives the same table.
    """
    newest_first = Window.partitionBy("gbifID").orderBy(F.col("lastInterpreted").desc(),
                                                        F.col("line_no").desc())
    return (occurrence.withColumn("_v", F.row_number().over(newest_first))
            .where(F.col("_v") == 1).drop("_v"))


def merge_delivery(current: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into a current-records table keyed by gbifID."""
    return latest_records(current.unionByName(delivery.select(*current.columns)))


def normalize_null_tokens(occurrence: DataFrame, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Every input row, with null tokens of the 18 kept columns mapped to NULL."""
    return map_null_tokens(occurrence.select("line_no", *KEPT_OCCURRENCE_COLUMNS),
                           KEPT_OCCURRENCE_COLUMNS, tokens)


def _complete(cols: Sequence[str]):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _flagged_current(occurrence: DataFrame, phyla: Sequence[str], tokens: Iterable[str]) -> DataFrame:
    """Latest version per record, token-mapped, with ``_in_phyla`` and ``_complete`` flags.

    Mapping and flags are per-row, so they are computed before the latest-version
    window; a consumer that only needs a few columns (class counts) then shuffles
    just those columns, while the choice of version still sees every delivery.
    """
    tokens = list(tokens)
    others = [c for c in KEPT_OCCURRENCE_COLUMNS if c != "gbifID"]
    mapped = map_null_tokens(occurrence, others, tokens).withColumn("_gbifID", null_if_token("gbifID", tokens))
    flagged = (mapped.withColumn("_in_phyla", F.coalesce(F.col("phylum").isin(list(phyla)), F.lit(False)))
               .withColumn("_complete", _complete(["_gbifID", *others])))
    # versions are chosen on the record id exactly as delivered; the mapped id is what is reported
    return latest_records(flagged).withColumn("gbifID", F.col("_gbifID")).drop("_gbifID")


def filter_observations(occurrence: DataFrame, phyla: Sequence[str] = TARGET_PHYLA,
                        tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Current records of the target phyla with a value in every kept column."""
    current = _flagged_current(occurrence, phyla, tokens)
    kept = current.where(F.col("_in_phyla") & F.col("_complete"))
    return kept.select(*KEPT_OCCURRENCE_COLUMNS, "line_no")


def quarantine_rejected_records(occurrence: DataFrame, phyla: Sequence[str] = TARGET_PHYLA,
                                tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """The current records that filter_observations drops, with the reason.

    ``reason`` is 'phylum' for a phylum outside the list (null included), else
    'incomplete'; ``null_columns`` names the null kept columns in column order.
    """
    current = _flagged_current(occurrence, phyla, tokens)
    null_cols = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in KEPT_OCCURRENCE_COLUMNS]),
                         lambda x: x.isNotNull())
    rejected = current.where(~(F.col("_in_phyla") & F.col("_complete")))
    return rejected.select(
        "gbifID", "line_no",
        F.when(~F.col("_in_phyla"), F.lit("phylum")).otherwise(F.lit("incomplete")).alias("reason"),
        null_cols.alias("null_columns"))


def assign_temporal_split(clean: DataFrame, holdout_years: Sequence[str] = HOLDOUT_YEARS) -> DataFrame:
    """Add ``split``: 'test' when year equals a holdout year as text, else 'train'."""
    return clean.withColumn(
        "split", F.when(F.col("year").isin(list(holdout_years)), F.lit("test")).otherwise(F.lit("train")))


def species_frequency(split_records: DataFrame) -> DataFrame:
    """Train records per species and the first export line where each species appears."""
    return (split_records.where(F.col("split") == "train")
            .groupBy("species")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("line_no").alias("first_line")))


def top_species(frequency: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most observed species; ties go to the species seen first. Exactly k rows."""
    order = [F.col("n_records").desc(), F.col("first_line").asc()]
    top = frequency.orderBy(*order).limit(k)
    return top.select("species", "n_records",
                      F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def dedup_media_urls(multimedia: DataFrame, tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """One media row per URL, the first in export order, over all media types.

    Ranking within each URL keeps only the first row per map task before the
    exchange, so a placeholder URL shared by many records does not skew it.
    """
    # raw nulls can never survive the token mapping; as plain predicates they reach the scan
    present = multimedia.where(F.col("identifier").isNotNull() & F.col("gbifID").isNotNull())
    mapped = map_null_tokens(present.select("identifier", "gbifID", "line_no"), ["identifier", "gbifID"], tokens)
    first = Window.partitionBy("identifier").orderBy("line_no")
    return (mapped.where(F.col("identifier").isNotNull() & F.col("gbifID").isNotNull())
            .withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
            .select("identifier", "gbifID", "line_no"))


def keep_classes(records: DataFrame, classes: DataFrame, k: int | None = None) -> DataFrame:
    """Semi-join to a class list; broadcast when its size is bounded by a small k."""
    names = classes.select("species")
    if k is not None and k <= BROADCAST_CLASS_LIMIT:
        names = F.broadcast(names)
    return records.join(names, "species", "left_semi")


def curate_manifest_with_lines(occurrence: DataFrame, multimedia: DataFrame, k: int = TOP_K,
                               holdout_years: Sequence[str] = HOLDOUT_YEARS,
                               phyla: Sequence[str] = TARGET_PHYLA,
                               tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """The manifest plus the record's ``line_no`` (used to pick catalog rows)."""
    records = assign_temporal_split(filter_observations(occurrence, phyla, tokens), holdout_years)
    classes = top_species(species_frequency(records), k)
    chosen = keep_classes(records, classes, k)
    media = dedup_media_urls(multimedia, tokens).select("gbifID", "identifier")
    joined = chosen.join(media, "gbifID", "inner")
    return joined.select("split", *KEPT_OCCURRENCE_COLUMNS, "identifier",
                         url_id("identifier").alias("uniqueID"), "line_no")


def curate_manifest(occurrence: DataFrame, multimedia: DataFrame, k: int = TOP_K,
                    holdout_years: Sequence[str] = HOLDOUT_YEARS,
                    phyla: Sequence[str] = TARGET_PHYLA,
                    tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Train and test image manifest of the top-k classes, one row per image URL."""
    return curate_manifest_with_lines(occurrence, multimedia, k, holdout_years, phyla, tokens).drop("line_no")


def manifest_release_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Images that a newer manifest adds, removes, or gives another species or split."""
    def side(manifest: DataFrame, name: str) -> DataFrame:
        return manifest.select("uniqueID", F.struct("species", "split").alias(name))

    both = side(old, "old").join(side(new, "new"), "uniqueID", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("removed")).otherwise(F.lit("changed"))
    return both.select("uniqueID", change.alias("change"), *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for s in ("old", "new") for c in ("species", "split")])


def manifest_split_summary(manifest: DataFrame) -> DataFrame:
    """Images and distinct classes per split."""
    return manifest.groupBy("split").agg(F.count(F.lit(1)).alias("n_images"),
                                         F.countDistinct("species").alias("n_classes"))


def orphan_media_rows(multimedia: DataFrame, occurrence: DataFrame,
                      tokens: Iterable[str] = DEFAULT_NULL_TOKENS) -> DataFrame:
    """Media rows whose record id matches no occurrence row in any version."""
    present = multimedia.where(F.col("gbifID").isNotNull())
    mapped = map_null_tokens(present.select("line_no", "gbifID", "identifier"), ["gbifID"], tokens)
    ids = occurrence.select("gbifID")
    return mapped.where(F.col("gbifID").isNotNull()).join(ids, "gbifID", "left_anti").select(
        "line_no", "gbifID", "identifier")


# ---------------------------------------------------------------- SQL checks
# DuckDB text over views named after the tables; it states the same results.

def _q(c: str) -> str:
    return '"' + c + '"'


_TOKENS = tokens_sql_list()
_KEPT = ", ".join(_q(c) for c in KEPT_OCCURRENCE_COLUMNS)
_MAPPED_KEPT = ", ".join(f"CASE WHEN {_q(c)} IN ({_TOKENS}) THEN NULL ELSE {_q(c)} END AS {_q(c)}"
                         for c in KEPT_OCCURRENCE_COLUMNS)
_ALL_FILLED = " AND ".join(f"{_q(c)} IS NOT NULL" for c in KEPT_OCCURRENCE_COLUMNS)

CURRENT_OCCURRENCES_SQL = """
SELECT * FROM occurrence
QUALIFY row_number() OVER (PARTITION BY gbifID ORDER BY lastInterpreted DESC, line_no DESC) = 1
"""

NORMALIZED_OCCURRENCE_SQL = f"SELECT line_no, {_MAPPED_KEPT} FROM occurrence"

CLEAN_OBSERVATIONS_SQL = f"""
SELECT {_KEPT}, line_no FROM (SELECT line_no, {_MAPPED_KEPT} FROM ({CURRENT_OCCURRENCES_SQL}))
WHERE phylum IN ('Basidiomycota', 'Ascomycota') AND {_ALL_FILLED}
"""

SPLIT_RECORDS_SQL = f"""
SELECT *, CASE WHEN year IN ('2024') THEN 'test' ELSE 'train' END AS split FROM ({CLEAN_OBSERVATIONS_SQL})
"""

TEMPORAL_SPLIT_SQL = f"SELECT gbifID, year, split FROM ({SPLIT_RECORDS_SQL})"

SPECIES_FREQUENCY_SQL = f"""
SELECT species, count(*) AS n_records, min(line_no) AS first_line
FROM ({SPLIT_RECORDS_SQL}) WHERE split = 'train' GROUP BY species
"""

TOP_SPECIES_SQL = f"""
SELECT species, n_records, rank FROM (
  SELECT species, n_records,
         CAST(row_number() OVER (ORDER BY n_records DESC, first_line) AS INTEGER) AS rank
  FROM ({SPECIES_FREQUENCY_SQL})) WHERE rank <= 1000
"""

FIRST_MEDIA_PER_URL_SQL = f"""
SELECT identifier, gbifID, line_no FROM (
  SELECT line_no,
         CASE WHEN gbifID IN ({_TOKENS}) THEN NULL ELSE gbifID END AS gbifID,
         CASE WHEN identifier IN ({_TOKENS}) THEN NULL ELSE identifier END AS identifier
  FROM multimedia)
WHERE gbifID IS NOT NULL AND identifier IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY identifier ORDER BY line_no) = 1
"""

MANIFEST_WITH_LINES_SQL = f"""
SELECT r.split, {", ".join("r." + _q(c) for c in KEPT_OCCURRENCE_COLUMNS)}, m.identifier,
       md5(m.identifier) AS uniqueID, r.line_no
FROM ({SPLIT_RECORDS_SQL}) r JOIN ({FIRST_MEDIA_PER_URL_SQL}) m ON r.gbifID = m.gbifID
WHERE r.species IN (SELECT species FROM ({TOP_SPECIES_SQL}))
"""

MANIFEST_SQL = f"SELECT * EXCLUDE (line_no) FROM ({MANIFEST_WITH_LINES_SQL})"

MANIFEST_SPLIT_SUMMARY_SQL = f"""
SELECT split, count(*) AS n_images, count(DISTINCT species) AS n_classes FROM ({MANIFEST_SQL}) GROUP BY split
"""

ORPHAN_MEDIA_SQL = f"""
SELECT line_no, gbifID, identifier FROM (
  SELECT line_no, CASE WHEN gbifID IN ({_TOKENS}) THEN NULL ELSE gbifID END AS gbifID, identifier FROM multimedia)
WHERE gbifID IS NOT NULL AND gbifID NOT IN (SELECT gbifID FROM occurrence)
"""

REJECTED_RECORDS_SQL = f"""
SELECT gbifID, line_no,
       CASE WHEN coalesce(phylum IN ('Basidiomycota', 'Ascomycota'), false) THEN 'incomplete' ELSE 'phylum' END AS reason,
       list_filter([{", ".join(f"CASE WHEN {_q(c)} IS NULL THEN '{c}' END" for c in KEPT_OCCURRENCE_COLUMNS)}],
                   lambda x: x IS NOT NULL) AS null_columns
FROM (SELECT line_no, {_MAPPED_KEPT} FROM ({CURRENT_OCCURRENCES_SQL}))
WHERE NOT (coalesce(phylum IN ('Basidiomycota', 'Ascomycota'), false) AND {_ALL_FILLED})
"""

RELEASE_DIFF_SQL = f"""
WITH o AS (WITH occurrence AS (SELECT * FROM main.occurrence WHERE lastInterpreted < TIMESTAMP '2025-01-01')
           SELECT uniqueID, species, split FROM ({MANIFEST_SQL})),
n AS (SELECT uniqueID, species, split FROM ({MANIFEST_SQL}))
SELECT coalesce(o.uniqueID, n.uniqueID) AS uniqueID,
       CASE WHEN o.uniqueID IS NULL THEN 'added' WHEN n.uniqueID IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.species AS old_species, o.split AS old_split, n.species AS new_species, n.split AS new_split
FROM o FULL JOIN n ON o.uniqueID = n.uniqueID
WHERE o.species IS DISTINCT FROM n.species OR o.split IS DISTINCT FROM n.split
"""
