"""Image store: index a class-per-folder listing, report it, and plan what to fetch next.

Store layout: ``<root>/<dataset>/<split>/<species>/<uniqueID>.jpg``. Planning is
restartable: candidates already stored (or stored in an excluded earlier
dataset) are anti-joined away and the quota counts what the store holds, so a
rerun after a stop only tops classes up.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.functions.hashing import draw_hex, draw_u32, url_id
from sporeline.operators.curate import FIRST_MEDIA_PER_URL_SQL, MANIFEST_SQL
from sporeline.operators.numbering import number_rows
from sporeline.operators.picking import pick_exactly

STORE_ROOT = "/data/imagesets"
TARGET_DATASET = "fungi_2024"
EXCLUDED_DATASETS = ("fungi_2023",)
MERGED_DATASET = "merged"
CAP = 200
HOLDOUT_RATIO = 0.9
DEFAULT_SEED = 42


def _parts_after_root(path_col: str, root: str):
    prefix = root.rstrip("/") + "/"
    rest = F.when(F.col(path_col).startswith(prefix), F.substring(F.col(path_col), len(prefix) + 1, 1 << 30))
    return F.split(rest, "/", -1)


def index_stored_images(stored_files: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Labelled image rows from a listing: exactly dataset/split/species/name.jpg under root,
    skipping dot files and other entries."""
    parts = _parts_after_root("path", root)
    listed = stored_files.select("path", "length", parts.alias("_p"))
    name = F.element_at("_p", 4)
    ok = ((F.size("_p") == 4) & ~name.startswith(".") & name.endswith(".jpg")
          & (F.length(F.element_at("_p", 1)) > 0) & (F.length(F.element_at("_p", 2)) > 0)
          & (F.length(F.element_at("_p", 3)) > 0))
    return listed.where(F.coalesce(ok, F.lit(False))).select(
        "path",
        F.element_at("_p", 1).alias("dataset"),
        F.element_at("_p", 2).alias("split"),
        F.element_at("_p", 3).alias("species"),
        F.expr("substring(element_at(_p, 4), 1, length(element_at(_p, 4)) - 4)").alias("uniqueID"),
        "length")


def report_image_set(stored_files: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """Images per (dataset, split, species), with 0 for a class empty in a split.

    Classes are every species folder of a dataset, splits every split folder;
    both lists are as small as the store's folder tree.
    """
    parts = _parts_after_root("path", root)
    listed = stored_files.select(parts.alias("_p")).where(F.col("_p").isNotNull())
    splits = (listed.where(F.size("_p") >= 3)
              .select(F.element_at("_p", 1).alias("dataset"), F.element_at("_p", 2).alias("split")).distinct())
    classes = (listed.where(F.size("_p") >= 4)
               .select(F.element_at("_p", 1).alias("dataset"), F.element_at("_p", 3).alias("species")).distinct())
    counts = (index_stored_images(stored_files, root).groupBy("dataset", "split", "species")
              .agg(F.count(F.lit(1)).alias("n")))
    grid = splits.join(classes, "dataset", "inner")
    return (grid.join(counts, ["dataset", "split", "species"], "left")
            .select("dataset", "split", "species", F.coalesce("n", F.lit(0)).cast("long").alias("n_images")))


def _planning_inputs(manifest: DataFrame, index: DataFrame, split: str, target: str,
                     excluded: Sequence[str]):
    candidates = manifest.where(F.col("split") == split).select("uniqueID", "species", "identifier")
    blocked = (index.where(F.col("dataset").isin([target, *excluded]))
               .select("species", "uniqueID").distinct())
    eligible = candidates.join(blocked, ["species", "uniqueID"], "left_anti")
    have = (index.where(F.col("dataset") == target).groupBy("species")
            .agg(F.count(F.lit(1)).alias("have")))
    return candidates, eligible, have


def plan_image_downloads(manifest: DataFrame, index: DataFrame, split: str = "train", cap: int = CAP,
                         target: str = TARGET_DATASET, excluded: Sequence[str] = EXCLUDED_DATASETS,
                         seed: int = DEFAULT_SEED, root: str = STORE_ROOT) -> DataFrame:
    """Manifest images to fetch: per species min(max(cap - have, 0), eligible) random rows.

    No species needs more than ``cap`` rows, so each task ranks its own rows first and sends on no
    more than that.
    """
    _, eligible, have = _planning_inputs(manifest, index, split, target, excluded)
    with_have = eligible.join(have, "species", "left").withColumn("have", F.coalesce("have", F.lit(0)))
    quota = F.greatest(F.lit(cap) - F.col("have"), F.lit(0))
    drawn = with_have.select("uniqueID", "species", "identifier", quota.alias("quota"), draw_u32(seed, "plan", "uniqueID").alias("draw"))
    rank = F.row_number().over(Window.partitionBy("species").orderBy("draw", "uniqueID"))
    picked = drawn.withColumn("rank", rank).where(F.col("rank") <= cap).where("rank <= quota")
    path = F.concat_ws("/", F.lit(root.rstrip("/")), F.lit(target), F.lit(split), F.col("species"),
                       F.concat(F.col("uniqueID"), F.lit(".jpg")))
    return picked.select("uniqueID", "species", "identifier", path.alias("path"))


def schedule_image_fetches(plan: DataFrame, workers: int = 10, pause: int = 1, seed: int = DEFAULT_SEED) -> DataFrame:
    """A worker and a start second for every planned image.

    Each worker waits ``pause`` seconds between requests, and no slot before the last is left empty.
    Images are dealt in a random order, so that one site's images don't follow each other.
    """
    drawn = plan.select("uniqueID", "identifier", draw_hex(seed, "schedule", "uniqueID").alias("draw"))
    slots = number_rows(drawn, ["draw", "uniqueID"])
    return slots.select("uniqueID", "identifier", (F.col("position") % workers).cast("int").alias("worker"),
                        (F.floor(F.col("position") / workers) * pause).cast("long").alias("start_second"))


def reconcile_image_store(index: DataFrame, manifest: DataFrame, root: str = STORE_ROOT) -> DataFrame:
    """What to do with every stored image now that the manifest has changed: keep, move, refetch or remove it.

    Of several files of one image in a dataset, one stays: a non-empty one first, then one in the right
    folder, then the smallest path. ``new_path`` is where the image belongs; no two rows share one.
    """
    now = manifest.select("uniqueID", F.col("species").alias("_species")).distinct()
    rows = index.join(now, "uniqueID", "left")
    is_empty = F.coalesce("length", F.lit(0)) == 0
    misplaced = ~F.col("species").eqNullSafe(F.col("_species"))
    copies = Window.partitionBy("dataset", "uniqueID")
    stays = F.min(F.struct(is_empty.alias("empty"), misplaced.alias("misplaced"), "path")).over(copies)["path"] == F.col("path")
    action = (F.when(F.col("_species").isNull() | ~stays, F.lit("remove")).when(is_empty, F.lit("refetch"))
              .when(misplaced, F.lit("move")).otherwise(F.lit("keep")))
    target = F.concat_ws("/", F.lit(root.rstrip("/")), "dataset", "split", "_species", F.concat("uniqueID", F.lit(".jpg")))
    return (rows.select("path", action.alias("action"), target.alias("target"))
            .select("path", "action", F.when(F.col("action") != "remove", F.col("target")).alias("new_path")))


def merge_image_sets(index: DataFrame, manifest: DataFrame, target: str = MERGED_DATASET) -> DataFrame:
    """One row per image of all datasets but ``target``, split so that no observation is in both splits.

    An image of an observation that any dataset tests on becomes a test image. Empty files and images that
    the manifest lacks are left out; species are the manifest's. Of an image's files, the smallest path is its source.
    """
    counted = index.where((F.col("dataset") != target) & (F.col("length") > 0)).select("uniqueID", "split", "path")
    images = counted.groupBy("uniqueID").agg(F.max(F.col("split") == "test").alias("tested"), F.min("path").alias("source_path"))
    known = images.join(manifest.select("uniqueID", "species", "gbifID"), "uniqueID")
    tested = F.max("tested").over(Window.partitionBy("gbifID"))
    return known.select("uniqueID", "species", "gbifID", F.when(tested, "test").otherwise("train").alias("split"), "source_path")


def compile_image_credits(index: DataFrame, multimedia: DataFrame, dataset: str = TARGET_DATASET) -> DataFrame:
    """Licences, creators and source pages of each non-empty image of a dataset, as sorted lists without repeats.

    All media rows of an image's URL count. A row without a creator gives its rights holder.
    """
    images = index.where((F.col("dataset") == dataset) & (F.col("length") > 0)).select("uniqueID").distinct()
    creator = F.coalesce(F.nullif("creator", F.lit("")), F.nullif("rightsHolder", F.lit("")))
    stated = multimedia.select(url_id("identifier").alias("uniqueID"), F.explode(F.array(
        F.struct(F.lit("licenses").alias("kind"), F.col("license").alias("text")),
        F.struct(F.lit("creators").alias("kind"), creator.alias("text")),
        F.struct(F.lit("pages").alias("kind"), F.col("references").alias("text")))).alias("s")).select("uniqueID", "s.*")
    stated = stated.where("text <> ''").join(images, "uniqueID", "left_semi").distinct()
    lists = [F.sort_array(F.collect_list(F.when(F.col("kind") == k, F.col("text")))).alias(k) for k in ("licenses", "creators", "pages")]
    none = F.array().cast("array<string>")
    found = images.join(stated.groupBy("uniqueID").agg(*lists), "uniqueID", "left")
    return found.select("uniqueID", *[F.coalesce(k, none).alias(k) for k in ("licenses", "creators", "pages")])


def quota_fill_report(manifest: DataFrame, index: DataFrame, split: str = "train", cap: int = CAP,
                      target: str = TARGET_DATASET, excluded: Sequence[str] = EXCLUDED_DATASETS) -> DataFrame:
    """Per species: candidates, eligible, stored, planned and the shortfall to the cap."""
    candidates, eligible, have = _planning_inputs(manifest, index, split, target, excluded)
    n_cand = candidates.groupBy("species").agg(F.count(F.lit(1)).alias("n_candidates"))
    n_elig = eligible.groupBy("species").agg(F.count(F.lit(1)).alias("n_eligible"))
    report = (n_cand.join(n_elig, "species", "left").join(have, "species", "left")
              .select("species", "n_candidates",
                      F.coalesce("n_eligible", F.lit(0)).cast("long").alias("n_eligible"),
                      F.coalesce("have", F.lit(0)).cast("long").alias("have")))
    planned = F.least(F.greatest(F.lit(cap) - F.col("have"), F.lit(0)), F.col("n_eligible"))
    return (report.withColumn("n_planned", planned.cast("long"))
            .withColumn("shortfall", F.greatest(F.lit(cap) - F.col("have") - F.col("n_planned"), F.lit(0))
                        .cast("long")))


def holdout_leak_check(index: DataFrame, manifest: DataFrame) -> DataFrame:
    """Stored train images whose uniqueID is a test image of the manifest."""
    test_ids = manifest.where(F.col("split") == "test").select("uniqueID").distinct()
    return (index.where(F.col("split") == "train").join(test_ids, "uniqueID", "left_semi")
            .select("path", "dataset", "species", "uniqueID"))


def holdout_count(n, ratio: float, cap: int):
    """n_test = max(ceil(n - ratio * cap), 0), in double precision."""
    return F.greatest(F.ceil(n.cast("double") - F.lit(float(ratio)) * F.lit(float(cap))), F.lit(0))


def holdout_image_set(index: DataFrame, dataset: str = TARGET_DATASET, ratio: float = HOLDOUT_RATIO,
                      cap: int = CAP, seed: int = DEFAULT_SEED) -> DataFrame:
    """Move each class's surplus over ratio x cap from train to test, chosen at random."""
    rows = index.where((F.col("dataset") == dataset) & (F.col("split") == "train"))
    picked = pick_exactly(rows, ["species"], holdout_count(F.col("group_rows"), ratio, cap), seed, "holdout", ["path"])
    return picked.select("path", "uniqueID", "species",
                         F.when(F.col("picked"), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def export_class_exemplars(index: DataFrame, dataset: str = TARGET_DATASET) -> DataFrame:
    """One train image per species (smallest uniqueID), named after the species."""
    rows = index.where((F.col("dataset") == dataset) & (F.col("split") == "train"))
    first = Window.partitionBy("species").orderBy("uniqueID", "path")
    return (rows.withColumn("_r", F.row_number().over(first)).where(F.col("_r") == 1)
            .select("species", "uniqueID", F.col("path").alias("source_path"),
                    F.concat(F.col("species"), F.lit(".jpg")).alias("exemplar_name")))


def python_holdout_count(n: int, ratio: float = HOLDOUT_RATIO, cap: int = CAP) -> int:
    return max(math.ceil(n - ratio * cap), 0)


# ---------------------------------------------------------------- SQL checks

_PARTS = "string_split(substr(path, length('/data/imagesets/') + 1), '/')"

def observation_split_leaks(index: DataFrame, media: DataFrame) -> DataFrame:
    """Observations with stored images in both the train and the test split of one dataset.

    ``media`` holds one row per image URL with its record; the URL's id names the stored file.
    """
    shown = index.join(media.select("gbifID", url_id("identifier").alias("uniqueID")), "uniqueID")
    count = {s: F.countDistinct(F.when(F.col("split") == s, F.col("uniqueID"))).alias(f"n_{s}") for s in ("train", "test")}
    return (shown.where(F.col("split").isin("train", "test")).groupBy("dataset", "gbifID").agg(*count.values())
            .where("n_train > 0 and n_test > 0"))


INDEX_STORED_IMAGES_SQL = f"""
SELECT path, p[1] AS dataset, p[2] AS split, p[3] AS species, substr(p[4], 1, length(p[4]) - 4) AS uniqueID, length
FROM (SELECT path, length, {_PARTS} AS p FROM stored_files WHERE starts_with(path, '/data/imagesets/'))
WHERE len(p) = 4 AND NOT starts_with(p[4], '.') AND ends_with(p[4], '.jpg')
  AND length(p[1]) > 0 AND length(p[2]) > 0 AND length(p[3]) > 0
"""

OBSERVATION_SPLIT_LEAKS_SQL = f"""
SELECT dataset, gbifID, count(DISTINCT uniqueID) FILTER (split = 'train') AS n_train,
       count(DISTINCT uniqueID) FILTER (split = 'test') AS n_test
FROM ({INDEX_STORED_IMAGES_SQL}) i JOIN ({FIRST_MEDIA_PER_URL_SQL}) m ON md5(m.identifier) = i.uniqueID
GROUP BY dataset, gbifID HAVING n_train > 0 AND n_test > 0
"""

REPORT_IMAGE_SET_SQL = f"""
WITH listed AS (SELECT {_PARTS} AS p FROM stored_files WHERE starts_with(path, '/data/imagesets/')),
splits AS (SELECT DISTINCT p[1] AS dataset, p[2] AS split FROM listed WHERE len(p) >= 3),
classes AS (SELECT DISTINCT p[1] AS dataset, p[3] AS species FROM listed WHERE len(p) >= 4),
counts AS (SELECT dataset, split, species, count(*) AS n FROM ({INDEX_STORED_IMAGES_SQL}) GROUP BY ALL)
SELECT s.dataset, s.split, c.species, coalesce(n, 0) AS n_images
FROM splits s JOIN classes c ON s.dataset = c.dataset
LEFT JOIN counts k ON k.dataset = s.dataset AND k.split = s.split AND k.species = c.species
"""

CLASS_EXEMPLARS_SQL = f"""
SELECT species, uniqueID, path AS source_path, species || '.jpg' AS exemplar_name
FROM ({INDEX_STORED_IMAGES_SQL}) WHERE dataset = 'fungi_2024' AND split = 'train'
QUALIFY row_number() OVER (PARTITION BY species ORDER BY uniqueID, path) = 1
"""

QUOTA_FILL_REPORT_SQL = f"""
WITH idx AS ({INDEX_STORED_IMAGES_SQL}),
cand AS (SELECT uniqueID, species FROM ({MANIFEST_SQL}) WHERE split = 'train'),
blocked AS (SELECT DISTINCT species, uniqueID FROM idx WHERE dataset IN ('fungi_2024', 'fungi_2023')),
elig AS (SELECT c.* FROM cand c ANTI JOIN blocked b ON b.species = c.species AND b.uniqueID = c.uniqueID),
have AS (SELECT species, count(*) AS have FROM idx WHERE dataset = 'fungi_2024' GROUP BY species),
r AS (SELECT species, count(*) AS n_candidates FROM cand GROUP BY species),
e AS (SELECT species, count(*) AS n_eligible FROM elig GROUP BY species),
j AS (SELECT r.species, n_candidates, coalesce(n_eligible, 0) AS n_eligible, coalesce(have, 0) AS have
      FROM r LEFT JOIN e USING (species) LEFT JOIN have USING (species))
SELECT species, n_candidates, n_eligible, have,
       least(greatest(200 - have, 0), n_eligible) AS n_planned,
       greatest(200 - have - least(greatest(200 - have, 0), n_eligible), 0) AS shortfall
FROM j
"""

HOLDOUT_LEAK_SQL = f"""
SELECT path, dataset, species, uniqueID FROM ({INDEX_STORED_IMAGES_SQL})
WHERE split = 'train' AND uniqueID IN (SELECT uniqueID FROM ({MANIFEST_SQL}) WHERE split = 'test')
"""

RECONCILE_STORE_SQL = f"""
WITH r AS (SELECT i.*, m.species AS now, coalesce(length, 0) = 0 AS empty, m.species IS DISTINCT FROM i.species AS misplaced
           FROM ({INDEX_STORED_IMAGES_SQL}) i LEFT JOIN (SELECT DISTINCT uniqueID, species FROM ({MANIFEST_SQL})) m USING (uniqueID)),
k AS (SELECT *, row_number() OVER (PARTITION BY dataset, uniqueID ORDER BY empty, misplaced, path) AS place FROM r),
a AS (SELECT *, CASE WHEN now IS NULL OR place > 1 THEN 'remove' WHEN empty THEN 'refetch' WHEN misplaced THEN 'move'
                     ELSE 'keep' END AS action FROM k)
SELECT path, action, CASE WHEN action <> 'remove'
       THEN '/data/imagesets/' || dataset || '/' || split || '/' || now || '/' || uniqueID || '.jpg' END AS new_path FROM a
"""

IMAGE_CREDITS_SQL = f"""
WITH i AS (SELECT DISTINCT uniqueID FROM ({INDEX_STORED_IMAGES_SQL}) WHERE dataset = 'fungi_2024' AND length > 0),
m AS (SELECT md5(identifier) AS uniqueID, nullif(license, '') AS license, nullif("references", '') AS page,
             coalesce(nullif(creator, ''), nullif(rightsHolder, '')) AS creator FROM multimedia)
SELECT uniqueID, coalesce(list_sort(list(DISTINCT license) FILTER (license IS NOT NULL)), []) AS licenses,
       coalesce(list_sort(list(DISTINCT creator) FILTER (creator IS NOT NULL)), []) AS creators,
       coalesce(list_sort(list(DISTINCT page) FILTER (page IS NOT NULL)), []) AS pages
FROM i LEFT JOIN m USING (uniqueID) GROUP BY uniqueID
"""

MERGED_IMAGES_SQL = f"""
SELECT uniqueID, m.species, gbifID,
       CASE WHEN bool_or(bool_or(i.split = 'test')) OVER (PARTITION BY gbifID) THEN 'test' ELSE 'train' END AS split,
       min(path) AS source_path
FROM ({INDEX_STORED_IMAGES_SQL}) i JOIN ({MANIFEST_SQL}) m USING (uniqueID)
WHERE dataset <> 'merged' AND length > 0 GROUP BY uniqueID, m.species, gbifID
"""
