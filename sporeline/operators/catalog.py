"""Species catalog: one taxonomy record per class, enriched with names and descriptions,
plus the label dictionaries that training uses.

Everything here is keyed by species or genus, so the tables are as large as the
taxonomy rather than the image set; joins against the image tables are left to
the planner, which broadcasts them when their measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sporeline.functions.html_text import common_name
from sporeline.operators.curate import MANIFEST_SQL, MANIFEST_WITH_LINES_SQL

CATALOG_COLUMNS = ["species", "gbifOccID", "gbifSpeciesID", "inatSpeciesID",
                   "phylum", "class", "order", "family", "genus"]
ENRICHED_COLUMNS = [*CATALOG_COLUMNS, "commonName", "desc"]
TAXON_URL_TEMPLATE = "{base}/taxa/{id}"
DEFAULT_TAXON_BASE = "https://taxa.example.org"


def plain_bigint(col: str) -> Column:
    """A 64-bit integer from text that is a plain decimal integer, else NULL."""
    c = F.col(col)
    return F.when(c.rlike(r"^-?[0-9]+$"), F.expr(f"try_cast(`{col}` AS BIGINT)"))


def build_species_catalog(manifest_with_lines: DataFrame, split: str = "test") -> DataFrame:
    """One record per species of the split, all fields from the row of its earliest record."""
    rows = manifest_with_lines.where(F.col("split") == split)
    earliest = Window.partitionBy("species").orderBy("line_no", "identifier")
    first = rows.withColumn("_r", F.row_number().over(earliest)).where(F.col("_r") == 1)
    return first.select(
        "species",
        plain_bigint("gbifID").alias("gbifOccID"),
        plain_bigint("speciesKey").alias("gbifSpeciesID"),
        plain_bigint("taxonID").alias("inatSpeciesID"),
        "phylum", "class", "order", "family", "genus")


def parse_common_names(taxon_pages: DataFrame) -> DataFrame:
    """Common name per crawled taxon page, from its title."""
    return taxon_pages.select("taxon_id", common_name("html", "status_code").alias("common_name"))


def taxon_page_urls(catalog: DataFrame, base: str = DEFAULT_TAXON_BASE,
                    template: str = TAXON_URL_TEMPLATE) -> DataFrame:
    """The taxon page address of each species; NULL when its taxon id is."""
    filled = template.replace("{base}", base)
    before, _, after = filled.partition("{id}")
    url = F.concat(F.lit(before), F.col("inatSpeciesID").cast("string"), F.lit(after))
    return catalog.select("species", "inatSpeciesID", url.alias("url"))


def enrich_species_catalog(catalog: DataFrame, common_names: DataFrame, summaries: DataFrame) -> DataFrame:
    """Add commonName and desc to every species; '' where a lookup has nothing."""
    names = common_names.select(F.col("taxon_id").alias("inatSpeciesID"), "common_name")
    descs = summaries.select("species", F.col("summary").alias("_summary"))
    enriched = (catalog.join(names, "inatSpeciesID", "left").join(descs, "species", "left"))
    return enriched.select(*CATALOG_COLUMNS,
                           F.coalesce("common_name", F.lit("")).alias("commonName"),
                           F.coalesce("_summary", F.lit("")).alias("desc"))


def count_missing_descriptions(enriched: DataFrame) -> int:
    return enriched.where(F.col("desc") == "").count()


def distinct_classes(manifest: DataFrame) -> DataFrame:
    """Distinct species and distinct genera of the manifest, labelled by rank."""
    species = manifest.select(F.lit("species").alias("rank"), F.col("species").alias("name"))
    genera = manifest.select(F.lit("genus").alias("rank"), F.col("genus").alias("name"))
    return species.union(genera).distinct()


def taxon_distribution(manifest: DataFrame, phylum: str = "Ascomycota", split: str = "train") -> DataFrame:
    """Images per taxonomic class within one phylum, with total, share and rank."""
    rows = manifest.where((F.col("split") == split) & (F.col("phylum") == phylum))
    counts = rows.groupBy("class").agg(F.count(F.lit(1)).alias("n_images"))
    every = Window.partitionBy(F.lit(1))
    ranked = Window.orderBy(F.col("n_images").desc(), F.col("class").asc())
    return (counts.withColumn("total", F.sum("n_images").over(every))
            .withColumn("share", F.col("n_images") / F.col("total"))
            .withColumn("rank", F.row_number().over(ranked).cast("int"))
            .select("class", "n_images", "total", "share", "rank"))


def dense_index(values: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Number distinct non-null names 0, 1, 2, ... in code-point order.

    The numbering is one ordered window over the distinct names, which are as
    many as the classes (a label dictionary), not the rows.
    """
    names = values.select(name_col).where(F.col(name_col).isNotNull()).distinct()
    return names.select(name_col, (F.row_number().over(Window.orderBy(name_col)) - 1).cast("int").alias(id_col))


def species_label_index(image_features: DataFrame) -> DataFrame:
    """One dense id per species over all splits, shared by every split."""
    return dense_index(image_features, "species", "species_id")


def genus_label_index(catalog: DataFrame) -> DataFrame:
    """0-based position of each catalog genus among the sorted catalog genera."""
    return dense_index(catalog, "genus", "genus_id")


def attach_label_ids(image_features: DataFrame, species_index: DataFrame, catalog: DataFrame,
                     genus_index: DataFrame) -> DataFrame:
    """Species id per image, and the genus id of its species' catalog genus (NULL if uncatalogued)."""
    cat_genus = catalog.select("species", F.col("genus").alias("_cat_genus"))
    return (image_features.select("uniqueID", "split", "species")
            .join(species_index, "species", "left")
            .join(cat_genus, "species", "left")
            .join(genus_index.withColumnRenamed("genus", "_cat_genus"), "_cat_genus", "left")
            .select("uniqueID", "split", "species_id", "genus_id"))


def catalog_genus_gaps(image_features: DataFrame, catalog: DataFrame) -> DataFrame:
    """Image-set species missing from the catalog, with their image counts."""
    counts = image_features.groupBy("species").agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"))
    return counts.join(catalog.select("species"), "species", "left_anti")


RANKS = ("phylum", "class", "order", "family", "genus")


def catalog_coverage(image_features: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per taxon of each rank, how many image-set species have a common name and a description.

    Species without a catalog entry count under a null name in every rank.
    """
    known = enriched.select("species", *RANKS, (F.col("commonName") != "").alias("named"), (F.col("desc") != "").alias("described"))
    taxa = F.explode(F.array(*[F.struct(F.lit(r).alias("rank"), F.col(r).alias("name")) for r in RANKS])).alias("taxon")
    rows = image_features.select("species").distinct().join(known, "species", "left").select("named", "described", taxa)
    return rows.groupBy("taxon.rank", "taxon.name").agg(
        F.count("*").alias("n_classes"), F.count_if("named").alias("n_common_name"), F.count_if("described").alias("n_desc"),
        F.count_if(F.col("named") & F.col("described")).alias("n_both"))


def dataset_summary(image_features: DataFrame, compare_split: str = "train") -> DataFrame:
    """Samples and classes per split, flagging splits whose class set differs from train's."""
    pairs = image_features.select("split", "species").distinct()
    ref = pairs.where(F.col("split") == compare_split).select("species", F.lit(1).alias("_in_ref"))
    per_split = (pairs.join(ref, "species", "left").groupBy("split")
                 .agg(F.count(F.lit(1)).alias("_n_cls"), F.count("_in_ref").alias("_n_common")))
    samples = image_features.groupBy("split").agg(F.count(F.lit(1)).alias("n_samples"))
    every_split = Window.partitionBy(F.lit(1))
    n_ref = F.coalesce(F.max(F.when(F.col("split") == compare_split, F.col("_n_cls"))).over(every_split),
                       F.lit(0))
    return (samples.join(per_split, "split")
            .select("split", "n_samples", F.col("_n_cls").alias("n_classes"),
                    ((F.col("_n_cls") == F.col("_n_common")) & (F.col("_n_common") == n_ref))
                    .alias("classes_match")))


# ---------------------------------------------------------------- SQL checks
# They build on the manifest text of the curation checks.

SPECIES_CATALOG_SQL = f"""
SELECT species,
  CASE WHEN regexp_full_match(gbifID, '-?[0-9]+') THEN TRY_CAST(gbifID AS BIGINT) END AS gbifOccID,
  CASE WHEN regexp_full_match(speciesKey, '-?[0-9]+') THEN TRY_CAST(speciesKey AS BIGINT) END AS gbifSpeciesID,
  CASE WHEN regexp_full_match(taxonID, '-?[0-9]+') THEN TRY_CAST(taxonID AS BIGINT) END AS inatSpeciesID,
  phylum, "class", "order", family, genus
FROM ({MANIFEST_WITH_LINES_SQL}) WHERE split = 'test'
QUALIFY row_number() OVER (PARTITION BY species ORDER BY line_no, identifier) = 1
"""

TAXON_PAGE_URLS_SQL = f"""
SELECT species, inatSpeciesID, 'https://taxa.example.org/taxa/' || CAST(inatSpeciesID AS VARCHAR) AS url
FROM ({SPECIES_CATALOG_SQL})
"""

DISTINCT_CLASSES_SQL = f"""
SELECT DISTINCT 'species' AS rank, species AS name FROM ({MANIFEST_SQL})
UNION SELECT DISTINCT 'genus', genus FROM ({MANIFEST_SQL})
"""

TAXON_DISTRIBUTION_SQL = f"""
SELECT "class", n_images, total, n_images / total AS share,
       CAST(row_number() OVER (ORDER BY n_images DESC, "class") AS INTEGER) AS rank
FROM (SELECT "class", count(*) AS n_images, sum(count(*)) OVER () AS total
      FROM ({MANIFEST_SQL}) WHERE split = 'train' AND phylum = 'Ascomycota' GROUP BY "class")
"""

SPECIES_LABEL_INDEX_SQL = """
SELECT species, CAST(row_number() OVER (ORDER BY species) - 1 AS INTEGER) AS species_id
FROM (SELECT DISTINCT species FROM image_features)
"""

GENUS_LABEL_INDEX_SQL = f"""
SELECT genus, CAST(row_number() OVER (ORDER BY genus) - 1 AS INTEGER) AS genus_id
FROM (SELECT DISTINCT genus FROM ({SPECIES_CATALOG_SQL}) WHERE genus IS NOT NULL)
"""

ATTACH_LABEL_IDS_SQL = f"""
SELECT f.uniqueID, f.split, s.species_id, g.genus_id
FROM image_features f
LEFT JOIN ({SPECIES_LABEL_INDEX_SQL}) s ON f.species = s.species
LEFT JOIN ({SPECIES_CATALOG_SQL}) c ON f.species = c.species
LEFT JOIN ({GENUS_LABEL_INDEX_SQL}) g ON c.genus = g.genus
"""

CATALOG_GENUS_GAPS_SQL = f"""
SELECT species, count(*) AS n_images, count(*) FILTER (WHERE split = 'train') AS n_train
FROM image_features WHERE species NOT IN (SELECT species FROM ({SPECIES_CATALOG_SQL}))
GROUP BY species
"""

DATASET_SUMMARY_SQL = """
WITH pairs AS (SELECT DISTINCT split, species FROM image_features),
ref AS (SELECT species FROM pairs WHERE split = 'train'),
per AS (SELECT split, count(*) AS n_cls, count(*) FILTER (WHERE species IN (SELECT species FROM ref)) AS n_common
        FROM pairs GROUP BY split)
SELECT s.split, s.n_samples, per.n_cls AS n_classes,
       per.n_cls = per.n_common AND per.n_common = (SELECT count(*) FROM ref) AS classes_match
FROM (SELECT split, count(*) AS n_samples FROM image_features GROUP BY split) s JOIN per USING (split)
"""


def class_drift_report(manifest: DataFrame, split: str = "train") -> DataFrame:
    """Per class and observation year: images and their share of the class's images in the
    split, showing how classes shift across the years the temporal split cuts."""
    rows = manifest.where(F.col("split") == split)
    counts = rows.groupBy("species", "year").agg(F.count(F.lit(1)).alias("n_images"))
    per_class = Window.partitionBy("species")
    return counts.select("species", "year", "n_images",
                         (F.col("n_images") / F.sum("n_images").over(per_class)).alias("share"))


CLASS_DRIFT_SQL = f"""
SELECT species, year, count(*) AS n_images,
       count(*) / sum(count(*)) OVER (PARTITION BY species) AS share
FROM ({MANIFEST_SQL}) WHERE split = 'train' GROUP BY species, year
"""
