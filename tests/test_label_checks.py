import os

import pytest
from pyspark.sql import functions as F

from sporeline.functions.hashing import draw_u32
from sporeline.operators import catalog, label_checks
from sporeline.sources.tables import read_table


@pytest.fixture(scope="module")
def images(spark, data_root):
    return read_table(spark, os.path.join(data_root, "sf0.1"), "image_features").where("features is not null").cache()


def test_wrong_labels_score_low(spark, images):
    index = catalog.species_label_index(images).cache()
    n = index.count()
    # Labels corrupted for this test: a random twentieth of the images gets another species of the table.
    ids = images.join(index, "species").withColumn("wrong", draw_u32(1, "corrupt", "uniqueID") % 20 == 0)
    moved = (F.col("species_id") + 1 + draw_u32(2, "species", "uniqueID") % (n - 1)) % n
    ids = ids.withColumn("species_id", F.when(F.col("wrong"), moved).otherwise(F.col("species_id")).cast("int")).drop("species")
    noisy = ids.join(index, "species_id").cache()
    found = label_checks.find_mislabelled_images(noisy.drop("wrong", "species_id"), index).join(noisy.select("uniqueID", "wrong"), "uniqueID").toPandas()
    assert len(found) == images.count() and found["label_score"].between(0, 1).all()
    lowest = found.nsmallest(len(found) // 5, "label_score")
    assert lowest["wrong"].sum() >= found["wrong"].sum() / 2
    assert (found["suggested"] == found["species"]).mean() >= 0.25


def test_a_species_with_one_image_gets_no_probability(spark, sf_dir):
    rows = read_table(spark, sf_dir, "image_features").where("features is not null")
    first = rows.agg(F.min("uniqueID")).first()[0]
    rows = rows.withColumn("species", F.when(F.col("uniqueID") == first, "Only once").otherwise(F.col("species")))
    found = label_checks.find_mislabelled_images(rows, catalog.species_label_index(rows)).where(F.col("uniqueID") == first).first()
    assert found.label_score == 0 and found.suggested != "Only once"


def test_settings_are_chosen_without_val_labels(spark, images, tmp_path):
    index = catalog.species_label_index(images.where("split = 'train'")).cache()
    grid = {"rates": (0.001, 0.005), "batch_sizes": (1024,)}
    _, tries = label_checks.fit_settings_grid(images, index, **grid)
    best = next(t for t in tries if t["chosen"])
    assert best["tune_acc"] == max(t["tune_acc"] for t in tries) and best["val_acc"] >= 0.25
    blind = images.withColumn("species", F.when(F.col("split") == "val", "unknown").otherwise(F.col("species")))
    _, again = label_checks.fit_settings_grid(blind, index, **grid)
    assert [(t["tune_acc"], t["chosen"]) for t in again] == [(t["tune_acc"], t["chosen"]) for t in tries]
    assert {t["val_acc"] for t in again} == {0.0}
