import os
from dataclasses import replace

import numpy as np
import pytest
from sporeline.plans import training as TR
from tests.conftest import rows_of


def _frame(spark, x, y, split=None, parts=4):
    rows = [(f"id{i:05d}", split[i] if split else "train", int(y[i]), [float(v) for v in x[i]])
            for i in range(len(y))]
    return spark.createDataFrame(rows, "uniqueID string, split string, label int, features array<float>").repartition(
        parts)


def accuracy(rows, named, label="species"):
    return sum(r[named] == r[label] for r in rows) / len(rows)


def test_second_stage_of_the_mlp_head_keeps_its_accuracy(spark, data_root, monkeypatch):
    monkeypatch.setattr(TR, "MLP_STAGE_TWO", replace(TR.MLP_STAGE_TWO, epochs=2))
    rows = TR.resume_mlp_head(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows and accuracy(rows, "predicted") >= accuracy(rows, "before") - 0.01


def test_named_val_images_are_often_right(spark, data_root):
    rows = TR.classify_val_images(spark, os.path.join(data_root, "sf0.1")).collect()
    assert all(r["predicted"] == r["top5"][0] and len(set(r["top5"])) == 5 for r in rows)
    assert accuracy(rows, "predicted") >= 0.25
    assert sum(r["species"] in r["top5"] for r in rows) > accuracy(rows, "predicted") * len(rows)
