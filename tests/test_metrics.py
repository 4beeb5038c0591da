import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from sporeline.operators import metrics as M
from sporeline.sources.tables import read_table
from tests.conftest import assert_same, duck_views, rows_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ctx(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    return {"logits": read_table(spark, folder, "eval_logits"), "log": read_table(spark, folder, "batch_log"),
            "con": duck_views(folder)}


def test_logit_metrics_match_sql(ctx):
    assert_same(M.topk_predictions(ctx["logits"]), ctx["con"], M.TOPK_PREDICTIONS_SQL)
    assert_same(M.cross_entropy_loss(ctx["logits"]), ctx["con"], M.CROSS_ENTROPY_SQL)
    assert_same(M.evaluate_topk_accuracy(ctx["logits"]), ctx["con"], M.EVALUATE_TOPK_SQL)


def test_softmax_laws(ctx):
    probs = M.softmax_scores(ctx["logits"])
    for r in probs.collect():
        p = np.array(r.probs)
        assert np.all(np.isfinite(p)) and p.min() >= 0 and p.max() <= 1 and abs(p.sum() - 1) < 1e-9


def test_accuracy_grows_with_k(ctx):
    for r in M.evaluate_topk_accuracy(ctx["logits"]).collect():
        accs = [r[f"top_{k}_acc"] for k in range(1, 6)]
        assert accs == sorted(accs)


def test_epoch_metrics_and_history(ctx):
    em = M.epoch_metrics(ctx["log"])
    assert_same(em, ctx["con"], M.EPOCH_METRICS_SQL)
    assert_same(M.history_wide(em), ctx["con"], M.HISTORY_WIDE_SQL)
    stops = M.early_stop_loss(em)
    assert_same(stops, ctx["con"], M.EARLY_STOP_LOSS_SQL)
    assert_same(M.best_epoch(em, stops), ctx["con"], M.BEST_EPOCH_SQL)


def _metrics_frame(spark, val_loss=None, val_acc=None, train_lr=None):
    rows = []
    n = len(val_loss or val_acc)
    for e in range(n):
        loss = float(val_loss[e]) if val_loss else 1.0
        acc = float(val_acc[e]) if val_acc else 0.5
        rows.append(("r", "pretrain", e + 1, "val", 10, loss, loss, 0.0, acc, 0.1))
        if train_lr:
            rows.append(("r", "pretrain", e + 1, "train", 10, 1.0, 1.0, 0.0, 0.5, train_lr[e]))
    return spark.createDataFrame(rows, "run_id string, stage string, epoch int, phase string, n_samples long, "
                                       "loss double, species_loss double, genus_loss double, acc double, lr double")


def test_stop_rules_small_cases(spark):
    em = _metrics_frame(spark, val_loss=[1, .8, .9, .8, .85, .9, .95], val_acc=[.1, .3, .4, .4, .2, .3, .9])
    stops = M.early_stop_loss(em)
    assert rows_of(stops) == [("r", "pretrain", 7, 2)]
    assert rows_of(M.best_epoch(em, stops)) == [("r", "pretrain", 3, 0.4)]
    em2 = _metrics_frame(spark, val_acc=[.500, .504, .508, .509, .510])
    assert rows_of(M.early_stop_accuracy(em2, gain=0.005, patience=2)) == [("r", "pretrain", 5, 3, 0.508)]


def _plateau_python(losses, lr0, factor=0.25, patience=3, threshold=0.01, min_lr=1e-8, eps=1e-8):
    lr, best, bad, out = lr0, math.inf, 0, []
    for loss in losses:
        out.append(lr)
        if loss < best * (1 - threshold):
            best, bad = loss, 0
        else:
            bad += 1
        if bad > patience:
            new = max(lr * factor, min_lr)
            if lr - new > eps:
                lr = new
            bad = 0
    return out


def test_plateau_against_python(spark):
    rng = np.random.default_rng(0)
    losses = list(np.round(1.0 / np.arange(1, 31) + rng.normal(0, 0.02, 30), 3))
    losses[10:20] = [losses[9]] * 10
    lrs = _plateau_python(losses, 5e-4)
    em = _metrics_frame(spark, val_loss=losses, train_lr=lrs)
    out = sorted(M.plateau_lr_schedule(em).collect(), key=lambda r: r.epoch)
    assert [r.rule_lr for r in out] == pytest.approx(lrs, rel=1e-12)
    assert all(r.matches for r in out)
    assert len(set(lrs)) > 1


def test_stop_rules_against_python(ctx):
    em = M.epoch_metrics(ctx["log"]).cache()
    got = {(r.run_id, r.stage): (r.stop_epoch, r.best_epoch, r.best_acc)
           for r in M.early_stop_accuracy(em).collect()}
    val = {}
    for r in em.where("phase = 'val'").collect():
        val.setdefault((r.run_id, r.stage), []).append((r.epoch, r.acc))
    for key, seq in val.items():
        last = best = stop = None
        count = 0
        for epoch, acc in sorted(seq):
            if last is None or acc - 0.005 > last:
                last, best, count = acc, epoch, 0
            else:
                count += 1
                if count >= 10:
                    stop = epoch
                    break
        assert got[key] == (stop, best, last)
    plateau = M.plateau_lr_schedule(em).collect()
    assert plateau and all(r.rule_lr > 0 for r in plateau)


def test_save_topk_accuracy(spark, data_root, tmp_path):
    from sporeline.plans.evaluation import save_topk_accuracy
    d = os.path.join(data_root, "sf0.01")
    saved = save_topk_accuracy(spark, d, str(tmp_path / "models"))
    per_run = {r.run_id: r for r in M.evaluate_topk_accuracy(read_table(spark, d, "eval_logits")).collect()}
    got = {(r.run_id, r.name): r.value for r in saved.collect()}
    for run, r in per_run.items():
        assert got[(run, "top_1_acc")] == pytest.approx(r.top_1_acc) and got[(run, "n_rows")] == r.n_rows


def test_class_errors_match_sql(ctx):
    assert_same(M.class_error_report(ctx["logits"]), ctx["con"], M.CLASS_ERROR_SQL)


def test_confidence_cutoffs_against_python(ctx):
    scores = {r["eval_id"]: round(max(r["probs"]), 6) for r in M.softmax_scores(ctx["logits"]).collect()}
    named = {r["eval_id"]: r["pred_id"] for r in M.topk_predictions(ctx["logits"]).collect()}
    runs = {}
    for r in ctx["logits"].select("run_id", "eval_id", "label").collect():
        runs.setdefault(r["run_id"], []).append((scores[r["eval_id"]], named[r["eval_id"]] == r["label"]))
    want = set()
    for run, images in runs.items():
        for target in (0.3, 0.8, 0.95, 1.1):
            best = (run, target, None, 0, 0.0, None)
            for cutoff in sorted({c for c, _ in images}, reverse=True):
                right = [ok for c, ok in images if c >= cutoff]
                if sum(right) / len(right) >= target:
                    best = (run, target, cutoff, len(right), len(right) / len(images), sum(right) / len(right))
            want.add(best)
    assert {tuple(r) for r in M.confidence_cutoffs(ctx["logits"], (0.3, 0.8, 0.95, 1.1)).collect()} == want
