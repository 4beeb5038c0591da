"""Evaluation and training-control metrics.

Per-image metrics are row-wise array expressions (no shuffle). Run-level
metrics are partial/final aggregates keyed by run. Early-stop and learning-rate
rules work per (run, stage) over its epochs: prefix windows where the rule is a
running minimum, and an ordered fold over the run's epochs where the rule has
state that moves only on some epochs. A run's epochs are bounded by its
training settings, so the fold never holds more than one run's epoch list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sporeline.functions.logits import cross_entropy, ranked_ids, softmax, true_rank

RUN_KEYS = ["run_id", "stage"]
EPOCH_KEYS = ["run_id", "stage", "epoch", "phase"]


# ---------------------------------------------------------------- per image

def topk_predictions(logits: DataFrame, k: int = 5) -> DataFrame:
    ids = ranked_ids("species_logits", k)
    return logits.select("eval_id", F.get(ids, 0).cast("int").alias("pred_id"),
                         F.transform(ids, lambda i: i.cast("int")).alias(f"top{k}"))


def cross_entropy_loss(logits: DataFrame) -> DataFrame:
    species = cross_entropy("species_logits", "label")
    genus = F.when(F.col("genus_logits").isNull(), F.lit(0.0)).otherwise(cross_entropy("genus_logits", "genus_label"))
    return (logits.select("eval_id", species.alias("species_loss"), genus.alias("genus_loss"))
            .withColumn("loss", F.col("species_loss") + F.col("genus_loss")))


def softmax_scores(logits: DataFrame) -> DataFrame:
    return logits.select("eval_id", softmax("species_logits").alias("probs"))


def evaluate_topk_accuracy(logits: DataFrame, max_k: int = 5) -> DataFrame:
    """Per run: top-1..top-k accuracy of the species head and mean loss."""
    scored = logits.select(
        "run_id", true_rank("species_logits", "label").alias("_rank"),
        (cross_entropy("species_logits", "label")
         + F.when(F.col("genus_logits").isNull(), F.lit(0.0))
         .otherwise(cross_entropy("genus_logits", "genus_label"))).alias("_loss"))
    accs = [F.avg((F.col("_rank") <= k).cast("double")).alias(f"top_{k}_acc") for k in range(1, max_k + 1)]
    return scored.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"), *accs,
                                        F.avg("_loss").alias("mean_loss"))


def class_error_report(logits: DataFrame) -> DataFrame:
    """Per run and class: recall, precision, and the class that its images are most often mistaken for.

    Everything follows from the counts of (label, prediction) pairs, which are as few as the mistakes' kinds.
    """
    pred = F.get(ranked_ids("species_logits", 1), 0).cast("int")
    pairs = logits.select("run_id", "label", pred.alias("pred")).groupBy("run_id", "label", "pred").agg(F.count("*").alias("n"))
    wrong = F.when(F.col("label") != F.col("pred"), F.struct((-F.col("n")).alias("n"), "pred"))
    right = F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(F.lit(0))
    sides = F.explode(F.array(F.struct(F.col("label").alias("class_id"), F.col("n").alias("images"), F.lit(0).cast("long").alias("predicted"),
                                       right.alias("correct"), wrong.alias("mistake")),
                              F.struct(F.col("pred").alias("class_id"), F.lit(0).cast("long").alias("images"), F.col("n").alias("predicted"),
                                       F.lit(0).cast("long").alias("correct"), F.lit(None).cast("struct<n:bigint,pred:int>").alias("mistake"))))
    found = pairs.select("run_id", sides.alias("s")).select("run_id", "s.*").groupBy("run_id", "class_id").agg(
        F.sum("images").alias("n_images"), F.sum("predicted").alias("n_predicted"), F.sum("correct").alias("n_correct"),
        F.min("mistake").alias("worst"))
    return found.select("run_id", "class_id", "n_images", "n_predicted", "n_correct",
                        F.expr("n_correct / nullif(n_images, 0)").alias("recall"),
                        F.expr("n_correct / nullif(n_predicted, 0)").alias("precision"),
                        F.col("worst.pred").alias("mistaken_for"), F.coalesce(-F.col("worst.n"), F.lit(0)).alias("n_mistaken"))


def confidence_cutoffs(logits: DataFrame, targets: Sequence[float] = (0.8, 0.9, 0.95)) -> DataFrame:
    """Per run and wanted accuracy, the lowest confidence from which on the named images reach it.

    Confidences have six decimals, so a run has at most a million of them to add up, however many images it has.
    """
    sure = F.round(F.array_max(softmax("species_logits")), 6).alias("confidence")
    right = (F.get(ranked_ids("species_logits", 1), 0) == F.col("label")).cast("long")
    steps = (logits.select("run_id", sure, right.alias("right")).groupBy("run_id", "confidence")
             .agg(F.count("*").alias("n"), F.sum("right").alias("right")))
    run = Window.partitionBy("run_id")
    down = run.orderBy(F.desc("confidence"))
    steps = steps.select("run_id", "confidence", F.sum("n").over(down).alias("n_named"), F.sum("right").over(down).alias("n_right"),
                         F.sum("n").over(run).alias("n_all"))
    # A select of its own: next to a window, explode would multiply the rows that the window adds up.
    steps = steps.select("*", F.explode(F.array(*map(F.lit, targets))).alias("target"))
    reached = F.when(F.col("n_right") / F.col("n_named") >= F.col("target"), F.struct("confidence", "n_named", "n_right"))
    best = steps.groupBy("run_id", "target").agg(F.min(reached).alias("best"), F.first("n_all").alias("n_all"))
    return best.select("run_id", "target", F.col("best.confidence").alias("cutoff"), F.coalesce("best.n_named", F.lit(0)).alias("n_named"),
                       (F.coalesce("best.n_named", F.lit(0)) / F.col("n_all")).alias("share_named"),
                       (F.col("best.n_right") / F.col("best.n_named")).alias("accuracy"))


# ---------------------------------------------------------------- per epoch

def epoch_metrics(batch_log: DataFrame) -> DataFrame:
    """Sample-weighted loss and accuracy per (run, stage, epoch, phase); copies count once."""
    once = batch_log.dropDuplicates([*EPOCH_KEYS, "step"])
    n = F.sum("batch_size")

    def weighted(c: str):
        return F.sum(F.col(c) * F.col("batch_size")) / n

    return once.groupBy(*EPOCH_KEYS).agg(
        n.cast("long").alias("n_samples"),
        weighted("loss").alias("loss"),
        weighted("species_loss").alias("species_loss"),
        F.when(F.count("genus_loss") == 0, F.lit(0.0)).otherwise(weighted("genus_loss")).alias("genus_loss"),
        (F.sum("n_correct") / n).alias("acc"),
        F.max_by("lr", "step").alias("lr"))


def history_wide(metrics: DataFrame) -> DataFrame:
    """Train and val loss and accuracy side by side per (run, stage, epoch)."""
    wide = (metrics.where(F.col("phase").isin("train", "val"))
            .groupBy("run_id", "stage", "epoch").pivot("phase", ["train", "val"])
            .agg(F.first("loss").alias("loss"), F.first("acc").alias("acc")))
    return wide.select("run_id", "stage", "epoch", F.col("train_loss"), F.col("val_loss"),
                       F.col("train_acc"), F.col("val_acc"))


def _val(metrics: DataFrame) -> DataFrame:
    return metrics.where(F.col("phase") == "val")


def early_stop_loss(metrics: DataFrame, patience: int = 5) -> DataFrame:
    """Epoch where patience val epochs pass without a strictly lower loss, and the last best epoch."""
    order = Window.partitionBy(*RUN_KEYS).orderBy("epoch")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    val = (_val(metrics).withColumn("_i", F.row_number().over(order))
           .withColumn("_prev_min", F.min("loss").over(before))
           .withColumn("_best", F.col("_prev_min").isNull() | (F.col("loss") < F.col("_prev_min")))
           .withColumn("_last", F.max(F.when(F.col("_best"), F.col("_i"))).over(upto))
           .withColumn("_count", F.col("_i") - F.col("_last")))
    stops = val.groupBy(*RUN_KEYS).agg(F.min(F.when(F.col("_count") >= patience, F.col("epoch"))).alias("stop_epoch"))
    best = (val.join(stops, RUN_KEYS)
            .where(F.col("_best") & (F.col("stop_epoch").isNull() | (F.col("epoch") <= F.col("stop_epoch"))))
            .groupBy(*RUN_KEYS).agg(F.max("epoch").alias("best_loss_epoch")))
    return stops.join(best, RUN_KEYS, "left").select(
        *RUN_KEYS, F.col("stop_epoch").cast("int"), F.col("best_loss_epoch").cast("int"))


def best_epoch(metrics: DataFrame, stops: DataFrame) -> DataFrame:
    """Highest val accuracy before the stopping epoch, earliest on ties, if above 0."""
    val = _val(metrics).join(stops.select(*RUN_KEYS, "stop_epoch"), RUN_KEYS, "left")
    considered = val.where(F.col("stop_epoch").isNull() | (F.col("epoch") < F.col("stop_epoch")))
    top = Window.partitionBy(*RUN_KEYS).orderBy(F.col("acc").desc(), F.col("epoch").asc())
    winner = (considered.withColumn("_r", F.row_number().over(top)).where(F.col("_r") == 1)
              .select(*RUN_KEYS, F.when(F.col("acc") > 0, F.col("epoch")).cast("int").alias("best_epoch"),
                      F.when(F.col("acc") > 0, F.col("acc")).alias("best_acc")))
    return val.select(*RUN_KEYS).distinct().join(winner, RUN_KEYS, "left")


def _epoch_list(df: DataFrame, fields: list[str]) -> F.Column:
    return F.array_sort(F.collect_list(F.struct(*fields)))


def early_stop_accuracy(metrics: DataFrame, gain: float = 0.005, patience: int = 10) -> DataFrame:
    """Stop when patience val epochs fail to beat the last accepted accuracy by more than gain."""
    folded = F.expr(f"""
      aggregate(_epochs,
        named_struct('last', CAST(NULL AS DOUBLE), 'best', CAST(NULL AS INT), 'count', 0, 'stop', CAST(NULL AS INT)),
        (s, x) -> CASE
          WHEN s.stop IS NOT NULL THEN s
          WHEN s.last IS NULL OR x.acc - {gain!r} > s.last
            THEN named_struct('last', x.acc, 'best', x.epoch, 'count', 0, 'stop', CAST(NULL AS INT))
          ELSE named_struct('last', s.last, 'best', s.best, 'count', s.count + 1,
                            'stop', IF(s.count + 1 >= {int(patience)}, x.epoch, CAST(NULL AS INT)))
        END)""")
    runs = _val(metrics).groupBy(*RUN_KEYS).agg(_epoch_list(metrics, ["epoch", "acc"]).alias("_epochs"))
    return runs.select(*RUN_KEYS, folded.alias("_s")).select(
        *RUN_KEYS, F.col("_s.stop").alias("stop_epoch"), F.col("_s.best").alias("best_epoch"),
        F.col("_s.last").alias("best_acc"))


def plateau_lr_schedule(metrics: DataFrame, factor: float = 0.25, patience: int = 3, threshold: float = 0.01,
                        min_lr: float = 1e-8, eps: float = 1e-8) -> DataFrame:
    """Learning rate of a reduce-on-plateau rule on val loss (relative threshold), per epoch."""
    per_epoch = (metrics.groupBy(*RUN_KEYS, "epoch").agg(
        F.max(F.when(F.col("phase") == "train", F.col("lr"))).alias("train_lr"),
        F.max(F.when(F.col("phase") == "val", F.col("lr"))).alias("val_lr"),
        F.max(F.when(F.col("phase") == "val", F.col("loss"))).alias("val_loss"),
        F.max((F.col("phase") == "val").cast("int")).alias("has_val")))
    runs = per_epoch.groupBy(*RUN_KEYS).agg(
        F.min_by(F.coalesce("train_lr", "val_lr"), "epoch").alias("_lr0"),
        F.array_sort(F.collect_list(F.struct("epoch", "val_loss", "has_val", "train_lr"))).alias("_epochs"))
    cut = f"greatest(s.lr * {factor!r}, {min_lr!r})"
    improved = f"x.val_loss < s.best * (1 - {threshold!r})"
    bad = f"IF({improved}, 0, s.bad + 1)"
    folded = F.expr(f"""
      aggregate(filter(_epochs, x -> x.has_val = 1),
        named_struct('lr', _lr0, 'best', CAST('Infinity' AS DOUBLE), 'bad', 0,
                     'out', CAST(array() AS array<struct<epoch:int, rule_lr:double, logged_lr:double>>)),
        (s, x) -> named_struct(
          'lr', IF({bad} > {int(patience)} AND s.lr - {cut} > {eps!r}, {cut}, s.lr),
          'best', IF({improved}, x.val_loss, s.best),
          'bad', IF({bad} > {int(patience)}, 0, {bad}),
          'out', concat(s.out, array(named_struct('epoch', x.epoch, 'rule_lr', s.lr, 'logged_lr', x.train_lr)))),
        s -> s.out)""")
    rows = runs.select(*RUN_KEYS, F.explode(folded).alias("r")).select(*RUN_KEYS, "r.*")
    agree = F.coalesce(F.abs(F.col("rule_lr") - F.col("logged_lr"))
                       <= F.lit(1e-9) * F.greatest(F.abs("rule_lr"), F.abs("logged_lr")), F.lit(False))
    return rows.select(*RUN_KEYS, "epoch", "rule_lr", "logged_lr", agree.alias("matches"))


# ---------------------------------------------------------------- SQL checks

def _duck_z(col: str) -> str:
    return f"list_transform({col}, lambda x: CAST(x AS DOUBLE))"


def _duck_ce(z: str, y: str) -> str:
    return (f"(list_max({z}) + ln(list_sum(list_transform({z}, lambda x: exp(x - list_max({z}))))) "
            f"- {z}[{y} + 1])")


_SZ = _duck_z("species_logits")
_GZ = _duck_z("genus_logits")

TOPK_PREDICTIONS_SQL = f"""
SELECT eval_id, CAST(ids[1] AS INTEGER) AS pred_id, CAST(ids AS INTEGER[]) AS top5 FROM (
  SELECT eval_id, list_transform(list_slice(list_sort(list_transform({_SZ}, lambda x, i: {{'neg': -x, 'id': i - 1}})),
                                            1, 5), lambda s: s.id) AS ids
  FROM eval_logits)
"""

CROSS_ENTROPY_SQL = f"""
SELECT eval_id, species_loss, genus_loss, species_loss + genus_loss AS loss FROM (
  SELECT eval_id, {_duck_ce(_SZ, "label")} AS species_loss,
         CASE WHEN genus_logits IS NULL THEN 0.0 ELSE {_duck_ce(_GZ, "genus_label")} END AS genus_loss
  FROM eval_logits)
"""

EVALUATE_TOPK_SQL = f"""
WITH r AS (
  SELECT run_id,
    1 + len(list_filter({_SZ}, lambda x: x > {_SZ}[label + 1]))
      + len(list_filter({_SZ}, lambda x, j: j - 1 < label AND x = {_SZ}[label + 1])) AS true_rank,
    {_duck_ce(_SZ, "label")} + CASE WHEN genus_logits IS NULL THEN 0.0 ELSE {_duck_ce(_GZ, "genus_label")} END AS loss
  FROM eval_logits)
SELECT run_id, count(*) AS n_rows,
  avg(CAST(true_rank <= 1 AS DOUBLE)) AS top_1_acc, avg(CAST(true_rank <= 2 AS DOUBLE)) AS top_2_acc,
  avg(CAST(true_rank <= 3 AS DOUBLE)) AS top_3_acc, avg(CAST(true_rank <= 4 AS DOUBLE)) AS top_4_acc,
  avg(CAST(true_rank <= 5 AS DOUBLE)) AS top_5_acc, avg(loss) AS mean_loss
FROM r GROUP BY run_id
"""

EPOCH_METRICS_SQL = """
WITH once AS (SELECT DISTINCT * FROM batch_log)
SELECT run_id, stage, epoch, phase, CAST(sum(batch_size) AS BIGINT) AS n_samples,
  sum(loss * batch_size) / sum(batch_size) AS loss,
  sum(species_loss * batch_size) / sum(batch_size) AS species_loss,
  CASE WHEN count(genus_loss) = 0 THEN 0.0 ELSE sum(genus_loss * batch_size) / sum(batch_size) END AS genus_loss,
  sum(n_correct) / sum(batch_size) AS acc,
  arg_max(lr, step) AS lr
FROM once GROUP BY run_id, stage, epoch, phase
"""

HISTORY_WIDE_SQL = f"""
SELECT run_id, stage, epoch,
  max(loss) FILTER (WHERE phase = 'train') AS train_loss, max(loss) FILTER (WHERE phase = 'val') AS val_loss,
  max(acc) FILTER (WHERE phase = 'train') AS train_acc, max(acc) FILTER (WHERE phase = 'val') AS val_acc
FROM ({EPOCH_METRICS_SQL}) WHERE phase IN ('train', 'val') GROUP BY run_id, stage, epoch
"""

EARLY_STOP_LOSS_SQL = f"""
WITH v AS (
  SELECT run_id, stage, epoch, loss,
    row_number() OVER w AS i,
    min(loss) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_min
  FROM ({EPOCH_METRICS_SQL}) WHERE phase = 'val'
  WINDOW w AS (PARTITION BY run_id, stage ORDER BY epoch)),
b AS (SELECT *, prev_min IS NULL OR loss < prev_min AS is_best FROM v),
c AS (SELECT *, i - max(CASE WHEN is_best THEN i END) OVER (PARTITION BY run_id, stage ORDER BY epoch
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt FROM b),
s AS (SELECT run_id, stage, min(epoch) FILTER (WHERE cnt >= 5) AS stop_epoch FROM c GROUP BY run_id, stage)
SELECT s.run_id, s.stage, CAST(s.stop_epoch AS INTEGER) AS stop_epoch,
  CAST((SELECT max(epoch) FROM c WHERE c.run_id = s.run_id AND c.stage = s.stage AND c.is_best
        AND (s.stop_epoch IS NULL OR c.epoch <= s.stop_epoch)) AS INTEGER) AS best_loss_epoch
FROM s
"""

BEST_EPOCH_SQL = f"""
WITH v AS (SELECT m.run_id, m.stage, m.epoch, m.acc, s.stop_epoch
           FROM ({EPOCH_METRICS_SQL}) m LEFT JOIN ({EARLY_STOP_LOSS_SQL}) s USING (run_id, stage)
           WHERE m.phase = 'val'),
w AS (SELECT * FROM v WHERE stop_epoch IS NULL OR epoch < stop_epoch
      QUALIFY row_number() OVER (PARTITION BY run_id, stage ORDER BY acc DESC, epoch) = 1)
SELECT k.run_id, k.stage, CAST(CASE WHEN w.acc > 0 THEN w.epoch END AS INTEGER) AS best_epoch,
       CASE WHEN w.acc > 0 THEN w.acc END AS best_acc
FROM (SELECT DISTINCT run_id, stage FROM v) k LEFT JOIN w USING (run_id, stage)
"""

CLASS_ERROR_SQL = f"""
WITH p AS (SELECT run_id, label, pred_id AS pred, count(*) AS n
           FROM eval_logits JOIN ({TOPK_PREDICTIONS_SQL}) USING (eval_id) GROUP BY ALL),
m AS (SELECT run_id, label, pred, n FROM p WHERE label <> pred
      QUALIFY row_number() OVER (PARTITION BY run_id, label ORDER BY n DESC, pred) = 1),
c AS (SELECT run_id, label AS class_id, n AS images, 0 AS predicted, CASE WHEN label = pred THEN n ELSE 0 END AS correct FROM p
      UNION ALL SELECT run_id, pred, 0, n, 0 FROM p),
s AS (SELECT run_id, class_id, CAST(sum(images) AS BIGINT) AS n_images, CAST(sum(predicted) AS BIGINT) AS n_predicted,
             CAST(sum(correct) AS BIGINT) AS n_correct FROM c GROUP BY ALL)
SELECT s.run_id, class_id, n_images, n_predicted, n_correct, n_correct / nullif(n_images, 0) AS recall,
       n_correct / nullif(n_predicted, 0) AS precision, m.pred AS mistaken_for, coalesce(m.n, 0) AS n_mistaken
FROM s LEFT JOIN m ON m.run_id = s.run_id AND m.label = s.class_id
"""
