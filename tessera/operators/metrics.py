"""Evaluation of scored tables, returned as DataFrames.

Every metric is computed from one aggregate (confusion counts, residual
moments) or from score-ordered prefix sums over pre-aggregated distinct scores
(ROC), so metrics share scans and nothing large reaches one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions import softplus
from tessera.operators.ranking import in_ranges, sums_below


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as double, 0.0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def confusion_counts(df: DataFrame, prediction: str = "prediction", label: str = "Class", by=()) -> DataFrame:
    """``tp, fp, fn, tn`` for class 1 per group (one aggregate)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Adds class-1 ``precision``, ``recall`` and ``f1`` (0.0 on a zero denominator)."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return counts.withColumn("precision", _ratio(tp, tp + fp)).withColumn("recall", _ratio(tp, tp + fn)).withColumn(
        "f1", _ratio(2 * tp, 2 * tp + fp + fn)
    )


def with_class_metrics(counts: DataFrame) -> DataFrame:
    """Adds ``test_rows``, ``accuracy``, ``weighted_precision`` and ``weighted_recall``.

    Per-class precision and recall are averaged by each class's share of rows;
    a class never predicted has precision 0.  Weighted recall equals accuracy.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    n1, n0 = tp + fn, fp + tn
    prec1, prec0 = _ratio(tp, tp + fp), _ratio(tn, tn + fn)
    rec1, rec0 = _ratio(tp, n1), _ratio(tn, n0)
    return (
        counts.withColumn("test_rows", n.cast("bigint"))
        .withColumn("accuracy", _ratio(tp + tn, n))
        .withColumn("weighted_precision", _ratio(n1, n) * prec1 + _ratio(n0, n) * prec0)
        .withColumn("weighted_recall", _ratio(n1, n) * rec1 + _ratio(n0, n) * rec0)
    )


def score_counts(df: DataFrame, score: str, label: str = "Class", by=()) -> DataFrame:
    """Positives and negatives per distinct score (ties collapse here, map-side first)."""
    return df.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    )


def roc_points(df: DataFrame, score: str, label: str = "Class", by=()) -> DataFrame:
    """Per group and distinct score ``v``: pos, neg, and the counts strictly below ``v``,
    plus group totals ``P`` and ``N``."""
    counts = in_ranges(score_counts(df, score, label, by), list(by), score)
    below = sums_below(counts, list(by), score, ["pos", "neg"])
    totals = counts.groupBy(*by).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return _attach(below, totals, by)


def _attach(df: DataFrame, totals: DataFrame, by) -> DataFrame:
    """Join per-group totals; a single group's totals are two scalars added as literals."""
    if by:
        return df.join(totals, list(by))
    row = totals.first()
    for c in totals.columns:
        df = df.withColumn(c, F.lit(row[c] if row is not None else 0))
    return df


def roc_curve(df: DataFrame, score: str, label: str = "Class", by=()) -> DataFrame:
    """``tpr`` and ``fpr`` of the rule "score >= v" for every distinct score ``v``."""
    pts = roc_points(df, score, label, by)
    tpr = F.when(F.col("P") > 0, (F.col("P") - F.col("pos_below")) / F.col("P"))
    fpr = F.when(F.col("N") > 0, (F.col("N") - F.col("neg_below")) / F.col("N"))
    return pts.select(*by, F.col(score), tpr.cast("double").alias("tpr"), fpr.cast("double").alias("fpr"))


def auc_exact(df: DataFrame, score: str, label: str = "Class", by=()) -> DataFrame:
    """Exact ROC area with ties counting one half; NULL if a class is absent.

    ``sum over scores of pos * (neg_below + neg / 2) / (P * N)``.
    """
    pts = roc_points(df, score, label, by)
    agg = pts.groupBy(*by).agg(
        F.first("P").alias("positives"),
        F.first("N").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("_area"),
    )
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_area") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*by, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                      auc.cast("double").alias("auc"))


def auc_binned(df: DataFrame, score: str, label: str = "Class", by=(), num_bins: int = 1000) -> DataFrame:
    """ROC area from a curve reduced to at most ``num_bins`` points.

    Distinct scores are taken in falling order and grouped into chunks of
    ``ceil(D / num_bins)`` neighbours; the curve runs from (0, 0) through the
    cumulative rates at the end of each chunk, and the area is summed by
    trapezoids.  ``points`` counts the origin and every chunk point.
    """
    counts = score_counts(df, score, label, by).withColumn("_neg_score", -F.col(score)).withColumn("_one", F.lit(1))
    counts = in_ranges(counts, list(by), "_neg_score")
    ranked = sums_below(counts, list(by), "_neg_score", ["_one"])
    sizes = counts.groupBy(*by).agg(F.count(F.lit(1)).alias("_d"), F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    joined = _attach(ranked, sizes, by)
    grouping = F.greatest(F.lit(1), F.ceil(F.col("_d") / F.lit(float(num_bins))))
    chunked = joined.withColumn("_chunk", F.floor(F.col("_one_below") / grouping))
    chunks = chunked.groupBy(*by, "_chunk").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"), F.first("P").alias("P"), F.first("N").alias("N")
    )
    upto = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    order = Window.partitionBy(*by).orderBy("_chunk")
    curve = chunks.withColumn("tp", F.sum("pos").over(upto)).withColumn("fp", F.sum("neg").over(upto))
    curve = curve.withColumn("tpr", F.try_divide("tp", "P")).withColumn("fpr", F.try_divide("fp", "N"))
    curve = curve.withColumn("_ptpr", F.coalesce(F.lag("tpr").over(order), F.lit(0.0))).withColumn(
        "_pfpr", F.coalesce(F.lag("fpr").over(order), F.lit(0.0))
    )
    area = (F.col("fpr") - F.col("_pfpr")) * (F.col("tpr") + F.col("_ptpr")) / 2.0
    out = curve.groupBy(*by).agg(
        (F.count(F.lit(1)) + 1).cast("bigint").alias("points"),
        F.sum(area).alias("_auc"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc"))
    return out.select(*by, "points", auc.cast("double").alias("auc"))


def weighted_log_loss(df: DataFrame, margin: str, label: str, pos_weight: Column, by=()) -> DataFrame:
    """Mean of ``w*y*softplus(-z) + (1-y)*softplus(z)`` divided by the row count."""
    y = F.col(label).cast("double")
    z = F.col(margin)
    loss = pos_weight * y * softplus(-z) + (1.0 - y) * softplus(z)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(loss).alias("log_loss"))


def regression_metrics(df: DataFrame, prediction: str = "prediction", label: str = "label", by=()) -> DataFrame:
    """``n, rmse, mae, r2`` per group; ``r2`` is NaN when the label has no spread."""
    r = F.col(label) - F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(r * r).alias("_mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    )
    r2 = F.when(F.col("_sst") > 0, 1.0 - F.col("_sse") / F.col("_sst")).otherwise(F.lit(float("nan")))
    return agg.select(*by, F.col("n").cast("bigint"), F.sqrt("_mse").alias("rmse"), "mae", r2.alias("r2"))


def threshold_sweep(df: DataFrame, probability: str, label: str = "Class", by=(), steps: int = 20) -> DataFrame:
    """Confusion counts, precision and recall at thresholds ``k/steps`` for k = 1..steps-1.

    One aggregate per group: every threshold's counts are conditional counts
    over the same scan.
    """
    p, y = F.col(probability), F.col(label)
    aggs = []
    for k in range(1, steps):
        t = k / steps
        aggs += [
            F.count_if((y == 1) & (p > t)).alias(f"tp_{k}"),
            F.count_if((y == 0) & (p > t)).alias(f"fp_{k}"),
            F.count_if((y == 1) & ~(p > t)).alias(f"fn_{k}"),
            F.count_if((y == 0) & ~(p > t)).alias(f"tn_{k}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(k).alias("k"), F.lit(k / steps).alias("threshold"), F.col(f"tp_{k}").alias("tp"),
                 F.col(f"fp_{k}").alias("fp"), F.col(f"fn_{k}").alias("fn"), F.col(f"tn_{k}").alias("tn"))
        for k in range(1, steps)
    ])
    out = wide.select(*by, F.inline(rows))
    return out.withColumn("precision", _ratio(F.col("tp"), F.col("tp") + F.col("fp"))).withColumn(
        "recall", _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    )


def calibration_bins(df: DataFrame, probability: str, label: str = "Class", by=(), bins: int = 10) -> DataFrame:
    """Rows, mean probability and observed positive rate per probability bin."""
    b = F.least(F.floor(F.col(probability) * bins), F.lit(bins - 1)).cast("int")
    return df.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(probability).alias("mean_probability"),
        F.avg((F.col(label) == 1).cast("double")).alias("fraud_rate"),
    )
