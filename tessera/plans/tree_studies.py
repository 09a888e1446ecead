"""Jobs that grow many equal-width trees on the same trips: settings compared, months compared, and a forest."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import keyed_hash
from tessera.operators.forest import TreeSettings, cut, grow_trees, node_table, predict_trees
from tessera.operators.metrics import regression_metrics
from tessera.operators.sampling import train_test
from tessera.operators.trips import GRID_FEATURES, grid_features
from tessera.plans.trips import TripRun, evaluate_trips
from tessera.session import job_dir
from tessera.sources.sinks import new_output, store_model, stored_table, write_report
from tessera.sources.tables import read_table

FEATURES = list(GRID_FEATURES)
#: Trees that are grown in the same passes.
TREES_AT_ONCE = 60

DEPTHS, BINS, LEAST_SAMPLES = (3, 5, 8), (16, 64), (100, 400)
TUNING_SCHEMA = "max_depth int, num_bins int, min_samples int, leaves int, rmse double, mae double, r2 double, best boolean"


def _by_tree(scored: DataFrame, trees: list[list[dict]], keep: tuple[str, ...]) -> DataFrame:
    """One row per trip and tree: ``keep`` columns, ``tree`` and ``prediction``."""
    return predict_trees(scored, FEATURES, trees, keep).select(*keep, F.posexplode("predictions").alias("tree", "prediction"))


def _leaves(nodes: list[dict]) -> int:
    return sum(n["feature"] is None for n in nodes)


def tune_tree(train: DataFrame, test: DataFrame, depths=DEPTHS, bins=BINS, least_samples=LEAST_SAMPLES) -> tuple[list[tuple], list[dict]]:
    """Test errors of every combination of settings, and the nodes of the best tree.

    A tree with a lower depth limit is the deepest one cut, so one tree per pair of the other settings is grown, all in the
    same passes.  The lowest RMSE after rounding to 6 decimals is best; ties go to the smaller depth, then the fewer bins, then the larger samples.
    """
    pairs = list(product(bins, least_samples))
    grown = grow_trees(train, FEATURES, "label", [TreeSettings(max(depths), b, m) for b, m in pairs])
    settings = [(d, b, m) for d in depths for b, m in pairs]
    trees = [cut([n for n in grown if n["tree"] == pairs.index((b, m))], d) for d, b, m in settings]
    found = {r["tree"]: r for r in regression_metrics(_by_tree(test, trees, ("label",)), "prediction", "label", by=["tree"]).collect()}
    errors = [(found[i]["rmse"], found[i]["mae"], found[i]["r2"]) if i in found else (None, None, None) for i in range(len(settings))]

    def order(i: int) -> tuple:
        (depth, n_bins, samples), rmse = settings[i], errors[i][0]
        return float("inf") if rmse is None else round(rmse, 6), depth, n_bins, -samples

    best = min(range(len(settings)), key=order)
    return [(*s, _leaves(trees[i]), *errors[i], i == best) for i, s in enumerate(settings)], trees[best]


def trip_grid_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout error of the equal-width tree for twelve settings; the best tree is stored under this job's folder."""
    rows = grid_features(read_table(spark, data_dir, "taxi_trips")).cache()
    try:
        found, best = tune_tree(*train_test(rows, "id"))
    finally:
        rows.unpersist()
    store_model(node_table(spark, best).withColumn("model_id", F.lit(1)), job_dir(spark, "trip_grid_tuning", data_dir))
    return spark.createDataFrame(found, TUNING_SCHEMA)


def trip_model_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of each month's equal-width tree in every later month: how fast does a tree age?"""
    month = F.date_trunc("month", "pickup_ts").cast("timestamp")
    rows = grid_features(read_table(spark, data_dir, "taxi_trips"), keep=("pickup_ts",)).withColumn("month", month).drop("pickup_ts").cache()
    schema = "train_month timestamp, test_month timestamp, train_trips bigint, test_trips bigint, leaves int, rmse double, mae double, r2 double"
    out = []
    try:
        trips = rows.groupBy("month").count().orderBy("month").collect()
        number = F.element_at(F.create_map(*[F.lit(x) for i, r in enumerate(trips) for x in (r["month"], i)]), F.col("month")) if trips else F.lit(0)
        rows_by_month = rows.withColumn("month", number)
        for first in range(0, len(trips) - 1, TREES_AT_ONCE):
            n = min(TREES_AT_ONCE, len(trips) - 1 - first)
            own = F.when(F.col("month").between(first, first + n - 1), F.expr(f"shiftleft(1L, month - {first})")).otherwise(0)
            grown = grow_trees(rows_by_month, FEATURES, "label", [TreeSettings()] * n, own)
            trees = [[x for x in grown if x["tree"] == t] for t in range(n)]
            later = _by_tree(rows_by_month.where(F.col("month") > first), trees, ("month", "label")).where(F.col("month") > F.col("tree") + first)
            for r in regression_metrics(later, "prediction", "label", by=["tree", "month"]).collect():
                trained = trips[r["tree"] + first]
                out.append((trained["month"], trips[r["month"]]["month"], trained["count"], r["n"], _leaves(trees[r["tree"]]), r["rmse"], r["mae"], r["r2"]))
    finally:
        rows.unpersist()
    return spark.createDataFrame(out, schema)


def trip_forest(spark: SparkSession, data_dir: str, output_dir: str | None = None, n_trees: int = 10, settings: TreeSettings = TreeSettings(14, 16, 10, 20)) -> TripRun:
    """Mean prediction of deep trees, each grown on its own 63 % of the training trips, and how far the trees disagree.

    All trees are stored under this job's folder, and test trips are scored from there.
    """
    rows = grid_features(read_table(spark, data_dir, "taxi_trips")).cache()
    try:
        train, test = train_test(rows, "id")
        drawn = [F.when(keyed_hash(f"42/tree{t + 1}", F.col("id")) % 100 < 63, F.lit(1 << t)).otherwise(0) for t in range(n_trees)]
        nodes = grow_trees(train, FEATURES, "label", [settings] * n_trees, sum(drawn, F.lit(0)))
        stored = store_model(node_table(spark, nodes), job_dir(spark, "trip_forest", data_dir))
        read = [r.asDict() for r in spark.read.parquet(stored).collect()]
        scored = predict_trees(test, FEATURES, [[n for n in read if n["tree"] == t] for t in range(n_trees)], ("id", "label"))
        each = F.filter("predictions", lambda p: p.isNotNull())
        mean = F.when(F.size(each) > 0, F.aggregate(each, F.lit(0.0), lambda a, p: a + p) / F.size(each))
        scored = scored.select("id", "label", each.alias("each"), mean.alias("prediction"))
        spread = F.sqrt(F.aggregate("each", F.lit(0.0), lambda a, p: a + (p - F.col("prediction")) * (p - F.col("prediction"))) / F.nullif(F.size("each"), F.lit(0)))
        found = scored.select("id", "label", "prediction", spread.alias("spread"), (F.col("label") - F.col("prediction")).alias("residual"))
        run = TripRun(stored_table(found, job_dir(spark, "trip_forest_predictions", data_dir)))
    finally:
        rows.unpersist()
    run.evaluation = evaluate_trips(run.predictions)
    if output_dir is not None:
        write_report(spark, [(name, run.evaluation[key]) for name, key in (("RMSE", "rmse"), ("R2", "r2"), ("MAE", "mae"))], f"{output_dir}/metrics")
    return run


def trip_forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout predictions of the forest, with the spread of its trees."""
    return trip_forest(spark, data_dir, new_output(spark, "trip_forest", data_dir)).predictions
