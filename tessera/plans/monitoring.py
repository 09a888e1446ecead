"""Jobs that watch and explain models in use: score drift, alert reasons, leaf audits and a baseline to beat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.metrics import regression_metrics
from tessera.operators.sampling import train_test
from tessera.operators.scoring import logit_terms, score_logit, score_trees, tree_nodes
from tessera.operators.trips import grid_features
from tessera.plans.trips import train_tree_equal_width
from tessera.plans.txn_reports import distinct_txn
from tessera.session import broadcast_if_small, job_dir
from tessera.sources.sinks import load_model, new_output, stored_table, write_report
from tessera.sources.tables import CARD_FEATURES, read_table

#: Largest table of zone means that is sent to every executor.
MAX_ZONE_BROADCAST = 100_000


def txn_model_drift_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean margin and alert rate of each stored fraud model per event hour."""
    models = logit_terms(read_table(spark, data_dir, "logit_models"))
    scored = score_logit(distinct_txn(spark, data_dir), models, CARD_FEATURES, keep=("Time",))
    return scored.groupBy("model_id", F.floor(F.col("Time") / 3600).cast("int").alias("hour")).agg(
        F.count("*").alias("transactions"), F.avg("margin").alias("mean_margin"),
        F.avg((F.col("prediction") == 1.0).cast("int")).alias("alert_rate"),
    )


def txn_alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three features that raised the score of each fraud alert most, against the average transaction."""
    stored = read_table(spark, data_dir, "logit_models")
    models = logit_terms(stored)
    positions = {(r["model_id"], r["term"]): r["position"] for r in stored.select("model_id", "term", "position").collect()}
    txn = distinct_txn(spark, data_dir)
    means = txn.agg(*[F.avg(c).alias(c) for c in CARD_FEATURES]).first()
    alerts = score_logit(txn, models, CARD_FEATURES, keep=("txn_id", *CARD_FEATURES)).where("prediction = 1.0")

    def reasons(model_id: int, terms: dict[str, float]):
        # Structs order by their first field that differs: the largest contribution, then the smallest position.
        return F.array(*[
            F.struct((F.lit(-terms[c]) * (F.col(c) - F.lit(means[c]))).alias("less"), F.lit(positions[model_id, c]).alias("position"), F.lit(c).alias("feature"), F.col(c).alias("value"))
            for c in CARD_FEATURES if c in terms
        ])

    found = None
    for model_id, terms in sorted(models.items()):
        own = F.col("model_id") == model_id
        found = F.when(own, reasons(model_id, terms)) if found is None else found.when(own, reasons(model_id, terms))
    ranked = alerts.select("model_id", "txn_id", F.posexplode(F.slice(F.array_sort(found), 1, 3)).alias("place", "reason"))
    return ranked.select("model_id", "txn_id", (F.col("place") + 1).alias("rank"), "reason.feature", "reason.value", (-F.col("reason.less")).alias("contribution"))


def trip_grid_predict_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf, prediction and residual of every labelled trip under the equal-width tree, as it is stored.

    Fails if a leaf's rows, mean label or squared error differ from what the stored node table says.
    """
    train_tree_equal_width(spark, data_dir)
    stored = load_model(spark, job_dir(spark, "train_tree_equal_width", data_dir))
    rows = grid_features(read_table(spark, data_dir, "taxi_trips"))
    scored = score_trees(rows, tree_nodes(stored), keep=("id", "label")).withColumn("residual", F.col("label") - F.col("prediction"))
    scored = stored_table(scored.select("id", "leaf_node", "prediction", "label", "residual"), job_dir(spark, "trip_grid_predict_trips", data_dir))
    leaves = scored.groupBy(F.col("leaf_node").alias("node_id")).agg(F.count("*").alias("rows"), F.avg("label").alias("mean"), F.sum(F.col("residual") ** 2).alias("error"))
    close = lambda a, b: F.abs(F.col(a) - F.col(b)) <= 1e-6 * F.greatest(F.lit(1.0), F.abs(F.col(b)))
    same = (F.col("rows") == F.col("n")) & close("mean", "prediction") & close("error", "sse")
    wrong = leaves.join(stored.where("feature IS NULL"), "node_id", "full").where(~F.coalesce(same, F.lit(False))).select("node_id").collect()
    if wrong:
        raise ValueError(f"leaves {sorted(r[0] for r in wrong)} do not match the stored tree")
    return scored


def trip_zone_hour_baseline(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Holdout durations predicted by the mean of training trips of the same pickup zone and hour.

    Without such trips the zone's mean is used, without those the mean of all.  RMSE, R2 and MAE are written
    as a report to ``output_dir``, by default a new folder under the shared folder.
    """
    trips = grid_features(read_table(spark, data_dir, "taxi_trips"), keep=("pickup_zone",)).select("id", "pickup_zone", "hour", "label")
    train, test = train_test(trips, "id")
    cells = stored_table(train.groupBy("pickup_zone", "hour").agg(F.sum("label").alias("total"), F.count("*").alias("n")), job_dir(spark, "zone_hour_means", data_dir))
    mean = F.sum("total") / F.sum("n")
    known = cells.where("pickup_zone IS NOT NULL")
    by_hour = broadcast_if_small(known.groupBy("pickup_zone", "hour").agg(mean.alias("zone_hour")), MAX_ZONE_BROADCAST)
    by_zone = broadcast_if_small(known.groupBy("pickup_zone").agg(mean.alias("zone")), MAX_ZONE_BROADCAST)
    overall = cells.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    joined = test.join(by_hour, ["pickup_zone", "hour"], "left").join(by_zone, "pickup_zone", "left").withColumn("all", F.lit(overall).cast("double"))
    level = F.when(F.col("zone_hour").isNotNull(), "zone_hour").when(F.col("zone").isNotNull(), "zone").when(F.col("all").isNotNull(), "all")
    found = joined.select("id", level.alias("level"), "label", F.coalesce("zone_hour", "zone", "all").alias("prediction"))
    found = stored_table(found.withColumn("residual", F.col("label") - F.col("prediction")), job_dir(spark, "trip_zone_hour_baseline", data_dir))
    row = regression_metrics(found, "prediction", "label").first()
    write_report(spark, [("RMSE", row["rmse"]), ("R2", row["r2"]), ("MAE", row["mae"])], f"{output_dir or new_output(spark, 'trip_zone_hour_baseline', data_dir)}/metrics")
    return found
