"""Card-transaction jobs: feed hygiene, splits, feature transforms and profiles.

Each public function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cards import (
    apply_zscore,
    class_counts,
    distinct_transactions,
    feature_validation,
    sample_stddevs,
    scale_unit_variance,
    with_class_weights,
    zscore_stats,
)
from tessera.operators.sampling import (
    holdout_split,
    minibatch_assignment,
    stratified_split,
)
from tessera.session import job_dir
from tessera.sources.sinks import stored_table
from tessera.sources.tables import CARD_FEATURES, CARD_TXN_COLUMNS, read_table

# Start of the two-day card window; ``Time`` counts seconds from here.
CARD_WINDOW_START = "2026-09-14 00:00:00"


def _txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txn")


def distinct_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_transactions(_txn(spark, data_dir))


def event_time(time_col="Time"):
    """Window start plus ``Time`` seconds, as a zone-less timestamp."""
    return F.lit(CARD_WINDOW_START).cast("timestamp_ntz") + F.make_dt_interval(
        secs=F.col(time_col).cast("decimal(18,6)")
    )


def txn_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct transactions, positives, negatives and positive share."""
    raw = _txn(spark, data_dir)
    per_id = raw.groupBy("txn_id").agg(F.count(F.lit(1)).alias("_copies"), F.first("Class").alias("Class"))
    agg = per_id.agg(
        F.sum("_copies").alias("raw_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("Class") == 1).alias("positives"),
        F.count_if(F.col("Class") == 0).alias("negatives"),
    )
    return agg.select(
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
        F.when(F.col("rows") > 0, F.col("positives") / F.col("rows")).alias("positive_share"),
    )


def txn_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 side of every transaction by the keyed hash of ``txn_id``."""
    ids = _txn(spark, data_dir).select("txn_id").distinct()
    return holdout_split(ids, "txn_id").select("txn_id", "bucket", "split")


def txn_stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-size 80/20 split that keeps each class's share."""
    df = stored_table(distinct_txn(spark, data_dir).select("txn_id", "Class"), job_dir(spark, "txn_stratified_split", data_dir))
    return stratified_split(df, "Class", "txn_id").select("txn_id", "Class", "split")


def txn_minibatch_assignment(spark: SparkSession, data_dir: str, epochs: int = 10, batch_size: int = 1024) -> DataFrame:
    """Seeded mini-batch of every stratified training transaction for each epoch."""
    train = txn_stratified_split(spark, data_dir).filter(F.col("split") == "train")
    n_train = train.count()
    return minibatch_assignment(train, "txn_id", n_train, epochs, batch_size)


def txn_unit_variance_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card features divided by their sample deviation over all transactions."""
    df = distinct_txn(spark, data_dir)
    stds = sample_stddevs(df)
    return scale_unit_variance(df.select("txn_id", "Class", *CARD_FEATURES), stds)


def txn_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card features z-scored with statistics of the stratified training side."""
    split = stratified_split(distinct_txn(spark, data_dir), "Class", "txn_id").select("txn_id", "split", *CARD_FEATURES)
    return apply_zscore(split, zscore_stats(split.filter(F.col("split") == "train")))


def txn_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced and positive-class weights of every transaction."""
    df = distinct_txn(spark, data_dir).select("txn_id", "Class")
    neg, pos = class_counts(df)
    return with_class_weights(df, neg, pos)


def txn_hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions, frauds and amounts per hour of the card window."""
    df = distinct_txn(spark, data_dir)
    is_fraud = F.col("Class") == 1
    return df.groupBy(F.floor(F.col("Time") / 3600).cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(is_fraud).alias("frauds"),
        F.avg(is_fraud.cast("double")).alias("fraud_rate"),
        F.sum("Amount").alias("amount_total"),
        F.coalesce(F.sum(F.when(is_fraud, F.col("Amount"))), F.lit(0.0)).alias("fraud_amount"),
    )


def duplicate_txn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, with copy counts and agreement."""
    txn = _txn(spark, data_dir)
    variants = txn.groupBy(*txn.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = variants.groupBy("txn_id").agg(F.sum("_c").alias("copies"), F.count(F.lit(1)).alias("_v"))
    return per_id.filter(F.col("copies") > 1).select(
        "txn_id", F.col("copies").cast("bigint"), (F.col("_v") == 1).alias("identical")
    )


def late_txn_arrivals(spark: SparkSession, data_dir: str, max_delay_seconds: int = 3600) -> DataFrame:
    """Transactions that reached the feed more than an hour after they happened."""
    df = distinct_txn(spark, data_dir).withColumn("event_time", event_time())
    delay = F.timestamp_diff("MICROSECOND", F.col("event_time"), F.col("arrived_at"))
    return df.withColumn("delay_seconds", delay / 1e6).filter(F.col("delay_seconds") > max_delay_seconds).select(
        "txn_id", "event_time", "arrived_at", "delay_seconds", "Class"
    )


def txn_feature_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL, non-finite and bad-label counts of every column the fraud jobs read."""
    return feature_validation(_txn(spark, data_dir)).drop("table_rows")


def txn_feature_summary_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample deviation and range of every card feature per class."""
    df = distinct_txn(spark, data_dir)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in CARD_FEATURES:
        aggs += [F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__sd"),
                 F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    wide = df.groupBy("Class").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"), F.col(f"{f}__sd").alias("stddev"),
                 F.col(f"{f}__min").alias("min_value"), F.col(f"{f}__max").alias("max_value"))
        for f in CARD_FEATURES
    ])
    return wide.select("Class", F.col("rows").cast("bigint"), F.inline(rows)).select(
        "Class", "feature", "rows", "mean", "stddev", "min_value", "max_value"
    )


def merge_txn_feed(spark: SparkSession, feed: DataFrame, table_root: str) -> int:
    """Insert the feed's unseen transactions into the keyed table at ``table_root``; returns rows added."""
    from tessera.sources.merge import merge_insert_new

    return merge_insert_new(spark, feed.select(*CARD_TXN_COLUMNS), table_root, ["txn_id"])


def dedupe_txn_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the card feed into its deduplicated transaction table and return the table.

    The table lives under this job's folder in the shared checkpoint location;
    merging the same feed again adds nothing.
    """
    from tessera.session import job_dir
    from tessera.sources.merge import current_table

    root = f"{job_dir(spark, 'dedupe_txn_feed', data_dir)}/transactions"
    merge_txn_feed(spark, _txn(spark, data_dir), root)
    return current_table(spark, root, ["txn_id"]).select(*CARD_TXN_COLUMNS)
