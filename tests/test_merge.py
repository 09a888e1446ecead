"""Keyed merge tables: newer versions win, order does not matter, re-runs change nothing."""

from pyspark.sql import functions as F

from compare import compare, duck
from tessera.plans import txn_reports
from tessera.plans.reference_sql import REFERENCE_SQL
from tessera.sources.merge import current_table
from tessera.sources.tables import read_table


def test_transaction_merge_inserts_each_id_once(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    feed = read_table(spark, src, "card_txn")
    root = f"{scratch}/txn"
    added = txn_reports.merge_txn_feed(spark, feed.filter(F.col("Time") < 86400), root)
    added += txn_reports.merge_txn_feed(spark, feed, root)
    assert txn_reports.merge_txn_feed(spark, feed, root) == 0
    table = current_table(spark, root, ["txn_id"])
    assert added == table.count() == feed.select("txn_id").distinct().count()
    assert compare(table.select(*feed.columns), duck(src), REFERENCE_SQL["dedupe_txn_feed"]) == []
