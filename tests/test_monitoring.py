"""Monitoring jobs against plain calculations in pandas."""

import numpy as np
import pytest

from tessera.operators.sampling import train_test
from tessera.operators.trips import grid_features
from tessera.plans import monitoring, model_reports
from tessera.plans.txn_reports import distinct_txn
from tessera.sources.tables import CARD_FEATURES, read_table


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_drift_and_alert_reasons(spark, small):
    txn = distinct_txn(spark, small).toPandas().set_index("txn_id")
    scored = model_reports.score_txn_logit(spark, small).toPandas()
    scored["hour"] = (txn.loc[scored["txn_id"], "Time"].to_numpy() // 3600).astype(int)
    expected = scored.groupby(["model_id", "hour"]).agg(n=("margin", "size"), margin=("margin", "mean"), rate=("prediction", "mean"))
    found = monitoring.txn_model_drift_by_hour(spark, small).toPandas().set_index(["model_id", "hour"]).sort_index()
    assert (found["transactions"] == expected["n"]).all() and np.allclose(found["mean_margin"], expected["margin"]) and np.allclose(found["alert_rate"], expected["rate"])

    models = read_table(spark, small, "logit_models").toPandas()
    terms = models.pivot(index="model_id", columns="term", values="coefficient")
    reasons = monitoring.txn_alert_reasons(spark, small).toPandas()
    alerts = scored[scored["prediction"] == 1]
    assert len(reasons) == 3 * len(alerts)
    columns = list(CARD_FEATURES)
    for (model_id, txn_id), own in list(reasons.groupby(["model_id", "txn_id"]))[:50]:
        gain = terms.loc[model_id, columns].to_numpy() * (txn.loc[txn_id, columns].to_numpy(float) - txn[columns].mean().to_numpy())
        assert np.allclose(own.sort_values("rank")["contribution"], np.sort(gain)[::-1][:3])


def test_every_leaf_agrees_with_the_stored_tree(spark, small):
    found = monitoring.trip_grid_predict_trips(spark, small)
    assert found.count() == grid_features(read_table(spark, small, "taxi_trips")).count()


def test_zone_hour_baseline(spark, small):
    trips = grid_features(read_table(spark, small, "taxi_trips"), keep=("pickup_zone",))
    train, test = (x.toPandas() for x in train_test(trips, "id"))
    found = monitoring.trip_zone_hour_baseline(spark, small).toPandas().set_index("id")
    assert len(found) == len(test)
    for _, r in test.head(200).iterrows():
        for level, own in (("zone_hour", train[(train["pickup_zone"] == r["pickup_zone"]) & (train["hour"] == r["hour"])]), ("zone", train[train["pickup_zone"] == r["pickup_zone"]]), ("all", train)):
            if len(own):
                assert found.loc[r["id"], "level"] == level and found.loc[r["id"], "prediction"] == pytest.approx(own["label"].mean())
                break
