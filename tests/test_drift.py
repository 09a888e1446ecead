import numpy as np
import pytest
from tessera.plans.drift import feature_drift, trip_request_drift
from tessera.sources.tables import read_table


def plain(trips, requests, features):
    out = []
    for i, f in enumerate(features):
        x, y = np.sort(trips[f].to_numpy(float)), requests[f].to_numpy(float)
        cuts = sorted({x[-(-k * len(x) // 10) - 1] for k in range(1, 10)})
        here, there = (np.array([(np.where(np.isnan(v), len(cuts), np.searchsorted(cuts, v)) == b).sum() for b in range(len(cuts) + 1)]) for v in (x, y))
        p, q = ((v + 0.5) / (v.sum() + 0.5 * len(v)) for v in (here, there))
        psi = ((q - p) * np.log(q / p)).sum()
        out += [(f, i, b, cuts[b] if b < len(cuts) else None, here[b], there[b], pytest.approx(psi, abs=1e-12)) for b in range(len(cuts) + 1)]
    return out


def test_missing_values_and_empty_sides(spark):
    trips = spark.createDataFrame([(float(i % 4),) for i in range(40)], "x double")
    requests = spark.createDataFrame([(None,), (float("nan"),), (0.0,), (-1.0,)], "x double")
    found = [tuple(r)[2:6] for r in feature_drift(spark, trips, requests, ["x"]).orderBy("bin").collect()]
    assert found == [(0, 0.0, 10, 2), (1, 1.0, 10, 0), (2, 2.0, 10, 0), (3, 3.0, 10, 0), (4, None, 0, 2)]
    assert feature_drift(spark, trips.limit(0), requests, ["x"]).count() == 0 == feature_drift(spark, trips, requests.limit(0), ["x"]).count()
