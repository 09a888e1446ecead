"""Reference SQL (DuckDB dialect) stating what queries return.

Each statement runs over the raw tables registered as views under their
table names.  They are independent restatements used by the test suite to
check the Spark jobs; nothing in the jobs depends on them.
"""

from __future__ import annotations

CARD = [f"V{i}" for i in range(1, 29)] + ["Amount"]
GRID = ["vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
        "dropoff_latitude", "flag", "hour", "weekday", "distance_km"]


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _h(tag_sql: str, key_sql: str) -> str:
    return f"cast(concat('0x', substr(md5(concat({tag_sql}, ':', cast({key_sql} as varchar))), 1, 8)) as bigint)"


# Pickup-time patterns: (name, full-match regex, strptime format), tried in order.
_PATTERNS = [
    ("M/d/yyyy H:m", r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}", "%m/%d/%Y %H:%M"),
    ("M/d/yyyy H:m:s", r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}", "%m/%d/%Y %H:%M:%S"),
    ("yyyy-M-d H:m:s", r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M:%S"),
    ("yyyy-M-d H:m", r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}", "%Y-%m-%d %H:%M"),
]


def _parse_one(s: str, regex: str, fmt: str) -> str:
    return f"CASE WHEN regexp_full_match({s}, '{regex}') THEN try_strptime({s}, '{fmt}') END"


def _parse(s: str, patterns=_PATTERNS) -> str:
    return "COALESCE(" + ", ".join(_parse_one(s, r, f) for _, r, f in patterns) + ")"


def _pattern_name(s: str) -> str:
    whens = " ".join(f"WHEN {_parse_one(s, r, f)} IS NOT NULL THEN '{n}'" for n, r, f in _PATTERNS)
    return f"CASE {whens} END"


def _haversine(radius: float, eps: float, lat1="pickup_latitude", lon1="pickup_longitude",
               lat2="dropoff_latitude", lon2="dropoff_longitude") -> str:
    a = (f"pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2)")
    inner = f"sqrt({a} + {eps!r})" if eps else f"sqrt({a})"
    return (f"(CASE WHEN {inner} IS NULL THEN NULL WHEN {inner} <= 1 THEN 2 * {radius!r} * asin({inner}) "
            f"ELSE 'nan'::double END)")


def _flag_not_false(x: str) -> str:
    return f"CASE WHEN upper({_strip(f'coalesce({x}, {chr(39)}{chr(39)})')}) IN ('N', '0', 'FALSE', '') THEN 0.0 ELSE 1.0 END"


_GRID_PREP = f"""
t AS (SELECT DISTINCT * FROM taxi_trips),
p AS (SELECT t.*, {_parse(_strip('pickup_datetime'))} AS pickup_ts,
             round({_haversine(6371.0088, 1e-15)}, 6) AS distance_km
      FROM t),
g AS (SELECT id, vendor_id::double AS vendor_id, passenger_count::double AS passenger_count,
             pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
             {_flag_not_false('store_and_fwd_flag')} AS flag,
             hour(pickup_ts)::double AS hour, (isodow(pickup_ts) - 1)::double AS weekday,
             distance_km, trip_duration::double AS label, pickup_zone, pickup_ts
      FROM p
      WHERE pickup_ts IS NOT NULL AND vendor_id IS NOT NULL AND passenger_count IS NOT NULL
        AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL
        AND dropoff_longitude IS NOT NULL AND dropoff_latitude IS NOT NULL
        AND trip_duration IS NOT NULL AND isfinite(distance_km))"""

_TXN = "d AS (SELECT DISTINCT ON (txn_id) * FROM card_txn ORDER BY txn_id)"
_TEST_TXN = f"{_TXN}, s AS (SELECT * FROM d WHERE {_h(chr(39) + '42' + chr(39), 'txn_id')} % 100 >= 80)"


def _margin(prefix: str = "") -> str:
    expr = "c.b0"
    for i, f in enumerate(CARD, start=1):
        expr = f"({expr} + c.c{i} * {prefix}{f})"
    return expr


_COEFS = "c AS (SELECT model_id, max(coefficient) FILTER (WHERE term = 'intercept') AS b0, " + ", ".join(
    f"coalesce(max(coefficient) FILTER (WHERE term = '{f}'), 0) AS c{i}" for i, f in enumerate(CARD, start=1)
) + " FROM logit_models GROUP BY model_id)"

_SIGMOID = "CASE WHEN margin >= 0 THEN 1 / (1 + exp(-abs(margin))) ELSE exp(-abs(margin)) / (1 + exp(-abs(margin))) END"

_SCORED_TEST = f"""WITH {_TEST_TXN}, {_COEFS},
m AS (SELECT c.model_id, s.txn_id, s.Class, {_margin('s.')} AS margin FROM s, c),
sc AS (SELECT *, {_SIGMOID} AS fraud_probability FROM m),
scored AS (SELECT *, CASE WHEN fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction FROM sc)"""

_GRID_VALUE = "CASE n.feature " + " ".join(f"WHEN '{f}' THEN g.{f}" for f in GRID) + " END"

_TREE_WALK = f"""WITH RECURSIVE {_GRID_PREP},
walk AS (
  SELECT mm.model_id, g.id, 1::bigint AS node FROM g, (SELECT DISTINCT model_id FROM tree_models) mm
  UNION ALL
  SELECT w.model_id, w.id,
         CASE WHEN ({_GRID_VALUE}) <= n.threshold THEN 2 * w.node ELSE 2 * w.node + 1 END
  FROM walk w JOIN tree_models n ON n.model_id = w.model_id AND n.node_id = w.node AND n.feature IS NOT NULL
  JOIN g ON g.id = w.id),
scored AS (
  SELECT w.model_id, w.id, w.node AS leaf_node, n.prediction, g.label, g.label - n.prediction AS residual, g.hour
  FROM walk w JOIN tree_models n ON n.model_id = w.model_id AND n.node_id = w.node AND n.feature IS NULL
  JOIN g ON g.id = w.id)"""

REFERENCE_SQL: dict[str, str] = {}

REFERENCE_SQL["pickup_time_parts"] = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
p AS (SELECT id, {_parse(_strip('pickup_datetime'))} AS pickup_ts, {_pattern_name(_strip('pickup_datetime'))} AS pattern FROM t)
SELECT id, pickup_ts, hour(pickup_ts)::int AS hour, (isodow(pickup_ts) - 1)::int AS weekday, pattern FROM p"""

REFERENCE_SQL["trip_distance_km"] = f"""
SELECT id, {_haversine(6371.0, 0.0)} AS distance_geo, {_haversine(6371.0088, 1e-15)} AS distance_grid
FROM (SELECT DISTINCT * FROM taxi_trips)"""

REFERENCE_SQL["store_flag_encodings"] = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
c AS (SELECT store_and_fwd_flag AS flag_value, count(*) AS trips FROM t GROUP BY 1)
SELECT flag_value, trips,
       CASE WHEN upper({_strip('flag_value')}) = 'Y' THEN 1.0 ELSE 0.0 END AS flag_yes,
       CASE WHEN flag_value IS NULL THEN 0.0 ELSE {_flag_not_false('flag_value')} END AS flag_not_false,
       CASE WHEN flag_value IS NULL THEN NULL
            ELSE (row_number() OVER (PARTITION BY flag_value IS NULL ORDER BY trips DESC, flag_value::blob) - 1)::double
       END AS flag_index
FROM c"""

REFERENCE_SQL["trip_features_grid"] = f"""
WITH {_GRID_PREP}
SELECT id, {', '.join(GRID)}, label FROM g"""

_GEO_PATTERNS = [
    ("", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S"),
    ("", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", "%Y-%m-%d %H:%M"),
]

REFERENCE_SQL["trip_features_geo"] = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
c AS (SELECT store_and_fwd_flag AS flag_value, count(*) AS trips FROM t WHERE store_and_fwd_flag IS NOT NULL GROUP BY 1),
idx AS (SELECT flag_value, (row_number() OVER (ORDER BY trips DESC, flag_value::blob) - 1)::double AS flag_index FROM c),
p AS (SELECT t.*, {_parse(_strip('pickup_datetime'), _GEO_PATTERNS)} AS pickup_ts FROM t)
SELECT id, vendor_id::double AS vendor_id, passenger_count::double AS passenger_count,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, idx.flag_index,
       hour(pickup_ts)::double AS hour, {_haversine(6371.0, 0.0)} AS distance_km, trip_duration::double AS label
FROM p JOIN idx ON idx.flag_value = p.store_and_fwd_flag
WHERE pickup_ts IS NOT NULL AND vendor_id IS NOT NULL AND passenger_count IS NOT NULL
  AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
  AND dropoff_latitude IS NOT NULL AND trip_duration IS NOT NULL"""

REFERENCE_SQL["trip_features_basic"] = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
p AS (SELECT t.*, {_parse('pickup_datetime', [_PATTERNS[2]])} AS pickup_ts FROM t)
SELECT id, vendor_id::double AS vendor_id, passenger_count::double AS passenger_count,
       pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
       hour(pickup_ts)::double AS hour,
       CASE WHEN upper({_strip('store_and_fwd_flag')}) = 'Y' THEN 1.0 ELSE 0.0 END AS flag,
       trip_duration::double AS label
FROM p
WHERE pickup_ts IS NOT NULL AND vendor_id IS NOT NULL AND passenger_count IS NOT NULL
  AND pickup_longitude IS NOT NULL AND pickup_latitude IS NOT NULL AND dropoff_longitude IS NOT NULL
  AND dropoff_latitude IS NOT NULL AND trip_duration IS NOT NULL"""

REFERENCE_SQL["reject_malformed_trips"] = f"""
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
p AS (SELECT t.*, {_parse(_strip('pickup_datetime'))} AS pickup_ts,
             round({_haversine(6371.0088, 1e-15)}, 6) AS distance_km FROM t),
r AS (SELECT id, CASE
        WHEN pickup_ts IS NULL THEN 'bad_time'
        WHEN vendor_id IS NULL OR passenger_count IS NULL OR pickup_longitude IS NULL OR pickup_latitude IS NULL
             OR dropoff_longitude IS NULL OR dropoff_latitude IS NULL THEN 'missing_value'
        WHEN trip_duration IS NULL THEN 'missing_label'
        WHEN NOT coalesce(isfinite(distance_km), false) THEN 'bad_distance' END AS reason FROM p)
SELECT id, reason FROM r WHERE reason IS NOT NULL"""

REFERENCE_SQL["trip_holdout_split"] = f"""
SELECT id, ({_h(chr(39) + '42' + chr(39), 'id')} % 100)::int AS bucket,
       CASE WHEN {_h(chr(39) + '42' + chr(39), 'id')} % 100 >= 80 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT id FROM taxi_trips)"""

REFERENCE_SQL["trip_duration_profile"] = f"""
WITH {_GRID_PREP}
SELECT weekday::int AS weekday, hour::int AS hour, count(*) AS trips, avg(label) AS mean_duration,
       quantile_disc(label, 0.5) AS median_duration, max(label) AS max_duration
FROM g GROUP BY 1, 2"""

REFERENCE_SQL["trip_zone_volume"] = """
WITH t AS (SELECT DISTINCT * FROM taxi_trips),
z AS (SELECT pickup_zone, count(*) AS trips, avg(trip_duration) AS mean_duration FROM t GROUP BY 1)
SELECT z.pickup_zone AS zone_id, tz.borough, tz.zone_name, z.trips, z.trips / sum(z.trips) OVER () AS share,
       z.mean_duration
FROM z LEFT JOIN trip_zones tz ON tz.zone_id = z.pickup_zone"""

REFERENCE_SQL["trip_monthly_drift"] = f"""
WITH {_GRID_PREP}
SELECT date_trunc('month', pickup_ts)::timestamp AS month, count(*) AS trips, avg(distance_km) AS mean_distance_km,
       avg(label) AS mean_duration, avg(CASE WHEN flag = 1.0 THEN 1.0 ELSE 0.0 END) AS flagged_share,
       avg(CASE WHEN pickup_longitude = 0 OR pickup_latitude = 0 OR dropoff_longitude = 0 OR dropoff_latitude = 0
                THEN 1.0 ELSE 0.0 END) AS zero_coord_share
FROM g GROUP BY 1"""

REFERENCE_SQL["duplicate_trip_report"] = """
WITH v AS (SELECT *, count(*) AS c FROM taxi_trips GROUP BY ALL)
SELECT id, sum(c)::bigint AS copies, count(*) = 1 AS identical FROM v GROUP BY id HAVING sum(c) > 1"""

REFERENCE_SQL["trip_duration_moments"] = f"""
WITH {_GRID_PREP}
SELECT count(*) AS n, coalesce(sum(label::hugeint), 0)::bigint AS sum_y,
       coalesce(sum(label::hugeint * label::hugeint), 0)::bigint AS sum_y2,
       sum(label::hugeint)::double / count(*) AS mean_y
FROM g"""

REFERENCE_SQL["trip_zone_impurity"] = f"""
WITH {_GRID_PREP}
SELECT pickup_zone, count(*) AS n, avg(label) AS mean_y, var_pop(label) * count(*) AS sse FROM g GROUP BY 1"""

_RANGES = "r AS (" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, {i} AS feature_index, min({f}) AS min_value, max({f}) AS max_value FROM g"
    for i, f in enumerate(GRID)
) + ")"

REFERENCE_SQL["trip_feature_ranges"] = f"""
WITH {_GRID_PREP}, {_RANGES}
SELECT feature, feature_index, min_value, max_value FROM r"""

_THRESHOLDS = """th AS (SELECT feature, feature_index, k, min_value + ((max_value - min_value) / 16.0) * k AS threshold
       FROM r, range(1, 16) AS ks(k)
       WHERE isfinite(min_value) AND isfinite(max_value) AND max_value > min_value)"""

REFERENCE_SQL["trip_equal_width_thresholds"] = f"""
WITH {_GRID_PREP}, {_RANGES}, {_THRESHOLDS}
SELECT feature, feature_index, k::int AS k, threshold FROM th"""

_LONG = "lg AS (" + " UNION ALL ".join(f"SELECT {i} AS feature_index, {f} AS x, label FROM g" for i, f in
                                        enumerate(GRID)) + ")"

_CANDIDATES = f"""{_GRID_PREP}, {_RANGES}, {_THRESHOLDS}, {_LONG},
cand AS (
  SELECT th.feature, th.feature_index, th.k::int AS k, th.threshold,
         count(*) FILTER (WHERE lg.x <= th.threshold) AS left_n,
         coalesce(sum(lg.label::hugeint) FILTER (WHERE lg.x <= th.threshold), 0) AS left_sum,
         coalesce(sum(lg.label::hugeint * lg.label::hugeint) FILTER (WHERE lg.x <= th.threshold), 0) AS left_sum2,
         count(*) FILTER (WHERE NOT lg.x <= th.threshold) AS right_n,
         coalesce(sum(lg.label::hugeint) FILTER (WHERE NOT lg.x <= th.threshold), 0) AS right_sum,
         coalesce(sum(lg.label::hugeint * lg.label::hugeint) FILTER (WHERE NOT lg.x <= th.threshold), 0) AS right_sum2
  FROM th JOIN lg ON lg.feature_index = th.feature_index
  GROUP BY ALL),
sc AS (SELECT *,
         (CASE WHEN left_n > 0 THEN left_sum2::double - left_sum::double * left_sum::double / left_n ELSE 0 END)
       + (CASE WHEN right_n > 0 THEN right_sum2::double - right_sum::double * right_sum::double / right_n ELSE 0 END)
         AS sse
       FROM cand)"""

REFERENCE_SQL["trip_split_candidates"] = f"""
WITH {_CANDIDATES}
SELECT feature, feature_index, k, threshold, left_n, left_sum::bigint AS left_sum, left_sum2::bigint AS left_sum2,
       right_n, right_sum::bigint AS right_sum, right_sum2::bigint AS right_sum2, sse
FROM sc"""

REFERENCE_SQL["trip_best_root_split"] = f"""
WITH {_CANDIDATES},
tot AS (SELECT count(*) AS n, sum(label::hugeint) AS s, sum(label::hugeint * label::hugeint) AS s2 FROM g),
best AS (SELECT * FROM sc WHERE left_n >= 400 AND right_n >= 400 ORDER BY sse, feature_index, k LIMIT 1)
SELECT feature, feature_index, k, threshold, left_n, right_n, left_sum::double / left_n AS left_mean,
       right_sum::double / right_n AS right_mean,
       tot.s2::double - tot.s::double * tot.s::double / tot.n AS parent_sse, sse
FROM best, tot
WHERE tot.n >= 800 AND tot.s2::double - tot.s::double * tot.s::double / tot.n - sse > 1e-9"""

REFERENCE_SQL["txn_class_counts"] = """
WITH d AS (SELECT txn_id, any_value(Class) AS Class, count(*) AS copies FROM card_txn GROUP BY txn_id)
SELECT coalesce(sum(copies), 0)::bigint AS raw_rows, count(*) AS rows, count(*) FILTER (WHERE Class = 1) AS positives,
       count(*) FILTER (WHERE Class = 0) AS negatives,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE Class = 1))::double / count(*) END AS positive_share
FROM d"""

REFERENCE_SQL["txn_holdout_split"] = f"""
SELECT txn_id, ({_h(chr(39) + '42' + chr(39), 'txn_id')} % 100)::int AS bucket,
       CASE WHEN {_h(chr(39) + '42' + chr(39), 'txn_id')} % 100 >= 80 THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT txn_id FROM card_txn)"""

_STRATIFIED = f"""{_TXN},
n AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t FROM d),
cc AS (SELECT Class, count(*) AS nc FROM d GROUP BY Class),
q AS (SELECT Class, (t * nc) // n AS base, (t * nc) % n AS rem, t FROM cc, n),
quota AS (SELECT Class, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, Class)
                                     <= t - sum(base) OVER () THEN 1 ELSE 0 END AS quota FROM q),
ranked AS (SELECT d.*, row_number() OVER (PARTITION BY Class ORDER BY {_h(chr(39) + '42' + chr(39), 'txn_id')}, txn_id) AS rk
           FROM d),
split AS (SELECT ranked.*, CASE WHEN rk <= quota THEN 'test' ELSE 'train' END AS split
          FROM ranked JOIN quota USING (Class))"""

REFERENCE_SQL["txn_stratified_split"] = f"""
WITH {_STRATIFIED}
SELECT txn_id, Class, split FROM split"""

REFERENCE_SQL["txn_minibatch_assignment"] = f"""
WITH {_STRATIFIED},
tr AS (SELECT txn_id FROM split WHERE split = 'train'),
b AS (SELECT ceil(count(*) / 1024.0)::bigint AS nb FROM tr)
SELECT txn_id, e::int AS epoch,
       ({_h("concat('42/', cast(e as varchar))", 'txn_id')} % nb)::int AS batch
FROM tr, b, range(1, 11) AS es(e)"""

REFERENCE_SQL["txn_unit_variance_scale"] = f"""
WITH {_TXN},
sd AS (SELECT {', '.join(f'stddev_samp({f}) AS s_{f}' for f in CARD)} FROM d)
SELECT txn_id, Class, {', '.join(f'CASE WHEN s_{f} IS NULL OR s_{f} = 0 THEN 0.0 ELSE {f} / s_{f} END AS {f}' for f in CARD)}
FROM d, sd"""

REFERENCE_SQL["txn_zscore"] = f"""
WITH {_STRATIFIED},
st AS (SELECT {', '.join(f'avg({f}) AS m_{f}, stddev_pop({f}) AS s_{f}' for f in CARD)} FROM split WHERE split = 'train')
SELECT txn_id, split, {', '.join(f'({f} - m_{f}) / CASE WHEN s_{f} = 0 THEN 1 ELSE s_{f} END AS {f}' for f in CARD)}
FROM split, st"""

REFERENCE_SQL["txn_class_weights"] = f"""
WITH {_TXN},
r AS (SELECT (count(*) FILTER (WHERE Class = 1))::double / count(*) AS r,
             (count(*) FILTER (WHERE Class = 0))::double / (count(*) FILTER (WHERE Class = 1)) AS pw FROM d)
SELECT txn_id, Class, CASE WHEN Class = 1 THEN 1 - r ELSE r END AS balanced_weight,
       CASE WHEN Class = 1 THEN pw ELSE 1.0 END AS positive_weight
FROM d, r"""

REFERENCE_SQL["txn_hourly_fraud_rate"] = f"""
WITH {_TXN}
SELECT floor(Time / 3600)::int AS hour, count(*) AS transactions, count(*) FILTER (WHERE Class = 1) AS frauds,
       (count(*) FILTER (WHERE Class = 1))::double / count(*) AS fraud_rate, sum(Amount) AS amount_total,
       coalesce(sum(Amount) FILTER (WHERE Class = 1), 0) AS fraud_amount
FROM d GROUP BY 1"""

REFERENCE_SQL["duplicate_txn_report"] = """
WITH v AS (SELECT *, count(*) AS c FROM card_txn GROUP BY ALL)
SELECT txn_id, sum(c)::bigint AS copies, count(*) = 1 AS identical FROM v GROUP BY txn_id HAVING sum(c) > 1"""

REFERENCE_SQL["late_txn_arrivals"] = f"""
WITH {_TXN},
e AS (SELECT txn_id, TIMESTAMP '2026-09-14 00:00:00' + to_microseconds((Time * 1000000)::bigint) AS event_time,
             arrived_at, Class FROM d)
SELECT txn_id, event_time, arrived_at,
       (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS delay_seconds, Class
FROM e WHERE (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 > 3600"""

REFERENCE_SQL["txn_feature_validation"] = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    + (f"0::bigint AS nonfinite_rows, count(*) FILTER (WHERE {c} NOT IN (0, 1)) AS bad_label_rows, "
       if c == "Class" else
       f"count(*) FILTER (WHERE NOT isfinite({c})) AS nonfinite_rows, 0::bigint AS bad_label_rows, ")
    + (f"count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN (0, 1)) = 0 AS ok FROM card_txn" if c == "Class" else
       f"count(*) FILTER (WHERE {c} IS NULL OR NOT isfinite({c})) = 0 AS ok FROM card_txn")
    for c in ["Time"] + CARD + ["Class"]
)

REFERENCE_SQL["txn_feature_summary_by_class"] = f"WITH {_TXN} " + " UNION ALL ".join(
    f"SELECT Class, '{f}' AS feature, count(*) AS rows, avg({f}) AS mean, stddev_samp({f}) AS stddev, "
    f"min({f}) AS min_value, max({f}) AS max_value FROM d GROUP BY Class" for f in CARD
)

REFERENCE_SQL["dedupe_txn_feed"] = f"""
WITH {_TXN}
SELECT txn_id, Time, {', '.join(CARD)}, Class, arrived_at FROM d"""

REFERENCE_SQL["score_txn_logit"] = f"""
WITH {_TXN}, {_COEFS},
m AS (SELECT c.model_id, d.txn_id, d.Class, {_margin('d.')} AS margin FROM d, c),
sc AS (SELECT *, {_SIGMOID} AS fraud_probability FROM m)
SELECT model_id, txn_id, Class, margin, fraud_probability,
       CASE WHEN fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM sc"""

REFERENCE_SQL["txn_auc_exact"] = f"""
{_SCORED_TEST},
pairs AS (SELECT a.model_id, sum(CASE WHEN a.margin > b.margin THEN 1.0 WHEN a.margin = b.margin THEN 0.5 ELSE 0 END) AS wins
          FROM scored a JOIN scored b ON a.model_id = b.model_id AND a.Class = 1 AND b.Class = 0 GROUP BY 1),
cnt AS (SELECT model_id, count(*) FILTER (WHERE Class = 1) AS positives, count(*) FILTER (WHERE Class = 0) AS negatives
        FROM scored GROUP BY 1)
SELECT cnt.model_id, positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0 THEN coalesce(wins, 0) / (positives * negatives) END AS auc
FROM cnt LEFT JOIN pairs USING (model_id)"""

REFERENCE_SQL["txn_roc_curve"] = f"""
{_SCORED_TEST},
v AS (SELECT DISTINCT model_id, margin FROM scored),
cnt AS (SELECT model_id, count(*) FILTER (WHERE Class = 1) AS p, count(*) FILTER (WHERE Class = 0) AS n FROM scored GROUP BY 1)
SELECT v.model_id, v.margin,
       CASE WHEN p > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_id = v.model_id AND s.Class = 1 AND s.margin >= v.margin)::double / p END AS tpr,
       CASE WHEN n > 0 THEN (SELECT count(*) FROM scored s WHERE s.model_id = v.model_id AND s.Class = 0 AND s.margin >= v.margin)::double / n END AS fpr
FROM v JOIN cnt USING (model_id)"""

_CONF = f"""{_SCORED_TEST},
cf AS (SELECT model_id,
              count(*) FILTER (WHERE Class = 1 AND prediction = 1) AS tp,
              count(*) FILTER (WHERE Class = 0 AND prediction = 1) AS fp,
              count(*) FILTER (WHERE Class = 1 AND prediction = 0) AS fn,
              count(*) FILTER (WHERE Class = 0 AND prediction = 0) AS tn FROM scored GROUP BY 1)"""

REFERENCE_SQL["txn_class_metrics"] = f"""
WITH {_CONF[5:]}
SELECT model_id, tp + fp + fn + tn AS test_rows, (tp + tn)::double / (tp + fp + fn + tn) AS accuracy,
       ((tp + fn)::double / (tp + fp + fn + tn)) * CASE WHEN tp + fp = 0 THEN 0 ELSE tp::double / (tp + fp) END
     + ((fp + tn)::double / (tp + fp + fn + tn)) * CASE WHEN tn + fn = 0 THEN 0 ELSE tn::double / (tn + fn) END
       AS weighted_precision,
       (tp + tn)::double / (tp + fp + fn + tn) AS weighted_recall
FROM cf"""

REFERENCE_SQL["txn_fraud_precision_recall"] = f"""
WITH {_CONF[5:]}
SELECT model_id, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::double / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::double / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM cf"""

REFERENCE_SQL["txn_weighted_log_loss"] = f"""
{_SCORED_TEST},
pw AS (SELECT (count(*) FILTER (WHERE Class = 0))::double / (count(*) FILTER (WHERE Class = 1)) AS pos_weight FROM d)
SELECT model_id, pos_weight, count(*) AS test_rows,
       avg(pos_weight * Class * (greatest(-margin, 0) + ln(1 + exp(-abs(margin))))
           + (1 - Class) * (greatest(margin, 0) + ln(1 + exp(-abs(margin))))) AS log_loss
FROM scored, pw GROUP BY model_id, pos_weight"""

REFERENCE_SQL["txn_threshold_sweep"] = f"""
{_SCORED_TEST},
ks AS (SELECT k::int AS k, k / 20.0 AS threshold FROM range(1, 20) AS r(k)),
cf AS (SELECT model_id, k, threshold,
              count(*) FILTER (WHERE Class = 1 AND fraud_probability > threshold) AS tp,
              count(*) FILTER (WHERE Class = 0 AND fraud_probability > threshold) AS fp,
              count(*) FILTER (WHERE Class = 1 AND NOT fraud_probability > threshold) AS fn,
              count(*) FILTER (WHERE Class = 0 AND NOT fraud_probability > threshold) AS tn
       FROM scored, ks GROUP BY ALL)
SELECT model_id, k, threshold, tp, fp, fn, tn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp::double / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp::double / (tp + fn) END AS recall
FROM cf"""

REFERENCE_SQL["txn_calibration_deciles"] = f"""
{_SCORED_TEST}
SELECT model_id, least(floor(10 * fraud_probability), 9)::int AS bin, count(*) AS rows,
       avg(fraud_probability) AS mean_probability, avg(CASE WHEN Class = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate
FROM scored GROUP BY 1, 2"""

REFERENCE_SQL["preview_txn_predictions"] = f"""
{_SCORED_TEST}
SELECT txn_id, Class, fraud_probability, prediction FROM scored WHERE model_id = 3 ORDER BY txn_id LIMIT 5"""

REFERENCE_SQL["score_trips_tree"] = f"""
{_TREE_WALK}
SELECT model_id, id, leaf_node, prediction, label, residual FROM scored"""

REFERENCE_SQL["trip_tree_metrics"] = f"""
{_TREE_WALK}
SELECT model_id, count(*) AS n, sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
       CASE WHEN var_pop(label) * count(*) > 0 THEN 1 - sum(residual * residual) / (var_pop(label) * count(*))
            ELSE 'nan'::double END AS r2
FROM scored WHERE {_h(chr(39) + '42' + chr(39), 'id')} % 100 >= 80 GROUP BY 1"""

REFERENCE_SQL["trip_residuals_by_hour"] = f"""
{_TREE_WALK}
SELECT model_id, hour::int AS hour, count(*) AS n, avg(residual) AS mean_residual,
       sqrt(avg(residual * residual)) AS rmse
FROM scored GROUP BY 1, 2"""

# ---------------------------------------------------------------- uploads

_REQUIRED = ["id", "vendor_id", "pickup_datetime", "passenger_count", "pickup_longitude", "pickup_latitude",
             "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag"]
_NUMS = ["vendor_id", "passenger_count", "pickup_longitude", "pickup_latitude", "dropoff_longitude",
         "dropoff_latitude"]


def _fields(x: str) -> str:
    return (
        f"list_transform(regexp_extract_all(',' || {x}, ',(\"(?:[^\"]|\"\")*(?:\"|$)|[^,]*)', 1), "
        "lambda f: CASE WHEN starts_with(f, '\"') THEN replace(CASE WHEN length(f) >= 2 AND ends_with(f, '\"') "
        "THEN substr(f, 2, length(f) - 2) ELSE substr(f, 2) END, '\"\"', '\"') ELSE f END)"
    )


def _num(t: str) -> str:
    s = _strip(t)
    return (f"CASE WHEN regexp_full_match({s}, '[+-]?((\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?|(?i:nan|inf))') "
            f"THEN TRY_CAST({s} AS DOUBLE) END")


_HEADERS = f"""h AS (SELECT upload_id, line AS header_line,
              list_transform({_fields('line')}, lambda f: lower({_strip('f')})) AS names
       FROM trip_upload_lines WHERE line_no = 1),
hp AS (SELECT upload_id, header_line,
              {', '.join(f"CASE WHEN coalesce(list_position(names, '{c}'), 0) > 0 THEN (list_position(names, '{c}') - 1)::int END AS pos_{c}" for c in _REQUIRED)}
       FROM h),
hd AS (SELECT *, {' AND '.join(f'pos_{c} IS NOT NULL' for c in _REQUIRED)} AS upload_ok FROM hp)"""

_CLASSIFIED = f"""{_HEADERS},
j AS (SELECT l.upload_id, l.line_no, l.received_at, l.line, hd.* EXCLUDE (upload_id), {_fields('l.line')} AS f
      FROM trip_upload_lines l LEFT JOIN hd ON hd.upload_id = l.upload_id),
v AS (SELECT *, len(f) AS n, {', '.join(f'f[pos_{c} + 1] AS t_{c}' for c in _REQUIRED)} FROM j),
ty AS (SELECT *, {_parse(_strip('t_pickup_datetime'))} AS ts,
              {', '.join(f'{_num(f"t_{c}")} AS x_{c}' for c in _NUMS)} FROM v),
cl AS (SELECT *, CASE
          WHEN line_no = 1 OR line IS NOT DISTINCT FROM header_line THEN 'header'
          WHEN {_strip('line')} = '' THEN 'blank'
          WHEN NOT coalesce(upload_ok, false) THEN 'missing_column'
          WHEN {' OR '.join(f'pos_{c} >= n' for c in _REQUIRED)} THEN 'short_row'
          WHEN ts IS NULL THEN 'bad_time'
          WHEN {' OR '.join(f'x_{c} IS NULL' for c in _NUMS)}
               OR {' OR '.join(f'NOT isfinite(x_{c})' for c in _NUMS[2:])} THEN 'bad_number'
          ELSE 'accepted' END AS outcome
       FROM ty),
acc AS (SELECT upload_id, line_no, received_at, t_id AS id, x_vendor_id AS vendor_id, ts AS pickup_datetime,
               x_passenger_count AS passenger_count, x_pickup_longitude AS pickup_longitude,
               x_pickup_latitude AS pickup_latitude, x_dropoff_longitude AS dropoff_longitude,
               x_dropoff_latitude AS dropoff_latitude, {_strip('t_store_and_fwd_flag')} AS store_and_fwd_flag
        FROM cl WHERE outcome = 'accepted')"""

_LATEST = f"""{_CLASSIFIED},
latest AS (SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, upload_id DESC, line_no DESC) = 1)"""

# ---------------------------------------------------------------- streams (final results)

REFERENCE_SQL["stream_txn_scoring"] = f"""
WITH {_TXN}, {_COEFS},
m AS (SELECT d.txn_id, d.arrived_at, {_margin('d.')} AS margin FROM d, c WHERE c.model_id = 1),
sc AS (SELECT *, {_SIGMOID} AS fraud_probability FROM m)
SELECT txn_id, arrived_at, margin, fraud_probability,
       CASE WHEN fraud_probability > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM sc"""

REFERENCE_SQL["stream_txn_alert_counts"] = f"""
WITH {_TXN}, {_COEFS},
m AS (SELECT d.*, {_margin('d.')} AS margin FROM d, c WHERE c.model_id = 1),
sc AS (SELECT *, CASE WHEN {_SIGMOID} > 0.5 THEN 1.0 ELSE 0.0 END AS prediction,
              date_trunc('hour', TIMESTAMP '2026-09-14 00:00:00' + to_microseconds((Time * 1000000)::bigint)) AS w
       FROM m)
SELECT w AS window_start, count(*) AS transactions, count(*) FILTER (WHERE Class = 1) AS frauds,
       count(*) FILTER (WHERE prediction = 1) AS alerts, count(*) FILTER (WHERE Class = 1 AND prediction = 1) AS caught,
       sum(Amount) AS amount_total
FROM sc GROUP BY 1"""

REFERENCE_SQL["stream_trip_duration_stats"] = f"""
WITH {_GRID_PREP}
SELECT hour::int AS hour, count(*) AS trips, sum(label::hugeint)::bigint AS sum_duration,
       sum(label::hugeint * label::hugeint)::bigint AS sum_sq_duration, sum(label::hugeint)::double / count(*) AS mean_duration
FROM g GROUP BY 1"""

# ---------------------------------------------------------------- added reports

REFERENCE_SQL["txn_amount_bands"] = f"""
WITH {_TXN}, {_COEFS},
m AS (SELECT d.txn_id, d.Class, d.Amount, {_margin('d.')} AS margin FROM d, c WHERE c.model_id = 1),
sc AS (SELECT *, CASE WHEN {_SIGMOID} > 0.5 THEN 1.0 ELSE 0.0 END AS prediction,
              CASE WHEN Amount = 0 THEN '0.00' WHEN Amount < 1 THEN '(0, 1)' WHEN Amount = 1 THEN '1.00'
                   WHEN Amount < 10 THEN '(1, 10)' WHEN Amount < 100 THEN '[10, 100)'
                   WHEN Amount < 1000 THEN '[100, 1000)' ELSE '>= 1000' END AS band FROM m)
SELECT band, count(*) AS transactions, count(*) FILTER (WHERE Class = 1) AS frauds,
       avg(CASE WHEN Class = 1 THEN 1.0 ELSE 0.0 END) AS fraud_rate,
       avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END) AS alert_rate, avg(Amount) AS mean_amount
FROM sc GROUP BY band"""

REFERENCE_SQL["trip_airport_profile"] = f"""
WITH {_GRID_PREP}
SELECT z.service_zone, count(*) AS trips, avg(label) AS mean_duration, avg(distance_km) AS mean_distance_km,
       avg(CASE WHEN label > 3600 THEN 1.0 ELSE 0.0 END) AS over_hour_share
FROM g LEFT JOIN trip_zones z ON z.zone_id = g.pickup_zone GROUP BY 1"""
