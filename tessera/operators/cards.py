"""Card-transaction preparation: dedupe, strict validation, scaling and weights.

Fitted statistics (standard deviations, means, class shares) come from one
aggregate each and are applied back as literals in a projection, so scaling a
table is one scan plus one narrow pass and stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import CARD_FEATURES

STRICT_COLUMNS = ("Time",) + CARD_FEATURES + ("Class",)


def distinct_transactions(txn: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per transaction key; re-delivered copies are identical rows.

    Pre-aggregated map-side, so a key repeated a huge number of times costs
    one row per partition in the shuffle.
    """
    return txn.dropDuplicates([key])


def feature_validation(txn: DataFrame, columns=STRICT_COLUMNS, label: str = "Class") -> DataFrame:
    """Per column: NULL rows, non-finite rows, bad label rows and ``ok``.

    One scan with one aggregate for every column; the result is unpivoted to
    one row per column in the given order.
    """
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"{c}__null"))
        if c == label:
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__nonfinite"))
            aggs.append(F.count_if(col.isNotNull() & ~col.isin(0, 1)).alias(f"{c}__badlabel"))
        else:
            aggs.append(F.count_if(col.isNotNull() & ~(F.abs(col) < F.lit(float("inf")))).alias(f"{c}__nonfinite"))
            aggs.append(F.lit(0).cast("bigint").alias(f"{c}__badlabel"))
    wide = txn.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"{c}__null").cast("bigint").alias("null_rows"),
                F.col(f"{c}__nonfinite").cast("bigint").alias("nonfinite_rows"),
                F.col(f"{c}__badlabel").cast("bigint").alias("bad_label_rows"),
                F.lit(i).alias("ordinal"),
                F.col("_rows").alias("table_rows"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return (
        wide.select(F.inline(rows))
        .withColumn("ok", (F.col("null_rows") == 0) & (F.col("nonfinite_rows") == 0) & (F.col("bad_label_rows") == 0))
        .orderBy("ordinal")
        .drop("ordinal")
    )


def require_valid_features(txn: DataFrame, columns=STRICT_COLUMNS, label: str = "Class") -> int:
    """Raise ``ValueError`` naming the columns that hold a NULL, non-finite or bad label value.

    Returns the number of rows checked.
    """
    report = feature_validation(txn, columns, label).collect()
    bad = [r for r in report if not r["ok"]]
    if bad:
        detail = ", ".join(
            f"{r['column_name']} (null={r['null_rows']}, nonfinite={r['nonfinite_rows']}, bad_label={r['bad_label_rows']})"
            for r in bad
        )
        raise ValueError(f"strict parse failed: {detail}")
    return int(report[0]["table_rows"]) if report else 0


def scaling_statistics(df: DataFrame, columns=CARD_FEATURES, label: str = "Class", strict=None):
    """Sample deviations of ``columns`` and the class counts, from one aggregate.

    With ``strict`` (column names), the same pass also checks those columns
    and raises ``ValueError`` on a NULL, non-finite or (for ``label``) non 0/1
    value.  Returns ``(stds, negatives, positives)``.
    """
    checks = []
    for c in strict or ():
        col = F.col(c)
        bad = col.isNull() | (~col.isin(0, 1) if c == label else ~(F.abs(col) < F.lit(float("inf"))))
        checks.append(F.count_if(bad).alias(f"_bad_{c}"))
    row = df.agg(
        *[F.stddev_samp(c).alias(c) for c in columns],
        F.count_if(F.col(label) == 0).alias("_neg"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        *checks,
    ).first()
    failing = [c for c in strict or () if row[f"_bad_{c}"]]
    if failing:
        raise ValueError("strict parse failed: " + ", ".join(f"{c} ({row[f'_bad_{c}']} bad rows)" for c in failing))
    return {c: row[c] for c in columns}, int(row["_neg"]), int(row["_pos"])


def sample_stddevs(df: DataFrame, columns=CARD_FEATURES) -> dict[str, float | None]:
    """Sample standard deviation (n - 1) of each column, from one aggregate."""
    row = df.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def scale_unit_variance(df: DataFrame, stds: dict[str, float | None], columns=CARD_FEATURES) -> DataFrame:
    """Divide each column by its fitted sample deviation without centring.

    A constant column (deviation 0) or one with a single row (NULL deviation)
    becomes 0.0.
    """
    out = []
    for c in columns:
        s = stds.get(c)
        if s is None or s == 0.0 or s != s:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append((F.col(c) / F.lit(s)).alias(c))
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, *out)


def zscore_stats(train: DataFrame, columns=CARD_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (divisor n) of each column, from one aggregate."""
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"{c}__m"), F.stddev_pop(c).alias(f"{c}__s")]
    row = train.agg(*aggs).first()
    return {c: (row[f"{c}__m"], row[f"{c}__s"]) for c in columns}


def apply_zscore(df: DataFrame, stats: dict[str, tuple[float, float]], columns=CARD_FEATURES) -> DataFrame:
    """``(x - mean) / sd`` with a zero deviation taken as 1."""
    out = []
    for c in columns:
        mean, sd = stats[c]
        mean = 0.0 if mean is None else mean
        sd = 1.0 if (sd is None or sd == 0.0) else sd
        out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    rest = [c for c in df.columns if c not in columns]
    return df.select(*rest, *out)


def raw_terms(terms: dict[str, float], scales: dict[str, float | None], means: dict[str, float] | None = None) -> dict[str, float]:
    """Terms for raw columns that give the same margins as ``terms`` give for columns less ``means`` and divided by ``scales``.

    A column without a usable scale was 0 in training and gets the coefficient 0.
    """
    out = {"intercept": terms.get("intercept", 0.0)}
    for c, scale in scales.items():
        out[c] = terms[c] / scale if scale and scale == scale else 0.0
        out["intercept"] -= out[c] * (means or {}).get(c, 0.0)
    return out


def class_counts(df: DataFrame, label: str = "Class") -> tuple[int, int]:
    """(negatives, positives) from one aggregate."""
    row = df.agg(
        F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")
    ).first()
    return int(row["neg"]), int(row["pos"])


def with_class_weights(df: DataFrame, negatives: int, positives: int, label: str = "Class") -> DataFrame:
    """Adds ``balanced_weight`` and ``positive_weight``.

    With ``r`` the positive share, balanced weights are ``1 - r`` for positives
    and ``r`` otherwise; positive weights are ``negatives / positives`` for
    positives and 1 otherwise.  Both give the classes equal total weight.
    """
    n = negatives + positives
    r = positives / n if n else None
    pos_w = negatives / positives if positives else None
    is_pos = F.col(label) == 1
    return df.withColumn(
        "balanced_weight",
        F.when(is_pos, F.lit(None if r is None else 1.0 - r).cast("double")).otherwise(F.lit(r).cast("double")),
    ).withColumn(
        "positive_weight", F.when(is_pos, F.lit(pos_w).cast("double")).otherwise(F.lit(1.0))
    )
