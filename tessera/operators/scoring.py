"""Scoring with stored models.

Model tables (one row per coefficient or tree node) are parameters, not data:
their size is checked before they are read to the driver and turned into
native column expressions.  Scoring is then a projection inside generated
code; several models fan out with ``inline`` over an array of per-model
results, so there is no join against the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import apply_threshold, sigmoid

# Largest model table (rows) that is read to the driver to build expressions.
MAX_MODEL_ROWS = 200_000
# Largest tree (nodes per model) scored as one nested CASE expression.
MAX_TREE_NODES = 8_192


def _bounded_rows(models: DataFrame, what: str):
    rows = models.limit(MAX_MODEL_ROWS + 1).collect()
    if len(rows) > MAX_MODEL_ROWS:
        raise ValueError(f"{what} has more than {MAX_MODEL_ROWS} rows; split it by model before scoring")
    return rows


# ---------------------------------------------------------------- logistic


def logit_terms(models: DataFrame, model_ids=None) -> dict[int, dict[str, float]]:
    """``{model_id: {term: coefficient}}`` from a long model table."""
    if model_ids is not None:
        models = models.filter(F.col("model_id").isin(*model_ids))
    out: dict[int, dict[str, float]] = {}
    for r in _bounded_rows(models.select("model_id", "term", "coefficient"), "logit model table"):
        out.setdefault(int(r["model_id"]), {})[r["term"]] = float(r["coefficient"])
    return out


def margin_expr(terms: dict[str, float], features) -> Column:
    """``intercept + sum(coefficient * feature)`` over ``features`` (missing terms count 0)."""
    expr = F.lit(float(terms.get("intercept", 0.0)))
    for f in features:
        c = terms.get(f)
        if c is not None:
            expr = expr + F.lit(float(c)) * F.col(f)
    return expr


def score_logit(df: DataFrame, models: dict[int, dict[str, float]], features, keep=(), threshold: float = 0.5) -> DataFrame:
    """One row per model and input row: ``model_id``, ``keep`` columns, margin, probability, prediction."""
    entries = [
        F.struct(F.lit(mid).cast("int").alias("model_id"), margin_expr(terms, features).alias("margin"))
        for mid, terms in sorted(models.items())
    ]
    fanned = df.select(*keep, F.inline(F.array(*entries)))
    prob = sigmoid(F.col("margin"))
    return fanned.select(
        "model_id", *keep, "margin", prob.alias("fraud_probability"),
        apply_threshold(prob, threshold).alias("prediction"),
    )


def score_one_logit(df: DataFrame, terms: dict[str, float], features, threshold: float = 0.5) -> DataFrame:
    """Adds ``margin``, ``fraud_probability`` and ``prediction`` for one model."""
    m = margin_expr(terms, features)
    return df.withColumn("margin", m).withColumn("fraud_probability", sigmoid(F.col("margin"))).withColumn(
        "prediction", apply_threshold(F.col("fraud_probability"), threshold)
    )


# ---------------------------------------------------------------- trees


def tree_nodes(models: DataFrame, model_ids=None) -> dict[int, dict[int, tuple]]:
    """``{model_id: {node_id: (feature, threshold, prediction, left categories)}}`` from a node table."""
    if model_ids is not None:
        models = models.filter(F.col("model_id").isin(*model_ids))
    out: dict[int, dict[int, tuple]] = {}
    categories = "left_categories" if "left_categories" in models.columns else F.lit(None).alias("left_categories")
    cols = models.select("model_id", "node_id", "feature", "threshold", "prediction", categories)
    for r in _bounded_rows(cols, "tree model table"):
        out.setdefault(int(r["model_id"]), {})[int(r["node_id"])] = (r["feature"], r["threshold"], r["prediction"], r["left_categories"])
    for mid, nodes in out.items():
        if len(nodes) > MAX_TREE_NODES:
            raise ValueError(f"tree {mid} has {len(nodes)} nodes; more than {MAX_TREE_NODES} is not supported")
    return out


def tree_expr(nodes: dict[int, tuple], node_id: int = 1) -> Column:
    """``struct(leaf_node, prediction)`` reached from ``node_id``.

    Goes to ``2i`` when the feature value is ``<= threshold`` or, in a split by category, one of the left
    categories, else to ``2i + 1``; NULL, NaN and unknown categories go right.  A node without a feature is a leaf.
    """
    if node_id not in nodes:
        raise ValueError(f"tree node {node_id} is referenced but missing")
    feature, threshold, prediction, *categories = nodes[node_id]
    if feature is None:
        return F.struct(F.lit(node_id).cast("bigint").alias("leaf_node"),
                        F.lit(prediction).cast("double").alias("prediction"))
    left = F.col(feature).isin(list(categories[0])) if threshold is None else F.col(feature) <= F.lit(float(threshold))
    return F.when(left, tree_expr(nodes, 2 * node_id)).otherwise(
        tree_expr(nodes, 2 * node_id + 1)
    )


def score_trees(df: DataFrame, models: dict[int, dict[int, tuple]], keep=()) -> DataFrame:
    """One row per model and input row: ``model_id``, ``keep`` columns, ``leaf_node``, ``prediction``."""
    entries = []
    for mid, nodes in sorted(models.items()):
        t = tree_expr(nodes)
        entries.append(F.struct(F.lit(mid).cast("int").alias("model_id"), t["leaf_node"].alias("leaf_node"),
                                t["prediction"].alias("prediction")))
    return df.select(*keep, F.inline(F.array(*entries)))


def nodes_to_lookup(node_rows: list[dict]) -> dict[int, tuple]:
    """Node dictionaries of a grown tree to the ``tree_expr`` lookup form."""
    return {int(r["node_id"]): (r["feature"], r["threshold"], r["prediction"], r.get("left_categories")) for r in node_rows}
