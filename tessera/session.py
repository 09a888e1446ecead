"""Session settings and the shared working folder.

Jobs that cut lineage, keep streaming checkpoints or stage merge tables write
under the folder the cluster names in ``spark.checkpoint.dir``; it must be a
shared file system on a cluster.  The library never invents a machine-local
folder: when the setting is missing it raises.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (runtime join selection,
# partition coalescing and skew-join splitting), UTC wall-clock semantics, and
# ANSI SQL so that bad casts fail loudly unless a ``try_`` form is used.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder (e.g. on HDFS or object storage)"
        )
    return value.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder under the shared folder for ``job`` reading ``inputs``.

    The same job over the same inputs (and library version, since state
    layouts may change between versions) always gets the same folder, so a
    restarted run resumes from its own checkpoint and staged tables.
    """
    from tessera import __version__

    digest = hashlib.sha1("|".join((__version__, *inputs)).encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tessera/{job}/{digest}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows (counted, capped at ``max_rows + 1``).

    Used for the small side of joins whose key is skewed, where a shuffled
    join would put a hot key's rows in one task; beyond the bound the planner
    chooses (with adaptive skew-join splitting).
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
