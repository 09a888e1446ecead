"""Writers for predictions, submissions and metric reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import job_dir


def write_csv(df: DataFrame, path: str, single_file: bool = True, mode: str = "errorifexists") -> None:
    """CSV with a header.  ``single_file`` funnels the final write through one
    task (``repartition(1)`` keeps everything upstream parallel); turn it off
    for large outputs to write one file per partition.  ``mode="overwrite"``
    replaces an existing output and must be asked for explicitly."""
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).option("header", True).csv(path)


def write_submission(df: DataFrame, path: str, id_col: str = "id", value_col: str = "y_pred",
                     single_file: bool = False, mode: str = "errorifexists") -> None:
    """``id,y_pred`` CSV with a header, one file per partition unless ``single_file``."""
    write_csv(df.select(id_col, value_col), path, single_file=single_file, mode=mode)


def metric_lines(spark: SparkSession, pairs) -> DataFrame:
    """Ordered ``name: value`` report lines as a one-column DataFrame."""
    rows = [(i, f"{name}: {value}") for i, (name, value) in enumerate(pairs)]
    return spark.createDataFrame(rows, "ordinal int, value string")


def write_report(spark: SparkSession, pairs, path: str, mode: str = "errorifexists") -> None:
    """Write the report as one text file, lines in the given order."""
    metric_lines(spark, pairs).orderBy("ordinal").select("value").coalesce(1).write.mode(mode).text(path)


def read_report(spark: SparkSession, path: str) -> list[str]:
    """Report lines back in order (one small file)."""
    return [r[0] for r in spark.read.text(path).collect()]


def store_model(df: DataFrame, root: str) -> str:
    """Write a model table (coefficients or tree nodes) to a new folder under ``root``; returns its path.

    Every call writes a fresh folder, so a stored model is never replaced; ``load_model`` finds the newest.
    """
    path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    df.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.parquet(path)
    return path


def load_model(spark: SparkSession, root: str) -> DataFrame:
    """The model table most recently stored under ``root``, in the form that scoring reads."""
    stored = spark.read.parquet(f"{root.rstrip('/')}/*")
    newest = stored.agg(F.max("stored_at")).first()[0]
    return stored.where(F.col("stored_at") == F.lit(newest)).drop("stored_at")


def stored_table(df: DataFrame, root: str) -> DataFrame:
    """``df`` written to a new folder under ``root`` and read back, so that later steps do not compute it again."""
    path = f"{root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output(spark: SparkSession, job: str, data_dir: str) -> str:
    """A new output folder for one run of ``job`` under the shared folder."""
    return f"{job_dir(spark, job, data_dir)}/output/{uuid.uuid4().hex}"
