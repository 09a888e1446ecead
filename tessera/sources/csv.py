"""CSV sources: header-inferred tables and quote-aware positional records.

The raw fraud and trip extracts arrive as CSV.  ``read_csv_inferred`` reads a
file the usual way (header names, inferred types; it costs one extra scan, so
prefer an explicit schema for large inputs).  ``read_csv_positional`` binds
fields by their position and ignores header names: every field is read as
text (quotes and doubled quotes honoured), every line equal to the header is
dropped, including repeats in the middle of a file, and fields are typed
afterwards with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.sources.tables import CARD_FEATURES

# Column order of the card-transaction extract (no key column).
CARD_CSV_FIELDS = ("Time",) + CARD_FEATURES + ("Class",)
# Positions of the labelled-trip extract; position 3 (dropoff time) is never read.
TRIP_CSV_FIELDS = ("id", "vendor_id", "pickup_datetime", None, "passenger_count", "pickup_longitude",
                   "pickup_latitude", "dropoff_longitude", "dropoff_latitude", "store_and_fwd_flag", "trip_duration")


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header, column types inferred from the data."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_csv_positional(spark: SparkSession, path: str, fields, n_columns: int | None = None) -> DataFrame:
    """Text fields bound by position: ``fields[i]`` names column ``i`` (``None`` skips it).

    Lines equal to the first line (the header) are dropped wherever they
    occur; a short line gives NULL for its missing fields and extra fields are
    ignored.  Nothing is typed or trimmed here.
    """
    width = max(n_columns or 0, len(fields))
    schema = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    raw = (
        spark.read.schema(schema)
        .option("header", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    header = raw.first()
    named = [(i, name) for i, name in enumerate(fields) if name is not None]
    if header is None:
        return raw.select(*[F.col(f"_c{i}").alias(name) for i, name in named])
    is_header = F.lit(True)
    for i in range(width):
        is_header = is_header & F.col(f"_c{i}").eqNullSafe(F.lit(header[i]))
    return raw.filter(~is_header).select(*[F.col(f"_c{i}").alias(name) for i, name in named])


def cast_strict(df: DataFrame, columns) -> DataFrame:
    """Fields as doubles; an empty or unparsable field fails the job (ANSI cast)."""

    def number(c: str):
        missing = F.raise_error(F.lit(f"column {c} has an empty field")).cast("double")
        return F.coalesce(F.trim(F.col(c)).cast("double"), missing).alias(c)

    out = [number(c) if c in columns else F.col(c) for c in df.columns]
    return df.select(*out)


def typed_trips(df: DataFrame) -> DataFrame:
    """Positional trip fields typed leniently: a bad number becomes NULL (and the row is dropped by the recipes)."""
    ints = ("vendor_id", "passenger_count")
    doubles = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    cols = []
    for c in df.columns:
        if c in ints:
            cols.append(F.col(c).try_cast("double").try_cast("int").alias(c))
        elif c in doubles:
            cols.append(F.col(c).try_cast("double").alias(c))
        elif c == "trip_duration":
            cols.append(F.col(c).try_cast("double").try_cast("bigint").alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
