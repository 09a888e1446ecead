"""Pickup-time parsing and calendar parts as native column expressions.

Trip feeds write the pickup time in several text patterns.  The patterns have
disjoint shapes, so one regular expression checks the whole (whitespace-
stripped) text against the accepted shapes, one ``regexp_extract_all`` takes
its digit runs, and ``try_make_timestamp_ntz`` assembles them: impossible
dates or times (Feb 30, 25:00) give NULL instead of failing the job, and the
result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four pickup-time patterns accepted by the grid recipe, in the order they
# are tried.  M, d, H, m, s take one or two digits and yyyy four.
PICKUP_PATTERNS = ("M/d/yyyy H:m", "M/d/yyyy H:m:s", "yyyy-M-d H:m:s", "yyyy-M-d H:m")

# Shape of each supported pattern as a regular expression.
PATTERN_SHAPES = {
    "M/d/yyyy H:m": r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}",
    "M/d/yyyy H:m:s": r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}",
    "yyyy-M-d H:m:s": r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}",
    "yyyy-M-d H:m": r"\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}",
    "yyyy-MM-dd HH:mm:ss": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
    "yyyy-MM-dd HH:mm": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}",
}

_WHITESPACE_EDGES = r"^\s+|\s+$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind (spaces, tabs, newlines)."""
    return F.regexp_replace(col, _WHITESPACE_EDGES, "")


def _shape(patterns) -> str:
    return "^(?:" + "|".join(PATTERN_SHAPES[p] for p in patterns) + r")\z"


def bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, computed once per row.

    Spark inlines a column expression wherever it is referenced (filters
    pushed through projections, conditional branches), so an expensive value
    used several times is re-evaluated each time.  Binding it as a lambda
    variable of a one-element ``transform`` evaluates it exactly once.
    """
    return F.transform(F.array(value), body)[0]


def _assemble(text: Column, parts: Column) -> Column:
    """Timestamp from the digit runs of a text already known to have a valid shape."""
    year_first = F.substring(text, 5, 1) == "-"

    def at(i):
        return F.get(parts, i).cast("int")

    year = F.when(year_first, at(0)).otherwise(at(2))
    month = F.when(year_first, at(1)).otherwise(at(0))
    day = F.when(year_first, at(2)).otherwise(at(1))
    second = F.coalesce(at(5), F.lit(0)).cast("decimal(8,6)")
    # A second of 60 would roll over into the next minute.
    return F.when(second < 60, F.try_make_timestamp_ntz(year, month, day, at(3), at(4), second))


def _parse_text(text: Column, patterns) -> Column:
    return F.when(
        text.rlike(_shape(patterns)),
        bind(F.regexp_extract_all(text, F.lit(r"\d+"), 0), lambda parts: _assemble(text, parts)),
    )


def parse_pickup_time(col: Column, patterns=PICKUP_PATTERNS, strip: bool = True) -> Column:
    """Timestamp (without zone) of the first pattern that matches the whole text.

    ``strip`` removes surrounding whitespace first.  Unmatched, impossible or
    NULL text gives NULL.
    """
    text = strip_ws(col) if strip else col
    return bind(text, lambda t: _parse_text(t, patterns))


def matched_pattern(col: Column, patterns=PICKUP_PATTERNS, strip: bool = True) -> Column:
    """Text of the pattern that parses the value, or NULL."""
    text = strip_ws(col) if strip else col

    def name(t):
        parsed = _parse_text(t, patterns)
        expr = None
        for p in patterns:
            hit = t.rlike("^" + PATTERN_SHAPES[p] + r"\z")
            expr = F.when(hit, F.lit(p)) if expr is None else expr.when(hit, F.lit(p))
        return F.when(parsed.isNotNull(), expr)

    return bind(text, name)


def with_pickup_time(df, src: str, out: str = "pickup_ts", patterns=PICKUP_PATTERNS, strip: bool = True,
                     pattern_out: str | None = None):
    """Adds ``out`` (and optionally ``pattern_out``) parsed from column ``src``."""
    df = df.withColumn(out, parse_pickup_time(F.col(src), patterns, strip))
    if pattern_out:
        df = df.withColumn(pattern_out, matched_pattern(F.col(src), patterns, strip))
    return df


def hour_of_day(ts: Column) -> Column:
    """Hour 0 to 23."""
    return F.hour(ts)


def day_of_week(ts: Column) -> Column:
    """Weekday with Monday 0 through Sunday 6."""
    return F.weekday(ts)
