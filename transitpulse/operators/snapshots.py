"""Count snapshots read back as text: distinct rows, trips and typed points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.operators import trips

# A finite decimal number as text: optional sign, digits with an optional
# point, optional exponent, blanks around allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

SNAPSHOT_FIELDS = ["trip", "longitude", "latitude", "count"]


def decimal_or_null(text: str | Column) -> Column:
    """The number a text denotes, or null unless it is a finite decimal."""
    text = F.col(text) if isinstance(text, str) else text
    value = F.when(text.rlike(DECIMAL_TEXT), F.trim(text, F.lit(" \t\n\r\f\u000b")).cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def distinct_rows(lines: DataFrame) -> DataFrame:
    """Distinct (trip, longitude, latitude, count) tuples, compared as text."""
    return lines.select(*SNAPSHOT_FIELDS).distinct()


def distinct_trips(lines: DataFrame) -> DataFrame:
    """Distinct trip texts, null included when present."""
    return lines.select("trip").distinct()


def snapshot_points(lines: DataFrame) -> DataFrame:
    """Typed points: rows with a trip and numeric coordinates."""
    typed = lines.select(
        "file_name",
        "line_no",
        "trip",
        decimal_or_null("latitude").alias("latitude"),
        decimal_or_null("longitude").alias("longitude"),
    )
    return trips.located(typed)


def snapshot_distance(lines: DataFrame, block: int = trips.SEGMENT_LINES) -> DataFrame:
    """Distance per snapshot file and trip over the file's lines in order."""
    pts = snapshot_points(lines)
    return trips.distance_from_points(
        pts, ["file_name", "trip"], ["line_no"], trips.count_segment("line_no", block)
    )
