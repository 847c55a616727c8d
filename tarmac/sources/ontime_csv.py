"""Raw on-time export files: comma-separated lines with fields picked by position.

The export has at least 58 fields per line; fields hold quoted text with
commas (``"Boston, MA"``), and some files start with a header line.  The
reader keeps every field as text and selects the eight the delay jobs use,
named as in the flight-line table, so the flight operators run on it
unchanged.  Short lines are padded with nulls and long lines cut, so a bad
line never fails the read; the header and bad keys are left to the
operators' own checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FIELD_COUNT = 60
# Positions of the fields the delay jobs use, in an on-time export line.
POSITIONS = {
    "year": 0,
    "month": 2,
    "day_of_month": 3,
    "origin": 14,
    "dest": 23,
    "crs_dep_time": 29,
    "crs_arr_time": 40,
    "weather_delay": 57,
}

_RAW = StructType([StructField(f"f{i}", StringType()) for i in range(FIELD_COUNT)])


def read_ontime_csv(spark: SparkSession, path: str) -> DataFrame:
    """On-time export lines as ``(source_file, line_no, year, month, day_of_month, origin, dest,
    crs_dep_time, crs_arr_time, weather_delay)``.

    Date fields are parsed to int (null when not a number); the rest stay
    text.  A split CSV scan does not know line numbers, so ``line_no`` is null.
    """
    raw = (
        spark.read.schema(_RAW)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    cols = []
    for name, pos in POSITIONS.items():
        c = F.col(f"f{pos}")
        if name in ("year", "month", "day_of_month"):
            c = F.trim(c).try_cast("int")
        cols.append(c.alias(name))
    return raw.select(
        F.col("_metadata.file_path").alias("source_file"), F.lit(None).cast("bigint").alias("line_no"), *cols
    )
