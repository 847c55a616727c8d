"""Headerless comma-separated text and one-item-per-line text.

These are the formats the stages of the chain hand to each other: codes one
per line, hourly series ``year,month,day,hour,airport,mean``, pair terms
``year,month,day,hour,a,b,sq_diff`` and matrix lines ``a,b,distance``.
Writers refuse to overwrite an existing folder, so a rerun into the same
place fails instead of mixing two runs.  Doubles are written with Java's
``Double.toString``, which reads back to the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from tarmac.functions.columns import strip_line_breaks

SLOT_FIELDS = [
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    StructField("day", IntegerType()),
    StructField("hour", IntegerType()),
]

SERIES_SCHEMA = StructType(SLOT_FIELDS + [StructField("airport", StringType()), StructField("mean_delay", DoubleType())])

TERMS_SCHEMA = StructType(
    SLOT_FIELDS + [StructField("a", StringType()), StructField("b", StringType()), StructField("sq_diff", DoubleType())]
)

MATRIX_SCHEMA = StructType(
    [StructField("a", StringType()), StructField("b", StringType()), StructField("distance", DoubleType())]
)


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as headerless comma-separated text; fails if ``path`` exists."""
    (
        df.write.mode("errorifexists")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_text(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headerless comma-separated text with ``schema``.

    Short lines are padded with nulls and long lines are cut, so one bad line
    never fails the read.  Empty fields read as null.  Blanks around fields
    are kept on both sides, since codes are blank-sensitive.
    """
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_lines(df: DataFrame, column: str, path: str, single_file: bool = False) -> None:
    """Write one text line per row from string column ``column``; fails if ``path`` exists.

    ``single_file`` keeps the rows in their current order in one file; use it
    only for outputs whose size is bounded, such as medoid lists.
    """
    out = df.select(F.col(column).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def read_codes_text(spark: SparkSession, path: str, column: str = "code") -> DataFrame:
    """One code per line: CR and LF removed, empty lines dropped, each code once."""
    codes = spark.read.text(path).select(strip_line_breaks("value").alias(column))
    return codes.where(F.col(column) != "").distinct()


def read_ordered_codes_text(spark: SparkSession, path: str) -> DataFrame:
    """An ordered code file such as a medoid list, as ``(pos, medoid)``.

    Each file is read whole so line order survives; ``pos`` is 1-based and
    counts the kept codes.  Only for short files: a medoid list has k lines.
    """
    whole = spark.read.text(path, wholetext=True)
    lines = whole.select(F.posexplode(F.split("value", "\n")).alias("line_no", "line"))
    kept = lines.select("line_no", strip_line_breaks("line").alias("medoid")).where(F.col("medoid") != "")
    w = Window.orderBy("line_no")
    return kept.select(F.row_number().over(w).cast("int").alias("pos"), "medoid")


def read_cluster_lines_text(spark: SparkSession, path: str) -> DataFrame:
    """Cluster member files, one comma-separated member list per line: ``(members)``.

    The raw line, CR and LF removed, is the cluster's label; empty lines are dropped.
    """
    lines = spark.read.text(path).select(strip_line_breaks("value").alias("members"))
    return lines.where(F.col("members") != "")


def read_series_text(spark: SparkSession, path: str) -> DataFrame:
    """An hourly series from text, one value per airport-hour; a repeated row keeps its largest value."""
    rows = read_csv_text(spark, path, SERIES_SCHEMA).where(F.col("airport").isNotNull() & (F.col("airport") != ""))
    keys = ["year", "month", "day", "hour", "airport"]
    return rows.groupBy(*keys).agg(F.max("mean_delay").alias("mean_delay"))


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """A matrix from ``a,b,distance`` text as one distance per unordered pair.

    Text files carry no line order, so a pair written more than once keeps
    its largest distance; self pairs and rows without codes are dropped.
    """
    rows = read_csv_text(spark, path, MATRIX_SCHEMA).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")) & F.col("distance").isNotNull()
    )
    pairs = rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "distance")
    return pairs.groupBy("a", "b").agg(F.max("distance").alias("distance"))
