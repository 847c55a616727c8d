"""On-time export files delivered as numbered lines of text.

A record is comma-separated; a field in double quotes may hold commas, line
breaks and doubled quotes, so a record can run over several lines.  A line
starts a record exactly when an even number of quotes stands before it in its
file.  Files are cut into blocks of lines: quotes are counted within each
block, and only one row per block is needed to know what goes on from one
block to the next.  So one very long file is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import finite_or_zero, is_header_line, parse_int_text, parse_number

BLOCK_LINES = 10_000
FIELD_COUNT = 62
_FIELDS = ", ".join(f"f{i} string" for i in range(FIELD_COUNT))


def csv_records(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Whole records of ``lines`` (``source_file``, ``line_no``, ``line``).

    Columns: ``source_file``, ``line_no`` (of the record's first line) and
    ``record``, its lines joined by line feeds.  A carriage return that ends a
    line is dropped.  An empty line outside quotes is a record of its own.
    """
    block = ["source_file", "block"]
    text = F.regexp_replace("line", "\r$", "")
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    so_far = Window.partitionBy(*block).orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.select(
        "source_file",
        F.floor(F.col("line_no") / block_lines).alias("block"),
        "line_no",
        text.alias("line"),
        (quotes % 2).alias("odd"),
    ).withColumn("odd_before", (F.sum("odd").over(so_far) - F.col("odd")) % 2)

    # Per block: the last line that starts a record if the block begins outside or inside quotes.
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = (
        counted.groupBy(*block)
        .agg(
            F.sum("odd").alias("odd"),
            F.max(F.when(F.col("odd_before") == 0, F.col("line_no"))).alias("outside"),
            F.max(F.when(F.col("odd_before") == 1, F.col("line_no"))).alias("inside"),
        )
        .withColumn("quoted", F.coalesce(F.sum("odd").over(earlier), F.lit(0)) % 2)
        .withColumn("last_start", F.when(F.col("quoted") == 0, F.col("outside")).otherwise(F.col("inside")))
        .select(*block, "quoted", F.last("last_start", ignorenulls=True).over(earlier).alias("open"))
    )
    placed = counted.join(begins, block).withColumn("starts", F.col("odd_before") == F.col("quoted"))
    complete = placed.where(F.col("starts") & (F.col("odd") == 0)).select(
        "source_file", "line_no", F.col("line").alias("record")
    )
    first = F.coalesce(F.last(F.when(F.col("starts"), F.col("line_no")), ignorenulls=True).over(so_far), F.col("open"))
    parts = placed.withColumn("first", first).where(~F.col("starts") | (F.col("odd") == 1))
    joined = parts.groupBy("source_file", F.col("first").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no").alias("at"), "line"))).alias("parts")
    )
    return complete.unionByName(
        joined.select("source_file", "line_no", F.array_join(F.col("parts.line"), "\n").alias("record"))
    )


def _text(name: str) -> Column:
    return F.when(F.col(name) != "", F.col(name))


def typed_flights(records: DataFrame) -> DataFrame:
    """Fields of every record of ``csv_records`` that is no title, with ``usable`` telling flights from others.

    A flight has integers as year, month, day and scheduled departure.  The
    arrival is null if it is no integer, the weather delay 0 if it is no
    finite number, and an empty code is null.
    """
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "maxCharsPerColumn": "-1"}
    fields = records.select("source_file", "line_no", "record", F.from_csv("record", _FIELDS, options).alias("f"))
    fields = fields.select("source_file", "line_no", "record", "f.*").where(~is_header_line("f14", "f23"))
    numbers = {"year": "f0", "month": "f2", "day": "f3", "crs_dep_time": "f29"}
    parsed = fields.select(
        "source_file",
        *[parse_int_text(numbers[c]).alias(c) for c in ("year", "month", "day")],
        _text("f14").alias("origin"),
        _text("f23").alias("dest"),
        parse_int_text("f29").alias("crs_dep_time"),
        parse_int_text("f40").alias("crs_arr_time"),
        finite_or_zero(parse_number("f57")).alias("weather_delay"),
        "line_no",
        "record",
    )
    usable = F.lit(True)
    for name in numbers:
        usable = usable & F.col(name).isNotNull()
    return parsed.withColumn("usable", usable)
