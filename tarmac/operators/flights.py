"""Operators over raw flight lines: airport codes, delay events, hourly series and line hygiene.

A flight line gives up to two delay events: a departure at the origin in the
scheduled departure hour and an arrival at the destination in the scheduled
arrival hour, both on the flight date and both carrying the flight's weather
delay.  The hourly series is the mean delay of the events per airport and
hour slot ``(year, month, day, hour)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import (
    hour_bucket,
    is_header_line,
    mean_parts,
    parse_delay,
    parse_int_text,
    parse_number,
    truncated_units,
)

SLOT = ["year", "month", "day", "hour"]
LINE_KEY = ["source_file", "line_no"]
# Version order of a flight's lines: later load first, then the larger file name and line number.
VERSION_ORDER = ["ingested_at", "source_file", "line_no"]
# Columns of a line that its delay events are made from, besides LINE_KEY.
EVENT_COLUMNS = ["year", "month", "day_of_month", "origin", "dest", "crs_dep_time", "crs_arr_time", "weather_delay"]


def without_headers(flights: DataFrame) -> DataFrame:
    """Drop embedded header lines (origin 'origin' or dest 'dest', any case)."""
    return flights.where(~is_header_line("origin", "dest"))


def endpoint_codes(flights: DataFrame, keep_empty: bool = False) -> DataFrame:
    """One row per endpoint of every non-header line: ``(code)``; nulls dropped."""
    codes = without_headers(flights).select(F.explode(F.array("origin", "dest")).alias("code"))
    codes = codes.where(F.col("code").isNotNull())
    return codes if keep_empty else codes.where(F.col("code") != "")


def airport_list(flights: DataFrame) -> DataFrame:
    """Every code seen as origin or destination, once, exactly as written: ``(airport)``."""
    return endpoint_codes(flights).select(F.col("code").alias("airport")).distinct()


def delay_events(flights: DataFrame) -> DataFrame:
    """Unpivot each line into its departure and arrival delay events.

    A line needs a year, month, day and a parsable departure time; otherwise
    it gives no event.  The arrival event also needs a parsable arrival time
    and keeps the flight date (no roll-over past midnight; hour 24 stays).
    Events with a null or empty airport code are dropped.

    Columns: source_file, line_no, kind, year, month, day, hour, airport, delay.
    """
    dep = parse_int_text("crs_dep_time")
    arr = parse_int_text("crs_arr_time")
    valid = (
        F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day_of_month").isNotNull() & dep.isNotNull()
    )
    events = F.array(
        F.struct(F.lit("dep").alias("kind"), hour_bucket(dep).alias("hour"), F.col("origin").alias("airport")),
        F.struct(F.lit("arr").alias("kind"), hour_bucket(arr).alias("hour"), F.col("dest").alias("airport")),
    )
    exploded = flights.where(valid).select(
        "source_file",
        "line_no",
        F.col("year"),
        F.col("month"),
        F.col("day_of_month").alias("day"),
        parse_delay("weather_delay").alias("delay"),
        F.explode(events).alias("e"),
    )
    return exploded.where(
        F.col("e.hour").isNotNull() & F.col("e.airport").isNotNull() & (F.col("e.airport") != "")
    ).select(
        "source_file",
        "line_no",
        F.col("e.kind").alias("kind"),
        "year",
        "month",
        "day",
        F.col("e.hour").alias("hour"),
        F.col("e.airport").alias("airport"),
        "delay",
    )


def hourly_delay(events: DataFrame, with_parts: bool = False) -> DataFrame:
    """Mean delay per airport and hour slot: ``(year, month, day, hour, airport, mean_delay)``.

    ``with_parts`` adds ``parts``, the sum and the number of events behind each
    mean, from which the distance matrix truncates its terms exactly.
    """
    parts = [mean_parts(F.sum("delay"), F.count("delay")).alias("parts")] if with_parts else []
    return events.groupBy(*SLOT, "airport").agg(F.avg("delay").alias("mean_delay"), *parts)


def hourly_delay_from_flights(flights: DataFrame) -> DataFrame:
    return hourly_delay(delay_events(flights))


def airport_event_counts(events: DataFrame) -> DataFrame:
    """Departures, arrivals, non-zero events and total delay per airport."""
    return events.groupBy("airport").agg(
        F.count_if(F.col("kind") == "dep").alias("departures"),
        F.count_if(F.col("kind") == "arr").alias("arrivals"),
        F.count_if(F.col("delay") != 0).alias("nonzero"),
        F.sum("delay").alias("total_delay"),
    )


def hour_of_day_profile(events: DataFrame) -> DataFrame:
    """Mean delay per airport and hour of day over the whole period."""
    return events.groupBy("airport", "hour").agg(
        F.count(F.lit(1)).alias("events"), F.avg("delay").alias("mean_delay")
    )


def daily_delay(events: DataFrame) -> DataFrame:
    """Events, total and mean delay per airport and day."""
    return (
        events.groupBy("year", "month", "day", "airport")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("delay").alias("total_delay"))
        .withColumn("mean_delay", F.col("total_delay") / F.col("events"))
    )


def monthly_delay(events: DataFrame) -> DataFrame:
    """Events, delayed events, total delay and delayed share per airport and month."""
    return (
        events.groupBy("year", "month", "airport")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("delay") > 0).alias("delayed"),
            F.sum("delay").alias("total_delay"),
        )
        .withColumn("delayed_share", F.col("delayed") / F.col("events"))
    )


def series_sparsity(series: DataFrame) -> DataFrame:
    """Slots, non-zero slots and the sum of truncated squares per airport of a series."""
    return series.groupBy("airport").agg(
        F.count(F.lit(1)).alias("slots"),
        F.count_if(F.col("mean_delay") != 0).alias("nonzero"),
        F.sum(truncated_units(F.col("mean_delay") * F.col("mean_delay"))).alias("squared_sum"),
    )


def top_delay_slots(series: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` airport-hours with the highest mean delay, ranked 1..n.

    Spark plans the ordered limit as a per-partition top-n followed by a
    merge of those, so only ``n`` rows per partition move.
    """
    order = [F.col("mean_delay").desc(), *[F.col(c).asc() for c in SLOT], F.col("airport").asc()]
    top = series.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *SLOT, "airport", "mean_delay")


def airport_code_anomalies(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used in non-header lines that are not in ``airports.code``, with line counts.

    The empty code is kept; a line with the code at both ends counts twice.
    """
    codes = endpoint_codes(flights, keep_empty=True)
    known = airports.select(F.col("code"))
    return codes.join(known, "code", "left_anti").groupBy("code").agg(F.count(F.lit(1)).alias("lines"))


def distinct_lines(flights: DataFrame) -> DataFrame:
    """One copy of every raw line: lines sharing ``(source_file, line_no)`` are identical copies."""
    return flights.dropDuplicates(LINE_KEY)


def line_status(flights: DataFrame) -> DataFrame:
    """Status of every distinct raw line: header, bad_key, no_arrival or ok; and whether the delay parsed."""
    bad_key = (
        F.col("year").isNull()
        | F.col("month").isNull()
        | F.col("day_of_month").isNull()
        | parse_int_text("crs_dep_time").isNull()
    )
    status = (
        F.when(is_header_line("origin", "dest"), "header")
        .when(bad_key, "bad_key")
        .when(parse_int_text("crs_arr_time").isNull(), "no_arrival")
        .otherwise("ok")
    )
    parsed = parse_number("weather_delay")
    delay_parsed = parsed.isNotNull() & (F.abs(parsed) != float("inf"))
    return distinct_lines(flights).select(*LINE_KEY, status.alias("status"), delay_parsed.alias("delay_parsed"))


def current_versions(flights: DataFrame) -> DataFrame:
    """Latest delivered line of every flight: one row per non-null ``flight_id``, all columns.

    The top-1-per-flight filter plans as a partial group limit before the
    shuffle, so each task forwards at most one line per flight it saw.
    """
    w = Window.partitionBy("flight_id").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
    ranked = flights.where(F.col("flight_id").isNotNull()).withColumn("_version_rank", F.row_number().over(w))
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


def newer_versions(incoming: DataFrame, held: DataFrame) -> DataFrame:
    """Lines of ``incoming`` whose flight is not in ``held`` or has an older version there; both hold a flight once.

    Of ``held`` only ``flight_id`` and the version columns take part, so whole
    lines stay where ``current_versions`` has put them.
    """
    version = F.struct(*VERSION_ORDER)
    versions = held.select("flight_id", version.alias("_held_version"))
    newer = F.col("_held_version").isNull() | (version > F.col("_held_version"))
    return incoming.join(versions, "flight_id", "left").where(newer).select(*incoming.columns)


def restated_flights(flights: DataFrame) -> DataFrame:
    """Flights with at least two distinct lines, with their first and latest weather-delay text."""
    lines = distinct_lines(flights.where(F.col("flight_id").isNotNull()))
    order = F.struct(*VERSION_ORDER)
    per_flight = lines.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by("weather_delay", order).alias("first_delay"),
        F.max_by("weather_delay", order).alias("latest_delay"),
    )
    return per_flight.where(F.col("versions") >= 2).withColumn(
        "changed", ~F.col("first_delay").eqNullSafe(F.col("latest_delay"))
    )


def duplicate_line_report(flights: DataFrame) -> DataFrame:
    """Per file: line numbers delivered more than once and the number of extra copies."""
    copies = flights.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("copies"))
    per_file = copies.groupBy("source_file").agg(
        F.count_if(F.col("copies") > 1).alias("repeated_lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("extra_copies"),
    )
    return per_file.where(F.col("repeated_lines") > 0)


def late_file_report(flights: DataFrame) -> DataFrame:
    """How late each file loaded relative to the newest flight date it holds.

    ``lag_days`` counts whole days from midnight UTC of ``max_date`` to the
    file's load time.  Header lines hold no flight.
    """
    dated = F.col("flight_date").isNotNull() & ~is_header_line("origin", "dest")
    per_file = flights.groupBy("source_file").agg(
        F.count_distinct(F.when(dated, F.col("line_no"))).alias("flights"),
        F.min(F.when(dated, F.col("flight_date"))).alias("min_date"),
        F.max(F.when(dated, F.col("flight_date"))).alias("max_date"),
        F.max("ingested_at").alias("ingested_at"),
    )
    lag_seconds = F.unix_micros("ingested_at") / 1_000_000 - F.unix_date(F.to_date("max_date")).cast("long") * 86400
    return per_file.withColumn("lag_days", F.floor(lag_seconds / 86400).cast("int"))
