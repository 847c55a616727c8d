"""Reading raw on-time export lines by field position."""

from __future__ import annotations

from conftest import rows_of

from tarmac.operators import flights
from tarmac.sources.ontime_csv import POSITIONS, read_ontime_csv


def _line(values: dict) -> str:
    fields = [""] * 60
    for name, value in values.items():
        fields[POSITIONS[name]] = value
    fields[15] = '"Boston, MA"'
    return ",".join(fields)


def test_positions_quotes_header_and_short_lines(spark, scratch_dir):
    # Made-up export lines: a header, two flights and a short line.
    header = _line({"year": "Year", "month": "Month", "day_of_month": "DayofMonth", "origin": "Origin", "dest": "Dest",
                    "crs_dep_time": "CRSDepTime", "crs_arr_time": "CRSArrTime", "weather_delay": "WeatherDelay"})
    lines = [
        header,
        _line({"year": "2008", "month": "1", "day_of_month": "1", "origin": "BOS", "dest": "JFK",
               "crs_dep_time": "0905", "crs_arr_time": "1010", "weather_delay": "30.00"}),
        _line({"year": "2008", "month": "1", "day_of_month": "1", "origin": "JFK", "dest": "BOS",
               "crs_dep_time": "1000", "crs_arr_time": "1145", "weather_delay": ""}),
        "2008,,1,1,short",
    ]
    path = f"{scratch_dir}/ontime.csv"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    df = read_ontime_csv(spark, path)
    got = rows_of(df, "year", "origin", "dest", "crs_dep_time", "weather_delay")
    assert (2008, "BOS", "JFK", "0905", "30.00") in got
    assert (None, "Origin", "Dest", "CRSDepTime", "WeatherDelay") in got
    assert len(got) == 4
    assert rows_of(flights.airport_list(df), "airport") == [("BOS",), ("JFK",)]
    series = rows_of(flights.hourly_delay(flights.delay_events(df)), "hour", "airport", "mean_delay")
    assert series == [(9, "BOS", 30.0), (10, "JFK", 15.0), (11, "BOS", 0.0)]
