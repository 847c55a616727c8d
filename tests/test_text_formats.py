"""Round trips through the headerless text formats, including blank-sensitive codes."""

from __future__ import annotations

import pytest
from conftest import rows_of
from pyspark.errors import AnalysisException

from tarmac.sources.text import (
    MATRIX_SCHEMA,
    SERIES_SCHEMA,
    TERMS_SCHEMA,
    read_codes_text,
    read_csv_text,
    read_matrix_text,
    read_ordered_codes_text,
    read_series_text,
    write_csv_text,
    write_lines,
)


def test_series_round_trip_keeps_blanks_and_exact_doubles(spark, scratch_dir):
    rows = [(2008, 1, 1, 9, "BOS", 15.0), (2008, 1, 1, 24, "CLK ", 1 / 3), (2007, 12, 31, 0, " ZLB", 1.0e7), (2008, 2, 3, 4, "", 2.5)]
    df = spark.createDataFrame(rows, SERIES_SCHEMA)
    write_csv_text(df, f"{scratch_dir}/series")
    back = read_csv_text(spark, f"{scratch_dir}/series", SERIES_SCHEMA)
    cols = [f.name for f in SERIES_SCHEMA]
    got = rows_of(back, *cols)
    assert (2008, 1, 1, 24, "CLK ", 1 / 3) in got
    assert (2007, 12, 31, 0, " ZLB", 1.0e7) in got
    assert (2008, 1, 1, 9, "BOS", 15.0) in got


def test_terms_and_matrix_round_trip(spark, scratch_dir):
    terms = spark.createDataFrame([(2008, 1, 1, 11, "JFK", "ORD", 156.25)], TERMS_SCHEMA)
    write_csv_text(terms, f"{scratch_dir}/terms")
    assert rows_of(read_csv_text(spark, f"{scratch_dir}/terms", TERMS_SCHEMA), "a", "b", "sq_diff") == [("JFK", "ORD", 156.25)]
    matrix = spark.createDataFrame([("BOS", "ORD", 206.0 ** 0.5)], MATRIX_SCHEMA)
    write_csv_text(matrix, f"{scratch_dir}/matrix")
    assert rows_of(read_csv_text(spark, f"{scratch_dir}/matrix", MATRIX_SCHEMA), "a", "b", "distance") == [("BOS", "ORD", 206.0 ** 0.5)]


def test_writers_refuse_an_existing_folder(spark, scratch_dir):
    df = spark.createDataFrame([("BOS",)], "airport string")
    write_lines(df, "airport", f"{scratch_dir}/codes")
    with pytest.raises(AnalysisException):
        write_lines(df, "airport", f"{scratch_dir}/codes")
    with pytest.raises(AnalysisException):
        write_csv_text(df, f"{scratch_dir}/codes")


def test_code_files_drop_line_breaks_empty_lines_and_repeats(spark, scratch_dir):
    lines = spark.createDataFrame([("BOS\r",), ("",), ("JFK",), ("BOS",), (" ZLB ",), ("bos",)], "line string")
    write_lines(lines, "line", f"{scratch_dir}/codes")
    got = rows_of(read_codes_text(spark, f"{scratch_dir}/codes"), "code")
    assert got == [(" ZLB ",), ("BOS",), ("JFK",), ("bos",)]


def test_ordered_codes_keep_line_order(spark, scratch_dir):
    meds = spark.createDataFrame([("PBN",), ("UID",), ("",), ("RXA",)], "medoid string")
    write_lines(meds, "medoid", f"{scratch_dir}/medoids", single_file=True)
    got = [tuple(r) for r in read_ordered_codes_text(spark, f"{scratch_dir}/medoids").orderBy("pos").collect()]
    assert got == [(1, "PBN"), (2, "UID"), (3, "RXA")]


def test_series_and_matrix_readers_fold_repeated_keys(spark, scratch_dir):
    with open(f"{scratch_dir}/series.csv", "w") as f:
        f.write("2008,1,1,9,BOS,15.0\n2008,1,1,9,BOS,3.0\n2008,1,1,9,JFK,1.0\nbad line\n")
    series = read_series_text(spark, f"{scratch_dir}/series.csv")
    assert rows_of(series, "airport", "mean_delay") == [("BOS", 15.0), ("JFK", 1.0)]
    with open(f"{scratch_dir}/matrix.csv", "w") as f:
        f.write("BOS,ORD,10.0\nORD,BOS,12.5\nJFK,JFK,0.0\nBOS,JFK,3.0\n")
    matrix = read_matrix_text(spark, f"{scratch_dir}/matrix.csv")
    assert rows_of(matrix, "a", "b", "distance") == [("BOS", "JFK", 3.0), ("BOS", "ORD", 12.5)]


def test_cluster_line_files_feed_the_cluster_members(spark, scratch_dir):
    from tarmac.operators.codes import cluster_members
    from tarmac.sources.text import read_cluster_lines_text

    with open(f"{scratch_dir}/clusters.txt", "w") as f:
        f.write("A,B,C\r\n\nD, E,\nA,B,C\n")
    lines = read_cluster_lines_text(spark, f"{scratch_dir}/clusters.txt")
    got = rows_of(cluster_members(lines), "cluster", "member")
    assert got == [("A,B,C", "A"), ("A,B,C", "B"), ("A,B,C", "C"), ("D, E,", " E"), ("D, E,", "D")]


def test_series_export_orders_rows_within_each_file(spark, scratch_dir):
    import glob

    from conftest import data_root

    from tarmac.plans.series_jobs import series_text_export

    out = f"{scratch_dir}/export"
    lines = series_text_export(spark, f"{data_root()}/sf0.001", out)
    files = sorted(glob.glob(f"{out}/part-*"))
    assert files
    total = 0
    for path in files:
        with open(path) as f:
            rows = [line.rstrip("\n").split(",") for line in f if line.strip()]
        total += len(rows)
        keys = [(int(y), int(m), -int(d), code, -int(h)) for y, m, d, h, code, _ in rows]
        assert keys == sorted(keys), path
    assert total == lines.count()
    assert all(len(r.line.split(",")) == 6 for r in lines.collect())
