"""Odd input that must not be loaded wrongly, stop other input, or vanish."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F
from salesframe.plans.files import IngestPaths, ingest_csv_files
from salesframe.plans.quality import derived_value_audit, normal_form
from salesframe.schema import RAW_COLUMNS
from salesframe.sources.sinks import replace_table
from salesframe.sources.tables import read_or_empty
from salesframe.streaming.feed import classify

# An invented order line; the second one's discount does not fit the stored type.
LINE = dict(zip(RAW_COLUMNS, ["1", "2023-01-02", "First Class", "Consumer", "United States", "Arvale", "Ohio", "43001",
                              "East", "Furniture", "Chairs", "FU-CH-1", "10", "20", "1", "5"], strict=True))
OVERSIZED = LINE | {"list_price": "99999999", "discount_percent": "1000"}
SCHEMA = ", ".join(f"{c} string" for c in RAW_COLUMNS)


def raw(spark, *lines):
    return spark.createDataFrame([tuple(line.values()) for line in lines], SCHEMA)


def csv_text(*lines, header=RAW_COLUMNS):
    return "\n".join([",".join(header), *(",".join(line.values()) for line in lines)])


@pytest.fixture
def ingest(spark, tmp_path):
    paths = IngestPaths(*(f"{tmp_path}/{name}" for name in ("target", "rejects", "ledger")))

    def run(*contents):
        now = dt.datetime(2024, 1, 1)
        files = spark.createDataFrame([(k, f"{k}.csv", now, c) for k, c in enumerate(contents)],
                                      "file_id long, file_name string, landed_at timestamp, content string")
        ingest_csv_files(files, paths)
        return [{r["file_id"]: r for r in spark.read.parquet(p).collect()} for p in
                (paths.target, paths.rejects, paths.ledger)]

    return paths, run


def test_one_bad_file_does_not_stop_the_others(ingest):
    _, run = ingest
    unclosed = csv_text(LINE).replace("Arvale", '"Arvale' + "x" * 200_000)
    target, rejects, ledger = run(csv_text(LINE), unclosed, csv_text(OVERSIZED), csv_text())
    assert set(target) == {0} and set(rejects) == {1, 2}
    assert {k: r["rows_written"] for k, r in ledger.items()} == {0: 1, 3: 0}


def test_rerun_completes_the_ledger_of_a_stopped_run(spark, ingest):
    paths, run = ingest
    run(csv_text(LINE, LINE))
    stopped = IngestPaths(paths.target, paths.rejects, f"{paths.ledger}_new")
    ingest_csv_files(spark.createDataFrame([(0, csv_text(LINE, LINE))], "file_id long, content string"), stopped)
    assert [r["rows_written"] for r in spark.read.parquet(stopped.ledger).collect()] == [2]
    assert spark.read.parquet(paths.target).count() == 2


def test_replacing_a_table_replaces_its_columns(spark, tmp_path):
    table = f"t_{uuid.uuid4().hex}"
    replace_table(spark.range(3).toDF("a"), table, str(tmp_path))
    replace_table(spark.range(2).selectExpr("id as b", "cast(id as string) as a"), table, str(tmp_path))
    assert spark.table(table).columns == ["b", "a"] and spark.table(table).count() == 2


def test_only_a_missing_path_reads_as_empty(spark, tmp_path):
    schema = spark.range(0).schema
    assert read_or_empty(spark, f"{tmp_path}/none", schema).count() == 0
    with pytest.raises(Exception, match="nosuch|scheme|FileSystem"):
        read_or_empty(spark, "nosuch://host/path", schema).count()


def test_normal_form_lowers_letter_by_letter(spark):
    made = spark.createDataFrame([("ΟΔΟΣ",), ("İ x",), (" A   b ",)], "v string")
    assert [r[0] for r in made.select(normal_form(F.col("v"))).collect()] == ["οδοσ", "i x", "a b"]
