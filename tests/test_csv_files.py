"""Landed CSV files: the full scan, the fixed scan and the once-only ingest."""

from __future__ import annotations

import io

import pandas as pd
from salesframe.plans import files as FL
from salesframe.schema import RAW_COLUMNS, RAW_HEADERS, SHIP_MODE_PLACEHOLDERS
from salesframe.sources.csv_text import parse_csv_files, scan_csv_files, scan_csv_fixed
from salesframe.sources.tables import read_table
from tests.compare import assert_same, spark_rows


def python_fixed(files_pdf):
    out = []
    for fid, content in zip(files_pdf.file_id, files_pdf.content):
        text = content[1:] if content.startswith("﻿") else content
        lines = text.replace("\r\n", "\n").split("\n")
        header = lines[0].split(",")[:16]
        if sorted(header) != sorted(RAW_HEADERS):
            continue
        body = [ln for ln in lines[1:] if ln != ""]
        for i, ln in enumerate(body, start=1):
            fields = ln.split(",")
            row = {}
            for k, h in enumerate(header):
                row[h] = fields[k] if k < len(fields) else None
            cells = [row[h] for h in RAW_HEADERS]
            sm = RAW_COLUMNS.index("ship_mode")
            if cells[sm] in SHIP_MODE_PLACEHOLDERS:
                cells[sm] = None
            out.append((int(fid), i) + tuple(cells))
    return out


def test_fixed_scan_matches_line_splitting(spark, data_dir):
    files = read_table(spark, data_dir, "extract_files")
    expected = python_fixed(files.toPandas())
    assert_same(spark_rows(scan_csv_fixed(files)), expected)


# Made-up landed files: reordered and padded headers with an extra column,
# CRLF with a byte-order mark, a quoted line break and doubled quotes, a file
# missing a column, and a file with an impossible date.
GOOD = ("Order Id,Order Date,Ship Mode,Segment,Country,City,State,Postal Code,Region,Category,"
        "Sub Category,Product Id,cost price,List Price,Quantity,Discount Percent\n"
        "1,2023-01-05,Same Day,Consumer,United States,\"Troy, \"\"North\"\"\",New York,00123,East,"
        "Furniture,Chairs,P1,10,20,1,5\n"
        "2,2023-1-6,unknown,Consumer,United States,\"Two\nLines\",Ohio,44101,East,Furniture,Chairs,P2,5,10,2,0\n")
REORDERED = ("  quantity , Product Id,Order Id,Order Date,Ship Mode,Segment,Country,City,State,Postal Code,"
             "Region,Category,Sub Category,cost price,List Price,Discount Percent,Notes\r\n"
             "3,P3,7,2023-02-01,First Class,Corporate,United States,Austin,Texas,73301,South,Technology,"
             "Phones,50,80,2,note\r\n")
MISSING = "Order Id,Order Date\n1,2023-01-01\n"
BAD_DATE = GOOD.replace("2023-1-6", "2023-02-30")


def made_up_files(spark):
    return spark.createDataFrame(
        [(1, GOOD), (2, "﻿" + REORDERED), (3, MISSING), (4, BAD_DATE)], "file_id bigint, content string")


def test_scan_handles_quotes_order_and_bom(spark):
    rows = {(r.file_id, r.line_number): r for r in scan_csv_files(made_up_files(spark)).collect()}
    assert rows[(1, 1)].city == 'Troy, "North"'
    assert rows[(1, 1)].postal_code == "00123"
    assert rows[(1, 2)].city == "Two\nLines" and rows[(1, 2)].ship_mode is None
    assert rows[(2, 1)].quantity == "3" and rows[(2, 1)].product_id == "P3" and rows[(2, 1)].order_id == "7"
    assert not any(fid == 3 for fid, _ in rows)


def test_ingest_rejects_whole_files_and_never_loads_twice(spark, tmp_path):
    paths = FL.IngestPaths(str(tmp_path / "t"), str(tmp_path / "r"), str(tmp_path / "l"))
    first = FL.ingest_csv_files(made_up_files(spark), paths)
    assert first == {"files_loaded": 2, "rows_loaded": 3}
    again = FL.ingest_csv_files(made_up_files(spark), paths)
    assert again == {"files_loaded": 0, "rows_loaded": 0}
    loaded = FL.read_ingested(spark, paths)
    assert sorted(r.file_id for r in loaded.collect()) == [1, 1, 2]
    reasons = {r.file_id: r.reason for r in spark.read.parquet(paths.rejects).collect()}
    assert set(reasons) == {3, 4}
    assert "order_date" in reasons[4] and "missing" in reasons[3]
    written = {r.file_id: r.rows_written for r in spark.read.parquet(paths.ledger).collect()}
    assert written == {1: 2, 2: 1}


def test_fixed_scan_keeps_quotes_and_splits_every_line(spark):
    header = ",".join(RAW_HEADERS[::-1])
    # Made-up file: reversed header order, CRLF endings, a byte-order mark,
    # a quoted comma, a short record, an extra field and an empty record.
    body = [
        ",".join(["0", "1", "20", "10", "P1", "Chairs", "Furniture", "East", "00123", "Ohio",
                  '"Troy', ' North"', "United States", "Consumer", "unknown", "2023-01-05", "9"][:16]),
        "5,1",
        ",".join(["1"] * 17),
        "",
    ]
    content = "﻿" + header + "\r\n" + "\r\n".join(body) + "\r\n"
    bad_header = "order id," + ",".join(RAW_HEADERS[1:]) + "\n1,2\n"
    files = spark.createDataFrame([(1, content), (2, bad_header)], "file_id bigint, content string")
    rows = {r.line_number: r for r in scan_csv_fixed(files).collect()}
    assert sorted(rows) == [1, 2, 3]
    assert all(r.file_id == 1 for r in rows.values())
    # Field k goes to the column named by header field k, quotes kept as text.
    assert rows[1].discount_percent == "0" and rows[1].state == "Ohio" and rows[1].postal_code == "00123"
    assert rows[1].city == '"Troy' and rows[1].country == ' North"'
    assert rows[2].discount_percent == "5" and rows[2].quantity == "1" and rows[2].order_id is None
    assert rows[3].order_id == "1"


def test_more_text_is_parsed_by_more_tasks(spark):
    # Made-up files of 2 MB each, without any of the columns.
    files = spark.range(40).selectExpr("id AS file_id", "repeat('x', 2000000) AS content")
    parsed = parse_csv_files(files)
    assert parsed.rdd.getNumPartitions() == 10 > spark.sparkContext.defaultParallelism
    assert parsed.count() == 40
