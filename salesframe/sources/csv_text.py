"""CSV files held as text: one table row per landed file.

``scan_csv_files`` reads each file with full CSV quoting (quoted commas,
line breaks and doubled quotes), binds the sixteen raw columns by
normalized header name whatever their order, and turns missing-value tokens
into NULL. Parsing one file's text is a small per-file helper run in Arrow
batches with ``mapInPandas``; files are spread over tasks by Spark, and
everything after the split into cells runs as Spark expressions.

``scan_csv_fixed`` is the dashboard tool's simpler read: one record per
physical line, quotes kept as ordinary characters, headers matched exactly.
It is pure Spark array work.
"""

from __future__ import annotations

import csv
import io
import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.functions.cells import null_if_token
from salesframe.operators.cleaning import normalize_header
from salesframe.schema import (RAW_COLUMNS, RAW_HEADERS, SHIP_MODE_PLACEHOLDERS)

BOM = "﻿"

PARSED_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType()),
     T.StructField("line_number", T.IntegerType()),
     T.StructField("missing_columns", T.ArrayType(T.StringType()))]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])


# Records of one file handed back per output batch, so a very large file is
# emitted in pieces rather than held whole as rows.
RECORDS_PER_CHUNK = 10_000
# Text that one task parses, on average.
BYTES_PER_TASK = 8_000_000


def _parse_file(file_id: int, content: str):
    """Chunks of records of one file bound to the raw columns, or one row naming missing columns."""
    if content.startswith(BOM):
        content = content[1:]
    # An unclosed quote makes one cell of all that follows; the length rules judge it.
    csv.field_size_limit(2**31 - 1)
    records = csv.reader(io.StringIO(content, newline=""))
    header = next(records, None) or []
    names = [normalize_header(h) for h in header]
    position = {}
    for i, n in enumerate(names):
        position.setdefault(n, i)
    missing = [c for c in RAW_COLUMNS if c not in position]
    if missing:
        yield [(file_id, None, missing) + (None,) * len(RAW_COLUMNS)]
        return
    idx = [position[c] for c in RAW_COLUMNS]
    chunk = []
    line = 0
    for rec in records:
        if not rec:
            continue
        line += 1
        chunk.append((file_id, line, None) + tuple(rec[i] if i < len(rec) else None for i in idx))
        if len(chunk) >= RECORDS_PER_CHUNK:
            yield chunk
            chunk = []
    if chunk:
        yield chunk


def _parse_batches(batches):
    """Parse each file of each Arrow batch; emit its rows in chunks."""
    cols = [f.name for f in PARSED_SCHEMA.fields]
    for pdf in batches:
        for fid, content in zip(pdf["file_id"], pdf["content"]):
            for chunk in _parse_file(int(fid), content or ""):
                yield pd.DataFrame.from_records(chunk, columns=cols)


def parse_csv_files(files: DataFrame) -> DataFrame:
    """Every data record of every file, cells as text, bound by header name.

    ``files`` has ``file_id`` and ``content``. A file whose header lacks a
    required column gives one row with ``line_number`` NULL and
    ``missing_columns`` listing them; other rows have ``missing_columns``
    NULL. Blank lines are skipped and not counted.
    """
    files = files.select("file_id", "content")
    # A small table of large text cells can sit in a single split; spread the
    # files over the cluster so they are parsed in parallel. Python may be handed all
    # files of a task at once, so more text makes more tasks, not larger ones.
    size = files.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BYTES_PER_TASK))
    files = files.repartition(tasks, "file_id")
    return files.mapInPandas(_parse_batches, PARSED_SCHEMA)


def scan_csv_files(files: DataFrame) -> DataFrame:
    """Text cells of every landed file that has all sixteen columns; tokens become NULL."""
    parsed = parse_csv_files(files).where(F.col("missing_columns").isNull())
    return parsed.select("file_id", "line_number",
                         *[null_if_token(F.col(c)).alias(c) for c in RAW_COLUMNS])


def scan_csv_fixed(files: DataFrame) -> DataFrame:
    """The fixed read: LF or CRLF ends a record, fields split at every comma.

    Only files whose first sixteen header fields are exactly the expected
    spellings, in any order, give rows. Field k of a record goes to the
    column named by header field k; missing fields are NULL and fields past
    the sixteenth are dropped. Only the two ship-mode placeholders become
    NULL. Empty records are skipped and not counted.
    """
    content = F.regexp_replace(F.col("content"), "^" + BOM, "")
    lines = files.select("file_id", F.split(content, "\r?\n").alias("_lines"))
    header = F.slice(F.split(F.col("_lines")[0], ",", -1), 1, 16)
    expected = F.array(*[F.lit(h) for h in sorted(RAW_HEADERS)])
    readable = lines.where(F.array_sort(header) == expected)
    body = F.filter(F.slice(F.col("_lines"), 2, 1 << 30), lambda x: x != "")
    records = readable.select("file_id", header.alias("_header"),
                              F.posexplode(body).alias("_pos", "_line"))
    fields = F.split(F.col("_line"), ",", -1)
    cells = {}
    for name, spelling in zip(RAW_COLUMNS, RAW_HEADERS):
        k = F.array_position(F.col("_header"), spelling).cast("int")
        cells[name] = F.try_element_at(fields, k)
    cells["ship_mode"] = null_if_token(cells["ship_mode"], SHIP_MODE_PLACEHOLDERS)
    return records.select("file_id", (F.col("_pos") + 1).cast("int").alias("line_number"),
                          *[cells[c].alias(c) for c in RAW_COLUMNS])
