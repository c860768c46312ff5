"""Loading tables: replace whole with a way back, or replace only some partitions.

A replaceable table is a catalog view over one immutable version of the data, a
folder of Parquet files. ``replace_table`` writes a new version beside the old
one, checks the stored row count against the rows sent, and then points the view
at it. That last step is a single catalog update, which switches rows, columns
and types together; whatever fails before or in it leaves the previous version
in place and readable.

The view also lists the versions before it, newest first, so a bad load can be
undone with ``restore_version``. Of the earlier versions the newest
``KEPT_VERSIONS`` stay listed. Older ones are deleted if the running application
wrote them; what other applications wrote is left to the storage's own clean-up
and only named in the log.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from contextlib import contextmanager
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

KEPT_VERSIONS = 10
_HISTORY = "salesframe.versions"
_written_here: set[str] = set()
log = logging.getLogger("salesframe.sinks")


class LoadAuditError(RuntimeError):
    """The stored row count differs from the number of rows sent."""


class NoEarlierVersionError(LookupError):
    """The table has no earlier version to go back to."""


@dataclass
class LoadReport:
    table: str
    location: str
    rows_sent: int
    rows_stored: int
    metrics: dict


@dataclass(frozen=True)
class Version:
    """One stored version of a table."""
    path: str
    rows: int
    stored_at: str


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_exists(spark, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_versions(spark, table: str) -> list[Version]:
    """The versions of a table, newest first; the first is what readers see. None for other tables."""
    if not table_exists(spark, table):
        return []
    kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quote(table)}").collect()}
    return [Version(**v) for v in json.loads(kept.get(_HISTORY, "[]"))]


def _switch(spark, table: str, versions: list[Version]) -> None:
    """Make the first version the table, in one catalog update."""
    history = json.dumps([asdict(v) for v in versions])
    path = versions[0].path.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(table)} TBLPROPERTIES ({_literal(_HISTORY)} = {_literal(history)}) "
              f"AS SELECT * FROM parquet.`{path}`")


def _forget(spark, table: str, versions: list[Version]) -> None:
    """Delete versions that are no longer listed, as far as this application wrote them."""
    for version in versions:
        if version.path in _written_here:
            path = spark._jvm.org.apache.hadoop.fs.Path(version.path)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            _written_here.discard(version.path)
        else:
            log.info("%s no longer lists %s, which another application wrote", table, version.path)


def replace_table(df: DataFrame, table: str, location: str, metrics: dict | None = None,
                  database_location: str | None = None) -> LoadReport:
    """Replace ``table`` (``db.name``) with ``df``: its rows, columns and types.

    Creates the database if absent, at ``database_location`` when given
    (otherwise under the session's warehouse). The data goes to a fresh version folder
    under ``location``; ``metrics`` are extra named aggregate Columns
    observed during the same write (for example rows without a ship mode).
    Raises ``LoadAuditError`` if the stored count differs from the count
    sent, leaving the previous version as the table.

    A plain table under that name, made by other means, is kept as
    ``<name>_before_<time>``. For that one switch there is a short moment
    without a table; if it fails, the old name is restored.
    """
    spark = df.sparkSession
    database = table.split(".")[0] if "." in table else None
    if database:
        where = f" LOCATION '{database_location}'" if database_location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")
    now = dt.datetime.now(dt.timezone.utc)
    path = f"{location.rstrip('/')}/_v{now:%Y%m%dT%H%M%S}_{uuid.uuid4().hex[:8]}"
    obs = Observation("load")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows_sent"),
                          *[c.alias(n) for n, c in (metrics or {}).items()])
    observed.write.mode("errorifexists").parquet(path)
    _written_here.add(path)
    seen = obs.get
    sent = int(seen["rows_sent"])
    stored = spark.read.parquet(path).count()
    if stored != sent:
        raise LoadAuditError(f"{table}: sent {sent} rows but {stored} are stored in {path}")
    versions = [Version(path, stored, now.isoformat(timespec="seconds")), *table_versions(spark, table)]
    if table_exists(spark, table) and len(versions) == 1:
        _replace_plain_table(spark, table, versions, f"{table}_before_{now:%Y%m%dt%H%M%S}")
    else:
        _switch(spark, table, versions[:KEPT_VERSIONS + 1])
    _forget(spark, table, versions[KEPT_VERSIONS + 1:])
    return LoadReport(table, path, sent, stored, {k: v for k, v in seen.items() if k != "rows_sent"})


def _replace_plain_table(spark, table: str, versions: list[Version], aside: str) -> None:
    spark.sql(f"ALTER TABLE {_quote(table)} RENAME TO {_quote(aside)}")
    try:
        _switch(spark, table, versions)
    except Exception:
        spark.sql(f"ALTER TABLE {_quote(aside)} RENAME TO {_quote(table)}")
        raise


def restore_version(spark, table: str, path: str | None = None) -> Version:
    """Make an earlier version the table again, by default the one that the latest load replaced.

    The versions after it are forgotten, as if their loads had never run. The
    stored rows are counted first: if the version is gone or incomplete, this
    fails and the current table stays.
    """
    versions = table_versions(spark, table)
    paths = [v.path for v in versions]
    back = paths.index(path) if path in paths else 1 if path is None else len(paths)
    if back >= len(versions):
        raise NoEarlierVersionError(f"{table} has no earlier version {path or ''}".rstrip())
    version = versions[back]
    stored = spark.read.parquet(version.path).count()
    if stored != version.rows:
        raise LoadAuditError(f"{table}: {version.path} held {version.rows} rows and now holds {stored}")
    _switch(spark, table, versions[back:])
    _forget(spark, table, versions[:back])
    return version


@contextmanager
def open_partition_files(spark, at_once: int = 16):
    """Let each task write to the files of several partitions at once.

    Otherwise a task first sorts all its rows by partition, in memory. Only rows of
    partitions beyond ``at_once`` are still sorted.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, at_once)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds rows for."""
    with open_partition_files(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(*partition_by).format("parquet").save(path))
