"""Replacing a stored table: one switch for rows, columns and types, and a way back."""

from __future__ import annotations

import os
import uuid

import pytest
from salesframe.sources import sinks


@pytest.fixture
def table(spark, tmp_path):
    """A table of three rows, its name, and where its versions lie."""
    name = f"t_{uuid.uuid4().hex}"
    sinks.replace_table(spark.range(3).toDF("a"), name, str(tmp_path))
    return name, str(tmp_path)


def other(spark, n=2):
    return spark.range(n).selectExpr("cast(id as string) as b", "id as a")


def test_a_failed_switch_leaves_the_earlier_table(spark, table, monkeypatch):
    name, location = table
    monkeypatch.setattr(sinks, "_literal", lambda text: "(")  # the catalog refuses the statement
    with pytest.raises(Exception, match="PARSE|Syntax"):
        sinks.replace_table(other(spark), name, location)
    assert spark.table(name).columns == ["a"] and spark.table(name).count() == 3


def test_a_plain_table_gets_its_name_back_if_the_switch_fails(spark, tmp_path, monkeypatch):
    name = f"t_{uuid.uuid4().hex}"
    spark.range(4).write.saveAsTable(name)
    with monkeypatch.context() as broken:
        broken.setattr(sinks, "_literal", lambda text: "(")
        with pytest.raises(Exception, match="PARSE|Syntax"):
            sinks.replace_table(other(spark), name, str(tmp_path))
    assert spark.table(name).count() == 4
    sinks.replace_table(other(spark), name, str(tmp_path))
    assert spark.table(name).columns == ["b", "a"]


def test_undoing_a_load_brings_back_rows_columns_and_types(spark, table):
    name, location = table
    before = sinks.table_versions(spark, name)
    sinks.replace_table(other(spark), name, location)
    undone = sinks.table_versions(spark, name)[0].path
    sinks.restore_version(spark, name)
    assert spark.table(name).dtypes == [("a", "bigint")] and spark.table(name).count() == 3
    assert sinks.table_versions(spark, name) == before and not os.path.exists(undone)
    with pytest.raises(sinks.NoEarlierVersionError):
        sinks.restore_version(spark, name)


def test_a_lost_version_is_not_restored(spark, table):
    name, location = table
    sinks.replace_table(other(spark), name, location)
    with pytest.raises(sinks.NoEarlierVersionError):
        sinks.restore_version(spark, name, f"{location}/elsewhere")
    lost = sinks.table_versions(spark, name)[1].path
    spark.range(1).toDF("a").write.mode("overwrite").parquet(lost)
    with pytest.raises(sinks.LoadAuditError):
        sinks.restore_version(spark, name)
    assert spark.table(name).columns == ["b", "a"]


def test_only_the_newest_versions_are_kept(spark, table, monkeypatch):
    name, location = table
    monkeypatch.setattr(sinks, "KEPT_VERSIONS", 2)
    for n in range(4, 8):
        sinks.replace_table(spark.range(n).toDF("a"), name, location)
    assert [v.rows for v in sinks.table_versions(spark, name)] == [7, 6, 5]
    assert len([f for f in os.listdir(location) if f.startswith("_v")]) == 3
    # Versions of other applications stay on storage.
    monkeypatch.setattr(sinks, "_written_here", set())
    sinks.replace_table(spark.range(8).toDF("a"), name, location)
    assert len([f for f in os.listdir(location) if f.startswith("_v")]) == 4
