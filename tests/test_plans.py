"""Physical plan checks: the shapes that keep the jobs fast on large data."""

from __future__ import annotations
from salesframe.plans import quality, rebuild, restatement, upkeep
from salesframe.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_measures_push_date_ranges(spark, small_dir):
    from salesframe.operators.slicing import slice_orders
    plan = plan_of(slice_orders(read_table(spark, small_dir, "order_fact"), years=[2023]))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date,2023-01-01)" in plan


def sorts_before_the_shuffle(df) -> list[str]:
    """Steps that sort what one task has read, before anything is shuffled or joined."""
    lines, found = plan_of(df).splitlines(), []
    for i in (i for i, line in enumerate(lines) if "FileScan" in line):
        while i and not any(word in lines[i] for word in ("Exchange", "Join", "Union")):
            i -= 1
            found += [lines[i]] if "Sort" in lines[i] and "Join" not in lines[i] else []
    return found


def test_order_conflicts_sort_no_scanned_lines(spark, small_dir):
    assert sorts_before_the_shuffle(quality.order_header_conflicts(read_table(spark, small_dir, "order_fact"))) == []


def test_recovering_missing_values_sorts_no_scanned_lines(spark, small_dir):
    assert sorts_before_the_shuffle(upkeep.recover_missing(read_table(spark, small_dir, "order_fact"))) == []


def test_change_log_types_the_feed_once(spark, small_dir, monkeypatch):
    given, changes = [], restatement.order_changes
    monkeypatch.setattr(restatement, "order_changes", lambda fact, good: given.append(good) or changes(fact, good))
    restatement.order_change_log(spark, small_dir)
    assert "FileScan" in plan_of(given[0]) and "Aggregate" not in plan_of(given[0])


def test_rebuild_types_the_extract_once(spark, small_dir, monkeypatch):
    given, replace = [], rebuild.replace_table
    monkeypatch.setattr(rebuild, "replace_table", lambda df, *a, **k: given.append(df) or replace(df, *a, **k))
    rebuild.order_table_rebuild(spark, small_dir)
    assert "FileScan" in plan_of(given[0]) and "raise_error" not in plan_of(given[0])
