"""Data-quality profiles against SQL on DuckDB."""

from __future__ import annotations

import pytest

from salesframe.plans import quality as Q
from salesframe.sources.tables import read_table
from tests.compare import check_against_sql

CASES = [
    ("placeholder_profile", Q.placeholder_profile, "order_extract", Q.PLACEHOLDER_PROFILE_SQL),
    ("duplicate_extract_lines", Q.duplicate_extract_lines, "order_extract", Q.DUPLICATE_EXTRACT_LINES_SQL),
    ("null_profile", Q.null_profile, "order_fact", Q.NULL_PROFILE_SQL),
    ("state_region_conflicts", Q.state_region_conflicts, "order_fact", Q.STATE_REGION_CONFLICTS_SQL),
    ("product_category_conflicts", Q.product_category_conflicts, "order_fact", Q.PRODUCT_CATEGORY_CONFLICTS_SQL),
    ("order_header_conflicts", Q.order_header_conflicts, "order_fact", Q.ORDER_HEADER_CONFLICTS_SQL),
    ("derived_value_audit", Q.derived_value_audit, "order_fact", Q.DERIVED_VALUE_AUDIT_SQL),
    ("text_variant_groups", Q.text_variant_groups, "order_fact", Q.TEXT_VARIANT_GROUPS_SQL),
]


@pytest.mark.parametrize("name,fn,table,sql", CASES, ids=[c[0] for c in CASES])
def test_profile_matches_sql(spark, data_dir, name, fn, table, sql):
    check_against_sql(fn(read_table(spark, data_dir, table)), data_dir, sql)


def test_duplicate_law(spark, data_dir):
    raw = read_table(spark, data_dir, "order_extract")
    dup = Q.duplicate_extract_lines(raw).collect()
    assert sum(r.copies - 1 for r in dup) == raw.count() - raw.distinct().count()


def test_text_variants_found_on_odd_data(spark, odd_dir):
    out = Q.text_variant_groups(read_table(spark, odd_dir, "order_fact")).collect()
    assert any(r.column_name == "segment" for r in out)
