"""Typing rules agree with validation for any cell text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from salesframe.functions.cells import cell_fails, parse_cell

CELLS = st.one_of(
    st.integers(min_value=-(2 ** 40), max_value=2 ** 40).map(str),
    st.decimals(min_value=-10 ** 9, max_value=10 ** 9, places=3, allow_nan=False).map(str),
    st.dates().map(lambda d: f"{d.year}-{d.month}-{d.day}"),
    st.text(alphabet="0123456789-./ e$%+", min_size=0, max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(CELLS, min_size=200, max_size=200))
def test_parse_and_fail_are_complementary(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    checks = []
    for name in ["order_id", "quantity", "cost_price", "list_price", "order_date"]:
        checks.append(F.sum((cell_fails(name, F.col("v")) == parse_cell(name, F.col("v")).isNotNull())
                            .cast("int")).alias(name))
    row = df.agg(*checks).first()
    # For a non-NULL cell exactly one holds: it fails, or it types to a value.
    assert all(row[n] == 0 for n in row.asDict())
