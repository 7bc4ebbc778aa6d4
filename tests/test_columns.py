"""Dropping columns, and reading catalog tables."""

from __future__ import annotations

import pytest

from recoverykit.operators.columns import drop_columns, drop_empty_columns
from recoverykit.sources.tables import scan_table


def test_columns_to_drop_must_exist(spark):
    rows = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert drop_columns(rows, ["a", "c"]).columns == ["b"]
    with pytest.raises(ValueError, match="nope"):
        drop_columns(rows, ["a", "nope"])


def test_only_columns_without_any_value_are_dropped(spark):
    rows = spark.createDataFrame([(None, None, " ", None, "x"), (None, 5, None, None, None)],
                                 "kept string, number int, blank string, `with.dot` string, text string")
    assert drop_empty_columns(rows, keep=["kept"]).columns == ["kept", "number", "text"]


def test_catalog_tables_by_name_and_by_query(spark):
    spark.range(5).createOrReplaceTempView("numbers_for_scan")
    assert scan_table(spark, "numbers_for_scan").count() == 5
    assert [r.id for r in scan_table(spark, " SELECT id FROM numbers_for_scan WHERE id > 3").collect()] == [4]
    assert scan_table(spark, "with big as (select id from numbers_for_scan where id > 2) select * from big").count() == 2
