"""Edge cases of the shared parsers, labels and estimates."""

from __future__ import annotations

from pyspark.sql import functions as F

from recoverykit.functions.parsing import approx_distinct, money_label_millions, parse_date, parse_money


def test_labels_round_the_amount_once(spark):
    cases = {"2500000.00": "$ 2M", "2500000.01": "$ 3M", "3499999.60": "$ 3M", "3500000.00": "$ 4M", "0.00": "$ 0M",
             "1234500000.01": "$ 1,235M", "-2500000.01": "$ -3M"}
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    assert {r.c: r.m for r in df.select("c", money_label_millions("c").alias("m")).collect()} == cases


def test_text_before_a_line_break_is_no_value(spark):
    r = spark.createDataFrame([("100\n", "2022-01-05\n")], "m string, d string").select(
        parse_money("m").alias("m"), parse_date("d").alias("d")).first()
    assert r.m is None and r.d is None


def test_empty_text_counts_as_a_value(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "c string")
    assert df.select(approx_distinct("c").alias("n")).first().n == 3
