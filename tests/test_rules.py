"""Rule tables and text parsers on small made-up rows, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import (
    money_label_millions, parse_date, parse_money, strip_outer,
)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize("text,carrier", [
    ("DEPRISA", "Deprisa"), ("deprisa / tcc", "Tcc"), ("a cargo de tcc", "Agil cargo"),
    ("A-CARGO", "Agil cargo"), ("al día express", None), ("servientrega - exxe", "Exxe"),
    ("  corona  ", "Corona"), ("Depr.", "Deprisa"), ("", None), (None, None),
    ("ÁGIL CARGO", None), ("roterdan", "Rotterdan"), ("vueltap", "Logysto"),
])
def test_carrier_last_rule_wins(spark, text, carrier):
    assert _one(spark, rules.carrier_of, text) == carrier


@pytest.mark.parametrize("code,cls", [
    ("101", "TIENDA"), ("101 ", "OTROS"), ("015", "OTROS"), ("9951", "CD"), (None, "OTROS"), ("777", "OTROS"),
])
def test_location_class(spark, code, cls):
    assert _one(spark, rules.location_class, code) == cls


@pytest.mark.parametrize("raw,canonical", [
    (" NOTA CREDITO ", "NC"), ("\tREXO ", "RECIBO DE EXONERACION"),
    ("RECIBO DE EXONERACIÓN", "RECIBO DE EXONERACION"),
    ("RECIBO DE EXONERACIO\u0301N", "RECIBO DE EXONERACIO\u0301N"), ("nc", "nc"), (None, None),
])
def test_doc_type_canonical(spark, raw, canonical):
    assert _one(spark, lambda c: rules.canonical_doc_type(strip_outer(c)), raw) == canonical


@pytest.mark.parametrize("text,value", [
    ("100", Decimal("100.00")), ("-12.5", Decimal("-12.50")), ("12.", Decimal("12.00")),
    ("1.234,50", None), ("12 500", None), ("#VALUE!", None), ("  ", None), ("", None), (None, None),
    ("1.234", None),
])
def test_parse_money(spark, text, value):
    assert _one(spark, parse_money, text) == value


@pytest.mark.parametrize("text,value", [
    ("2022-01-05", dt.date(2022, 1, 5)), ("2022-01-05 00:00:00", dt.date(2022, 1, 5)),
    ("2022-02-30", None), ("2022-13-01", None), ("31/12/2022", None), ("2022/05/07", None),
    ("00-00-0000", None), ("sin fecha", None), (None, None), ("2022-01-05 25:00:00", None),
])
def test_parse_date(spark, text, value):
    assert _one(spark, parse_date, text) == value


@pytest.mark.parametrize("amount,label", [
    ("2500000", "$ 2M"), ("3500000", "$ 4M"), ("1234000000", "$ 1,234M"), ("-3000000", "$ -3M"),
])
def test_money_labels_round_half_even(spark, amount, label):
    assert _one(spark, lambda c: money_label_millions(c.cast("decimal(38,2)")), amount) == label


def test_strip_outer_keeps_inner_spaces(spark):
    assert _one(spark, strip_outer, " \t OK  ENVIADO 　") == "OK  ENVIADO"
