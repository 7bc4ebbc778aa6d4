"""A hand-sized cut-off whose audit, balances and matrix are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from recoverykit.plans import audit, reconcile
from tests.tables import write_tables

CAUSE = "Recobro a transportadora"


def _line(wid, type_code, dest, reserved, cost):
    return dict(writeoff_id=wid, type_code=type_code, state_code="2", cause=CAUSE, destination=dest,
                reserved_on=reserved, cost=cost, loc_id="1", loc_name="Norte", upc="U1")


@pytest.fixture(scope="module")
def hand_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand"))
    rows = {
        "writeoff_lines": [
            _line("W1", "4", "DEPRISA", "2022-02-10", "100"),
            _line("W1", "4", "DEPRISA", "2022-02-10", "50"),
            _line("W2", "4", "deprisa / tcc", "2022-03-31", "200"),
            _line("W3", "4", "a cargo de tcc", "2022-06-15", "300"),
            _line("W4", "4", "bodega", "2022-11-04", "400"),
            _line("W5", "4", None, "2022-11-05", "500"),
            _line("W6", "4", "linio", "2022-01-01", "600"),
            _line("W7", "4", "exxe", "2021-12-31", "700"),
            _line("W8", "4", "corona", "2022-03-12", "30"),
            _line("W9", "4", "integra", "2022-05-01", "80"),
            _line("W10", "1", "tcc", "2022-05-01", "900"),
        ],
        "recovery_ledger": [
            dict(src_row=1, writeoff_id="W1", case_no="C1", doc_type="FELE", erp_ref="R-1", ledger_status="OK"),
            dict(src_row=2, writeoff_id="W1", case_no="C9", doc_type="NC", erp_ref="R-9", ledger_status="OK"),
            dict(src_row=3, writeoff_id="W2", case_no="C2", doc_type="REXO", erp_ref="R-2", ledger_status="OK"),
            dict(src_row=4, writeoff_id="W3", case_no="C3", doc_type=" NOTA CREDITO ", erp_ref="R-3", ledger_status="OK"),
            dict(src_row=5, writeoff_id="W6", case_no="C6", doc_type="OTRO", erp_ref=None, ledger_status="OK"),
            dict(src_row=6, writeoff_id="W7", case_no="C7", doc_type="CXC", erp_ref="R-7", ledger_status="OK"),
            dict(src_row=7, writeoff_id="W8", case_no="C8", doc_type="FELE", erp_ref="R-1", ledger_status="OK"),
            dict(src_row=8, writeoff_id="W9", case_no=None, doc_type="NC", erp_ref="R-5", ledger_status="PENDIENTE "),
        ],
        "receivable_items": [
            dict(src_file="a", src_row=1, erp_ref="R1", posted_on="2022-02-10", amount="200", entry_type="DR"),
            dict(src_file="a", src_row=2, erp_ref="R-3", posted_on="2022-05-15", amount="300", entry_type="DR"),
            dict(src_file="a", src_row=3, erp_ref="R7", posted_on="2022-01-20", amount=None, entry_type="DR"),
            dict(src_file="a", src_row=4, erp_ref=None, posted_on="2022-01-05", amount="999", entry_type="DR"),
        ],
        "payable_items": [
            dict(src_file="b", src_row=1, erp_ref="R-1", posted_on="2022-04-01", amount="888", entry_type="DR"),
        ],
        "case_lines": [
            dict(case_no=c, created_on="2022-01-01", case_owner="O", case_state="F", service="S",
                 case_group="G", cost="1")
            for c in ("C1", "C2", "C3", "C6", "C7", "C8")
        ],
    }
    return write_tables(spark, folder, rows)


EXPECTED_AUDIT = {
    "W1": ("Deprisa", "Encontrado en SAP", 200, 150, "FELE encontrada en SAP"),
    "W2": ("Tcc", "No encontrado en SAP", 0, 200,
           "REXO no encontrado en SAP + F4 con fecha reserva mayor a 60 días"),
    "W3": ("Agil cargo", "Encontrado en SAP", 300, 300, "NC encontrada en SAP + Registro SAP anterior a F4"),
    "W4": (None, "No encontrado en SAP", 0, 400, "No presentes en base de CD"),
    "W5": (None, "No encontrado en SAP", 0, 500, "F4 realizados después de fecha de corte"),
    "W6": ("Linio", "No encontrado en SAP", 0, 600, None),
    "W7": (None, "No encontrado en SAP", 0, 0, "CXC no encontrado en SAP"),
    "W8": ("Corona", "Encontrado en SAP", 200, 30, "FELE encontrada en SAP"),
    "W9": ("Integra", "No encontrado en SAP", 0, 80, "Docuemento contable pendiente"),
}


def test_audit_comments(spark, hand_tables):
    rows = audit.audit_recoveries(spark, hand_tables).collect()
    got = {r.writeoff_id: (r.carrier, r.found, int(r.amount), int(r.cost), r.comment) for r in rows}
    assert got == EXPECTED_AUDIT
    assert sum(r.cost for r in rows) == Decimal("2260.00")
    early = {r.writeoff_id for r in rows if r.early == "y"}
    assert early == {"W3"}


def test_match_status(spark, hand_tables):
    rows = reconcile.reconcile_recoveries(spark, hand_tables).collect()
    by_id = {}
    for r in rows:
        by_id.setdefault(r.writeoff_id, set()).add(r.match)
    assert by_id == {"W1": {"yf4-ycd"}, "W2": {"yf4-ycd"}, "W3": {"yf4-ycd"}, "W4": {"yf4-ncd"},
                     "W5": {"yf4-ncd"}, "W6": {"yf4-ycd"}, "W7": {"nf4-ycd"}, "W8": {"yf4-ycd"},
                     "W9": {"yf4-ncd"}}
    assert len(rows) == 10


def test_document_balance(spark, hand_tables):
    rows = audit.document_balance(spark, hand_tables).collect()
    assert {r.erp_ref: int(r.saldo) for r in rows} == {"R1": 20, "R2": -200, "R3": 0, "R5": -80, "R7": 0}


def test_recovery_matrix(spark, hand_tables):
    cells = {(r.reserved_month, r.posted_month): int(r.cost)
             for r in audit.recovery_month_matrix(spark, hand_tables).collect()}
    expected = {
        ("Jan", "Pendiente recobro"): 600, ("Feb", "Feb-22"): 150, ("Mar", "Feb-22"): 30,
        ("Mar", "Pendiente recobro"): 200, ("May", "Pendiente recobro"): 80, ("Jun", "May-22"): 300,
        ("Nov", "Pendiente recobro"): 900,
        ("Jan", "Total"): 600, ("Feb", "Total"): 150, ("Mar", "Total"): 230, ("May", "Total"): 80,
        ("Jun", "Total"): 300, ("Nov", "Total"): 900,
        ("Total", "Feb-22"): 180, ("Total", "May-22"): 300, ("Total", "Pendiente recobro"): 1780,
        ("Total", "Total"): 2260,
    }
    assert cells == expected


def test_row_labels_and_money_cells(spark, hand_tables):
    rows = audit.recovery_month_matrix(spark, hand_tables).collect()
    labels = {r.reserved_month: r.row_label for r in rows}
    assert labels["Feb"] == "Feb $0M" and labels["Total"] == "Total"


def test_wide_matrix_is_in_calendar_order(spark, hand_tables, tmp_path):
    path = audit.write_recovery_matrix(spark, hand_tables, str(tmp_path / "matrix"))
    wide = spark.read.option("header", True).csv(path)
    assert wide.columns == ["row_label", "Feb-22", "May-22", "Pendiente recobro", "Total"]
    assert [r.row_label.split(" ")[0] for r in wide.collect()] == ["Jan", "Feb", "Mar", "May", "Jun", "Nov", "Total"]
