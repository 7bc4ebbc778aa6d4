"""The product-line report on write-offs whose states and months are worked out by hand."""

from __future__ import annotations

from recoverykit.plans.product_line import product_line_recovery
from tests.tables import write_tables


def _line(writeoff_id, line, reserved_on, cost):
    return dict(writeoff_id=writeoff_id, type_code="4", state_code="2", cause="Recobro a transportadora", destination="tcc",
                reserved_on=reserved_on, cost=cost, loc_id="1", loc_name="Norte", upc="U", category_desc=line)


def test_states_and_matrix_of_two_product_lines(spark, out_dir):
    tables = write_tables(spark, out_dir, {
        "writeoff_lines": [
            _line("W1", "TV", "2022-02-10", "1000000"), _line("W1", "TV", "2022-02-10", "500000"),
            _line("W2", "TV", "2022-02-20", "2500000"), _line("W3", "TV", "2022-05-01", "700000"),
            _line("W4", "SOFA", "2022-06-15", "3000000"), _line("W5", None, "2022-06-15", "9000000")],
        "recovery_ledger": [
            dict(src_row=1, writeoff_id="W1", case_no="1", doc_type="FELE", erp_ref="R-1", ledger_status="OK ENVIADO A CONTABILIDAD"),
            dict(src_row=2, writeoff_id="W2", case_no="2", doc_type="NC", erp_ref="R-2", ledger_status="PENDIENTE GENERAR NC "),
            dict(src_row=3, writeoff_id="W4", case_no="4", doc_type="NC", erp_ref="R-4", ledger_status="EN REVISION")],
        "receivable_items": [
            dict(src_file="a", src_row=1, erp_ref="R1", posted_on="2022-03-01", amount="1500000", entry_type="DR"),
            dict(src_file="a", src_row=2, erp_ref="R4", posted_on="2022-05-01", amount="3000000", entry_type="DR")],
    })
    found = product_line_recovery(spark, tables).collect()
    states = {(r.product_line, r.row_label): (int(r.cost), r["rank"]) for r in found if r.section == "state"}
    assert states == {  # W4's status is in no state
        ("TV", "Pendiente gestión CD"): (2_500_000, 1), ("TV", "Gestión CD finalizada"): (1_500_000, 2),
        ("TV", "Diferencia entre SRX y CD"): (700_000, 3)}
    cells = {(r.product_line, r.row_label, r.column_label): int(r.cost) for r in found if r.section == "matrix"}
    assert cells == {
        # W1 was posted in March; W2 and W3 have no posting.
        ("TV", "Feb $4M", "Mar $2M"): 1_500_000, ("TV", "Feb $4M", "En espera $3M"): 2_500_000, ("TV", "Feb $4M", "Total"): 4_000_000,
        ("TV", "May $1M", "En espera $3M"): 700_000, ("TV", "May $1M", "Total"): 700_000,
        ("TV", "Total", "Mar $2M"): 1_500_000, ("TV", "Total", "En espera $3M"): 3_200_000, ("TV", "Total", "Total"): 4_700_000,
        # W4's posting is too early to be the write-off's own.
        ("SOFA", "Jun $3M", "En espera $3M"): 3_000_000, ("SOFA", "Jun $3M", "Total"): 3_000_000,
        ("SOFA", "Total", "En espera $3M"): 3_000_000, ("SOFA", "Total", "Total"): 3_000_000}
