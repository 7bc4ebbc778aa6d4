"""Builds small source-table folders for tests."""

from __future__ import annotations

import os

import pandas as pd

from recoverykit.sources import tables as T

COLUMNS = {
    T.WRITEOFF_LINES: ["writeoff_id", "type_code", "state_code", "cause", "destination", "reserved_on",
                       "registered_on", "cost", "upc", "product_name", "qty_shipped", "loc_id",
                       "loc_name", "notes", "unit_cost", "category_desc"],
    T.RECOVERY_LEDGER: ["src_row", "writeoff_id", "case_no", "doc_type", "erp_ref", "ledger_status",
                        "cost_total", "received_on"],
    T.RECEIVABLE_ITEMS: ["src_file", "src_row", "customer_no", "debtor_name", "posted_on", "entry_type",
                         "amount", "clearing_doc", "created_by", "erp_carrier", "erp_ref", "entered_at"],
    T.PAYABLE_ITEMS: ["src_file", "src_row", "supplier_no", "supplier_name", "posted_on", "entry_type",
                      "amount", "clearing_doc", "created_by", "erp_carrier", "erp_ref", "entered_at"],
    T.CASE_CLOSURES: ["writeoff_id", "final_status", "closure_no"],
    T.CASE_LINES: ["case_no", "created_on", "case_owner", "case_state", "service", "case_group", "cost"],
    T.RETURN_LINES: ["return_no", "loc_id", "upc", "qty", "cost", "state_code", "type_code",
                     "returned_on", "reason"],
    T.UNSUPPORTED_RETURNS: ["return_no", "missing_doc"],
}


def write_tables(spark, folder: str, rows: dict[str, list[dict]]) -> str:
    """Writes one Parquet dataset per table; absent tables are written empty."""
    for name, cols in COLUMNS.items():
        data = rows.get(name, [])
        frame = pd.DataFrame([{c: r.get(c) for c in cols} for r in data], columns=cols)
        schema = ", ".join(
            f"{c} bigint" if c == "src_row" else f"{c} timestamp_ntz" if c == "entered_at" else f"{c} string"
            for c in cols)
        df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), schema) if data \
            else spark.createDataFrame([], schema)
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
