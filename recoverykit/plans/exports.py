"""From a cut-off's raw exports to its reports, in one job.

The source systems export text files, workbooks and a folder of ERP workbooks
under their own headers.  The job lands them as source tables with this
library's column names, lands the typed tables, and reconciles the cut-off.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.operators.columns import conform_schema, drop_columns, normalize_headers, rename_columns
from recoverykit.plans.audit import HEADER_KEYS
from recoverykit.plans.cutoff import CutoffRun, run_cutoff
from recoverykit.plans.erp import CUSTOMER_NAMES, ITEM_LAYOUT, ORDER, SUPPLIER_NAMES
from recoverykit.plans.ingest import (
    EXTRACT_COLUMNS, LEDGER_STORED, land_case_headers, land_erp_items, land_extract, land_ledger,
)
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.session import scratch_path
from recoverykit.sinks.datasets import write_dataset
from recoverykit.sources import tables as T
from recoverykit.sources.delimited import list_files, scan_delimited
from recoverykit.sources.workbooks import is_customer_layout, scan_export_folder, scan_workbooks

# Export headers and the columns they become; other headers are only put in snake case.
WRITEOFF_HEADERS = {
    "CTECH_KEY": "writeoff_id", "CTIPO": "type_code", "CESTADO": "state_code", "Posible Causa": "cause",
    "XDESTINO": "destination", "FECHA_RESERVA": "reserved_on", "FECHA_REGISTRO": "registered_on",
    "TOTAL_COSTO": "cost", "PRD_UPC": "upc", "PROD_NAME": "product_name", "QF04_SHIP": "qty_shipped",
    "LOC_ID": "loc_id", "LOC_NAME": "loc_name", "TNOTAS": "notes", "PROD_CAT_DESC": "category_desc",
    "MF04_UNIT_CST": "unit_cost",
}
LEDGER_HEADERS = {
    "CTECH_KEY": "writeoff_id", "NFOLIO": "case_no", "DOC_CONTABLE": "doc_type", "REF_SAP": "erp_ref",
    "ENVIADO_CONTABILIDAD": "ledger_status", "COSTO_TOTAL": "cost_total",
}
CLOSURE_HEADERS = {"f4": "writeoff_id", "status_final": "final_status"}
CASE_HEADERS = {
    "NRO_F11": "case_no", "FECHA_CREACION": "created_on", "PROPIETARIO": "case_owner", "ESTADO": "case_state",
    "SERVICIO": "service", "GRUPO": "case_group", "TOTAL_COSTO": "cost",
}
# Columns that the write-off extract always has and no job uses.
UNUSED_COLUMNS = (
    "operator_code", "form_no", "margin_flag", "state_desc", "sent_by", "voided_by", "type_desc", "cost_center", "product_level",
    "category_id", "loc_group", "brand_id", "registered_by", "reserved_by",
)
SHEET = "DB"
_SHEET_ROWS_BITS = 20  # a worksheet holds at most 2**20 rows


@dataclass(frozen=True)
class Exports:
    """Where a cut-off's exports are, each a file or folder: ``writeoffs`` and ``cases``
    as ';'-separated text, the others as workbooks."""

    writeoffs: str
    ledger: str
    items: str
    closures: str
    cases: str


def _with_columns(rows: DataFrame, columns) -> DataFrame:
    """``rows`` with a null column for each of ``columns`` that the export lacks."""
    return conform_schema(rows, [*rows.columns, *(c for c in columns if c not in rows.columns)])


def _read_text(spark: SparkSession, path: str, headers: Mapping[str, str], columns) -> DataFrame:
    return _with_columns(scan_delimited(spark, path, rename=headers, with_source=False), columns)


def _read_sheets(spark: SparkSession, path: str, headers: Mapping[str, str], columns) -> DataFrame:
    """Rows of one or more workbooks; ``src_row`` orders them over all, files by path."""
    paths = sorted(list_files(spark, [path]))
    files = spark.createDataFrame(list(zip(paths, range(len(paths)))), "src_path string, file_no bigint")
    rows = normalize_headers(rename_columns(scan_workbooks(spark, path, SHEET, with_path=True), headers))
    position = F.shiftleft("file_no", _SHEET_ROWS_BITS) + F.col("src_row")
    rows = rows.join(F.broadcast(files), "src_path").withColumn("src_row", position).drop("src_path", "src_file", "file_no")
    return _with_columns(rows, columns)


def _without_unused(lines: DataFrame) -> DataFrame:
    return drop_columns(lines, [c for c in UNUSED_COLUMNS if c in lines.columns])


def land_exports(spark: SparkSession, exports: Exports, tables_dir: str) -> str:
    """Writes the exports as source tables, all text, replacing earlier ones in ``tables_dir``."""
    # Workbooks are parsed once; both item tables come from the stored copy.
    items = spark.read.parquet(write_dataset(scan_export_folder(spark, exports.items, with_layout=True),
                                             scratch_path(spark, "export_items")))

    def layout(names: Mapping[str, str], which) -> DataFrame:
        own = {v: k for k, v in names.items()}
        return rename_columns(items.where(which).select(*ORDER, *ITEM_LAYOUT), own).withColumn(
            "entered_at", F.lit(None).cast("timestamp_ntz"))

    customers = is_customer_layout("layout")
    landed = {
        T.WRITEOFF_LINES: _without_unused(_read_text(
            spark, exports.writeoffs, WRITEOFF_HEADERS, [*(c for c in EXTRACT_COLUMNS if c != "loc_label"), "loc_id", "loc_name"])),
        T.RECOVERY_LEDGER: _read_sheets(spark, exports.ledger, LEDGER_HEADERS, LEDGER_STORED),
        T.RECEIVABLE_ITEMS: layout(CUSTOMER_NAMES, customers),
        T.PAYABLE_ITEMS: layout(SUPPLIER_NAMES, ~customers),
        T.CASE_CLOSURES: _read_sheets(spark, exports.closures, CLOSURE_HEADERS,
                                      ["writeoff_id", "final_status", "closure_no", "closed_on"]).drop("src_row"),
        T.CASE_LINES: _read_text(spark, exports.cases, CASE_HEADERS, [*HEADER_KEYS, "cost"]),
    }
    for name, rows in landed.items():
        write_dataset(rows, T.table_path(tables_dir, name))
    return tables_dir


def run_cutoff_on_exports(spark: SparkSession, exports: Exports, out_root: str, run_date: dt.date | None = None,
                          params: CutoffParams = DEFAULT_PARAMS) -> CutoffRun:
    """Lands a cut-off's exports and writes its typed tables, reports, audit and exception sets.

    Everything lies under ``out_root`` in the cut-off's folder; a rerun of the
    cut-off replaces it all.
    """
    tables = land_exports(spark, exports, f"{out_root.rstrip('/')}/cutoff={params.cutoff.isoformat()}/exports")
    for land in (land_extract, land_erp_items, land_ledger, land_case_headers):
        land(spark, tables, out_root, params.cutoff)
    return run_cutoff(spark, tables, out_root, run_date, params)
