"""Spreadsheet workbooks (XLSX) read as all-text tables on the executors.

Each workbook is one row of a ``binaryFile`` scan; ``mapInPandas`` opens it
on an executor with ``zipfile`` and ``xml.etree`` and emits one row per
sheet row, every value as text, with ``src_file`` and ``src_row`` (the
1-based data row within the sheet) for load order.  Shared and inline
strings, sparse cells, booleans and date serials (numbers in a date format,
written as ``yyyy-MM-dd HH:mm:ss``) are handled.  Parallelism is per file, and
a sheet is read and emitted some thousand rows at a time.

A folder may mix layouts, so a first pass reads only header rows; files are
grouped by header and each group is read with its own schema.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import islice
from xml.etree import ElementTree as ET

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.sources.delimited import na_to_null

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "pr": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Full names are searched for much faster than prefixed ones, which counts for every cell.
_SHEET_DATA, _ROW, _CELL, _INLINE, _TEXT, _VALUE = (f"{{{_NS['m']}}}{tag}" for tag in ("sheetData", "row", "c", "is", "t", "v"))
# Built-in number formats that show a date or time.
_DATE_FORMAT_IDS = set(range(14, 23)) | {45, 46, 47}
_BATCH_ROWS = 10_000
_EPOCH = dt.datetime(1899, 12, 30)


@lru_cache(maxsize=1 << 15)
def _letters_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _col_index(ref: str) -> int:
    return _letters_index(ref.rstrip("0123456789"))


class _Workbook:
    def __init__(self, data: bytes):
        self.zip = zipfile.ZipFile(io.BytesIO(data))
        self.strings = self._shared_strings()
        self.date_styles = self._date_styles()

    def _xml(self, name: str):
        return ET.fromstring(self.zip.read(name))

    def _shared_strings(self) -> list[str]:
        if "xl/sharedStrings.xml" not in self.zip.namelist():
            return []
        root = self._xml("xl/sharedStrings.xml")
        return ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t"))
                for si in root.findall("m:si", _NS)]

    def _date_styles(self) -> set[int]:
        if "xl/styles.xml" not in self.zip.namelist():
            return set()
        root = self._xml("xl/styles.xml")
        custom = {}
        fmts = root.find("m:numFmts", _NS)
        if fmts is not None:
            for f in fmts.findall("m:numFmt", _NS):
                code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", f.get("formatCode", "")).lower()
                custom[int(f.get("numFmtId"))] = bool(re.search(r"[dmyhs]", code))
        out = set()
        xfs = root.find("m:cellXfs", _NS)
        if xfs is not None:
            for i, xf in enumerate(xfs.findall("m:xf", _NS)):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or custom.get(fid, False):
                    out.add(i)
        return out

    def sheet_path(self, sheet: str | None) -> str:
        wb = self._xml("xl/workbook.xml")
        sheets = wb.find("m:sheets", _NS).findall("m:sheet", _NS)
        chosen = sheets[0] if sheet is None else next(s for s in sheets if s.get("name") == sheet)
        rid = chosen.get(f"{{{_NS['r']}}}id")
        rels = self._xml("xl/_rels/workbook.xml.rels")
        target = next(r.get("Target") for r in rels.findall("pr:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        return target if target.startswith("xl/") else f"xl/{target}"

    def _value(self, c) -> str | None:
        kind = c.get("t")
        if kind == "inlineStr":
            node = c.find(_INLINE)
            return "".join([t.text or "" for t in node.iter(_TEXT)]) if node is not None else None
        v = c.find(_VALUE)
        if v is None or v.text is None:
            return None
        if kind == "s":
            return self.strings[int(v.text)]
        if kind == "b":
            return "True" if v.text == "1" else "False"
        if kind in ("str", "e"):
            return v.text
        if c.get("s") is not None and int(c.get("s")) in self.date_styles:
            when = _EPOCH + dt.timedelta(days=float(v.text))
            return when.replace(microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
        text = v.text
        return text[:-2] if text.endswith(".0") else text

    def rows(self, sheet: str | None) -> Iterator[list[str | None]]:
        """Sheet rows as lists of text, gaps filled with None; row gaps give empty rows."""
        with self.zip.open(self.sheet_path(sheet)) as fh:
            expected, sheet_data = 1, None
            for event, el in ET.iterparse(fh, ("start", "end")):
                if event == "start":
                    sheet_data = el if el.tag == _SHEET_DATA else sheet_data
                    continue
                if el.tag != _ROW:
                    continue
                number = int(el.get("r", expected))
                while expected < number:
                    yield []
                    expected += 1
                cells: dict[int, str | None] = {}
                for pos, c in enumerate(el.findall(_CELL)):
                    idx = _col_index(c.get("r")) if c.get("r") else pos
                    cells[idx] = self._value(c)
                width = max(cells) + 1 if cells else 0
                yield [cells.get(i) for i in range(width)]
                expected = number + 1
                sheet_data.clear()


def _header_of(data: bytes, sheet: str | None) -> list[str]:
    for row in _Workbook(data).rows(sheet):
        return [h if h is not None else f"column_{i}" for i, h in enumerate(row)]
    return []


def workbook_headers(spark: SparkSession, paths: Sequence[str], sheet: str | None = None) -> DataFrame:
    """(path, header) for every workbook; header is the first row joined by tabs."""
    import pandas as pd

    def read(batches):
        for b in batches:
            yield pd.DataFrame({"path": b["path"],
                                "header": ["\t".join(_header_of(c, sheet)) for c in b["content"]]})

    files = spark.read.format("binaryFile").load(list(paths))
    return files.select("path", "content").mapInPandas(read, "path string, header string")


def _read_group(spark: SparkSession, paths: Sequence[str], header: list[str],
                sheet: str | None) -> DataFrame:
    import pandas as pd

    width = len(header)

    def read(batches):
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows, before = islice(_Workbook(content).rows(sheet), 1, None), 0
                while part := list(islice(rows, _BATCH_ROWS)):
                    data = {h: [(r[i] if i < len(r) else None) for r in part] for i, h in enumerate(header)}
                    frame = pd.DataFrame(data, columns=header)
                    frame.insert(0, "src_row", range(before + 1, before + len(part) + 1))
                    frame.insert(0, "src_file", path.rsplit("/", 1)[-1])
                    frame.insert(0, "src_path", path)
                    before += len(part)
                    yield frame[frame[header].notna().any(axis=1)] if width else frame

    schema = ", ".join(["src_path string", "src_file string", "src_row bigint"] + [f"`{h}` string" for h in header])
    files = spark.read.format("binaryFile").load(list(paths)).select("path", "content")
    return files.mapInPandas(read, schema)


def scan_workbooks(spark: SparkSession, paths: str | Sequence[str], sheet: str | None = None,
                   layouts: Mapping[str, Mapping[str, str]] | None = None,
                   layout_column: str | None = None, with_path: bool = False) -> DataFrame:
    """Reads a named (or the first) sheet of every workbook as text, missing-value tokens as null.

    ``layouts`` maps the first header name of a layout to a rename mapping;
    a file whose first header is not listed uses the ``"*"`` entry, if any.
    Files of different layouts are appended by column name; ``layout_column``
    names a column that gets the first header name of each row's file.
    ``with_path`` keeps ``src_path``, as files of several folders may share a name.
    """
    path_list = [paths] if isinstance(paths, str) else list(paths)
    groups: dict[str, list[str]] = {}
    for row in workbook_headers(spark, path_list, sheet).collect():
        groups.setdefault(row.header, []).append(row.path)
    frames = []
    for header_text, group in sorted(groups.items()):
        header = header_text.split("\t") if header_text else []
        df = na_to_null(_read_group(spark, group, header, sheet), columns=header)
        if layouts:
            mapping = layouts.get(header[0] if header else "", layouts.get("*", {}))
            df = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
        if layout_column:
            df = df.withColumn(layout_column, F.lit(header[0] if header else ""))
        frames.append(df)
    if not frames:
        raise ValueError(f"no workbooks under {path_list}")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out if with_path else out.drop("src_path")


# Export column names of the two ERP layouts and the conformed names they take.
CUSTOMER_LAYOUT = {"Cliente": "party_no", "Nombre de deudor": "party_name"}
SUPPLIER_LAYOUT = {"Proveedor": "party_no", "Nombre del proveedor": "party_name"}
SHARED_EXPORT_COLUMNS = {
    "Status compens.": "clearing_status", "Fecha registr.diario": "posted_on",
    "Asiento contable": "doc_no", "Tp.asiento contable": "entry_type",
    "Importe (mon.soc.)": "amount", "Asiento compensación": "clearing_doc",
    "AC creado por": "created_by", "Base de descuento": "discount_base",
    "Base reten.impuestos": "tax_base", "Clave referen.3": "erp_carrier",
    "Clave referencia 1": "ref_key1", "Fecha compensación": "cleared_on",
    "Ind.impuestos": "tax_code", "Ingresos facturados": "billed_revenue",
    "Número de cuenta": "account_no", "Población": "city", "Referencia": "erp_ref",
    "Referencia a factura": "invoice_ref", "Referencia de pago": "payment_ref",
    "Texto partida": "item_text",
}


def is_customer_layout(layout: str) -> Column:
    return F.col(layout) == "Cliente"


def scan_export_folder(spark: SparkSession, folder: str | Sequence[str], with_layout: bool = False) -> DataFrame:
    """Loads every ERP export workbook of a folder into the conformed 22-column layout.

    A first header ``Cliente`` selects the customer layout; any other first
    header the supplier layout.  Missing columns become null, extra columns go.
    ``with_layout`` adds the first header as ``layout``.
    """
    from recoverykit.operators.columns import conform_schema
    from recoverykit.plans.erp import ITEM_LAYOUT

    layouts = {"Cliente": {**CUSTOMER_LAYOUT, **SHARED_EXPORT_COLUMNS},
               "*": {**SUPPLIER_LAYOUT, **SHARED_EXPORT_COLUMNS}}
    items = scan_workbooks(spark, folder, layouts=layouts, layout_column="layout")
    columns = ["src_file", "src_row", *ITEM_LAYOUT, *(["layout"] if with_layout else [])]
    return conform_schema(items, columns, {"src_row": "bigint"})
