"""Delimited and workbook sources: text typing, NA tokens, layouts, sparse cells."""

from __future__ import annotations

import os
import random
import sys
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F

from recoverykit.plans.exports import LEDGER_HEADERS, _read_sheets
from recoverykit.sources.delimited import scan_delimited
from recoverykit.sources.workbooks import _Workbook, scan_export_folder, scan_workbooks


def _write(path: str, text: str) -> None:
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_delimited_na_tokens_quotes_and_column_order(spark, out_dir):
    folder = os.path.join(out_dir, "csv")
    os.makedirs(folder)
    _write(os.path.join(folder, "a.csv"), 'ID;Nota;Fecha Reserva\n007;"dice ""hola""";2022-01-05\n008;NA;\n')
    _write(os.path.join(folder, "b.csv"), 'Fecha Reserva;ID;Nota\n2022-02-01 00:00:00;009;nan\n')
    rows = {r.id: r for r in scan_delimited(spark, folder).collect()}
    assert set(rows) == {"007", "008", "009"}
    assert rows["007"].nota == 'dice "hola"'
    assert rows["008"].nota is None and rows["008"].fecha_reserva is None
    assert rows["009"].fecha_reserva == "2022-02-01 00:00:00" and rows["009"].nota is None
    assert rows["009"].src_file == "b.csv"


# Made-up cells: separators, quotes and line breaks that a reader of single lines would trip over.
_TRICKY = ['a', '', ' b ', 'x;y', 'say ""hi""', 'two\nlines', 'odd "" and\n"";more\r\nlines', 'NA', '007', 'é' * 9]


@pytest.mark.parametrize("range_bytes", [7, 64, 1_000, 1 << 20])
def test_records_do_not_depend_on_where_a_file_is_cut(spark, out_dir, range_bytes):
    rng = random.Random(1)
    rows = [[str(i), *rng.choices(_TRICKY, k=2)] for i in range(60)]
    quoted = lambda c: f'"{c}"' if set(c) & set(';"\n\r') else c
    text = "\n".join(";".join(map(quoted, r)) for r in [["ID", 'No"ta'.replace('"', '""'), "Otro"], *rows])
    for name, end in (("a", ""), ("b", "\n"), ("c", "\n\n")):
        with open(os.path.join(out_dir, f"{name}.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text + end)
    found = scan_delimited(spark, out_dir, record_column="record_no", range_bytes=range_bytes).collect()
    clean = lambda c: None if c in ("", "NA") else c.replace('""', '"')
    expected = [(i, *map(clean, r)) for i, r in enumerate(rows, 1)]
    for name in "abc":
        assert sorted(tuple(r)[:4] for r in found if r.src_file == f"{name}.csv") == expected


def test_a_large_file_is_read_by_several_tasks(spark, out_dir):
    _write(os.path.join(out_dir, "a.csv"), "id;t\n" + "".join(f'{i};"x\n;{i}"\n' for i in range(2_000)))
    rows = scan_delimited(spark, out_dir, range_bytes=4_000).withColumn("task", F.spark_partition_id())
    assert rows.count() == 2_000 and rows.select("task").distinct().count() > 3


def test_short_long_and_undecodable_records(spark, out_dir):
    with open(os.path.join(out_dir, "a.csv"), "wb") as f:
        f.write(b'\xef\xbb\xbfa;b\r\n1\r\n2;"x";9\r\n3;\xff\r\n')
    open(os.path.join(out_dir, "empty.csv"), "w").close()
    rows = scan_delimited(spark, out_dir, with_source=False).collect()
    assert sorted(map(tuple, rows)) == [("1", None), ("2", "x"), ("3", "\ufffd")]


def _cell(ref, value, kind=None, style=None):
    attrs = f' r="{ref}"' + (f' t="{kind}"' if kind else "") + (f' s="{style}"' if style is not None else "")
    if kind == "inlineStr":
        return f"<c{attrs}><is><t>{value}</t></is></c>"
    return f"<c{attrs}><v>{value}</v></c>"


def _xlsx(path: str, rows: list[list[tuple]], shared: list[str]) -> None:
    """Writes a minimal workbook; the cell values are made up for the test."""
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    sheet_rows = "".join(f'<row r="{n}">{"".join(_cell(*c) for c in cells)}</row>' for n, cells in rows)
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="DB" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml" Type="worksheet"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f"<worksheet {ns}><sheetData>{sheet_rows}</sheetData></worksheet>")
        z.writestr("xl/sharedStrings.xml",
                   f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        z.writestr("xl/styles.xml", f'<styleSheet {ns}><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>')


def test_workbooks_sparse_cells_dates_and_layouts(spark, out_dir):
    folder = os.path.join(out_dir, "xlsx")
    os.makedirs(folder)
    shared = ["Cliente", "Referencia", "Fecha registr.diario", "Importe (mon.soc.)", "C-1", "R-10"]
    _xlsx(os.path.join(folder, "customers.xlsx"), [
        (1, [("A1", 0, "s"), ("B1", 1, "s"), ("C1", 2, "s"), ("D1", 3, "s")]),
        (2, [("A2", 4, "s"), ("B2", 5, "s"), ("C2", 44562, None, 1), ("D2", "1500.5")]),
        (4, [("A4", "C-2", "inlineStr"), ("D4", "-20")]),
    ], shared)
    shared2 = ["Proveedor", "Importe (mon.soc.)", "Referencia", "Columna extra", "P-9", "R-11"]
    _xlsx(os.path.join(folder, "suppliers.xlsx"), [
        (1, [("A1", 0, "s"), ("B1", 1, "s"), ("C1", 2, "s"), ("D1", 3, "s")]),
        (2, [("A2", 4, "s"), ("B2", "7"), ("C2", 5, "s"), ("D2", "x", "inlineStr")]),
    ], shared2)
    raw = scan_workbooks(spark, folder)
    assert raw.count() == 3
    items = {(r.src_file, r.src_row): r for r in scan_export_folder(spark, folder).collect()}
    first = items[("customers.xlsx", 1)]
    assert first.party_no == "C-1" and first.erp_ref == "R-10"
    assert first.posted_on == "2022-01-01 00:00:00" and first.amount == "1500.5"
    sparse = items[("customers.xlsx", 3)]
    assert sparse.party_no == "C-2" and sparse.erp_ref is None and sparse.amount == "-20"
    supplier = items[("suppliers.xlsx", 1)]
    assert supplier.party_no == "P-9" and supplier.amount == "7" and supplier.erp_ref == "R-11"
    assert len(next(iter(items.values()))) == 24


def _peak_memory_of_reading(path: str, rows: int) -> int:
    _xlsx(path, [(i, [(f"A{i}", "1"), (f"B{i}", "text", "inlineStr")]) for i in range(1, rows + 1)], [])
    book = _Workbook(open(path, "rb").read())
    tracemalloc.start()
    assert sum(1 for _ in book.rows("DB")) == rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_does_not_grow_with_the_rows_of_a_sheet(out_dir):
    path = os.path.join(out_dir, "a.xlsx")
    assert _peak_memory_of_reading(path, 40_000) < 1.5 * _peak_memory_of_reading(path, 4_000)


def test_reading_a_cell_takes_few_calls(out_dir):
    """Exports hold hundreds of millions of cells, so each call made for every one counts."""
    path, calls = os.path.join(out_dir, "a.xlsx"), 0
    _xlsx(path, [(i, [(f"{c}{i}", "text", "inlineStr") for c in "ABCDEFGH"]) for i in range(1, 501)], [])
    book = _Workbook(open(path, "rb").read())

    def count(frame, event, arg):
        nonlocal calls
        calls += event == "call"

    sys.setprofile(count)
    try:
        rows = list(book.rows("DB"))
    finally:
        sys.setprofile(None)
    assert rows == [["text"] * 8] * 500 and calls < 18 * 8 * 500


def test_a_sheet_of_several_batches_keeps_its_row_numbers(spark, out_dir):
    rows = [(1, [("A1", "n", "inlineStr")]), *((i, [(f"A{i}", i)]) for i in range(2, 25_001) if i % 1_000)]
    _xlsx(os.path.join(out_dir, "a.xlsx"), rows, [])
    found = scan_workbooks(spark, out_dir)
    assert found.count() == len(rows) - 1 and found.where("src_row + 1 != cast(n AS int)").isEmpty()


def test_workbooks_of_one_name_in_two_folders(spark, out_dir):
    for month in (1, 2):
        os.makedirs(os.path.join(out_dir, f"month_{month}"))
        _xlsx(os.path.join(out_dir, f"month_{month}", "ledger.xlsx"),
              [(1, [("A1", "NFOLIO", "inlineStr")]), (2, [("A2", month)])], [])
    rows = _read_sheets(spark, f"{out_dir}/*", LEDGER_HEADERS, ["case_no"]).orderBy("src_row").collect()
    assert [r.case_no for r in rows] == ["1", "2"] and rows[0].src_row != rows[1].src_row
