"""Delimited text exports read as all-text tables, large files by many tasks.

Every column is read as text; the spreadsheet-style missing-value tokens
(blank, NA, NULL, nan and similar) become null, and headers are turned into
snake_case names.  Files of one folder may list their columns in different
orders; every value goes to its own column.

A file is cut into byte ranges.  A line break ends a record unless it lies
between quotes, and whether it does depends on all quotes before it.  So tasks
first count the quotes of each range, and the record ends there for both cases;
running sums over the ranges then say in which state each one begins and how
many records come before it.  A record belongs to the range that holds the end
of the record before it, and is read to its own end even beyond that range.

Quotes within quoted cells are doubled.  Files are opened with pyarrow's file
systems, so they may lie on a shared mount or in a store that pyarrow reaches.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverykit.operators.columns import snake_name

# Text read as missing, as spreadsheet exports write it.
NA_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def na_to_null(df: DataFrame, columns: Sequence[str], tokens: Sequence[str] = NA_TOKENS) -> DataFrame:
    """``df`` with null for cells of the text ``columns`` that are exactly one of ``tokens``."""
    return df.select(*[
        F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) if c in columns else F.col(f"`{c}`")
        for c in df.columns])


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """File paths under ``paths``; listing reads metadata only, never file contents."""
    return [r.path for r in spark.read.format("binaryFile").load(list(paths)).select("path").collect()]


def open_file(path: str) -> pa.NativeFile:
    """A file for reading at any position, by the path that Spark gives for it."""
    from pyarrow import fs
    system, name = fs.FileSystem.from_uri(re.sub("^file:/+", "/", path).replace("s3a://", "s3://", 1))
    return system.open_input_file(name)


def _record_ends(data: np.ndarray, inside: bool) -> np.ndarray:
    """Where line breaks end a record, if ``data`` begins ``inside`` quotes or not."""
    # Sums wrap around at 256, which keeps them odd or even.
    quoted = np.cumsum(data == ord('"'), dtype=np.uint8) & 1
    return np.flatnonzero((data == ord("\n")) & (quoted == inside))


def _count_range(file: pa.NativeFile, start: int, end: int) -> tuple[bool, int, int]:
    """Whether the range's quotes are odd in number, and how many records follow an end in
    it, if it begins outside or inside quotes.  Empty lines are no records."""
    data = np.frombuffer(file.read_at(end - start + 2, start), np.uint8)
    size = min(end - start, len(data))
    after = np.concatenate([data, np.full(3, ord("\n"), np.uint8)])  # nothing follows the file's end
    counts = []
    for inside in (False, True):
        first = _record_ends(data[:size], inside) + 1
        empty = (after[first] == ord("\n")) | (after[first] == ord("\r")) & (after[first + 1] == ord("\n"))
        counts.append(int(len(first) - empty.sum()))
    return bool(np.count_nonzero(data[:size] == ord('"')) & 1), *counts


def _read_range(file: pa.NativeFile, start: int, end: int, inside: bool) -> bytes:
    """The range's own records, whole."""
    data = file.read_at(end - start, start)
    ends = _record_ends(np.frombuffer(data, np.uint8), inside)
    if not len(ends):
        return b""
    parts, inside = [data[ends[0] + 1:]], inside ^ bool(data.count(b'"') & 1)
    while more := file.read_at(1 << 20, end):
        ends = _record_ends(np.frombuffer(more, np.uint8), inside)
        if len(ends):
            parts.append(more[:ends[0] + 1])
            break
        parts.append(more)
        end, inside = end + len(more), inside ^ bool(more.count(b'"') & 1)
    return b"".join(parts)


def _cells(data: bytes, columns: int, sep: str, encoding: str) -> pa.Table:
    """The records' cells as text columns; short records are padded and long ones cut."""
    names = [str(i) for i in range(columns)]
    try:
        return arrow_csv.read_csv(
            io.BytesIO(data), arrow_csv.ReadOptions(use_threads=False, block_size=len(data) + 1, column_names=names, encoding=encoding),
            arrow_csv.ParseOptions(delimiter=sep, newlines_in_values=True),
            arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string()), null_values=NA_TOKENS, strings_can_be_null=True))
    except pa.ArrowInvalid:  # records of unequal length, or bytes that are no text
        csv.field_size_limit(2 ** 31 - 1)
        missing = set(NA_TOKENS)
        rows = [[None if c in missing else c for c in row[:columns]] + [None] * (columns - len(row))
                for row in csv.reader(io.StringIO(data.decode(encoding, "replace"), newline=""), delimiter=sep) if row]
        return pa.table([pa.array(column, pa.string()) for column in zip(*rows)] or [pa.array([], pa.string())] * columns, names)


def _read_header(file: pa.NativeFile, sep: str, encoding: str) -> list[str]:
    """The cells of a file's first record."""
    data, size = b"", 1 << 16
    while not len(ends := _record_ends(np.frombuffer(data, np.uint8), False)) and len(data) < file.size():
        data, size = file.read_at(size, 0), 4 * size
    text = data[:ends[0] if len(ends) else None].decode(encoding, "replace").lstrip("\ufeff")
    return next(csv.reader(io.StringIO(text.rstrip("\r"), newline=""), delimiter=sep), [])


def _column_names(header: Sequence[str], rename: Mapping[str, str], snake_case: bool) -> list[str]:
    names = [rename.get(c, c) for c in header]
    names = [snake_name(n) for n in names] if snake_case else names
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would merge columns: {names}")
    return names


def _ranges(files: DataFrame, range_bytes: int) -> DataFrame:
    """``path, start, end, inside, before``: byte ranges, whether each begins inside quotes, and the records before it."""
    size = files.agg(F.sum("length"), F.count(F.lit(1))).first()
    tasks = max(1, min(-(-(size[0] or 0) // range_bytes) + size[1], 1_000_000))
    start = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes)))
    ranges = files.where("length > 0").select("path", "length", start.alias("start")).select(
        "path", "length", "start", F.least(F.col("start") + range_bytes, "length").alias("end"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    odd, outside, inside = _count_range(file, row["start"], row["end"])
                yield pa.RecordBatch.from_pylist([{"path": row["path"], "start": row["start"], "end": row["end"],
                                                   "odd": odd, "outside": outside, "inside_": inside}])

    # A file of one range needs no count: it begins outside quotes and has no records before.
    large = ranges.where(F.col("length") > range_bytes).repartition(tasks).mapInArrow(
        count, "path string, start long, end long, odd boolean, outside long, inside_ long")
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(F.col("odd").cast("int")).over(earlier) % 2 == 1, F.lit(False))
    counted = large.withColumn("inside", inside).withColumn("own", F.when(F.col("inside"), F.col("inside_")).otherwise(F.col("outside")))
    counted = counted.select("path", "start", "end", "inside", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before"))
    small = ranges.where(F.col("length") <= range_bytes).select(
        "path", "start", "end", F.lit(False).alias("inside"), F.lit(0).cast("long").alias("before"))
    return counted.unionByName(small).repartition(tasks)


def scan_delimited(spark: SparkSession, paths: str | Sequence[str], sep: str = ";",
                   encoding: str = "UTF-8", rename: Mapping[str, str] | None = None,
                   snake_case: bool = True, with_source: bool = True, record_column: str | None = None,
                   range_bytes: int = 64 << 20) -> DataFrame:
    """Reads ``;`` or ``,`` files with a header row, every column as text.

    Files may order their columns differently or lack some; every value is
    bound to its own column.  With ``with_source`` the result carries
    ``src_file``, and ``record_column`` names a column for a record's place in
    its file, from 1 for the first after the header.  Each task reads about
    ``range_bytes`` of a file, however large the file is.  ``encoding`` must be
    one in which quotes and line breaks are single bytes.
    """
    files = spark.read.format("binaryFile").load([paths] if isinstance(paths, str) else list(paths)).select("path", "length")

    def read_headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path in batch["path"].to_pylist():
                with open_file(path) as file:
                    found.append(_read_header(file, sep, encoding))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["header"])

    headers = [r.header for r in files.where("length > 0").mapInArrow(read_headers, "header array<string>").distinct().collect()]
    names = {tuple(h): _column_names(h, rename or {}, snake_case) for h in sorted(headers)}
    columns = list(dict.fromkeys(c for own in names.values() for c in own))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    own = names[tuple(_read_header(file, sep, encoding))]
                    data = _read_range(file, row["start"], row["end"], row["inside"])
                if not data:
                    continue
                cells = _cells(data, len(own), sep, encoding)
                record = pa.array(np.arange(len(cells)) + row["before"] + 1)
                source = pa.repeat(row["path"].rsplit("/", 1)[-1], len(cells))
                found = [cells[own.index(c)] if c in own else pa.nulls(len(cells), pa.string()) for c in columns]
                yield from pa.table([*found, source, record], [*columns, "src_file", "__record"]).to_batches(50_000)

    schema = ", ".join([*(f"`{c}` string" for c in columns), "src_file string", "__record long"])
    rows = _ranges(files, range_bytes).mapInArrow(read, schema)
    kept = [F.col(f"`{c}`") for c in columns] + ([F.col("src_file")] if with_source else [])
    return rows.select(*([F.col("__record").alias(record_column)] if record_column else []), *kept)
