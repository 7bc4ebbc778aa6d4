"""Readers for the landed source tables of a cut-off.

A cut-off folder holds one Parquet dataset per source table, every business
column as text.  Readers return lazy DataFrames, so Catalyst pushes filters
and column pruning into the scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITEOFF_LINES = "writeoff_lines"
RECOVERY_LEDGER = "recovery_ledger"
RECEIVABLE_ITEMS = "receivable_items"
PAYABLE_ITEMS = "payable_items"
CASE_CLOSURES = "case_closures"
CASE_LINES = "case_lines"
RETURN_LINES = "return_lines"
UNSUPPORTED_RETURNS = "unsupported_returns"

SOURCE_TABLES = (
    WRITEOFF_LINES, RECOVERY_LEDGER, RECEIVABLE_ITEMS, PAYABLE_ITEMS,
    CASE_CLOSURES, CASE_LINES, RETURN_LINES, UNSUPPORTED_RETURNS,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_SCHEMAS: dict[tuple[str, int], object] = {}


def _stamp(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return int(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
               .getFileStatus(p).getModificationTime())


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table; its inferred schema is remembered while the files stay unchanged."""
    path = table_path(tables_dir, name)
    key = (path, _stamp(spark, path))
    schema = _SCHEMAS.get(key)
    if schema is None:
        df = spark.read.parquet(path)
        _SCHEMAS[key] = df.schema
        return df
    return spark.read.schema(schema).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The source tables of one cut-off, each read once, lazily, on first use.

    One DataFrame per table is shared by every branch of a plan, so the
    file listing and footer reads happen once per table.
    """

    spark: SparkSession
    tables_dir: str
    _frames: dict = field(default_factory=dict, compare=False, repr=False)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    def known_by(self, day: dt.date) -> Sources:
        """The same tables as they were on ``day``: without the ERP items keyed in later."""
        early = {n: self.table(n).where(F.to_date("entered_at") <= F.lit(day)) for n in (RECEIVABLE_ITEMS, PAYABLE_ITEMS)}
        return Sources(self.spark, self.tables_dir, {**self._frames, **early})

    @property
    def writeoff_lines(self) -> DataFrame:
        return self.table(WRITEOFF_LINES)

    @property
    def recovery_ledger(self) -> DataFrame:
        return self.table(RECOVERY_LEDGER)

    @property
    def receivable_items(self) -> DataFrame:
        return self.table(RECEIVABLE_ITEMS)

    @property
    def payable_items(self) -> DataFrame:
        return self.table(PAYABLE_ITEMS)

    @property
    def case_closures(self) -> DataFrame:
        return self.table(CASE_CLOSURES)

    @property
    def case_lines(self) -> DataFrame:
        return self.table(CASE_LINES)

    @property
    def return_lines(self) -> DataFrame:
        return self.table(RETURN_LINES)

    @property
    def unsupported_returns(self) -> DataFrame:
        return self.table(UNSUPPORTED_RETURNS)


def register_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Registers a landed table in the session catalog and reads it back unchanged."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING parquet OPTIONS (path '{path}')"
    )
    return spark.table(name)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).isDirectory()


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int = 1_000) -> DataFrame:
    """A source table as a stream of its Parquet files, schema taken from the files.

    A table landed as a folder streams every file in it; a table landed as a
    single file streams that file from its parent folder.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir.rstrip("/"))


def scan_table(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A whole catalog table by name, or the result of a SQL query over the catalog."""
    text = name_or_query.strip()
    if text.lower().startswith(("select", "with")):
        return spark.sql(text)
    return spark.table(text)
