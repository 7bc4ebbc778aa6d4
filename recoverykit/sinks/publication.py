"""Report datasets that become readable all at once.

A run writes its datasets into a version folder of its own and then publishes
the version: one small file lists its datasets, and readers follow the latest
list.  Until then they see the earlier run, complete; what a stopped run
left behind is never read.  Layout under ``root``::

    run=<stamp>/version=<id>/<dataset>    the datasets of each run
    published/number=<n>/                 the list of each publication

Row counts and cost totals are observed while a dataset is written and stored
in the list, so reports on a run don't read its datasets again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions.parsing import TOTAL_TYPE
from recoverykit.sinks.datasets import path_exists, write_dataset

LISTED = f"version string, run string, dataset string, path string, columns array<string>, rows bigint, cost {TOTAL_TYPE}"


def run_stamp(day: dt.date) -> str:
    """The yymmdd run stamp."""
    return day.strftime("%y%m%d")


def cutoff_folder(root: str, cutoff: dt.date) -> str:
    return f"{root.rstrip('/')}/cutoff={cutoff.isoformat()}"


@dataclass(frozen=True)
class Written:
    """A dataset of a version: where it is, its own columns, its rows and the sum of its cost (null without one)."""

    dataset: str
    path: str
    columns: tuple[str, ...]
    rows: int
    cost: object


class Version:
    """The datasets of one run, unseen by readers until :meth:`publish`."""

    def __init__(self, spark: SparkSession, root: str, run: str):
        self.spark, self.root, self.run = spark, root.rstrip("/"), run
        self.name = uuid.uuid4().hex
        self.folder = f"{self.root}/run={run}/version={self.name}"
        self.written: dict[str, Written] = {}

    def read(self, dataset: str) -> DataFrame:
        found = self.written[dataset]
        return self.spark.read.parquet(f"{self.root}/{found.path}").select(*found.columns)

    def _note(self, dataset: str, path: str, columns, rows, cost) -> None:
        self.written[dataset] = Written(dataset, path.removeprefix(f"{self.root}/"), tuple(columns), rows or 0, cost)

    def write(self, dataset: str, rows: DataFrame) -> DataFrame:
        """Writes a dataset and returns it as stored."""
        seen, has_cost = Observation(), "cost" in rows.columns
        cost = F.coalesce(F.sum("cost"), F.lit(0)) if has_cost else F.lit(None)
        path = write_dataset(rows.observe(seen, F.count(F.lit(1)).alias("rows"), cost.cast(TOTAL_TYPE).alias("cost")),
                             f"{self.folder}/{dataset}")
        measured = seen.get
        self._note(dataset, path, rows.columns, measured.get("rows"), measured.get("cost", 0 if has_cost else None))
        return self.read(dataset)

    def write_sets(self, sets: Mapping[str, DataFrame], folder: str) -> None:
        """Writes several row sets in one pass, each a partition of one dataset; empty sets leave nothing behind."""
        seen, together, measures = Observation(), None, []
        for i, (name, rows) in enumerate(sets.items()):
            named = rows.withColumn("set_name", F.lit(name))
            together = named if together is None else together.unionByName(named, allowMissingColumns=True)
            own = F.col("set_name") == name
            cost = F.coalesce(F.sum(F.when(own, F.col("cost"))), F.lit(0)) if "cost" in rows.columns else F.lit(None)
            measures += [F.count_if(own).alias(f"rows_{i}"), cost.cast(TOTAL_TYPE).alias(f"cost_{i}")]
        path = write_dataset(together.observe(seen, *measures), f"{self.folder}/{folder}", partition_by=("set_name",))
        measured = seen.get
        for i, (name, rows) in enumerate(sets.items()):
            if measured.get(f"rows_{i}"):
                self._note(name, f"{path}/set_name={name}", rows.columns, measured[f"rows_{i}"], measured[f"cost_{i}"])

    def keep(self, listed) -> None:
        """Takes over a dataset of an earlier publication as it is, by its row in the list."""
        self.written[listed.dataset] = Written(listed.dataset, listed.path, tuple(listed.columns), listed.rows, listed.cost)

    def publish(self) -> None:
        """Makes all datasets written so far what readers find."""
        number = 0
        if path_exists(self.spark, f"{self.root}/published"):
            number = self.spark.read.parquet(f"{self.root}/published").agg(F.max("number")).first()[0] or 0
        rows = [(self.name, self.run, w.dataset, w.path, list(w.columns), w.rows, w.cost) for w in self.written.values()]
        # A single file appears at once or not at all.
        write_dataset(self.spark.createDataFrame(rows, LISTED).coalesce(1), f"{self.root}/published/number={number + 1}")


def published(spark: SparkSession, root: str) -> DataFrame:
    """The datasets of the latest publication under ``root``, see :data:`LISTED`; no rows if there is none."""
    if not path_exists(spark, f"{root}/published"):
        return spark.createDataFrame([], LISTED)
    lists = spark.read.parquet(f"{root}/published")
    # Of two runs that published at the same moment one is chosen whole.
    latest = lists.agg(F.max(F.struct("number", "version")).alias("latest")).first().latest
    return lists.where((F.col("number") == latest.number) & (F.col("version") == latest.version)).drop("number")


def read_published(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    """A dataset of the latest publication."""
    found = published(spark, root).where(F.col("dataset") == dataset).first()
    if found is None:
        raise ValueError(f"{dataset!r} is not published under {root}")
    return spark.read.parquet(f"{root}/{found.path}").select(*found.columns)
