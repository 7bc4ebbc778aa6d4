"""A table with one row per key, kept in hash buckets that grow in number with it.

The number of buckets follows linear hashing: it may be any number, and going
from ``n`` to ``n + 1`` only splits one bucket.  So buckets keep about the same
size however large the table grows, and each is merged by one task.

A merge writes the buckets that it changes into a folder of its own and then a
small list that names the current folder of every bucket.  Readers and later
merges follow the latest list, so a merge is seen whole or not at all, and a
repeated one changes nothing.  One merge may run at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.operators.dedupe import first_per_key
from recoverykit.sinks.datasets import path_exists, write_dataset

_LIST = "bucket long, path string, rows long, buckets long"


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a key among so many: its hash's low bits, one bit fewer where that bucket isn't split yet."""
    bits = max(1, (buckets - 1).bit_length())
    low = F.xxhash64(key).bitwiseAND(F.lit(2 ** bits - 1))
    return F.when(low < buckets, low).otherwise(low.bitwiseAND(F.lit(2 ** (bits - 1) - 1)))


def split_from(bucket: int, buckets: int) -> int:
    """The bucket among ``buckets`` whose keys a later bucket takes over."""
    while bucket >= buckets:
        bucket -= 1 << (bucket.bit_length() - 1)
    return bucket


class KeyedTable:
    """Keeps the first row per ``key`` in the order of ``order``, merged batch by batch.

    ``bucket_rows`` is the size that buckets have on average at most.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, order: Sequence[str], columns: Sequence[str],
                 buckets: int = 1, bucket_rows: int = 2_000_000):
        self.spark, self.path, self.key, self.order, self.columns = spark, path.rstrip("/"), key, list(order), list(columns)
        self.min_buckets, self.bucket_rows = buckets, bucket_rows

    def _lists(self) -> str:
        return f"{self.path}/lists"

    def _latest(self) -> tuple[int, list]:
        """The number of the latest list and its rows, one per bucket that holds rows."""
        if not path_exists(self.spark, self._lists()):
            return 0, []
        lists = self.spark.read.parquet(self._lists())
        number = lists.agg(F.max("number")).first()[0]
        return number, lists.where(F.col("number") == number).collect()

    def bucket_sizes(self) -> dict[int, int]:
        return {r.bucket: r.rows for r in self._latest()[1]}

    def _read(self, listed: list) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{r.path}" for r in listed]).select(*self.columns)

    def read(self) -> DataFrame:
        listed = self._latest()[1]
        if not listed:
            raise ValueError(f"no rows were merged into {self.path}")
        return self._read(listed)

    def merge(self, batch: DataFrame) -> None:
        """Adds a batch; for each key the first row of table and batch stays."""
        number, listed = self._latest()
        folder = f"merge={uuid.uuid4().hex}"
        # The reduced batch is stored, as its size decides on the number of buckets.
        staged = write_dataset(first_per_key(batch.select(*self.columns), [self.key], self.order).select(*self.columns),
                               f"{self.path}/{folder}/batch")
        incoming = self.spark.read.parquet(staged)
        before = listed[0].buckets if listed else self.min_buckets
        rows = sum(r.rows for r in listed) + incoming.count()
        buckets = max(before, -(-rows // self.bucket_rows))
        changed = {r.bucket for r in incoming.select(bucket_of(self.key, before).alias("bucket")).distinct().collect()}
        changed |= {split_from(b, before) for b in range(before, buckets)}
        if old := [r for r in listed if r.bucket in changed]:
            incoming = self._read(old).unionByName(incoming)
        merged = first_per_key(incoming, [self.key], self.order).select(*self.columns, bucket_of(self.key, buckets).alias("bucket"))
        path = write_dataset(merged.repartition("bucket"), f"{self.path}/{folder}/rows", partition_by=("bucket",))
        kept = [(r.bucket, r.path, r.rows, buckets) for r in listed if r.bucket not in changed]
        if changed:
            sizes = self.spark.read.schema(merged.schema).parquet(path).groupBy("bucket").count().collect()
            kept += [(r.bucket, f"{folder}/rows/bucket={r.bucket}", r["count"], buckets) for r in sizes]
        write_dataset(self.spark.createDataFrame(kept, _LIST).coalesce(1), f"{self._lists()}/number={number + 1}")
