"""Schema-level operators: conforming layouts, renaming, null handling."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recoverykit.functions.parsing import is_missing


def conform_schema(df: DataFrame, columns: Sequence[str],
                   types: Mapping[str, str] | None = None) -> DataFrame:
    """Forces a column list and order: absent columns become typed nulls, extras go."""
    types = types or {}
    present = set(df.columns)
    return df.select(*[
        F.col(c) if c in present else F.lit(None).cast(types.get(c, "string")).alias(c)
        for c in columns
    ])


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drops columns that must exist; a missing name is an error, not a no-op."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"columns to drop are absent: {missing}")
    return df.drop(*columns)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Renames by mapping; names the frame does not have are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def snake_name(name: str) -> str:
    """A header in lower case without accents, other signs than letters and digits as underscores."""
    import unicodedata
    folded = unicodedata.normalize("NFKD", name)
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    return re.sub(r"[^0-9a-zA-Z]+", "_", folded).strip("_").lower()


def normalize_headers(df: DataFrame, style: str = "snake", prefix: str = "") -> DataFrame:
    """Lower-, upper- or snake-cases every name, optionally with a prefix; collisions raise."""
    fn = {"lower": str.lower, "upper": str.upper, "snake": snake_name}[style]
    names = [prefix + fn(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming would merge columns: {names}")
    return df.toDF(*names)


def non_null_counts(df: DataFrame, blank_is_null: bool = True) -> DataFrame:
    """One row per column with the number of rows holding a value, in one pass."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        present = ~is_missing(c) if blank_is_null and isinstance(f.dataType, T.StringType) else c.isNotNull()
        aggs.append(F.count(F.when(present, 1)).alias(f.name))
    wide = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                               F.col(f"`{f.name}`").alias("non_null"))
                      for f in df.schema.fields])
    return wide.select(F.inline(pairs))


def drop_empty_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drops columns null in every row (one aggregate action), except ``keep``."""
    counts = non_null_counts(df).where("non_null = 0").select("column_name").collect()
    empty = [r.column_name for r in counts if r.column_name not in set(keep)]
    return df.drop(*empty)


def fill_nulls_by_type(df: DataFrame, text: str = "nan", date: str = "2000-01-01",
                       number=0, only: Sequence[str] | None = None) -> DataFrame:
    """Legacy sentinel fill: text 'nan', dates 2000-01-01, numbers 0."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if only is not None and f.name not in only:
            out.append(c)
        elif isinstance(f.dataType, T.StringType):
            out.append(F.coalesce(c, F.lit(text)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.coalesce(c, F.lit(date).cast("date")).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            out.append(F.coalesce(c, F.lit(number).cast(f.dataType)).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)


def sentinel_to_null(df: DataFrame, text: str = "nan", date: str = "2000-01-01") -> DataFrame:
    """Turns legacy sentinels back into nulls in text and date columns."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            out.append(F.nullif(c, F.lit(text)).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            out.append(F.nullif(c, F.lit(date).cast("date")).alias(f.name))
        else:
            out.append(c)
    return df.select(*out)
