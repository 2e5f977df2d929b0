"""Cleaning steps of the sync: active filter, sparse columns, date texts, column names."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.dates import parse_day_first
from unfurl.functions.records import is_active


def any_active(df: DataFrame, state: str = "state") -> bool:
    """Whether any row is active; a one-row aggregate, so only a boolean reaches the driver."""
    row = df.select(F.max(is_active(state).cast("int")).alias("a")).first()
    return bool(row and row["a"])


def filter_active(df: DataFrame, state: str = "state", scope: Sequence[str] = (),
                  flag: bool | None = None) -> DataFrame:
    """Keep only active rows if any row (within ``scope``) is active, else keep all rows.

    Without a scope the decision is a scalar subquery (``max`` of the active test), evaluated once
    and broadcast as a literal, so the plan stays lazy and needs no join; a ``flag`` already known
    from a profile can be passed instead. With a scope the per-group flags are a small aggregate
    joined back on the scope keys, nulls matching; it is broadcast after a size check, so the
    rows are not shuffled by scope (one branch may hold a large share of them).
    """
    if state not in df.columns:
        return df
    if not scope:
        if flag is not None:
            return df.filter(is_active(state)) if flag else df
        has_active = df.select(F.coalesce(F.max(is_active(state)), F.lit(False))).scalar()
        return df.filter(~has_active | is_active(state))
    from unfurl.operators.joins import join_small
    flags = df.groupBy(*scope).agg(F.max(is_active(state)).alias("_scope_active"))
    joined = join_small(df, flags, list(scope), "left", null_safe=True)
    return joined.filter(~F.col("_scope_active") | is_active(state)).drop("_scope_active")


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and null count of every column in one aggregate pass.

    An empty string, an empty array or a struct whose fields are all null is not null.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    row = df.agg(*aggs).first()
    return int(row["__rows"]), {c: int(row[f"n{i}"]) for i, c in enumerate(columns)}


def sparse_columns(df: DataFrame, threshold: float = 0.99, exempt: Iterable[str] = ()) -> list[str]:
    """Columns whose null share is at or above ``threshold``."""
    rows, nulls = null_counts(df)
    if rows == 0:
        return []
    skip = set(exempt)
    return [c for c in df.columns if c not in skip and nulls[c] / rows >= threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.99, exempt: Iterable[str] = ()) -> DataFrame:
    """Drop columns whose null share is at or above ``threshold``; keys are not exempt by default."""
    return df.drop(*sparse_columns(df, threshold, exempt))


def is_date_name(name: str) -> bool:
    return "date" in name.lower()


def coerce_dates(df: DataFrame, columns: Sequence[str] | None = None,
                 keep_unreadable: bool = True) -> DataFrame:
    """Parse date-named text columns (name contains ``date``, any case) to ``timestamp_ntz``.

    Only string columns qualify, so a column holding other types is left alone. With
    ``keep_unreadable`` a column in which no value parses keeps its text (a column like
    ``updated_by`` is not wiped); the check is one aggregate over all candidate columns.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if is_date_name(f.name) and isinstance(f.dataType, T.StringType)]
    columns = list(columns)
    if not columns:
        return df
    if keep_unreadable:
        row = df.agg(*[F.max(parse_day_first(F.col(f"`{c}`")).isNotNull().cast("int")).alias(f"p{i}")
                       for i, c in enumerate(columns)]).first()
        columns = [c for i, c in enumerate(columns) if row and row[f"p{i}"]]
    return df.withColumns({c: parse_day_first(F.col(f"`{c}`")) for c in columns})


def normalize_name(name: str) -> str:
    """Stored column name: lower-case, with space, ``-`` and ``.`` replaced by ``_``."""
    return re.sub(r"[ \-.]", "_", name.lower())


def normalized_names(names: Sequence[str]) -> list[str]:
    """Normalise names and suffix later colliding ones (``_2``, ``_3`` ...) deterministically."""
    seen: dict[str, int] = {}
    out = []
    for name in names:
        base = normalize_name(name)
        candidate, n = base, 1
        while candidate in seen:
            n += 1
            candidate = f"{base}_{n}"
        seen[candidate] = 1
        out.append(candidate)
    return out


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its stored name; collisions get a numeric suffix."""
    return df.toDF(*normalized_names(df.columns))


def objects_to_json(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Serialise struct or map columns as JSON text, null fields kept, non-ASCII kept as is."""
    if columns is None:
        columns = [f.name for f in df.schema.fields
                   if isinstance(f.dataType, (T.StructType, T.MapType))]
    return df.withColumns({c: F.to_json(F.col(f"`{c}`"), {"ignoreNullFields": "false"})
                           for c in columns})
