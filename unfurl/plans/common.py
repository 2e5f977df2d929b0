"""Building blocks shared by the order and entity jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unfurl.functions.money import to_cents
from unfurl.operators.dedup import first_per_key, last_per_key
from unfurl.sources import landing

VERSION = list(landing.ORDER_VERSION)
WINDOW_ORDER = ["window_no", "pos"]


def latest_run_date(df: DataFrame):
    """The latest ``run_date`` of a landing table (a one-row aggregate)."""
    return df.agg(F.max("run_date").alias("r")).first()["r"]


def _versions(spark: SparkSession, root: str, columns: Sequence[str | Column]) -> DataFrame:
    """Landed order rows; with ``columns`` only these, worked out per row, besides ``deal_id`` and the version."""
    docs = landing.order_docs(spark, root, distinct=False)
    return docs.select("deal_id", *VERSION, *columns) if columns else docs


def current_orders(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    """Current version of every order: per ``deal_id`` the row with the greatest
    ``(run_date, window_no, pos)``. Landed copies tie on every column, so no prior dedup is needed
    and the whole job is one shuffle on ``deal_id``. Figures of the order lines are best passed as ``columns``:
    versions are then sorted and shuffled with the figures, not with the lines."""
    return last_per_key(_versions(spark, root, columns), ["deal_id"], VERSION)


def first_landings(spark: SparkSession, root: str, *columns: str | Column) -> DataFrame:
    """First landed version of every order: smallest ``(run_date, window_no, pos)``; ``columns`` as above."""
    return first_per_key(_versions(spark, root, columns), ["deal_id"], VERSION)


def latest_run_orders(spark: SparkSession, root: str, run_date=None, distinct: bool = True) -> DataFrame:
    """Order rows of one run (the latest by default); the run filter reaches the Parquet scan.

    ``distinct=False`` skips removing landed copies, for callers whose next step keeps one row
    per key anyway (copies tie on every column, so that step absorbs them without a shuffle of
    its own).
    """
    docs = landing.order_docs(spark, root, distinct=False)
    run = run_date if run_date is not None else latest_run_date(docs)
    latest = docs.filter(F.col("run_date") == F.lit(run))
    return latest.dropDuplicates(list(landing.ORDER_DOC_SLOT)) if distinct else latest


def first_per_deal_in_run(orders: DataFrame) -> DataFrame:
    """Per ``deal_id`` the first row of a run by ``(window_no, pos)``."""
    return first_per_key(orders, ["deal_id"], WINDOW_ORDER)


def live_lines(products: str | Column = "products") -> Column:
    """The non-null elements of an order's products array."""
    arr = F.col(products) if isinstance(products, str) else products
    return F.filter(arr, lambda x: x.isNotNull())


def line_count(products: str | Column = "products") -> Column:
    """Number of non-null products elements (0 for a null or empty array)."""
    return F.coalesce(F.size(live_lines(products)), F.lit(0)).cast("bigint")


def lines_cents(products: str | Column = "products", field: str = "amount") -> Column:
    """Sum of the lines' amounts in cents, computed inside the row (no explode, no shuffle)."""
    return F.coalesce(
        F.aggregate(live_lines(products), F.lit(0).cast("bigint"),
                    lambda acc, x: acc + F.coalesce(to_cents(x.getField(field)), F.lit(0).cast("bigint"))),
        F.lit(0).cast("bigint"))


def lines_with(*fields: str) -> Column:
    """The products array with only these fields of its elements."""
    return F.transform("products", lambda x: F.when(
        x.isNotNull(), F.struct(*[x.getField(f).alias(f) for f in fields]))).alias("products")


def order_lines(orders: DataFrame, carry: Sequence[str], products: str = "products") -> DataFrame:
    """One row per non-null products element with ``elem_pos`` and the element's fields."""
    elem = orders.schema[products].dataType.elementType
    exploded = (orders.select(*carry, F.posexplode(products).alias("elem_pos", "_line"))
                .filter(F.col("_line").isNotNull()))
    return exploded.select(*carry, "elem_pos",
                           *[F.col("_line").getField(f.name).alias(f.name) for f in elem.fields])


def _comparable(value: Column, kind: T.DataType) -> Column:
    """A value whose JSON text is equal exactly where the value is: there is one zero, and times are written in full."""
    if isinstance(kind, T.StructType):
        fields = [_comparable(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, T.ArrayType):
        return F.transform(value, lambda x: _comparable(x, kind.elementType))
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(value == 0, F.lit(0).cast(kind)).otherwise(value)
    return value.cast("string") if isinstance(kind, (T.TimestampType, T.TimestampNTZType)) else value


def content_digest(df: DataFrame, exclude: Sequence[str] = ("run_date", "window_no", "pos")) -> Column:
    """SHA-256 of every column except the landing position, nested values and nulls included.

    Versions are compared by it, so that 32 bytes a row are sorted and shuffled, not the whole document.
    """
    content = [_comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in df.schema.fields if f.name not in set(exclude)]
    return F.unhex(F.sha2(F.to_json(F.struct(*content), {"ignoreNullFields": "false"}), 256))


def null_marks(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The same columns, but those not in ``keep`` hold only true, or null where they are null."""
    return df.select(*[F.col(f"`{c}`") if c in keep else F.when(F.col(f"`{c}`").isNotNull(), True).alias(c) for c in df.columns])
