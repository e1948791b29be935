"""DataFrame union, join and diff helpers for cases that plain joins handle poorly."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from twinclock.counted import COPIES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def left_join_sparse(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    sparse_key: str,
    *conditions: Column,
) -> DataFrame:
    """Left equi-join on ``keys`` and ``sparse_key``, which is null in many left rows.

    Rows with a null key never match, but a plain join would shuffle them all to one task. They are
    salted with a row hash to avoid this data skew. Matches must also satisfy any extra ``conditions``.
    """
    left_salt = F.when(F.col(sparse_key).isNull(), F.hash(*left.columns)).otherwise(0)
    # The right salt is 0 for every row that can match. A literal would be optimized into a
    # filter and dropped from the join's partitioning keys.
    right_salt = F.col(sparse_key).isNull().cast("int")
    right_aliases = {key: f"_right_{key}" for key in (sparse_key, *keys, "_salt")}
    key_conditions = [
        F.col(key) == F.col(alias) for key, alias in right_aliases.items()
    ]
    salted_right = right.withColumn("_salt", right_salt).withColumnsRenamed(
        right_aliases
    )
    return (
        left.withColumn("_salt", left_salt)
        .join(salted_right, [*key_conditions, *conditions], "left")
        .drop("_salt", *right_aliases.values())
    )


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, using null-safe equality on all left columns."""
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"known.{name}"))
        for name in left.columns
    ]
    return left.alias("rows").join(
        right.alias("known"), reduce(and_, conditions), "left_anti"
    )


def diff_row_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each row whose count differs, with ``count_change``. Inputs may have a ``COPIES`` column."""

    def with_signed_counts(df: DataFrame, sign: int) -> DataFrame:
        row_count = F.col(COPIES) if COPIES in df.columns else F.lit(1)
        return df.withColumn(COPIES, row_count * sign)

    return (
        with_signed_counts(after, 1)
        .unionByName(with_signed_counts(before, -1))
        .groupBy(*after.drop(COPIES).columns)
        .agg(F.sum(COPIES).alias("count_change"))
        .where(F.col("count_change") != 0)
    )
