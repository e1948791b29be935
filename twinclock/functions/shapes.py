"""Expressions that explode rows to compute several variants of a query in a single pass."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def explode_constants(values: Iterable, data_type: str) -> Column:
    """Generate one row per constant, cast to ``data_type``."""
    return F.explode(F.array(*[F.lit(value).cast(data_type) for value in values]))


def explode_variants(
    label_column: str, variants: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Generate one row per variant, with its name in ``label_column`` followed by its columns."""
    structs = [
        F.struct(
            F.lit(variant).alias(label_column),
            *[value.alias(name) for name, value in columns.items()]
        )
        for variant, columns in variants.items()
    ]
    return F.inline(F.array(*structs))
