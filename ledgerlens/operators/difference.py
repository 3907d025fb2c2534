"""Differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_difference(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every key whose row was added, removed or changed, with the columns that differ.

    Null keys match each other, and null differs from every value but null.  A
    column that only one version has counts as null in the other.  ``keys``
    should identify a row; where a version repeats one, its greatest row counts.

    Both versions go through one grouping by key, which needs a single shuffle.
    """
    both = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)), allowMissingColumns=True)
    others = [c for c in both.columns if c not in keys and c != "_new"]
    row = F.struct(F.lit(True).alias("_there"), *[F.col(f"`{c}`") for c in others])
    rows = both.groupBy(*[F.col(f"`{c}`") for c in keys]).agg(
        F.max(F.when(~F.col("_new"), row)).alias("_before"), F.max(F.when(F.col("_new"), row)).alias("_after")
    )
    before, after = F.col("_before"), F.col("_after")
    differs = [F.when(~before.getField(c).eqNullSafe(after.getField(c)), F.lit(c)) for c in others]
    changed = F.array_compact(F.array(*differs)) if others else F.array().cast("array<string>")
    kind = F.when(before.isNull(), "added").when(after.isNull(), "removed").otherwise("changed")
    out = rows.select(
        *[F.col(f"`{c}`") for c in keys],
        kind.alias("change"),
        F.when(before.isNotNull() & after.isNotNull(), changed).alias("changed_columns"),
    )
    return out.where("changed_columns is null or size(changed_columns) > 0")
