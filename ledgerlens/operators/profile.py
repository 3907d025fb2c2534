"""Column profiles of tables: nulls, distinct values, range and most frequent value."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import decimal_text

#: Numbers, dates (as days) and instants (as microseconds) compare as this type.
NUMBER = T.DecimalType(38, 10)


def _parts(name: str, dtype: T.DataType) -> tuple[Column, Column]:
    """A value as a number or as text, whichever keeps its order; the other one is null."""
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return F.lit(None).cast(NUMBER), c
    if isinstance(dtype, T.DateType):
        c = F.unix_date(c)
    elif isinstance(dtype, T.TimestampType):
        c = F.unix_micros(c)
    elif not isinstance(dtype, (T.IntegralType, T.DecimalType)) or getattr(dtype, "scale", 0) > NUMBER.scale:
        raise TypeError(f"column {name}: no profile for {dtype.simpleString()}")
    return c.cast(NUMBER), F.lit(None).cast("string")


def _text(value: Column, dtype: T.DataType) -> Column:
    """The text of a value that ``_parts`` took apart."""
    number = value["number"]
    if isinstance(dtype, T.StringType):
        return value["text"]
    if isinstance(dtype, T.DateType):
        return F.date_from_unix_date(number.cast("int")).cast("string")
    if isinstance(dtype, T.TimestampType):
        micros, epoch = number.cast("long"), F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
        fraction = F.pmod(micros, F.lit(1_000_000))
        whole = F.timestamp_add("SECOND", F.floor((micros - fraction) / 1_000_000), epoch)
        return F.concat(whole.cast("string"), F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
    scale = getattr(dtype, "scale", 0)
    return decimal_text(number.cast(T.DecimalType(28 + scale, scale)), scale)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of ``tables``, with exact counts.

    Every table is read once.  Each row becomes one value per column, and
    equal values are counted before they are shuffled, so a value that fills
    most of a column reaches the shuffle as one row per task.  A column
    without values has null values and counts of 0.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = [(table, f.name, f.dataType) for table, df in tables.items() for f in df.schema.fields]
    parts = []
    for table, df in tables.items():
        values = []
        for i, (owner, name, dtype) in enumerate(columns):
            if owner == table:
                number, text = _parts(name, dtype)
                values.append(F.struct(F.lit(i).alias("column"), number.alias("number"), text.alias("text")))
        parts.append(df.select(F.inline(F.array(*values))).withColumn("rows", F.lit(1).cast("long")))
    # a row that counts for nothing keeps the columns of empty tables
    every = spark.range(len(columns)).select(
        F.col("id").cast("int").alias("column"),
        F.lit(None).cast(NUMBER).alias("number"),
        F.lit(None).cast("string").alias("text"),
        F.lit(0).cast("long").alias("rows"),
    )
    counted = reduce(DataFrame.unionByName, parts, every).groupBy("column", "number", "text").agg(F.sum("rows").alias("rows"))
    filled = F.col("number").isNotNull() | F.col("text").isNotNull()
    value = F.when(filled, F.struct("number", "text"))
    ranked = F.when(filled, F.struct((-F.col("rows")).alias("order"), "number", "text"))
    profile = counted.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        F.coalesce(F.sum(F.when(~filled, F.col("rows"))), F.lit(0)).alias("nulls"),
        F.count_if(filled).alias("distinct_values"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.min(ranked).alias("top"),
    )

    def name_of(part: int) -> Column:
        return F.element_at(F.array(*[F.lit(c[part]) for c in columns]), F.col("column") + 1)

    def text_of(value: str) -> Column:
        choices = []
        for dtype in dict.fromkeys(c[2] for c in columns):
            own = F.col("column").isin([i for i, c in enumerate(columns) if c[2] == dtype])
            choices.append(F.when(own, _text(F.col(value), dtype)))
        return F.coalesce(*choices)

    return profile.select(
        name_of(0).alias("table_name"),
        name_of(1).alias("column_name"),
        "row_count",
        "nulls",
        "distinct_values",
        text_of("min_value").alias("min_value"),
        text_of("max_value").alias("max_value"),
        text_of("top").alias("top_value"),
        F.coalesce(-F.col("top.order"), F.lit(0)).alias("top_rows"),
    )
