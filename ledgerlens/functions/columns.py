"""Scalar column expressions of the balance model.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; only :func:`float_text` runs Python, and it is meant for the
handful of values printed in an alert digest.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.schemas import USD

ColumnLike = Column | str


def col_of(c: ColumnLike) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def abs_key(c: ColumnLike) -> Column:
    """Drop the sign of an identifier: ``x`` and ``-x`` become the same key."""
    return F.abs(col_of(c))


def lower_label(c: ColumnLike) -> Column:
    """Lower-case a label without trimming it (``' Paid'`` becomes ``' paid'``)."""
    return F.lower(col_of(c))


def to_utc_wallclock(c: ColumnLike) -> Column:
    """The UTC wall-clock time of an instant, as a zoneless timestamp.

    The instant is turned into microseconds since the epoch and added to the
    zoneless epoch, so neither the session time zone nor its daylight-saving
    gaps take part in the conversion.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(c)), epoch)


def ntz_micros(c: ColumnLike) -> Column:
    """Microseconds from the zoneless epoch to a zoneless timestamp, without any time zone.

    Casting a zoneless timestamp to an instant, or subtracting two of them,
    goes through the session time zone, which folds or skips wall-clock
    times around daylight-saving changes.  Days since the epoch plus the
    clock fields of the day do not.
    """
    t = col_of(c)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (
        F.hour(t).cast("long") * F.lit(3_600_000_000)
        + F.minute(t).cast("long") * F.lit(60_000_000)
        + (F.extract(F.lit("SECOND"), t) * F.lit(1_000_000)).cast("long")
    )
    return days * F.lit(86_400_000_000) + clock


def utc_day(c: ColumnLike) -> Column:
    """The calendar day of a zoneless UTC timestamp."""
    return F.to_date(col_of(c))


def month_start(c: ColumnLike) -> Column:
    """First day of the month of a date or zoneless timestamp, as a date."""
    return F.trunc(F.to_date(col_of(c)), "month")


def signed_usd_amount(
    status: ColumnLike = "invoice_status",
    amount: ColumnLike = "payment_amount",
    payment_rate: ColumnLike = "payment_fx_rate",
    refund_rate: ColumnLike = "invoice_fx_rate",
) -> Column:
    """USD effect of one invoice on its organization's balance.

    Paid invoices add ``amount * payment_rate``; refunded ones subtract
    ``amount * refund_rate`` (the invoice rate by default); every other status,
    null and untrimmed variants included, adds 0.  A null operand of the used
    product gives null, which the daily sum then skips.  The product of a
    ``decimal(19,4)`` and a ``decimal(18,10)`` is exact; negation is unary so
    the scale stays 14.
    """
    s = col_of(status)
    a = col_of(amount)
    return (
        F.when(s == "paid", a * col_of(payment_rate))
        .when(s == "refunded", -(a * col_of(refund_rate)))
        .otherwise(F.lit(0))
        .cast(USD)
    )


def portfolio_bucket(contracts: ColumnLike = "count_total_contracts_active") -> Column:
    """Contract portfolio size; first match wins, null falls through to large."""
    c = col_of(contracts)
    return (
        F.when(c == 1, F.lit("single_contract"))
        .when(c <= 5, F.lit("small_portfolio"))
        .when(c <= 20, F.lit("medium_portfolio"))
        .otherwise(F.lit("large_portfolio"))
    )


def day_gap(later: ColumnLike, earlier: ColumnLike) -> Column:
    """Whole days from ``earlier`` to ``later`` as a long (null if either is null)."""
    return F.datediff(col_of(later), col_of(earlier)).cast(T.LongType())


def percent_change(current: ColumnLike, previous: ColumnLike) -> Column:
    """Change over the absolute previous value, times 100, rounded to 6 places.

    The difference is taken exactly in decimal and the division in double;
    a previous value of 0 or null gives null.
    """
    cur = col_of(current)
    prev = col_of(previous)
    ratio = F.try_divide((cur - prev).cast("double"), F.abs(prev).cast("double"))
    return F.round(ratio * F.lit(100.0), 6)


def decimal_text(c: ColumnLike, scale: int) -> Column:
    """A decimal of ``scale`` places in plain notation, whatever the session's ANSI setting.

    Spark may write values close to 0 with an exponent; adding 1 first keeps
    their places.
    """
    c = col_of(c)
    if scale == 0:
        return c.cast("string")
    size = F.abs(c)
    places = F.substring((size.try_cast(T.DecimalType(scale, scale)) + F.lit(1)).cast("string"), 2, scale + 1)
    small = F.concat(F.when(c < 0, F.lit("-0")).otherwise(F.lit("0")), places)
    return F.when(size < 1, small).otherwise(c.cast("string"))


@F.pandas_udf(T.StringType())
def _repr_double(values: pd.Series) -> pd.Series:
    return values.map(lambda v: repr(float(v)))


def float_text(c: ColumnLike) -> Column:
    """Shortest text that reads back to the same double: ``100.0``, ``12.5``, ``1e+16``.

    This is Python's ``repr`` of a float, which Java's ``Double.toString``
    does not reproduce (``1.0E7``, and not always shortest before JDK 19).
    It runs as an Arrow-batched pandas UDF and is meant for the few values an
    alert digest prints; null stays null.
    """
    c = col_of(c).cast("double")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(_repr_double(c))
