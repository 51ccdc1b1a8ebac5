"""Calendar and number formatting that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, computed from epoch microseconds.

    Working from the instant keeps the result independent of
    ``spark.sql.session.timeZone``.
    """
    micros = F.unix_micros(ts)
    # whole days only are divided, so that the last microsecond of a far day doesn't round up
    days = F.round((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp, as a DATE."""
    return F.trunc(utc_date(ts), "month")


def month_label(month_start: Column) -> Column:
    """'YYYY-MM' for a month-start DATE (dates format without a time zone)."""
    return F.date_format(month_start, "yyyy-MM")


def utc_month(ts: Column) -> Column:
    """'YYYY-MM' of the UTC calendar month of a timestamp; null for null."""
    return month_label(utc_month_start(ts))


def month_from_label(label: Column) -> Column:
    """Month-start DATE of a 'YYYY-MM' label."""
    return F.to_date(F.concat(label, F.lit("-01")), "yyyy-MM-dd")


def utc_timestamp(text: str) -> Column:
    """Timestamp literal from an ISO text with an explicit offset."""
    return F.lit(text).cast("timestamp")


def percent_1dp(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator * 100 with one decimal and '%'.

    ``format_number`` rounds the binary value half to even, as printf
    '%.1f' does, so 1/16 prints as '6.2%'. Shares are at most 100, so no
    thousands separator appears.
    """
    pct = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
    return F.concat(F.format_number(pct, 1), F.lit("%"))


def abbreviate_count(n: Column) -> Column:
    """Below 1,000 the integer; then one decimal with 'K' or 'M', exact halves rounding up.

    The quotient is a binary number, as in the dashboard: 1,150 gives '1.1K', since 1.15 in binary
    lies just below the half, and 1,250 gives '1.3K'.
    """
    def tenths(unit: int) -> Column:
        # only quarters are exact in binary; format_number rounds their halves to even, all else by the exact value
        exact = F.round(n.cast("decimal(38,0)") / F.lit(unit), 1).cast("decimal(38,1)").cast("string")
        return F.when(n % (unit // 4) == 0, exact).otherwise(
            F.replace(F.format_number(n.cast("double") / unit, 1), F.lit(","), F.lit("")))

    return (
        F.when(n < 1000, n.cast("string"))
        .when(n < 1_000_000, F.concat(tenths(1000), F.lit("K")))
        .otherwise(F.concat(tenths(1_000_000), F.lit("M")))
    )
