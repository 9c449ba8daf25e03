"""Ledger labels: ``NIFTY 23 FEB 2023 17800CE`` for a leg, ``<long> - <short>`` for a spread.

A leg label is underlying, two-digit day, upper-case three-letter month, four-digit year,
then the strike digits directly followed by CE or PE, separated by single spaces.
Parsing accepts the month in any case. A spread takes its expiry from the long leg.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LABEL_PATTERN = r"^(.+) ([0-9]{2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]+)(CE|PE)$"
SPREAD_SEPARATOR = " - "


def build_label(underlying: Column, expiry: Column, strike: Column, opt_type: Column) -> Column:
    """Leg label from contract columns; NULL if any part is NULL."""
    return F.concat(
        underlying,
        F.lit(" "),
        F.upper(F.date_format(expiry, "dd MMM yyyy")),
        F.lit(" "),
        strike.cast("bigint").cast("string"),
        opt_type,
    )


def spread_label(long_label: Column, short_label: Column) -> Column:
    return F.concat(long_label, F.lit(SPREAD_SEPARATOR), short_label)


def parse_label(label: Column) -> Column:
    """Struct of (underlying, expiry, strike, opt_type) from a leg label; NULL fields if it does not parse."""
    text = F.trim(label)

    def part(i: int) -> Column:
        return F.regexp_extract(text, LABEL_PATTERN, i)

    ok = text.rlike(LABEL_PATTERN)
    expiry = F.try_to_date(F.concat_ws("-", part(2), part(3), part(4)), "dd-MMM-yyyy")
    strike = part(5).try_cast("int")
    good = ok & expiry.isNotNull() & strike.isNotNull()
    return F.struct(
        F.when(good, part(1)).alias("underlying"),
        F.when(good, expiry).alias("expiry"),
        F.when(good, strike).alias("strike"),
        F.when(good, part(6)).alias("opt_type"),
    )


def long_leg_of(label: Column) -> Column:
    """The long leg's label of a spread label: the text before the first `` - ``."""
    return F.get(F.split(label, SPREAD_SEPARATOR, 2), 0)


def short_leg_of(label: Column) -> Column:
    """The short leg's label of a spread label; NULL when there is no separator."""
    return F.get(F.split(label, SPREAD_SEPARATOR, 2), 1)
