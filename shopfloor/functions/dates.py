"""Column functions for dates and ages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date layouts found in the raw extracts: US month/day/year with one or two digit
# month and day, and ISO year-month-day.
DATE_FORMATS: tuple[str, ...] = ("M/d/yyyy", "yyyy-MM-dd")

# Inclusive ten-year age bands; any other age (negative or null too) is "61+".
AGE_BANDS: tuple[tuple[int, int, str], ...] = (
    (0, 10, "0-10"),
    (11, 20, "11-20"),
    (21, 30, "21-30"),
    (31, 40, "31-40"),
    (41, 50, "41-50"),
    (51, 60, "51-60"),
)
OLDEST_BAND = "61+"


def try_parse_date(col: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """The first format that parses the text, or null.

    A format is only tried on texts that hold its separators: an attempt that fails takes
    many times as long as one that succeeds.
    """
    return F.coalesce(*[_where_possible(col, fmt) for fmt in formats])


def _where_possible(col: Column, fmt: str) -> Column:
    parsed = F.try_to_date(col, fmt)
    if "[" not in fmt:  # brackets make parts optional
        for separator in set(fmt) & {"/", "-"}:
            parsed = F.when(F.contains(col, F.lit(separator)), parsed)
    return parsed


def parse_date(col: Column, name: str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Text to date; null stays null and any other unparseable text fails the job."""
    failure = F.raise_error(F.concat(F.lit(f"unparseable date in {name}: "), col))
    return F.when(col.isNotNull(), F.coalesce(try_parse_date(col, formats), failure.cast("date")))


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A fixed day as a date literal, or the current date when ``as_of`` is None."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def age_years(birthday: Column, as_of: dt.date | str | None = None) -> Column:
    """Completed years from ``birthday`` to ``as_of``, truncated toward zero.

    A year completes on the same month and day; someone born on 29 February
    completes it on 1 March in other years. A future birthday gives a negative age.
    """
    return F.timestamp_diff("YEAR", birthday, as_of_date(as_of)).cast("int")


def age_band(age: Column) -> Column:
    """Ten-year band label of an age, both ends included; everything else is 61+."""
    expr = None
    for low, high, label in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OLDEST_BAND)
