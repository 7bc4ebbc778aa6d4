"""Column expressions that turn exported text into typed values.

Every business value arrives as text. These helpers validate the text
first and cast only what is valid, so a malformed cell becomes null
instead of failing the job (Spark runs with ANSI casts).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recoverykit.functions.columns import as_col

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

# Plain decimal text: optional '-', digits, optional '.' and up to two decimals.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{0,2})?\z"
# Day formats that exports use unless a job declares others.
DATE_FORMATS = ("yyyy-MM-dd",)
TIME_PATTERN = r"( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
# Outer white space in the Unicode sense (tabs, no-break and ideographic spaces).
OUTER_SPACE = r"(?U)^\s+|\s+$"
BLANK_PATTERN = r"(?U)^\s*$"


def is_missing(c) -> Column:
    """True when a text cell is null, empty or only white space."""
    c = as_col(c)
    return c.isNull() | c.rlike(BLANK_PATTERN)


def money_is_valid(c) -> Column:
    """True for plain decimal text that fits decimal(18,2)."""
    return parse_money(c).isNotNull()


def parse_money(c) -> Column:
    """Plain decimal text to decimal(18,2); anything else is null."""
    c = as_col(c)
    return F.when(c.rlike(MONEY_PATTERN), c.try_cast(MONEY_TYPE))


def date_is_valid(c, formats: Sequence[str] = DATE_FORMATS) -> Column:
    return parse_date(c, formats).isNotNull()


def parse_date(c, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Text naming a real day in one of ``formats``, optionally with ' HH:mm:ss', to a date.

    Formats are made of yyyy, MM, dd and separators, every digit being needed;
    the first format that fits the whole text decides.
    """
    c = as_col(c)
    found = []
    for day in formats:
        pattern = re.sub("[yMd]+", lambda part: f"[0-9]{{{len(part[0])}}}", re.sub(r"([^yMd])", r"\\\1", day))
        found.append(F.when(c.rlike(f"^{pattern}{TIME_PATTERN}\\z"),
                            F.try_to_date(F.substring(c, 1, len(day)), day)))
    return found[0] if len(found) == 1 else F.coalesce(*found)


def strip_outer(c) -> Column:
    """Removes outer white space of any Unicode kind; inner spaces stay."""
    return F.regexp_replace(as_col(c), OUTER_SPACE, "")


def normalize_reference(c) -> Column:
    """Accounting references match once every hyphen is removed; nothing else changes."""
    return F.translate(as_col(c), "-", "")


def concat_label(a, b, sep: str = " - ") -> Column:
    """a + sep + b, null when either side is null."""
    return F.concat(as_col(a), F.lit(sep), as_col(b))


def month_name(c) -> Column:
    """English three-letter month, year dropped ('Sep')."""
    return F.date_format(as_col(c), "MMM")


def month_year(c) -> Column:
    """English month and two-digit year ('Sep-22')."""
    return F.date_format(as_col(c), "MMM-yy")


def year_month(c) -> Column:
    return F.date_format(as_col(c), "yyyy-MM")


def millions(c) -> Column:
    """Amount in whole millions with thousands separators, rounded half to even."""
    return F.format_number(F.bround(as_col(c).cast(TOTAL_TYPE), -6) / F.lit(1_000_000), 0)


def money_label_millions(c) -> Column:
    """'$ 1,234M' style cell label."""
    return F.concat(F.lit("$ "), millions(c), F.lit("M"))


def zero_if_null(c) -> Column:
    return F.coalesce(as_col(c), F.lit(0))


def total(c) -> Column:
    """Sum as decimal(38,2) where an empty or all-null group gives 0."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0)).cast(TOTAL_TYPE)


def approx_distinct(c, lg_k: int = 14) -> Column:
    """Distinct count estimated with a mergeable HLL sketch (Apache DataSketches).

    Small groups are held as exact coupon lists, so they count exactly; large
    groups keep a fixed-size sketch (relative error about 0.8% at lg_k=14),
    merged across tasks like any partial aggregate.  The sketch skips empty
    strings, which are values here, so a character is put before each value.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), as_col(c).cast("string")), lg_k))
