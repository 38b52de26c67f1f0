"""Value expressions: number and time parsing, age bands and report formatting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# A whole number with an optional sign.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Digits only, at least one: the accepted form of a review score.
DIGITS_PATTERN = r"^[0-9]+\z"
# Purchase times are written 'yyyy-MM-dd HH:mm'; the groups are the calendar parts.
MINUTE_TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z"

# Age bands of the wide per-movie report: upper bounds are inclusive.
AGE_BANDS_4 = ((18, "0-18"), (35, "18-35"), (50, "35-50"))
AGE_BAND_4_TOP = "50+"
# Six age groups: the first bound is exclusive (under 18), the rest inclusive.
AGE_BANDS_6 = ((25, "18-25"), (35, "26-35"), (45, "36-45"), (55, "46-55"))
AGE_BAND_6_LOW = "<18"
AGE_BAND_6_TOP = "56+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def equals_ignore_case(text: Column | str, value: str) -> Column:
    """Trimmed, case-insensitive equality (used for gender codes)."""
    return F.upper(F.trim(_col(text))) == F.lit(value.upper())


def parse_decimal(text: Column | str) -> Column:
    """A trimmed text read as a decimal number, as a double; anything else is null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(text: Column | str) -> Column:
    """A trimmed text read as a whole number (bigint); anything else is null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_digits(text: Column | str, valid_range: tuple[int, int] | None = None) -> Column:
    """An all-digit text as an int ('05' is 5); other text, null and values outside
    ``valid_range`` (inclusive) give null."""
    t = _col(text)
    value = F.when(t.rlike(DIGITS_PATTERN), t.try_cast("int"))
    if valid_range is not None:
        lo, hi = valid_range
        value = F.when(value.between(lo, hi), value)
    return value


def parse_minute_timestamp(text: Column | str) -> Column:
    """Parse exactly 'yyyy-MM-dd HH:mm' into a zone-less timestamp.

    Anything else (seconds appended, another layout, an impossible calendar day, an
    hour of 24, surrounding spaces, empty or null) gives null.  The result does not
    depend on the session time zone.
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, MINUTE_TIMESTAMP_PATTERN, i).cast("int")

    return F.when(
        t.rlike(MINUTE_TIMESTAMP_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), F.lit(0)),
    )


def epoch_date(seconds: Column | str) -> Column:
    """The UTC calendar date of Unix seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def epoch_year(seconds: Column | str) -> Column:
    """The UTC calendar year of Unix seconds."""
    return F.year(epoch_date(seconds))


def age_band_4(age: Column | str) -> Column:
    """Four bands, 18 in the lowest: 0-18, 18-35, 35-50, 50+; null stays null."""
    a = _col(age)
    expr = None
    for bound, label in AGE_BANDS_4:
        expr = F.when(a <= bound, label) if expr is None else expr.when(a <= bound, label)
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(AGE_BAND_4_TOP))


def age_band_6(age: Column | str) -> Column:
    """Six groups, 18 in the second: <18, 18-25, 26-35, 36-45, 46-55, 56+; null stays null."""
    a = _col(age)
    expr = F.when(a < 18, AGE_BAND_6_LOW)
    for bound, label in AGE_BANDS_6:
        expr = expr.when(a <= bound, label)
    return F.when(a.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(AGE_BAND_6_TOP))


def release_year(title: Column | str) -> Column:
    """The four digits of a final '(yyyy)' in a title, else null."""
    year = F.regexp_extract(_col(title), r"\(([0-9]{4})\)\z", 1)
    return F.when(year != "", year.cast("int"))


def exact_mean_text(total: Column | str, count: Column | str, decimals: int) -> Column:
    """Format ``total / count`` with ``decimals`` places, rounding half away from zero
    on the exact quotient (decimal arithmetic, not the double mean).  Null when the
    count is zero or null, so a caller can substitute its own placeholder."""
    t = _col(total).cast("decimal(24,6)")
    n = _col(count).cast("decimal(20,0)")
    rounded = F.round(t / n, decimals).cast(f"decimal(20,{decimals})")
    return F.when(_col(count) > 0, rounded.cast("string"))


def revenue(price: Column | str = "price", freight: Column | str = "freight_value") -> Column:
    """Line revenue: price plus freight; null (adds nothing to a sum) when freight is null."""
    return _col(price) + _col(freight)


def first_non_null(*cols: Column | str, default=None) -> Column:
    args: Sequence[Column] = [_col(c) for c in cols]
    if default is not None:
        args = [*args, F.lit(default)]
    return F.coalesce(*args)
