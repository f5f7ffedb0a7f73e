"""Column rules that turn scraped listing text into typed values.

Every rule is a plain Spark column expression, so a whole cleaning step stays
inside one whole-stage-codegen projection. By default no rule raises on dirty
input: text that a rule cannot read becomes NULL, and the quarantine helpers
report which present values were lost that way (`to_number` and the
`errors='raise'` cleaners fail the job instead).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits, optionally a dot and more digits.
PLAIN_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
# Digits only (counts and years).
DIGITS_ONLY = r"[0-9]+"
# Characters the money rule deletes before reading the number.
MONEY_STRIP = r"[$,-]"
# Unit suffixes and separators the area rule deletes.
AREA_STRIP = r" sqft| Acres|,"
# Marker of acre-valued area text (case-sensitive) and its factor to square feet.
ACRE_MARKER = "Acres"
SQFT_PER_ACRE = 43560.0
# Unicode-aware blank test and trim.
_BLANK = r"(?U)^\s*$"
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Accepted sale-date shapes: month/day/two-digit year, or ISO.
US_SHORT_DATE = r"[0-9]{2}/[0-9]{2}/[0-9]{2}"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c) -> Column:
    """Trim Unicode white space from both ends (Spark's trim only drops ASCII spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for present text that is empty or white space only; NULL stays NULL."""
    return _col(c).rlike(_BLANK)


def blank_to_null(c) -> Column:
    c = _col(c)
    return F.when(~c.rlike(_BLANK), c)


def in_shape(c, shape: str) -> Column:
    """The text without Unicode white space at its ends if all of it has this shape, else NULL.

    The column is read once, however often it is nested, so long chains of rules stay cheap.
    """
    return F.get(F.regexp_extract_all(_col(c), F.lit(rf"(?U)^\s*({shape})\s*$"), F.lit(1)), F.lit(0))


def plain_number(c) -> Column:
    """Read trimmed text as a double when it is a plain decimal number, else NULL."""
    return in_shape(c, PLAIN_NUMBER).try_cast("double")


def _strip_money(c, strip: str) -> Column:
    return F.translate(_col(c), "$,-", "") if strip == MONEY_STRIP else F.regexp_replace(_col(c), strip, "")


def money(c, strip: str = MONEY_STRIP) -> Column:
    """Money text to double: delete `$`, `,` and `-`, then read a plain number.

    `-$500` reads as 500 and `$100-$200` as 100200, as the scraped-data jobs
    always did; `--`, blanks, `$1.2M` and ranges with spaces become NULL.
    """
    return plain_number(_strip_money(c, strip))


def money_is_blank(c, strip: str = MONEY_STRIP) -> Column:
    """Present money text with nothing left after deleting `$ , -` and trimming."""
    return is_blank(_strip_money(c, strip))


def area_sqft(c) -> Column:
    """Area text to square feet.

    Text containing `Acres` (case-sensitive) is in acres; the suffixes
    ` sqft` and ` Acres` and all commas are deleted and the rest must be a
    plain number. `1 Acre` and `2 acres` are unreadable and give NULL.
    """
    c = _col(c)
    factor = F.when(c.contains(ACRE_MARKER), F.lit(SQFT_PER_ACRE)).otherwise(F.lit(1.0))
    return plain_number(F.regexp_replace(c, AREA_STRIP, "")) * factor


def area_by_units(c, units: dict[str, float]) -> Column:
    """Area text to square feet by a table of units and their square feet.

    Commas are deleted. The rest is a plain number, alone (square feet) or
    followed by a unit of the table in any case, so `1 Acre` can be read.
    Anything else gives NULL.
    """
    t = utrim(F.regexp_replace(_col(c), ",", ""))
    names = "|".join(re.escape(u) for u in sorted(units, key=len, reverse=True))
    shape = rf"(?iu)^([0-9]+(?:\.[0-9]+)?)(?:\s*({names}))?$" if units else r"^([0-9]+(?:\.[0-9]+)?)()$"
    unit, factor = F.lower(F.regexp_extract(t, shape, 2)), F.lit(1.0)
    for name, sqft in units.items():
        factor = F.when(unit == name.lower(), F.lit(float(sqft))).otherwise(factor)
    return F.when(t.rlike(shape), F.regexp_extract(t, shape, 1).try_cast("double") * factor)


def sale_date(c, pivot: int = 2000) -> Column:
    """Sale-date text (`MM/dd/yy` or `yyyy-MM-dd`) to a date.

    Two-digit years fall into the hundred years from `pivot` on. The shape is
    checked first, so only real calendar days of those exact forms parse;
    everything else (`unknown`, `02/30/21`) is NULL.
    """
    century, turn = divmod(pivot, 100)
    date = in_shape(c, f"{ISO_DATE}|{US_SHORT_DATE}")
    if turn:  # the years before the pivot's belong to the next century
        early = "|".join(f"{year:02d}" for year in range(turn))
        date = F.regexp_replace(date, f"^(..)/(..)/({early})$", f"{century + 1:02d}$3-$1-$2")
    return F.regexp_replace(date, "^(..)/(..)/(..)$", f"{century:02d}$3-$1-$2").try_cast("date")


def iso_date(c) -> Column:
    """`yyyy-MM-dd` text to a date; any other text is NULL."""
    return in_shape(c, ISO_DATE).try_cast("date")


def whole_number(c) -> Column:
    """Trimmed digits-only text to bigint (`No Data`, `3.5`, feature text: NULL)."""
    return in_shape(c, DIGITS_ONLY).try_cast("bigint")


def nan_to_null(c) -> Column:
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def outside(c, lo: float, hi: float) -> Column:
    """Null-safe 'value lies outside [lo, hi]': NULL and NaN give False."""
    v = nan_to_null(c)
    return F.coalesce((v < F.lit(lo)) | (v > F.lit(hi)), F.lit(False))


def strip_pattern(c, regex: str) -> Column:
    """Delete every match of `regex`; NULL stays NULL."""
    return F.regexp_replace(_col(c), regex, "")


def contains_text(c, needle: str) -> Column:
    """Case-sensitive containment test; NULL text gives False."""
    return F.coalesce(_col(c).contains(needle), F.lit(False))


def to_number(c, errors: str = "coerce") -> Column:
    """Plain-number text to double; `errors='raise'` fails the job on present, non-blank unreadable text."""
    c = _col(c)
    value = plain_number(c)
    if errors == "raise":
        bad = c.isNotNull() & ~is_blank(c) & value.isNull()
        return F.when(bad, F.raise_error(F.concat(F.lit("unreadable number: "), c))).otherwise(value)
    return value


def scale_where(c, cond: Column, factor: float) -> Column:
    """Multiply only the rows where `cond` holds."""
    c = _col(c)
    return F.when(F.coalesce(cond, F.lit(False)), c * F.lit(factor)).otherwise(c)


def log_target(c, offset: float = 0.0) -> Column:
    """log10(x + offset): NULL for NULL or non-positive arguments (base 10, not natural log)."""
    return F.log10(_col(c) + F.lit(float(offset)))
