"""Column expressions shared by the jobs.

Everything here returns a :class:`pyspark.sql.Column` built from Spark
built-ins, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatekit.schemas import MISSING_TOKENS, RAW_COLUMNS, TYPED_COLUMNS

# Lease bands: lower bounds are inclusive; anything below the last, NULL
# included, falls into the open band.
LEASE_BANDS = [(75, "75+ years"), (60, "60-75 years"), (30, "30-60 years")]
LEASE_OPEN_BAND = "0-30 years"

# Price tiers: upper bounds are exclusive; anything above the last, NULL
# included, is the premium tier.
PRICE_TIERS = [
    (400000, "Budget Range (< $400k)"),
    (600000, "Medium Range ($400k-$600k)"),
    (800000, "High Range ($600k-$800k)"),
]
PRICE_OPEN_TIER = "Premium Range ($800k+)"

MONTH_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The value, or NULL when it is one of the CSV missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def fingerprint(cols: Sequence[str] = RAW_COLUMNS, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the text columns joined by ``sep``, NULL as empty."""
    return F.md5(joined_texts(cols, sep))


def joined_texts(cols: Sequence[str] = RAW_COLUMNS, sep: str = "|") -> Column:
    """The text columns joined by ``sep``, NULL as empty."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in cols])


# What stands for a mark itself, a separator and NULL in packed texts.
_MARK, _BAR, _NULL = "\x01a", "\x01b", "\x01n"


def packed_texts(cols: Sequence[str] = RAW_COLUMNS) -> Column:
    """The text columns as one text, which takes half the room when rows move."""
    safe = [F.replace(F.replace(F.col(c), F.lit(_MARK[0]), F.lit(_MARK)), F.lit("|"), F.lit(_BAR)) for c in cols]
    return F.concat_ws("|", *[F.coalesce(c, F.lit(_NULL)) for c in safe])


def unpacked_texts(packed: str, cols: Sequence[str] = RAW_COLUMNS) -> list[Column]:
    """The columns that :func:`packed_texts` made one text of."""
    parts = [F.split_part(F.col(packed), F.lit("|"), F.lit(i + 1)) for i in range(len(cols))]
    return [F.when(p != _NULL, F.replace(F.replace(p, F.lit(_BAR), F.lit("|")), F.lit(_MARK), F.lit(_MARK[0]))).alias(c)
            for p, c in zip(parts, cols)]


def lenient_numeric(name: str) -> Column:
    """A raw numeric column cast to its typed form; unparseable text is NULL."""
    return F.col(name).try_cast(TYPED_COLUMNS[name]).alias(name)


def month_date(c: str | Column = "month") -> Column:
    """``YYYY-M`` or ``YYYY-MM`` to the first day of that month, else NULL."""
    c = _col(c)
    parts = F.split(c, "-")
    return F.when(
        c.rlike(MONTH_PATTERN),
        F.make_date(parts[0].cast("int"), parts[1].cast("int"), F.lit(1)),
    )


def _first_number(c: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(c, pattern, 1), F.lit("")).try_cast("bigint")


def storey_min(c: str | Column = "storey_range") -> Column:
    """Digits at the start of a storey range (``04 TO 06`` gives 4)."""
    return _first_number(_col(c), r"^(\d+)")


def storey_max(c: str | Column = "storey_range") -> Column:
    """Digits right after ``TO `` in a storey range (``04 TO 06`` gives 6)."""
    return _first_number(_col(c), r"TO (\d+)")


def remaining_lease_years(c: str | Column = "remaining_lease") -> Column:
    """The number directly before `` years``; NULL for ``70`` or ``1 year``."""
    return _first_number(_col(c), r"(\d+) years")


def remaining_lease_months(c: str | Column = "remaining_lease") -> Column:
    """The number directly before `` month`` or `` months``, else 0."""
    return F.coalesce(_first_number(_col(c), r"(\d+) months?"), F.lit(0).cast("bigint"))


def lease_years_decimal(years: str | Column = "remaining_lease_years",
                        months: str | Column = "remaining_lease_months") -> Column:
    """Remaining lease in years, months as twelfths, rounded to 2 places."""
    return F.round(_col(years) + F.coalesce(_col(months), F.lit(0)) / F.lit(12), 2)


def lease_band(lease_years: Column) -> Column:
    """Lease band label of a decimal remaining lease."""
    expr = None
    for bound, label in LEASE_BANDS:
        cond = lease_years >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LEASE_OPEN_BAND))


def price_tier(price: str | Column = "resale_price") -> Column:
    """Price tier label of a resale price."""
    price = _col(price)
    expr = None
    for bound, label in PRICE_TIERS:
        cond = price < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(PRICE_OPEN_TIER))


def price_per_sqm(price: str | Column = "resale_price",
                  area: str | Column = "floor_area_sqm") -> Column:
    """Price over floor area rounded half away from zero to 2 places.

    NULL when either side is NULL or the area is 0.
    """
    ratio = F.try_divide(_col(price).cast("double"), _col(area))
    return F.round(F.when(_col(area) != 0, ratio), 2)


def mean_as_double(c: str | Column) -> Column:
    """Mean of the non-NULL values as a double, NULL when there are none.

    Decimals are summed exactly and divided once, so the mean does not depend
    on how the rows were partitioned.
    """
    c = _col(c)
    return F.sum(c).cast("double") / F.count(c)


def pct_change(new: str | Column, old: str | Column) -> Column:
    """100 * (new / old - 1), NULL when old is NULL or 0."""
    return F.lit(100.0) * (F.try_divide(_col(new), _col(old)) - F.lit(1))


def area_band(area: str | Column = "floor_area_sqm", width: int = 10) -> Column:
    """Largest multiple of ``width`` not above the area, as a bigint."""
    return (F.floor(_col(area) / F.lit(width)) * F.lit(width)).cast("bigint")
