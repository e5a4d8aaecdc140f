"""Column expressions shared by the pricing jobs.

Everything here returns a ``Column`` so it stays inside Spark's generated code;
no Python runs per row.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for dates in practice-management exports, each with the
# shape of text it applies to, tried in order.
DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("yyyy-MM-dd HH:mm:ss", r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
    ("MM/dd/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
)

MONEY = "decimal(10,2)"
SUM_MONEY = "decimal(18,2)"
NUM = "decimal(18,6)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c) -> Column:
    """The date in the first layout of ``DATE_FORMATS`` that parses the whole text; else null.

    Each text is parsed only with the layout its shape matches, so values in
    the second and third layouts do not pay for failed parses; impossible
    dates such as 2021-02-30 still come back null.
    """
    c = col(c)
    expr = None
    for fmt, shape in DATE_FORMATS:
        expr = (F.when(c.rlike(shape), F.try_to_date(c, fmt)) if expr is None
                else expr.when(c.rlike(shape), F.try_to_date(c, fmt)))
    return expr


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day: _dt.date | str) -> Column:
    """Timestamp literal for 00:00 UTC of ``day``."""
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def as_date(day) -> Column:
    if isinstance(day, Column):
        return day
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    return F.lit(day)


def trimmed(c) -> Column:
    return F.trim(col(c))


def blank_to_null(c) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(col(c))
    return F.when(F.length(t) > 0, t)


def is_blank(c) -> Column:
    """True for null, empty or whitespace-only text."""
    return F.coalesce(F.length(F.trim(col(c))) == 0, F.lit(True))


def not_blank(c) -> Column:
    return ~is_blank(c)


def round_half_up(c, scale: int) -> Column:
    """Round half away from zero (Spark's ``round`` already does so)."""
    return F.round(col(c), scale)


def js_round(c, scale: int = 0) -> Column:
    """``floor(x * 10^s + 0.5) / 10^s``, the rounding of JavaScript's Math.round."""
    f = 10 ** scale
    return F.floor(col(c) * F.lit(f) + F.lit(0.5)) / F.lit(f)


def pct(a, b) -> Column:
    """(a - b) / b * 100, null unless b > 0."""
    a, b = col(a), col(b)
    return F.when(b > 0, (a - b) / b * F.lit(100))


def safe_div(a, b) -> Column:
    """a / b, null when b is null or zero."""
    a, b = col(a), col(b)
    return F.when(b != 0, a / b)


def any_null(*cols) -> Column:
    return reduce(lambda x, y: x | y, [col(c).isNull() for c in cols])


def contains_any_ci(c, words) -> Column:
    """Lower-cased text holds any of ``words`` (a null text holds none)."""
    low = F.lower(col(c))
    return F.coalesce(reduce(lambda x, y: x | y, [low.contains(w) for w in words]), F.lit(False))


def next99(u) -> Column:
    """floor(u) + 0.99 when that exceeds u, else floor(u) + 1.99."""
    u = col(u)
    fl = F.floor(u).cast("decimal(20,2)")
    return F.when(fl + F.lit(0.99).cast("decimal(3,2)") > u, fl + F.lit(0.99).cast("decimal(3,2)")).otherwise(
        fl + F.lit(1.99).cast("decimal(3,2)")
    )


def is_charm(u) -> Column:
    """round(100u) mod 100 is 95 or 99."""
    cents = F.round(col(u) * F.lit(100), 0) % F.lit(100)
    return cents.isin(95, 99)


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def case_map(c, mapping: dict, default: Column) -> Column:
    """``CASE c WHEN k THEN v ... ELSE default END`` over a literal mapping."""
    c = col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr.otherwise(default) if expr is not None else default


EXACT = "decimal(38,28)"


def exact(c) -> Column:
    """A decimal with 28 places: enough for exact products of a few rates and for exact comparisons."""
    return col(c).cast(EXACT)


def decimal_product(values, start=1) -> Column:
    """Product of an array of decimals, rescaled to ``EXACT`` after each step so digits are not lost."""
    return F.aggregate(values, F.lit(start).cast(EXACT), lambda acc, x: (acc * x).cast(EXACT))


def decimal_power(base: str, k) -> Column:
    """``base`` to the non-negative integer power ``k``, in exact decimals."""
    return decimal_product(F.array_repeat(F.lit(base).cast("decimal(10,4)"), col(k).cast("int")))
