"""Scalar expressions shared by the star builders and reports.

Raw exports are text.  The parsers here are strict: a value that is not in
the documented layout becomes NULL instead of failing the job, and
``is_unparseable`` tells quarantine which non-blank values were rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted by the parsers.
DATE_PREFIX = r"^\d{4}-\d{2}-\d{2}"
BARE_DATE = r"^\d{4}-\d{2}-\d{2}\z"
WALL_CLOCK = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?\z"
PLAIN_NUMERAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"

UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"

MONEY = "decimal(12,2)"
WIDE_MONEY = "decimal(22,2)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def md5_key(col: Column | str) -> Column:
    """Surrogate key: 32 lowercase hex MD5 of the natural id as is.

    NULL stays NULL; ``''`` is hashed like any other text.
    """
    return F.md5(_c(col))


def packed_id(col: Column | str) -> Column:
    """An id in fewer bytes, for rows that are moved: a lower-case UUID takes 17 instead of 36.

    Any other text keeps its own bytes.  A packed UUID begins with the byte FF, which no UTF-8 text holds.
    """
    c = _c(col)
    digits = F.concat(F.lit("ff"), F.replace(c, F.lit("-"), F.lit("")))
    return F.when(c.rlike(UUID), F.unhex(digits)).otherwise(c.cast("binary"))


def unpacked_id(col: Column | str) -> Column:
    """The text that :func:`packed_id` was given."""
    c = _c(col)
    digits = F.lower(F.hex(c))
    uuid = F.concat_ws("-", *[F.substring(digits, start, size) for start, size in ((3, 8), (11, 4), (15, 4), (19, 4), (23, 12))])
    return F.when(F.startswith(c, F.unhex(F.lit("ff"))), uuid).otherwise(c.cast("string"))


def blank_to_null(col: Column | str) -> Column:
    """``NULLIF(x, '')`` without trimming."""
    c = _c(col)
    return F.when(c != F.lit(""), c)


def parse_date(col: Column | str) -> Column:
    """Date from the leading ``YYYY-MM-DD`` of the text, any time part ignored.

    ``''``, NULL, other layouts (``03/01/2020``) and impossible dates give NULL.
    """
    c = _c(col)
    return F.when(c.rlike(DATE_PREFIX), F.substring(c, 1, 10).try_cast("date"))


def parse_timestamp(col: Column | str) -> Column:
    """Wall-clock ``YYYY-MM-DDTHH:MM:SS`` with an optional trailing ``Z``.

    The zone marker is ignored (no shift): the result is ``timestamp_ntz``.
    """
    c = _c(col)
    text = F.concat(F.substring(c, 1, 10), F.lit(" "), F.substring(c, 12, 8))
    return F.when(c.rlike(WALL_CLOCK), text.try_cast("timestamp_ntz"))


def parse_event_time(col: Column | str) -> Column:
    """Timestamp of an event: a wall-clock timestamp, or a bare date at 00:00."""
    c = _c(col)
    bare = F.when(c.rlike(BARE_DATE), c.try_cast("date").cast("timestamp_ntz"))
    return F.coalesce(parse_timestamp(c), bare)


def parse_amount(col: Column | str, dtype: str = MONEY) -> Column:
    """Plain signed decimal numeral, rounded half away from zero to the type's scale.

    The text is cast straight to decimal (never through a double), so
    ``139.995`` gives ``140.00``.  ``$12.00``, ``N/A``, ``1e5``, padded text and
    values too large for the type give NULL.
    """
    c = _c(col)
    return F.when(c.rlike(PLAIN_NUMERAL), c.try_cast(dtype))


def is_unparseable(raw: Column | str, parsed: Column) -> Column:
    """True for a non-blank value whose parse gave NULL."""
    r = _c(raw)
    return r.isNotNull() & (r != F.lit("")) & parsed.isNull()


def completed_years(birth: Column | str, end: Column | str) -> Column:
    """Age in completed years from ``birth`` to ``end`` (both dates).

    The year difference, less one when the end's (month, day) comes before the
    birth's; someone born on 29 February turns a year older on 1 March.
    """
    b, e = _c(birth), _c(end)
    before_birthday = (F.month(e) * 100 + F.dayofmonth(e)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(e) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def duration_micros(start: Column | str, end: Column | str) -> Column:
    """Exact signed length ``end - start`` in microseconds (NULL if either is NULL).

    On wall-clock (``timestamp_ntz``) values this is the wall-clock difference
    whatever the session time zone: no daylight-saving hour is added or lost.
    """
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")


def rounded_quotient(num: str, den: str, scale: int = 2, precision: int = 22) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, exactly.

    ``num`` and ``den`` name integer-valued columns (counts, cents,
    microseconds).  The quotient is computed with integer division on
    ``decimal(38,0)`` operands, so no intermediate rounding happens (Spark's
    decimal ``avg`` and ``/`` round to six places first).  NULL when either side
    is NULL or the denominator is zero.
    """
    p = 10**scale
    n = f"cast(`{num}` as decimal(38,0))"
    d = f"cast(`{den}` as decimal(38,0))"
    units = F.expr(f"(2 * abs({n}) * {p} + abs({d})) div (2 * abs({d}))")
    sign = F.when((F.col(num) < 0) != (F.col(den) < 0), -1).otherwise(1)
    value = (units * sign).cast(f"decimal({precision},0)") / F.lit(p)
    return F.when(F.col(den) != 0, value.cast(f"decimal({precision},{scale})"))


def cents(col: Column | str) -> Column:
    """A two-place decimal amount as an exact whole number of cents."""
    return (_c(col) * 100).cast("decimal(38,0)")
