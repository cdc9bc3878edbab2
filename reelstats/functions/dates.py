"""Release dates read from free-form publication-date text.

Dates arrive as ``YYYY-MM-DD``, ``YYYY-MM``, ``YYYY`` or
``+YYYY-MM-DDT00:00:00Z``, with placeholders such as ``unknown``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed whole number with optional surrounding white space.
_SIGNED_INT = r"^\s*([+-]?[0-9]+)\s*$"
# The date shapes a timestamp is read from: YYYY, YYYY-MM and YYYY-MM-DD in
# groups 1-3, and +YYYY-MM-DDT00:00:00Z in groups 4-6.
_DATE_SHAPE = (
    r"^(?:([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?"
    r"|\+([0-9]{4})-([0-9]{2})-([0-9]{2})T00:00:00Z)\z"
)


def _to_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(date_text="publication_date") -> Column:
    """The first four characters of the date read as a signed integer, else null.

    ``+2007-04-18T00:00:00Z`` therefore gives 200: the sign takes one of the
    four characters.
    """
    head = F.substring(_to_col(date_text), 1, 4)
    digits = F.regexp_extract(head, _SIGNED_INT, 1)
    return F.nullif(digits, F.lit("")).try_cast("int")


def release_timestamp(date_text="publication_date") -> Column:
    """Midnight UTC of the written date; null for other text or impossible dates.

    A missing month or day means the first one.  ``try_make_timestamp``
    returns null for dates such as February 30 instead of failing.
    """
    c = _to_col(date_text)
    ok = c.rlike(_DATE_SHAPE)

    def part(plain: int, signed: int) -> Column:
        a = F.nullif(F.regexp_extract(c, _DATE_SHAPE, plain), F.lit(""))
        b = F.nullif(F.regexp_extract(c, _DATE_SHAPE, signed), F.lit(""))
        return F.coalesce(a, b).try_cast("int")

    year = part(1, 4)
    month = F.coalesce(part(2, 5), F.lit(1))
    day = F.coalesce(part(3, 6), F.lit(1))
    ts = F.try_make_timestamp(year, month, day, F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.when(ok, ts)
