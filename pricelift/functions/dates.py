"""Day-first date parsing with an explicit, ordered list of formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_RULE = (
    "d-m-yyyy, d/m/yyyy or d.m.yyyy (one or two digit day and month, the same separator "
    "twice), these with a two-digit year (69-99 is 19xx, else 20xx), or yyyy-m-d"
)

_DAY_FIRST = r"^([0-9]{1,2})([-/.])([0-9]{1,2})\2([0-9]{4}|[0-9]{2})$"
# The same with two-digit day and month and a four-digit year, so that each part has a fixed place.
_PADDED = r"^[0-9]{2}([-/.])[0-9]{2}\1[0-9]{4}\z"
_ISO = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
# Two-digit years at or above this pivot belong to the 1900s.
CENTURY_PIVOT = 69


def date_stages() -> list:
    """The one date parser, as steps that evaluate each pattern once.

    A padded day-first value is rearranged by position, which is far quicker than by
    pattern. Any other is rewritten as year-month-day behind a mark, a marked
    two-digit year gets its century, then only an ISO-shaped result is parsed, so
    a value such as ``24-1-2`` that matches no format stays unparsed."""
    century = lambda x: F.when(F.substring(x, 2, 2).cast("int") >= CENTURY_PIVOT, F.lit("19")).otherwise(F.lit("20"))
    return [
        lambda x: F.when(x.rlike(_PADDED), F.concat_ws("-", F.substring(x, 7, 4), F.substring(x, 4, 2), F.substring(x, 1, 2)))
        .otherwise(F.regexp_replace(x, _DAY_FIRST, "#$4-$3-$1")),
        lambda x: F.when(~x.startswith("#"), x)
        .when(x.rlike(r"^#[0-9]{2}-"), F.concat(century(x), F.substring(x, 2, 99)))
        .when(x.rlike(r"^#[0-9]{4}-"), F.substring(x, 2, 99)).otherwise(x),
        lambda x: F.when(x.rlike(_ISO), x.try_cast("date")),
    ]


def parse_date(c: Column) -> Column:
    """Parse day-first text into a date; a value matching no format, or an
    impossible date such as 31-02-2024, becomes null.

    The text must match the whole pattern: padding or a time part fails.
    """
    for stage in date_stages():
        c = stage(c)
    return c
