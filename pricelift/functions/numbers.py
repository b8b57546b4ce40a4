"""Number parsing and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricelift.functions.text import strip_edges

# Plain decimal or scientific notation, after commas became points.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def clean_number(c: Column) -> Column:
    """Parse text as a double: every comma is a decimal point, edges are
    stripped, and only plain decimal or scientific notation parses.  Junk,
    units, hex, infinities and values such as ``1,234.50`` become null."""
    s = F.replace(strip_edges(c), F.lit(","), F.lit("."))
    v = F.when(s.rlike(NUMBER_PATTERN), s.cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def round_half_even(c: Column, decimals: int = 0) -> Column:
    """Round a double half to even the way NumPy does: ``rint(x * 10^k) / 10^k``."""
    if decimals == 0:
        return F.rint(c)
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round_quantity(c: Column) -> Column:
    """Round half to even into a nullable 64-bit integer (null if out of range)."""
    return F.rint(c).try_cast("long")


def safe_div(a: Column, b: Column) -> Column:
    """a / b, null when b is zero or null."""
    return F.try_divide(a, b)


def number_stages(c: Column) -> list:
    """The steps of :func:`clean_number` as separate expressions, each over the
    previous result, for staged projections that evaluate each regex once."""
    return [
        lambda x: F.replace(strip_edges(x), F.lit(","), F.lit(".")),
        lambda x: F.when(x.rlike(NUMBER_PATTERN), x.cast("double")),
        lambda x: F.when(F.abs(x) != F.lit(float("inf")), x),
    ]
