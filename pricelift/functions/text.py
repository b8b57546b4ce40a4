"""Missing-value tokens and label normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values read as missing, as a CSV reader with the usual NA list treats them.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Unicode white space, tabs included (without a list of characters, Spark's trim keeps tabs).
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def null_missing(c: Column) -> Column:
    """Null for a value exactly equal to a missing-value token, else the value."""
    return F.when(~c.isin(*MISSING_TOKENS), c)


def strip_edges(c: Column) -> Column:
    """``c`` without white space at its edges.

    Looking a character up in a long list is slow, and all white space lies outside ``!`` to ``~``,
    so a value that begins and ends within that range is taken as it is."""
    ends = [F.substring(c, at, 1).between("!", "~") for at in (1, -1)]
    return F.when(ends[0] & ends[1], c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def normalize_label(c: Column, missing: str | None = "nan") -> Column:
    """Strip edge white space and lower-case; a null label becomes ``missing``.

    The default keeps the text ``'nan'`` as an ordinary level for a blank
    source value, so that it stays distinct from a null produced by a join
    miss later on.
    """
    out = F.lower(strip_edges(c))
    return out if missing is None else F.coalesce(out, F.lit(missing))
