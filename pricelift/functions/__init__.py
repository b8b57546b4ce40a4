"""Column-to-column cleaning and arithmetic helpers built from Spark SQL functions."""

from pricelift.functions.text import MISSING_TOKENS, null_missing, normalize_label, strip_edges
from pricelift.functions.numbers import clean_number, round_half_even, round_quantity, safe_div
from pricelift.functions.dates import parse_date, DATE_RULE

__all__ = [
    "MISSING_TOKENS", "null_missing", "normalize_label", "strip_edges",
    "clean_number", "round_half_even", "round_quantity", "safe_div",
    "parse_date", "DATE_RULE",
]
