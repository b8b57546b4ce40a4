"""Derived feature columns and the whole feature plan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelift.functions import safe_div
from pricelift.operators.cleaning import clean_customers, clean_products, clean_sales
from pricelift.operators.joins import DEFAULT_POLICY, JoinPolicy, with_dimensions

FEATURE_COLUMNS = (
    "order_id", "line_no", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "discount_applied", "delivery_status", "payment_method", "region", "loaded_at",
    "launch_date", "category", "supplier_code", "base_price", "product_name",
    "signup_date", "gender", "loyalty_tier",
    "revenue", "price_diff", "discount_flag", "discount_pct_vs_base",
    "order_year", "order_month", "order_dow", "is_delivered", "is_delayed", "is_cancelled",
)

# The types of a stored feature table, for reading its CSV copy.
_TYPES = {"order_id": "bigint", "line_no": "int", "quantity": "bigint", "loaded_at": "timestamp"} | dict.fromkeys(
    ("order_date", "launch_date", "signup_date"), "date") | dict.fromkeys(
    ("unit_price", "discount_applied", "base_price", "revenue", "price_diff", "discount_pct_vs_base"),
    "double") | dict.fromkeys(("order_year", "order_month", "order_dow"), "int") | dict.fromkeys(
    ("discount_flag", "is_delivered", "is_delayed", "is_cancelled"), "boolean")
FEATURE_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in FEATURE_COLUMNS)


def resolve_region(df: DataFrame, prefix: str = "region_") -> DataFrame:
    """Keep one ``region``: the first non-null of region_x / region_y when an
    input carries those names, else the sale's own.  Every other column with
    the prefix is dropped; fail if no region results."""
    if "region_x" in df.columns or "region_y" in df.columns:
        parts = [F.col(c) for c in ("region_x", "region_y") if c in df.columns]
        df = df.withColumn("region", F.coalesce(*parts))
    if "region" not in df.columns:
        raise RuntimeError("region column could not be resolved")
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])


def derive_features(df: DataFrame) -> DataFrame:
    """Revenue (discount not subtracted), price deviation, discount flag and
    depth, calendar parts with Monday = 0, and delivery outcome flags."""
    c = F.col
    status = c("delivery_status")
    return df.withColumns({
        "revenue": c("quantity") * c("unit_price"),
        "price_diff": c("unit_price") - c("base_price"),
        "discount_flag": F.coalesce(c("discount_applied"), F.lit(0.0)) > 0,
        "discount_pct_vs_base": safe_div(c("discount_applied"), c("base_price")),
        "order_year": F.year("order_date"),
        "order_month": F.month("order_date"),
        "order_dow": F.weekday("order_date"),
        "is_delivered": F.coalesce(status == "delivered", F.lit(False)),
        "is_delayed": F.coalesce(status == "delayed", F.lit(False)),
        "is_cancelled": F.coalesce(status == "cancelled", F.lit(False)),
    })


def features_from_clean(sales: DataFrame, products: DataFrame, customers: DataFrame,
                        policy: JoinPolicy = DEFAULT_POLICY,
                        broadcast: bool | None = None) -> DataFrame:
    """Join cleaned, priceable sales lines to cleaned dimensions and derive features."""
    joined = with_dimensions(sales, products, customers, policy, broadcast)
    return derive_features(resolve_region(joined)).select(*FEATURE_COLUMNS)


def build_features(raw_sales: DataFrame, raw_products: DataFrame, raw_customers: DataFrame,
                   policy: JoinPolicy = DEFAULT_POLICY,
                   broadcast: bool | None = None) -> DataFrame:
    """The feature table as one lazy plan over the three raw tables."""
    return features_from_clean(clean_sales(raw_sales), clean_products(raw_products),
                               clean_customers(raw_customers), policy, broadcast)
