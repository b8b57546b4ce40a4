"""Cleaning of the three raw tables into typed values.

Inputs are the raw tables with missing-value tokens already null
(:func:`pricelift.sources.read_raw`).  Keys keep their text exactly, so a
padded or lower-cased key later misses its dimension row instead of being
silently repaired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelift.functions import clean_number, normalize_label, parse_date, round_quantity
from pricelift.functions.dates import date_stages
from pricelift.functions.numbers import NUMBER_PATTERN, number_stages
from pricelift.functions.text import strip_edges
from pricelift.sources.tables import computed_once

SALES_LABELS = ("delivery_status", "payment_method", "region")
PRODUCT_LABELS = ("category", "supplier_code")
CUSTOMER_LABELS = ("gender", "region", "loyalty_tier")

SALES_COLUMNS = (
    "order_id", "line_no", "customer_id", "product_id", "order_date", "quantity",
    "unit_price", "discount_applied", "delivery_status", "payment_method", "region", "loaded_at",
)


def staged(df: DataFrame, numbers: tuple[str, ...] = (), dates: tuple[str, ...] = ()) -> DataFrame:
    """Parse number and date columns in place, one projection per step, so that
    each pattern runs once per value (a step's result is used twice by the
    next, which keeps the optimiser from inlining it)."""
    steps = max(len(number_stages(None)), len(date_stages()))
    for i in range(steps):
        cols = {}
        for n in numbers:
            st = number_stages(None)
            if i < len(st):
                cols[n] = st[i](F.col(n))
        for n in dates:
            st = date_stages()
            if i < len(st):
                cols[n] = st[i](F.col(n))
        df = df.withColumns(cols)
    return df


def coerce_numeric(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Columns of stored results as doubles. Text must be a plain number, without a decimal
    comma; anything else, such as ``1d``, and every NaN or infinity becomes null."""
    text = {n for n, kind in df.dtypes if kind == "string"}
    out = {}
    for n in columns:
        v = strip_edges(F.col(n))
        v = F.when(v.rlike(NUMBER_PATTERN), v.cast("double")) if n in text else F.col(n).cast("double")
        out[n] = F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)
    return df.withColumns(out)


def typed_sales(raw: DataFrame) -> DataFrame:
    """Every raw sales line with cleaned, typed values; nothing is dropped."""
    c = F.col
    parsed = staged(raw, ("quantity", "unit_price", "discount_applied"), ("order_date",))
    return parsed.select(
        "order_id", "line_no", "customer_id", "product_id", "order_date",
        round_quantity(c("quantity")).alias("quantity"),
        "unit_price",
        F.coalesce(c("discount_applied"), F.lit(0.0)).alias("discount_applied"),
        *[normalize_label(c(n)).alias(n) for n in SALES_LABELS],
        "loaded_at",
    )


def priceable(sales: DataFrame) -> DataFrame:
    """Lines that can produce revenue: cleaned quantity and unit_price present."""
    return sales.where(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed sales lines that can be priced; repeated lines stay."""
    return priceable(computed_once(typed_sales(raw)))


def sales_rejects(raw: DataFrame) -> DataFrame:
    """The raw lines :func:`clean_sales` drops, with the raw text and a reason."""
    q_bad = round_quantity(clean_number(F.col("quantity"))).isNull()
    p_bad = clean_number(F.col("unit_price")).isNull()
    return (
        raw.where(q_bad | p_bad)
        .select(
            "order_id", "line_no", "quantity", "unit_price",
            F.when(q_bad & p_bad, "both").when(q_bad, "quantity").otherwise("unit_price")
            .alias("reason"),
            "loaded_at",
        )
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Typed catalogue rows; repeated rows and repeated product ids stay."""
    c = F.col
    return staged(raw, ("base_price",), ("launch_date",)).select(
        "product_id", "launch_date",
        *[normalize_label(c(n)).alias(n) for n in PRODUCT_LABELS],
        "base_price", "product_name",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Typed customer rows; labels are normalised but not merged ('f' stays apart from 'female')."""
    c = F.col
    return staged(raw, (), ("signup_date",)).select(
        "customer_id", "signup_date",
        *[normalize_label(c(n)).alias(n) for n in CUSTOMER_LABELS],
    )


def lowercase(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Lower-case columns without trimming; nulls stay null."""
    return df.withColumns({n: F.lower(F.col(n)) for n in columns})


def strict_dates(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Parse date columns, failing the job at evaluation time on the first
    present value that does not parse; the error names the column and value."""
    out = {}
    for n in columns:
        parsed = parse_date(F.col(n))
        out[n] = F.when(
            F.col(n).isNotNull() & parsed.isNull(),
            F.raise_error(F.concat(F.lit(f"unparseable date in column {n}: "), F.col(n))),
        ).otherwise(parsed).cast("date")
    return df.withColumns(out)


def assert_dates_parse(df: DataFrame, columns: tuple[str, ...]) -> None:
    """Run one distributed check that every present date in ``columns`` parses;
    raise naming the column and an offending value otherwise."""
    aggs = []
    for n in columns:
        bad = F.col(n).isNotNull() & parse_date(F.col(n)).isNull()
        aggs.append(F.min(F.when(bad, F.col(n))).alias(n))
    row = df.agg(*aggs).first()
    for n in columns:
        if row[n] is not None:
            raise ValueError(f"unparseable date in column {n}: {row[n]!r}")
