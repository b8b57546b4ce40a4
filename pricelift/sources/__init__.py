"""Readers and writers at the edges of the pipeline."""

from pricelift.sources.tables import (
    RAW_TABLES, read_table, read_raw, read_raw_sales, read_raw_products, read_raw_customers,
    column_inventory, read_csv, write_csv, write_parquet, load_features, require_columns,
)

__all__ = [
    "RAW_TABLES", "read_table", "read_raw", "read_raw_sales", "read_raw_products",
    "read_raw_customers", "column_inventory", "read_csv", "write_csv", "write_parquet",
    "load_features", "require_columns",
]
