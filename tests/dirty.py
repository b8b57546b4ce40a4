"""A small dirty input built by hand: padded and mixed-case labels, decimal
commas, blanks, junk numbers, a half quantity, impossible dates, a zero
list price and keys that match no dimension row."""

import datetime as dt

SALES_SCHEMA = ("order_id bigint, line_no int, customer_id string, product_id string, "
                "order_date string, quantity string, unit_price string, discount_applied string, "
                "delivery_status string, payment_method string, region string, loaded_at timestamp")
PRODUCT_SCHEMA = ("product_id string, launch_date string, category string, supplier_code string, "
                  "base_price string, product_name string")
CUSTOMER_SCHEMA = "customer_id string, signup_date string, gender string, region string, loyalty_tier string"

T0 = dt.datetime(2025, 7, 14, 9, 0, 0)

CUSTOMERS = [
    ("c1", "05-01-2024", "Female", "North", " GOLD"),
    ("c2", "31-02-2024", "MALE", "South", ""),
    ("c3", "13-03-2024", "male", "East", "Silver"),
]
PRODUCTS = [
    ("p1", "01-06-2023", " Kitchen ", "X1", "10,00", "Pan"),
    ("p2", "15-06-2023", "STORAGE", "X2", "0", "Box"),
    ("p3", "20-06-2023", "Kitchen", "X1", "20", "Pot"),
]
SALES = [
    (1, 1, "c1", "p1", "07-07-2025", "2", "9,50", "0.5", " Delivered", "Card", "North", T0),
    (2, 1, "c2", "p2", "08-07-2025", "2.5", "4", "1", "DELAYED", "Cash", "", T0),
    (3, 1, "c9", "p9", "31-02-2025", "3.5", "5", "", "Cancelled", "Card", "South", T0),
    (4, 1, "c3", "p3", "13-07-2025", "three", "20", "0", "Delivered", "Card", "East", T0),
    (5, 1, "c3", "p3", "13-07-2025", "1", "1,234.50", "0", "Delivered", "Card", "East", T0),
    (6, 1, "c3", "p3", "13-07-2025", "-1", "20", "0", "delivered", "Card", "North", T0),
]


def raw_frames(spark):
    from pricelift.sources import read_raw
    return (read_raw(spark.createDataFrame(SALES, SALES_SCHEMA)),
            read_raw(spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)),
            read_raw(spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA)))
