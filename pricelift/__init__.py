"""Spark-native discount and revenue analytics.

The package cleans raw sales, product and customer tables into a feature
table, reports on revenue and discount use, fits demand and revenue models,
scores transactions under what-if discount depths and recommends the best
depth per customer segment.  Every stage is a DataFrame plan that Spark
partitions, shuffles and optimises; only model parameters and other small,
bounded results ever reach the Spark driver.
"""

# Raise it when a rule or a default changes: results saved by another version are not used again.
__version__ = "0.4.0"

SEGMENT = ("category", "region", "loyalty_tier")
NUMERIC_PREDICTORS = ("unit_price", "base_price", "discount_applied", "order_month", "order_dow")
CATEGORICAL_PREDICTORS = SEGMENT
DISCOUNT_GRID = (0.0, 0.05, 0.10, 0.15, 0.20)
