"""Incremental maintenance of the feature table, one load day at a time.

Sales lines are batched by the calendar day of ``loaded_at``, and each day is one
partition of the stored table. A run processes only the days whose rows could have changed:

- days with new, corrected or deleted lines, seen from a digest of each day's lines;
- days that are gone from the input;
- days that sold a product, or sold to a customer, whose dimension rows have changed, seen
  from a digest per key and an index from keys to the days that use them.

A day is written with dynamic partition overwrite, so a rerun replaces its rows, and only
then recorded as finished. A stop at any point leaves days open, and the next run takes them up.
All records are logs that are only appended to; the latest entry counts.
"""

from __future__ import annotations

import time
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift.operators.cleaning import clean_customers, clean_products, clean_sales
from pricelift.operators.features import FEATURE_COLUMNS, features_from_clean
from pricelift.operators.joins import fits_broadcast
from pricelift.plans import features as PF
from pricelift.session import run_dir
from pricelift.sources.saved import digest_columns
from pricelift.sources.tables import read_log

LOAD_DAY = "load_day"
DIGEST = "n long, h1 string, h2 string"
DAY_LOG = f"{LOAD_DAY} date, {DIGEST}, run long"
KEY_LOG = f"dimension string, key string, {DIGEST}, run long"
INDEX_LOG = f"{LOAD_DAY} date, dimension string, key string, run long"
# Digest of a day that has to be processed again.
REOPENED = (-1, None, None)


def _append(rows: DataFrame, path: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(path)


def _days(spark: SparkSession, out_dir: str) -> dict[date, tuple]:
    """The digest under which each day was last recorded."""
    last = read_log(spark, f"{out_dir}/_days", DAY_LOG).groupBy(LOAD_DAY).agg(F.max_by(F.struct("n", "h1", "h2"), "run"))
    return {day: tuple(seen) for day, seen in last.collect()}


def changed_keys(raw: dict[str, DataFrame], known: DataFrame) -> DataFrame:
    """``dimension``, ``key`` and digest of every key whose rows differ from the last recorded digest.

    ``raw`` has one table per key column. A key that is gone has a count of 0."""
    digest = F.struct("n", "h1", "h2")
    now = None
    for name, table in raw.items():
        part = (table.groupBy(F.col(name).alias("key")).agg(*digest_columns(table.columns))
                .select(F.lit(name).alias("dimension"), "key", digest.alias("now")))
        now = part if now is None else now.unionByName(part)
    before = (known.groupBy(F.col("dimension").alias("d"), F.col("key").alias("k"))
              .agg(F.max_by(digest, "run").alias("before")).where("before.n > 0"))
    joined = now.join(before, F.col("key").eqNullSafe(F.col("k")) & (F.col("dimension") == F.col("d")), "full")
    gone = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("string").alias("h1"),
                    F.lit(None).cast("string").alias("h2"))
    return (joined.where(~F.col("now").eqNullSafe(F.col("before")))
            .select(F.coalesce("dimension", "d").alias("dimension"), F.coalesce("key", "k").alias("key"),
                    F.coalesce("now", gone).alias("now")).select("dimension", "key", "now.*"))


def _reopen_days(spark: SparkSession, out_dir: str, raw: dict[str, DataFrame], run: int) -> None:
    """Record the days that use a changed product or customer as open, then the changed keys as seen."""
    changed = changed_keys(raw, read_log(spark, f"{out_dir}/_keys", KEY_LOG)).persist(StorageLevel.MEMORY_AND_DISK)
    index = read_log(spark, f"{out_dir}/_key_days", INDEX_LOG)
    current = index.groupBy(LOAD_DAY).agg(F.max("run").alias("run"))
    keys = changed.select(F.col("dimension").alias("d"), F.col("key").alias("k"))
    used = index.join(keys, F.col("key").eqNullSafe(F.col("k")) & (F.col("dimension") == F.col("d")), "left_semi")
    days = [r[0] for r in used.join(current, [LOAD_DAY, "run"]).select(LOAD_DAY).distinct().collect()]
    if days:
        _append(spark.createDataFrame([(d, *REOPENED, run) for d in days], DAY_LOG), f"{out_dir}/_days")
    if not changed.isEmpty():
        _append(changed.withColumn("run", F.lit(run)), f"{out_dir}/_keys")
    changed.unpersist()


def refresh_features(spark: SparkSession, raw_sales: DataFrame, raw_products: DataFrame,
                     raw_customers: DataFrame, out_dir: str, days: list | None = None,
                     days_per_run: int = 366) -> DataFrame:
    """Bring ``<out_dir>/features`` up to date with the raw tables and return it.

    ``days=None`` processes every open day, oldest first, in runs of at most
    ``days_per_run`` days; an explicit list processes those days, finished or not.
    At most a few values per load day reach the driver."""
    run = time.time_ns()
    sales = raw_sales.withColumn(LOAD_DAY, F.to_date("loaded_at"))
    # Taken before any line is processed: what arrives meanwhile reopens its day.
    present = {day: (n, h1, h2) for day, n, h1, h2 in sales.groupBy(LOAD_DAY).agg(
        *digest_columns(raw_sales.columns)).collect()}
    _reopen_days(spark, out_dir, {"product_id": raw_products, "customer_id": raw_customers}, run)
    if days is None:
        done = _days(spark, out_dir)
        gone = {d: (0, None, None) for d in done if d not in present}
        days = sorted(d for d, seen in (present | gone).items() if done.get(d) != seen)
    # The dimensions are cleaned and size-checked once for all runs; when both
    # fit the broadcast policy no run measures them again.
    products = clean_products(raw_products).persist(StorageLevel.MEMORY_AND_DISK)
    customers = clean_customers(raw_customers).persist(StorageLevel.MEMORY_AND_DISK)
    broadcast = ((fits_broadcast(products) and fits_broadcast(customers)) or None) if days else None
    for start in range(0, len(days), days_per_run):
        run += 1
        chunk = days[start:start + days_per_run]
        # The range on loaded_at reaches the scan, which skips other days' row groups.
        batch = clean_sales(sales.drop(LOAD_DAY).where(
            (F.col("loaded_at") >= F.lit(min(chunk)).cast("timestamp"))
            & (F.col("loaded_at") < F.lit(max(chunk) + timedelta(days=1)).cast("timestamp"))
            & F.to_date("loaded_at").isin(*chunk))).withColumn(LOAD_DAY, F.to_date("loaded_at"))
        keys = F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).alias("key")) for c in ("product_id", "customer_id")))
        _append(batch.select(LOAD_DAY, F.inline(keys)).distinct().withColumn("run", F.lit(run)), f"{out_dir}/_key_days")
        used = read_log(spark, f"{out_dir}/_key_days", INDEX_LOG).where(F.col("run") == run)
        priced = {r[0] for r in used.select(LOAD_DAY).distinct().collect()}
        rows = features_from_clean(batch.drop(LOAD_DAY), products, customers, broadcast=broadcast).withColumn(
            LOAD_DAY, F.to_date("loaded_at"))
        # A day without any line that can be priced gets one row without an order, which
        # replaces what was stored for it; :func:`refreshed` leaves such rows out.
        if emptied := [(d,) for d in chunk if d not in priced]:
            rows = rows.unionByName(spark.createDataFrame(emptied, f"{LOAD_DAY} date"), allowMissingColumns=True)
        # Gather each day's rows before the partitioned write, so a day lands in
        # a few files rather than one per task; adaptive execution splits a
        # day too large for one task and packs small days together.
        (rows.hint("rebalance", LOAD_DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(LOAD_DAY).parquet(f"{out_dir}/features"))
        _append(spark.createDataFrame([(d, *present.get(d, (0, None, None)), run) for d in chunk], DAY_LOG),
                f"{out_dir}/_days")
    products.unpersist()
    customers.unpersist()
    return refreshed(spark, out_dir)


def refreshed(spark: SparkSession, out_dir: str) -> DataFrame:
    """The maintained feature table without the marks of emptied days."""
    return spark.read.parquet(f"{out_dir}/features").where("order_id IS NOT NULL")


def incremental_feature_refresh(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Bring the stored table up to date with the raw tables, then rerun the
    latest day, as a scheduled job and a repair rerun would."""
    out = out_dir or run_dir(spark, "incremental-features", tables_dir)
    raw = PF.raw_tables(spark, tables_dir)
    refresh_features(spark, *raw, out)
    latest = raw[0].agg(F.max(F.to_date("loaded_at"))).first()[0]
    if latest is not None:
        refresh_features(spark, *raw, out, days=[latest])
    return refreshed(spark, out).select(*FEATURE_COLUMNS)


INCREMENTAL_FEATURE_REFRESH_SQL = PF.FEATURES_SQL
