"""Raw table reads, schema inventory, CSV and Parquet sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from pricelift.functions.text import null_missing

RAW_TABLES = ("sales_data", "product_info", "customer_info")

# Columns the loader sets; everything else in the raw tables is delivered text.
LOAD_COLUMNS = {"order_id", "line_no", "loaded_at"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` with its rows counted as an observed metric, so that later steps use its columns as they are.

    The optimizer would move a later filter before the columns it reads, and compute them
    again in the filter, each step as often as the next one mentions it. No rule moves a
    filter through an observed metric. It also ends the generated method of these steps:
    Java only ever interprets one of more than 8000 bytes of code."""
    return df.observe(f"rows_{uuid.uuid4().hex[:12]}", F.count(F.lit(1)).alias("rows"))


SPREAD_BYTES = 1 << 30
LINE_KEY = ("order_id", "line_no")


def uneven(df: DataFrame, cores: int) -> bool:
    """Whether one task of a scan reads over twice the rows that each core would get of an even deal.

    No column is read for it, only the row counts in the files' footers."""
    counts = df.groupBy(F.spark_partition_id().alias("task")).count()
    most, rows = counts.agg(F.max("count"), F.sum("count")).first()
    return (most or 0) * cores > 2 * (rows or 0)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave cores of the session idle over all of them.

    A file is split between tasks by its size, but a row group is always read by one
    task.  Where files hold few row groups, every narrow step after the scan
    (cleaning, broadcast joins, model input) and every cached copy of it would keep
    only a few cores busy, however many tasks there are.  An even scan of more than
    ``SPREAD_BYTES``, or one with a task per core, is returned unchanged and never shuffled.

    The lines of a large file are dealt by their key, as Spark would sort them first to
    deal them in turn, all on the few busy tasks.  :func:`computed_once` keeps the optimizer from moving later filters (the
    cleaning rules) below the exchange and back onto the few busy tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size <= SPREAD_BYTES and df.rdd.getNumPartitions() < cores:
        return computed_once(df.repartition(cores))
    if not uneven(df, cores):
        return df
    keys = [c for c in LINE_KEY if c in df.columns]
    return computed_once(df.repartition(max(cores, size // (SPREAD_BYTES // 16)), *keys))


def read_raw(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into nulls in every text column; change nothing else."""
    return df.select(*[
        null_missing(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" and f.name not in LOAD_COLUMNS
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales fact with missing tokens nulled, spread over every core."""
    return read_raw(spread(read_table(spark, tables_dir, "sales_data")))


def read_raw_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(read_table(spark, tables_dir, "product_info"))


def read_raw_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(read_table(spark, tables_dir, "customer_info"))


def column_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, position, column_name)`` from each table's schema; reads no rows."""
    rows = [
        (name, i + 1, field.name)
        for name, df in tables.items()
        for i, field in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string")


def spans_lines(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value of a CSV holds a line break: some line then has an odd number of quotes.

    Many tasks count at once, whatever the file's size."""
    quotes = F.regexp_count("value", F.lit('"'))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType | str | None = None,
             multi_line: bool = True) -> DataFrame:
    """A headed CSV with doubled quotes escaped; padding is kept.

    Without a ``schema`` every column is text and missing tokens become null; with
    one, the file holds results of this library and only an absent value is null.
    ``multi_line`` allows line breaks in quoted values, but then each file is one task."""
    reader = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if schema:
        reader = reader.option("nullValue", "\0")  # an unquoted nothing is null, "" is empty text
    df = reader.schema(schema).csv(path) if schema else reader.csv(path)
    return read_raw(df) if schema is None else df


def read_csv_export(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """A raw table from one headed CSV file or a folder of them; each file may order its columns in its own way.

    Every column is text with missing tokens as nulls, but for the loader's keys and load
    time (in UTC where it names no zone). ``multi_line=None`` finds out whether any quoted
    value holds a line break. Where none does, large files are split between many tasks.
    In files whose lines end in CR LF, such a break inside a value becomes LF."""
    if multi_line is None:  # such a value leaves an odd number of quotes on a line
        multi_line = not spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()
    by_header: dict[tuple[str, ...], list[str]] = {}
    for file in spark.read.text(path).inputFiles():  # reads the first line of each
        by_header.setdefault(tuple(spark.read.option("header", True).csv(file).columns), []).append(file)
    out = None
    for files in by_header.values():
        part = read_csv(spark, files, multi_line=multi_line)
        out = part if out is None else out.unionByName(part)
    types = {"order_id": "bigint", "line_no": "int"}
    out = out.withColumns({c: F.col(c).cast(t) for c, t in types.items() if c in out.columns})
    if "loaded_at" in out.columns:
        zoned = F.col("loaded_at").rlike("(Z|[+-][0-9]{2}:?[0-9]{2})$")
        out = out.withColumn("loaded_at", F.when(zoned, F.col("loaded_at")).otherwise(F.concat("loaded_at", F.lit("Z")))
                             .cast("timestamp"))
    return out


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a headed CSV folder; padding, quotes and line breaks in values are kept."""
    (df.write.mode("overwrite").option("header", True).option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Overwrite a Parquet folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that jobs append to, with no rows if nothing was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def load_features(spark: SparkSession, parquet_path: str, csv_path: str | None = None,
                  csv_schema: str | None = None) -> DataFrame:
    """The stored feature table: Parquet if present, else its CSV copy, else an error."""
    try:
        return spark.read.parquet(parquet_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    if csv_path is not None:
        try:
            return read_csv(spark, csv_path, csv_schema)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    raise FileNotFoundError(f"no feature table at {parquet_path} or {csv_path}")


def require_columns(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Fail, naming every absent column, if ``df`` lacks any of ``columns``."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df
