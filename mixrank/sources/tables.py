"""Reading and checking the input tables, and writing outputs.

Tables are read by column name and cast to the documented types; extra
columns pass through. NaN in a double column is read as null.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import nan_to_null

# Documented column types of each input table.
SCHEMAS: dict[str, dict[str, str]] = {
    "products": {
        "product_id": "string", "product_name": "string", "category": "string",
        "price": "double", "rating": "double", "popularity": "bigint",
        "discount_pct": "double", "created_at": "string", "brand": "string",
    },
    "users": {
        "user_id": "string", "segment": "string", "preferred_category": "string",
        "account_name": "string",
    },
    "invoices": {
        "invoice_id": "string", "user_id": "string", "product_id": "string",
        "price": "double", "purchase_date": "string", "loaded_at": "timestamp",
    },
    "requests": {
        "request_id": "bigint", "received_at": "timestamp", "content_type": "string",
        "body": "string",
    },
    "strategy_weights": {"strategy": "string", "component": "string", "weight": "double"},
}

# Columns a table must carry before any work starts.
REQUIRED: dict[str, tuple[str, ...]] = {
    "products": ("product_id", "category", "price", "rating", "popularity",
                 "discount_pct", "created_at"),
    "users": ("user_id", "segment", "preferred_category"),
    "invoices": ("invoice_id", "user_id", "product_id", "price", "purchase_date"),
    "requests": ("request_id", "content_type", "body"),
    "strategy_weights": ("strategy", "component", "weight"),
}


class MissingColumnsError(ValueError):
    """A required column is absent from an input table."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a data folder: Parquet unless only a CSV exists."""
    base = data_dir.rstrip("/")
    pq = f"{base}/{name}.parquet"
    csv = f"{base}/{name}.csv"
    if "://" not in base and not os.path.exists(pq) and os.path.exists(csv):
        return csv
    return pq


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Scan one table; a missing path is an error, never an empty table."""
    if path.endswith(".csv"):
        return spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    return spark.read.parquet(path)


def missing_columns(df: DataFrame, name: str) -> list[str]:
    present = set(df.columns)
    return sorted(c for c in REQUIRED.get(name, ()) if c not in present)


def cast_table(df: DataFrame, name: str) -> DataFrame:
    """Cast documented columns by name; extra columns pass through unchanged."""
    schema = SCHEMAS.get(name, {})
    cols = []
    for c in df.columns:
        t = schema.get(c)
        if t is None:
            cols.append(F.col(c))
        elif t == "double":
            cols.append(nan_to_null(F.col(c).cast("double")).alias(c))
        elif t == "timestamp":
            cols.append(F.col(c).cast("timestamp").alias(c))
        else:
            cols.append(F.col(c).cast(t).alias(c))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read a table by name from a data folder, checked and cast."""
    df = read_raw(spark, table_path(data_dir, name))
    if check:
        miss = missing_columns(df, name)
        if miss:
            raise MissingColumnsError(f"{name} lacks required columns {miss}")
    return cast_table(df, name)


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: stored row count and the required columns it lacks."""
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        miss = missing_columns(df, name)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows",
                F.array(*[F.lit(m) for m in miss]).cast("array<string>").alias("missing_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_inputs(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] = ("products", "users", "invoices")) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Read the inputs, report row counts, and fail when a required column is missing.

    Returns the report and the cast tables. The error of a failing run says how
    many rows each table has.
    """
    raw = {n: read_raw(spark, table_path(data_dir, n)) for n in names}
    report = load_report(raw)
    bad = {n: missing_columns(df, n) for n, df in raw.items() if missing_columns(df, n)}
    if bad:
        found = {r["table_name"]: r["n_rows"] for r in report.collect()}
        raise MissingColumnsError(f"required columns missing: {bad}; rows found: {found}")
    return report, {n: cast_table(df, n) for n, df in raw.items()}


#: Options that carry padded, empty and null text through CSV unchanged.
CSV_OPTIONS = {"escape": '"', "nullValue": r"\N", "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """The current version of a CSV table that `write_table` wrote."""
    return spark.read.schema(schema).options(header=True, **CSV_OPTIONS).csv(current_version(spark, path))


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """The current version of a Parquet table that `write_table` wrote."""
    return spark.read.parquet(current_version(spark, path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> str:
    """Write a table as a new version, a folder of its own under the path, and return that folder.

    A version counts once Spark has marked it complete, so readers see either
    the previous table or the new one, also when a run fails. Earlier versions
    stay until their owner deletes them.
    """
    options = {"header": header, **CSV_OPTIONS} if fmt == "csv" else {}
    version = f"{path}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).options(**options).save(version)
    return version


def current_version(spark: SparkSession, path: str) -> str:
    """The folder of the newest complete version of a written table; a version's own folder stands for itself."""
    if path.rsplit("/", 1)[-1].startswith("version-"):
        return path
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
    for name in sorted((n for n in names if n.startswith("version-")), reverse=True):
        if files.exists(hadoop.Path(f"{path}/{name}/_SUCCESS")):
            return f"{path}/{name}"
    raise FileNotFoundError(f"no complete table at {path}")


def batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has written to a folder so far, by micro-batch; a stream that wrote nothing gives no rows."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch").parquet(path)
    return spark.read.schema(schema).parquet(path)


def stream_source(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, a single
    file as a glob that matches only that file."""
    if "://" not in path and os.path.isfile(path):
        d, b = os.path.split(path)
        return f"{d}/{b[:-1]}[{b[-1]}]"
    return path
