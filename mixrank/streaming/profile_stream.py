"""Keeping user profiles current from a stream of invoice lines.

Two streams read the lines. One lets each pair of user and known product pass
once and keeps running means of the users' posteriors; the other keeps running
price statistics. What they remember lies in Spark's keyed state store, so a
micro-batch costs what its own lines and users cost, however long the log is.

Each micro-batch writes the users it changed to its own partition, and the newest
row per user is the profile. A replayed batch writes the same partition again,
and the checkpoints keep progress, so a restart resumes where it stopped. Late
lines count like any other: there is no watermark. For more users than fit in memory,
set spark.sql.streaming.stateStore.providerClass to the RocksDB provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import EPS
from ..plans.context import CatalogContext, load_catalog
from ..session import ensure_utc, scratch_path
from ..sources.tables import SCHEMAS, batches, cast_table, read_table, stream_source, table_path

#: Columns of the tables of changed users. `batch` names the folder of each micro-batch.
STATE = {
    "clusters": "user_id string, u array<double>, n_known_products bigint, batch bigint",
    "prices": "user_id string, n_priced_lines bigint, price_mean double, price_sigma double, batch bigint",
}
INVOICE_SCHEMA = ", ".join(f"{c} {t}" for c, t in SCHEMAS["invoices"].items())


def running_clusters(lines: DataFrame, ctx: CatalogContext) -> DataFrame:
    """Each user's cluster vector from the distinct known products so far."""
    posteriors = ctx.catalog.select("product_id", "probs")
    pairs = lines.select("user_id", "product_id").join(posteriors, "product_id").dropDuplicates(["user_id", "product_id"])
    means = [F.avg(F.col("probs")[j]).alias(f"m{j}") for j in range(ctx.k)]
    total = sum((F.col(f"m{j}") for j in range(ctx.k)), F.lit(EPS))
    return pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_known_products"), *means).select(
        "user_id", F.array(*[F.col(f"m{j}") / total for j in range(ctx.k)]).alias("u"), "n_known_products")


def running_prices(lines: DataFrame) -> DataFrame:
    """Each user's price profile from the priced lines so far."""
    return lines.where("price is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_priced_lines"), F.avg("price").alias("price_mean"), F.stddev_samp("price").alias("deviation")).select(
        "user_id", "n_priced_lines", "price_mean", F.greatest("deviation", F.lit(1.0)).alias("price_sigma"))


def newest(spark: SparkSession, state_dir: str, name: str) -> DataFrame:
    """The last row that the stream wrote for each user."""
    order = Window.partitionBy("user_id").orderBy(F.col("batch").desc())
    return batches(spark, f"{state_dir}/{name}", STATE[name]).withColumn("_r", F.row_number().over(order)).filter("_r = 1").drop("_r", "batch")


def current_profiles(spark: SparkSession, users: DataFrame, state_dir: str, k: int) -> DataFrame:
    """The profile table: the newest row per user; users never seen are cold."""
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    return (users.select("user_id").dropDuplicates(["user_id"]).join(newest(spark, state_dir, "clusters"), "user_id", "left")
            .join(newest(spark, state_dir, "prices"), "user_id", "left")
            .select("user_id",
                    F.when(F.col("n_known_products").isNull(), uniform).otherwise(F.col("u")).alias("u"),
                    F.coalesce("n_known_products", F.lit(0)).cast("bigint").alias("n_known_products"),
                    F.col("n_known_products").isNull().alias("cold"),
                    F.coalesce("n_priced_lines", F.lit(0)).cast("bigint").alias("n_priced_lines"),
                    "price_mean", "price_sigma"))


def run_profile_stream(spark: SparkSession, ctx: CatalogContext, source: str, out_dir: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Process every invoice file available under source, then stop."""
    reader = spark.readStream.schema(INVOICE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = cast_table(reader.parquet(stream_source(source)), "invoices")

    def write_to(name: str):
        def write(changed: DataFrame, batch_id: int) -> None:
            (changed.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch").parquet(f"{out_dir}/state/{name}"))
        return write

    running = {"clusters": running_clusters(lines, ctx), "prices": running_prices(lines)}
    started = [df.writeStream.outputMode("update").foreachBatch(write_to(name)).option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
               .trigger(availableNow=True).start() for name, df in running.items()]
    for query in started:
        query.awaitTermination()


def stream_user_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Stream the invoice log into the profile table and return the table."""
    ensure_utc(spark)
    ctx = load_catalog(spark, data_dir)
    out = out_dir or scratch_path(spark, "profile-stream")
    run_profile_stream(spark, ctx, source or table_path(data_dir, "invoices"), out)
    return current_profiles(spark, read_table(spark, data_dir, "users"), f"{out}/state", ctx.k)
