"""Streams equal their batch jobs, across restarts and replays."""

import os

from pyspark.sql import functions as F

from mixrank.plans import user_jobs
from mixrank.plans.context import load_catalog
from mixrank.sources.tables import read_table
from mixrank.streaming import profile_stream

from .helpers import assert_frames_match


def _split(df, col, parts, folder, start=0):
    """Write df as one file per range of col, in order."""
    q = df.approxQuantile(col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    edges = [None] + q + [None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(col) <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part-{start + i:03d}")


def test_profile_stream_equals_batch_after_restart(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    ctx = load_catalog(spark, d)
    inv = spark.read.parquet(f"{d}/invoices.parquet").withColumn("_t", F.unix_micros("loaded_at"))
    parts, src, out = f"{scratch}/parts", f"{scratch}/invoices", f"{scratch}/profiles"
    _split(inv, "_t", 2, parts)
    first = spark.read.parquet(f"{parts}/part-000").drop("_t")
    second = spark.read.parquet(f"{parts}/part-001").drop("_t")
    # The log arrives in load order; the stream stops after the first part and restarts.
    first.coalesce(1).write.parquet(src)
    profile_stream.run_profile_stream(spark, ctx, src, out)
    second.coalesce(1).write.mode("append").parquet(src)
    profile_stream.run_profile_stream(spark, ctx, src, out)
    profile_stream.run_profile_stream(spark, ctx, src, out)  # nothing new: no change
    users = read_table(spark, d, "users")
    got = profile_stream.current_profiles(spark, users, f"{out}/state", ctx.k).toPandas()
    exp = (user_jobs.user_cluster_profiles(spark, d)
           .join(user_jobs.user_price_profiles(spark, d), "user_id").toPandas())
    assert_frames_match(exp, got, ["user_id"], tol=1e-9)
