"""Jobs on customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MixtureConfig
from ..operators import cleaning, mixture
from ..operators.profiles import purchased_pairs
from ..operators.segments import customer_features, favourites, unbought_favourites
from ..session import cache, ensure_utc, scratch_path
from ..sources.tables import read_table, read_written, write_table


def customer_segments(spark: SparkSession, data_dir: str, out_dir: str | None = None, cfg: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Cluster buyers by frequency, recency and category spend, and recommend what their segment buys most.

    Writes the customers, the scaling (one mean and scale per feature), the mixture
    model, the search log, and a profile per segment: size, mean features and top
    products.
    """
    ensure_utc(spark)
    out = out_dir or scratch_path(spark, "segments")
    invoices = read_table(spark, data_dir, "invoices")
    clean = cache(cleaning.clean_products(read_table(spark, data_dir, "products")), "catalog")
    levels = tuple(sorted(r[0] for r in clean.select("category").distinct().collect()))
    write_table(customer_features(invoices, clean, levels), f"{out}/customer_features")
    customers = read_written(spark, f"{out}/customer_features")

    names = ["frequency", "recency_days", *[f"spend: {level}" for level in levels]]
    values = [F.col("frequency").cast("double"), F.col("recency_days"), *[F.col("category_spend")[i] for i in range(len(levels))]]
    fitted = customers.agg(*[f(v) for v in values for f in (F.avg, F.stddev_pop)]).first()
    scaling = [(name, i, fitted[2 * i] or 0.0, fitted[2 * i + 1] or 1.0) for i, name in enumerate(names)]
    write_table(spark.createDataFrame(scaling, "feature string, position int, mean double, scale double"), f"{out}/scaling")
    scaled = customers.withColumn("features", F.array(*[(v - m) / s for v, (_, _, m, s) in zip(values, scaling, strict=True)]))
    data = mixture.prepare_features(scaled, key="user_id")
    log, model, _ = mixture.search_log(spark, data, len(names), cfg)
    model.save(spark, f"{out}/model")
    write_table(log, f"{out}/search_log")

    kept = ("user_id", "frequency", "recency_days", "category_spend")
    members = cache(mixture.assign(scaled, model, keep=kept).withColumnsRenamed(
        {"primary_cluster": "cluster_id", "primary_prob": "probability"}), "catalog")
    bought = cache(purchased_pairs(invoices).join(clean.select("product_id"), "product_id", "left_semi"), "catalog")
    ranked = cache(favourites(members, bought), "catalog")
    top = ranked.where("rank <= 10").groupBy("cluster_id").agg(F.array_sort(F.collect_list(F.struct("rank", "product_id")))["product_id"].alias("top_products"))
    profile = members.groupBy("cluster_id").agg(
        F.count("*").alias("size"), F.avg("frequency").alias("frequency"), F.avg("recency_days").alias("recency_days"),
        F.array(*[F.avg(F.col("category_spend")[i]) for i in range(len(levels))]).alias("category_spend"))
    write_table(profile.join(top, "cluster_id", "left"), f"{out}/segment_profiles")
    write_table(members.join(unbought_favourites(members, bought, ranked), "user_id").select(
        *kept, "probs", "cluster_id", "probability", "recommended_products"), f"{out}/customer_segments")
    return read_written(spark, f"{out}/customer_segments")
