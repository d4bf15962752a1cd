"""User profiles built from invoice lines.

Invoices are the large fact table and one account may hold a large share
of its lines, so every profile is a grouped aggregate whose partial
(map-side) step collapses repeated keys before the shuffle; no per-user
list of lines is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import EPS


def purchase_history(invoices: DataFrame, user_id: str | int) -> DataFrame:
    """One buyer's invoice lines as stored; the id is compared as exact text."""
    return invoices.filter(F.col("user_id") == F.lit(str(user_id)))


def distinct_users(users: DataFrame) -> DataFrame:
    return users.select("user_id").dropDuplicates(["user_id"])


def known_purchases(invoices: DataFrame, clean: DataFrame) -> DataFrame:
    """(user, product) pairs whose product id is a clean catalog id, exact
    text; n_lines counts lines, n_invoices distinct invoices."""
    ids = clean.select("product_id")
    return (invoices.join(ids, "product_id", "left_semi")
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("invoice_id").alias("n_invoices")))


def purchased_pairs(invoices: DataFrame) -> DataFrame:
    """Distinct (user_id, product_id) texts of all invoice lines."""
    return invoices.select("user_id", "product_id").dropDuplicates()


def purchased_sets(invoices: DataFrame) -> DataFrame:
    """Per buyer, the sorted distinct product ids ever bought and the line count."""
    lines = invoices.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    sets = (purchased_pairs(invoices).groupBy("user_id")
            .agg(F.array_sort(F.collect_list("product_id")).alias("purchased_ids")))
    return sets.join(lines, "user_id").select("user_id", "purchased_ids", "n_lines")


def cluster_profiles(users: DataFrame, invoices: DataFrame, clean: DataFrame,
                     posteriors: DataFrame, k: int) -> DataFrame:
    """u = m / (sum m + 1e-9), m the mean posterior of the distinct known
    products a user bought; cold users (none) get 1/k everywhere."""
    pairs = invoices.select("user_id", "product_id").join(clean.select("product_id"), "product_id",
                                                          "left_semi").dropDuplicates()
    probs = posteriors.select("product_id", "probs")
    means = (pairs.join(probs, "product_id")
             .groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n_known_products"),
                  *[F.avg(F.col("probs")[j]).alias(f"_m{j}") for j in range(k)]))
    total = None
    for j in range(k):
        total = F.col(f"_m{j}") if total is None else total + F.col(f"_m{j}")
    means = means.withColumn("_t", total + F.lit(EPS))
    u = F.array(*[F.col(f"_m{j}") / F.col("_t") for j in range(k)])
    uniform = F.array_repeat(F.lit(1.0 / k), k)
    return (distinct_users(users).join(means, "user_id", "left")
            .select("user_id",
                    F.when(F.col("n_known_products").isNull(), uniform).otherwise(u).alias("u"),
                    F.coalesce("n_known_products", F.lit(0)).cast("bigint").alias("n_known_products"),
                    F.col("n_known_products").isNull().alias("cold")))


def price_stats(invoices: DataFrame) -> DataFrame:
    """Per user over priced lines: count, mean, max(sample std, 1) (1 with one line)."""
    return (invoices.filter(F.col("price").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n_priced_lines"),
                 F.avg("price").alias("price_mean"),
                 F.stddev_samp("price").alias("_sd"))
            .select("user_id", "n_priced_lines", "price_mean",
                    F.greatest(F.col("_sd"), F.lit(1.0)).alias("price_sigma")))


def price_profiles(users: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per user; users without priced lines have null mean and sigma."""
    return (distinct_users(users).join(price_stats(invoices), "user_id", "left")
            .select("user_id", F.coalesce("n_priced_lines", F.lit(0)).cast("bigint").alias("n_priced_lines"),
                    "price_mean", "price_sigma"))


def cold_start_users(users: DataFrame, invoices: DataFrame, clean: DataFrame) -> DataFrame:
    """Users with no known product, and why."""
    lines = invoices.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_lines"))
    known = (invoices.select("user_id", "product_id")
             .join(clean.select("product_id"), "product_id", "left_semi")
             .select("user_id").distinct())
    return (distinct_users(users).join(known, "user_id", "left_anti")
            .join(lines, "user_id", "left")
            .select("user_id",
                    F.when(F.col("n_lines").isNull(), F.lit("no_history"))
                    .otherwise(F.lit("no_known_product")).alias("reason"),
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")))


def cluster_order(u: str = "u") -> F.Column:
    """Cluster ids by descending probability, equal values higher id first."""
    pairs = F.transform(F.col(u), lambda p, i: F.struct(p.alias("p"), i.alias("id")))
    return F.sort_array(pairs, asc=False)


def preferred_clusters(profiles: DataFrame, k: int) -> DataFrame:
    srt = cluster_order("u")
    return profiles.select(
        "user_id",
        (F.array_position(F.col("u"), F.array_max("u")) - 1).cast("int").alias("preferred_cluster"),
        F.transform(srt, lambda s: s["id"]).cast("array<int>").alias("cluster_order"),
        F.transform(srt, lambda s: F.round(s["p"], 4)).alias("cluster_probabilities"),
    )
