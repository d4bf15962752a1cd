"""Customers described by how often, how recently and on what they buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .medians import medians


def purchase_day(text: str) -> F.Column:
    """A date written as yyyy-MM-dd or yyyyMMdd; anything else is missing."""
    plain = F.regexp_replace(text, "-", "")
    ok = F.col(text).rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") | F.col(text).rlike(r"^[0-9]{8}$")
    return F.when(ok, F.try_to_timestamp(plain, F.lit("yyyyMMdd"))).cast("date")


def customer_features(invoices: DataFrame, clean: DataFrame, levels: tuple[str, ...]) -> DataFrame:
    """One row per buyer: frequency (invoices), recency_days and category_spend (per level, in order).

    Repeated lines count. Recency runs from the buyer's latest date to the table's;
    buyers without one get the others' median, or 0 if nobody has one.
    """
    lines = invoices.where("user_id is not null").withColumn("day", purchase_day("purchase_date"))
    about = lines.groupBy("user_id").agg(F.count_distinct("invoice_id").alias("frequency"), F.max("day").alias("day"))
    latest = invoices.agg(F.max(purchase_day("purchase_date"))).first()[0]
    about = about.select("user_id", "frequency", F.datediff(F.lit(latest).cast("date"), "day").cast("double").alias("days"))
    median = medians(about, ("days",))["days"] or 0.0
    spend = (lines.select("user_id", "product_id", "price").join(clean.select("product_id", "category"), "product_id")
             .groupBy("user_id", "category").agg(F.sum(F.coalesce("price", F.lit(0.0))).alias("spent"))
             .groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("category", "spent"))).alias("spent")))
    spent = [F.round(F.coalesce(F.try_element_at("spent", F.lit(level)), F.lit(0.0)), 2) for level in levels]
    return about.join(spend, "user_id", "left").select(
        "user_id", "frequency", F.coalesce("days", F.lit(median)).alias("recency_days"), F.array(*spent).alias("category_spend"))


def favourites(members: DataFrame, bought: DataFrame) -> DataFrame:
    """The products of each cluster by number of buyers among its members, ranked from 1; ties by product id.

    `members` has user_id and cluster_id, `bought` distinct user_id and product_id.
    """
    buyers = bought.join(members.select("user_id", "cluster_id"), "user_id").groupBy("cluster_id", "product_id").agg(F.count("*").alias("n_buyers"))
    return buyers.withColumn("rank", F.row_number().over(Window.partitionBy("cluster_id").orderBy(F.desc("n_buyers"), "product_id")))


def unbought_favourites(members: DataFrame, bought: DataFrame, ranked: DataFrame, n: int = 10) -> DataFrame:
    """Each member's first `n` products of its cluster's ranking that it has not bought, as an array.

    What a member bought leaves gaps in the ranking. The ranks in its first gaps are the
    answer, so nobody is paired with products that are not recommended.
    """
    own = members.select("user_id", "cluster_id")
    size = own.select("cluster_id").distinct().join(ranked.groupBy("cluster_id").agg((F.max("rank") + 1).alias("rank")), "cluster_id")
    taken = own.join(bought, "user_id").join(ranked, ["cluster_id", "product_id"]).select("user_id", "cluster_id", "rank")
    # The end of the ranking closes the last gap.
    stops = taken.unionByName(own.join(size, "cluster_id"))
    order = Window.partitionBy("user_id").orderBy("rank")
    gaps = stops.select("user_id", "cluster_id", (F.coalesce(F.lag("rank").over(order), F.lit(0)) + 1).alias("start"), F.col("rank").alias("stop"),
                        F.row_number().over(order).alias("number"))
    # Unbought products before the gap.
    gaps = gaps.withColumn("before", F.col("start") - F.col("number")).where((F.col("before") < n) & (F.col("start") < F.col("stop")))
    last = F.least(F.col("stop") - 1, F.col("start") + n - 1 - F.col("before"))
    wanted = gaps.select("user_id", "cluster_id", F.explode(F.sequence("start", last)).alias("rank"))
    chosen = wanted.join(ranked.select("cluster_id", "rank", "product_id"), ["cluster_id", "rank"]).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "product_id")))["product_id"].alias("recommended_products"))
    return own.select("user_id").join(chosen, "user_id", "left").select(
        "user_id", F.coalesce("recommended_products", F.array().cast("array<string>")).alias("recommended_products"))
