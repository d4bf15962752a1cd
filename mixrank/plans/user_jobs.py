"""Jobs that profile users from their invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import profiles
from ..session import ensure_utc
from ..sources.tables import read_table
from .context import STAND_IN_CATALOG_CTES, USER_PROFILE_CTES, load_catalog


def busiest_user(invoices: DataFrame) -> str:
    """The account with the most invoice lines (smallest id on ties)."""
    r = (invoices.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
         .orderBy(F.col("n").desc(), F.col("user_id").asc()).first())
    return r["user_id"]


def user_purchase_history(spark: SparkSession, data_dir: str, user_id: str | None = None) -> DataFrame:
    """One buyer's invoice lines as stored (by default the busiest account)."""
    ensure_utc(spark)
    inv = read_table(spark, data_dir, "invoices")
    return profiles.purchase_history(inv, user_id if user_id is not None else busiest_user(inv))


def _tables(spark, data_dir, *names):
    ensure_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def user_known_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = load_catalog(spark, data_dir)
    (inv,) = _tables(spark, data_dir, "invoices")
    return profiles.known_purchases(inv, ctx.clean)


def user_purchased_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    (inv,) = _tables(spark, data_dir, "invoices")
    return profiles.purchased_sets(inv)


def user_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = load_catalog(spark, data_dir)
    users, inv = _tables(spark, data_dir, "users", "invoices")
    return profiles.cluster_profiles(users, inv, ctx.clean, ctx.catalog, ctx.k)


def user_price_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    users, inv = _tables(spark, data_dir, "users", "invoices")
    return profiles.price_profiles(users, inv)


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = load_catalog(spark, data_dir)
    users, inv = _tables(spark, data_dir, "users", "invoices")
    return profiles.cold_start_users(users, inv, ctx.clean)


def user_preferred_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = load_catalog(spark, data_dir)
    users, inv = _tables(spark, data_dir, "users", "invoices")
    return profiles.preferred_clusters(profiles.cluster_profiles(users, inv, ctx.clean, ctx.catalog, ctx.k),
                                       ctx.k)


def catalog_score_components(spark: SparkSession, data_dir: str) -> DataFrame:
    ctx = load_catalog(spark, data_dir)
    return ctx.catalog.select("product_id", "created_ts", "popularity_score", "rating_score",
                              "discount_score", "newness_score")


# Reference SQL (DuckDB) for the user profile jobs.
USER_KNOWN_PURCHASES_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT user_id, product_id, count(*) AS n_lines, count(DISTINCT invoice_id) AS n_invoices
FROM invoices WHERE product_id IN (SELECT product_id FROM clean) GROUP BY user_id, product_id
"""

USER_PURCHASED_SETS_SQL = r"""
SELECT user_id, list_sort(list(DISTINCT product_id)) AS purchased_ids, count(*) AS n_lines
FROM invoices GROUP BY user_id
"""

USER_CLUSTER_PROFILES_SQL = STAND_IN_CATALOG_CTES + USER_PROFILE_CTES + r"""
SELECT user_id, [u0, u1, u2, u3, u4] AS u, n_known_products, cold FROM prof
"""

USER_PRICE_PROFILES_SQL = STAND_IN_CATALOG_CTES + USER_PROFILE_CTES + r"""
SELECT user_id, n_priced_lines, price_mean, price_sigma FROM price
"""

COLD_START_USERS_SQL = STAND_IN_CATALOG_CTES + USER_PROFILE_CTES + r""",
lines AS (SELECT user_id, count(*) AS n FROM invoices GROUP BY user_id)
SELECT prof.user_id, CASE WHEN lines.n IS NULL THEN 'no_history' ELSE 'no_known_product' END AS reason,
  coalesce(lines.n, 0) AS n_lines
FROM prof LEFT JOIN lines USING (user_id) WHERE cold
"""

CATALOG_SCORE_COMPONENTS_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT product_id, created_ts, popularity_score, rating_score, discount_score, newness_score FROM cat
"""
