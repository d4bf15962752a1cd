"""Jobs over the catalog: loading, cleaning, features and encoding.

Each job takes a Spark session and the folder holding the input tables and
returns its result as a DataFrame; jobs that publish tables also take an
output folder (by default a fresh folder under spark.checkpoint.dir).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import FeatureConfig
from ..operators import cleaning, features
from ..session import ensure_utc, scratch_path
from ..sources.tables import MissingColumnsError, load_inputs, load_report, read_raw, read_table, \
    read_written, table_path, write_table
from .context import STAND_IN_CATALOG_CTES, build_catalog

CLEAN_COLUMNS = ("product_id", "product_name", "category", "price", "rating", "popularity", "discount_pct",
                 "created_at", "brand")
ENGINEERED_COLUMNS = ("product_id", "category", "price", "rating", "popularity", "discount_pct", "created_at",
                      "value_score", "popularity_weighted_rating", "price_bucket", "normalized_price", "features")


def _products(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, data_dir, "products")


def load_validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and missing required columns of products, users and invoices.
    Raises after reporting when a required column is missing."""
    raw = {n: read_raw(spark, table_path(data_dir, n)) for n in ("products", "users", "invoices")}
    report = load_report(raw)
    rows = report.collect()
    bad = {r["table_name"]: r["missing_columns"] for r in rows if r["missing_columns"]}
    if bad:
        raise MissingColumnsError(f"required columns missing: {bad}; row counts: "
                                  f"{ {r['table_name']: r['n_rows'] for r in rows} }")
    return spark.createDataFrame(rows, report.schema)


def null_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.null_count_report(_products(spark, data_dir))


def cleaning_fill_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_values_table(_products(spark, data_dir))


def approx_median_fill(spark: SparkSession, data_dir: str, rank_error: float = 0.001) -> DataFrame:
    """Numeric fill values from approximate medians with bounded rank error."""
    t = cleaning.fill_values_table(_products(spark, data_dir), approx=True, rank_error=rank_error)
    return t.filter(F.col("column_name") != "category").select("column_name", "numeric_fill")


def _clean_select(df: DataFrame) -> DataFrame:
    first = [c for c in CLEAN_COLUMNS if c in df.columns]
    return df.select(*first, *[c for c in df.columns if c not in first])


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean_select(cleaning.clean_products(_products(spark, data_dir)))


def derive_product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.clean_products(_products(spark, data_dir))
    return features.derive_features(clean).select(
        "product_id", "value_score", "popularity_weighted_rating", "price_bucket", "normalized_price")


def custom_price_buckets(spark: SparkSession, data_dir: str,
                         bins: tuple = (0, 100, 400, 2000, 99999),
                         labels: tuple = ("low", "mid", "high", "top")) -> DataFrame:
    """Price buckets from configured edges and labels; a mismatch fails before reading."""
    cfg = FeatureConfig(price_bins=tuple(bins), price_labels=tuple(labels))
    clean = cleaning.clean_products(_products(spark, data_dir))
    return clean.select("product_id", features.price_bucket(F.col("price"), cfg.price_bins, cfg.price_labels)
                        .alias("price_bucket"))


def _encoded(spark, data_dir, cfg=FeatureConfig()):
    clean = cleaning.clean_products(_products(spark, data_dir))
    return features.preprocess(clean, cfg)


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    _, enc = _encoded(spark, data_dir)
    return enc.scaler_table(spark)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, enc = _encoded(spark, data_dir)
    return enc.levels_table(spark)


def assemble_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    eng, _ = _encoded(spark, data_dir)
    return eng.select("product_id", "features")


def preprocess_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check all inputs, clean, derive and encode the catalog; write the
    engineered products, the fitted encoder, the null report, and copies of
    users and invoices to the output folder."""
    ensure_utc(spark)
    _, tables = load_inputs(spark, data_dir)
    out = out_dir or scratch_path(spark, "processed")
    ctx = build_catalog(tables["products"])
    eng = ctx.engineered.select(*ENGINEERED_COLUMNS)
    write_table(eng, f"{out}/products_engineered")
    write_table(tables["users"], f"{out}/users")
    write_table(tables["invoices"], f"{out}/invoices")
    ctx.encoder.save(spark, f"{out}/encoder")
    write_table(cleaning.null_count_report(tables["products"], ctx.fills), f"{out}/null_report")
    return read_written(spark, f"{out}/products_engineered")


# Reference SQL (DuckDB) for the cleaning and feature jobs.
CLEANING_FILL_VALUES_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT 'price' AS column_name, fp AS numeric_fill, CAST(NULL AS VARCHAR) AS text_fill FROM fills
UNION ALL SELECT 'rating', fr, NULL FROM fills
UNION ALL SELECT 'popularity', fpop, NULL FROM fills
UNION ALL SELECT 'discount_pct', fd, NULL FROM fills
UNION ALL SELECT 'category', NULL, fc FROM fillcat
"""

CLEAN_PRODUCTS_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT product_id, product_name, category, price, rating, popularity, discount_pct, created_at, brand FROM clean
"""

DERIVE_PRODUCT_FEATURES_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT product_id, value_score, popularity_weighted_rating, price_bucket, normalized_price FROM derived
"""

FIT_FEATURE_SCALER_SQL = STAND_IN_CATALOG_CTES + r"""
SELECT 'price' AS feature, 0 AS position, m0 AS mean, s0 AS scale FROM scaler
UNION ALL SELECT 'rating', 1, m1, s1 FROM scaler
UNION ALL SELECT 'popularity', 2, m2, s2 FROM scaler
UNION ALL SELECT 'discount_pct', 3, m3, s3 FROM scaler
UNION ALL SELECT 'value_score', 4, m4, s4 FROM scaler
UNION ALL SELECT 'popularity_weighted_rating', 5, m5, s5 FROM scaler
UNION ALL SELECT 'normalized_price', 6, m6, s6 FROM scaler
"""

NULL_COUNT_REPORT_SQL = STAND_IN_CATALOG_CTES + r""",
dropped AS (SELECT count(*) AS n FROM pd, fills WHERE NOT (coalesce(price, fp) > 0) OR coalesce(price, fp) IS NULL)
SELECT 'price' AS column_name, count_if(price IS NULL) AS nulls_before,
  count_if(price IS NULL AND (SELECT fp FROM fills) IS NULL) AS nulls_after, (SELECT n FROM dropped) AS rows_dropped FROM pd
UNION ALL SELECT 'rating', count_if(rating IS NULL), count_if(rating IS NULL AND (SELECT fr FROM fills) IS NULL),
  (SELECT n FROM dropped) FROM pd
UNION ALL SELECT 'popularity', count_if(popularity IS NULL), count_if(popularity IS NULL AND (SELECT fpop FROM fills) IS NULL),
  (SELECT n FROM dropped) FROM pd
UNION ALL SELECT 'discount_pct', count_if(discount_pct IS NULL),
  count_if(discount_pct IS NULL AND (SELECT fd FROM fills) IS NULL), (SELECT n FROM dropped) FROM pd
UNION ALL SELECT 'category', count_if(category IS NULL), 0, (SELECT n FROM dropped) FROM pd
"""
