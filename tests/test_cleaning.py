"""Cleaning and features on a small hand-built catalog with the odd rows."""

import math

import pytest

from mixrank.config import FeatureConfig
from mixrank.operators import cleaning, features
from mixrank.plans import catalog_jobs

ROWS = [
    # product_id, category, price, rating, popularity, discount_pct, created_at
    ("P1", "b", 10.0, 4.0, 5, 0.0, "2023-01-01 00:00:00"),
    ("P2", "a", float("nan"), None, None, None, "2023-01-02"),
    ("P3", None, 50.0, 3.0, 10, 5.0, "n/a"),
    ("P4", "b", 0.0, 2.0, 1, 1.0, "2023-02-30"),
    ("P5", "a", 99999.0, 5.0, 3, 2.0, "2023-01-03T00:00:00Z"),
    ("P5", "a", 99999.0, 5.0, 3, 2.0, "2023-01-03T00:00:00Z"),
    ("P6", "", -5.0, 1.0, 2, 3.0, None),
]
SCHEMA = ("product_id string, category string, price double, rating double, popularity bigint, "
          "discount_pct double, created_at string")


def test_fills_use_distinct_rows_and_smallest_mode(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    fv = cleaning.fit_fill_values(df.withColumn("price", cleaning.F.nanvl("price", cleaning.F.lit(None))))
    # Distinct prices 10, 50, 0, 99999, -5 -> median 10; categories a:2, b:2, '':1 -> 'a'.
    assert fv.medians["price"] == 10.0
    assert fv.medians["popularity"] == 3.0
    assert fv.category == "a"


def test_all_null_category_fills_unknown(spark):
    df = spark.createDataFrame([(r[0], None) + r[2:] for r in ROWS], SCHEMA)
    assert cleaning.fit_fill_values(df).category == "unknown"


def test_price_rule_and_buckets(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("price", cleaning.F.nanvl("price", cleaning.F.lit(None)))
    clean = cleaning.clean_products(df)
    ids = sorted(r[0] for r in clean.select("product_id").collect())
    assert ids == ["P1", "P2", "P3", "P5"]
    der = {r["product_id"]: r for r in features.derive_features(clean).collect()}
    assert der["P3"]["price_bucket"] == "economy" and der["P5"]["price_bucket"] == "nan"
    assert der["P1"]["normalized_price"] == 0.0 and der["P5"]["normalized_price"] < 1.0
    assert math.isclose(der["P1"]["popularity_weighted_rating"], 4.0 * math.log(6))


def test_encoder_blocks_and_unseen_levels(spark):
    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("price", cleaning.F.nanvl("price", cleaning.F.lit(None)))
    eng, enc = features.preprocess(cleaning.clean_products(df))
    assert enc.levels[0] == ("a", "b")
    for r in eng.collect():
        v = r["features"]
        assert sum(v[7:9]) == 1.0 and sum(v[9:]) == 1.0
    other = spark.createDataFrame([("X", "zzz", 20.0, 3.0, 1.0, 0.0, "2023-01-01")], SCHEMA.replace("bigint", "double"))
    v = features.encode(features.derive_features(other, enc.config(), (enc.price_min, enc.price_max)), enc).first()
    assert sum(v["features"][7:9]) == 0.0


def test_mismatched_bucket_configuration_is_rejected(spark, data_root):
    with pytest.raises(ValueError):
        FeatureConfig(price_bins=(0, 10, 20), price_labels=("a", "b", "c"))
    with pytest.raises(ValueError):
        catalog_jobs.custom_price_buckets(spark, f"{data_root}/sf0.001", bins=(0, 1), labels=("a", "b"))


def test_approx_median_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    approx = {r[0]: r[1] for r in catalog_jobs.approx_median_fill(spark, d).collect()}
    prods = cleaning.distinct_products(catalog_jobs._products(spark, d))
    for c, v in approx.items():
        vals = sorted(r[0] for r in prods.select(cleaning.F.col(c).cast("double")).collect() if r[0] is not None)
        n = len(vals)
        lo, hi = (n - 1) // 2, n // 2
        ranks = [i for i, x in enumerate(vals) if x == v]
        assert ranks, c
        assert min(abs(i - lo) for i in ranks) <= max(1, 0.001 * n) or min(abs(i - hi) for i in ranks) <= max(1, 0.001 * n)
