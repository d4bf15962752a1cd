"""Jobs checked against plain pandas, their own laws, or small rows made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mixrank.config import FeatureConfig
from mixrank.plans import catalog_jobs, model_jobs
from mixrank.sources.tables import MissingColumnsError, read_written, write_table
from mixrank.streaming import profile_stream

from .helpers import assert_frames_match


@pytest.fixture()
def small(data_root):
    return f"{data_root}/sf0.001"


def test_failed_write_leaves_the_previous_table(spark, scratch):
    path = f"{scratch}/t"
    write_table(spark.range(3), path)
    with pytest.raises(Exception):
        write_table(spark.range(5).select(F.raise_error(F.lit("made up for the test")).alias("id")), path)
    assert read_written(spark, path).count() == 3
    write_table(spark.range(4), path)
    assert read_written(spark, path).count() == 4


def test_default_features_give_the_default_fit(spark, small):
    got = model_jobs.cluster_custom_features(spark, small, FeatureConfig()).toPandas()
    assert_frames_match(model_jobs.fit_gmm_diag(spark, small).toPandas(), got.drop(columns="features"), ["product_id"])
    short = model_jobs.cluster_custom_features(spark, small).toPandas()
    assert set(short.features.map(len)) == {4 + catalog_jobs.one_hot_levels(spark, small).filter("feature = 'category'").count()}
    with pytest.raises(ValueError, match="weight_kg"):
        model_jobs.cluster_custom_features(spark, small, FeatureConfig(numeric=("price", "weight_kg")))


def test_profiles_when_the_first_lines_are_of_unknown_products(spark, small, scratch):
    user = spark.read.parquet(f"{small}/users.parquet").first()["user_id"]
    spark.createDataFrame([("INV_made_up", user, "no such product", None, "2024-01-01", None)],
                          profile_stream.INVOICE_SCHEMA).write.parquet(f"{scratch}/invoices")
    rows = profile_stream.stream_user_profiles(spark, small, f"{scratch}/out", f"{scratch}/invoices")
    assert rows.filter("not cold").count() == 0 and rows.count() > 0


def test_missing_columns_are_reported_with_row_counts(spark, small, scratch):
    for name in ("products", "users", "invoices"):
        frame = spark.read.parquet(f"{small}/{name}.parquet")
        (frame.drop("price") if name == "products" else frame).write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(MissingColumnsError, match="price.*rows found"):
        catalog_jobs.preprocess_catalog(spark, scratch)
