"""Customer segments against plain pandas, and bundles that fail half-way."""
import numpy as np
import pandas as pd
import pytest

from mixrank.config import MixtureConfig
from mixrank.operators.segments import unbought_favourites
from mixrank.plans.catalog_jobs import clean_products
from mixrank.plans.segment_jobs import customer_segments
from mixrank.sources.tables import read_written

ONE_FIT = MixtureConfig(n_components=(3,), covariance_types=("diag",), n_init=1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_segments(spark, data_root, scratch, folder):
    d = f"{data_root}/{folder}"
    got = customer_segments(spark, d, scratch, ONE_FIT).toPandas().set_index("user_id")
    lines = pd.read_parquet(f"{d}/invoices.parquet").dropna(subset=["user_id"])
    clean = clean_products(spark, d).toPandas().set_index("product_id")
    assert set(got.index) == set(lines.user_id)
    assert (got.frequency == lines.groupby("user_id").invoice_id.nunique()).all()
    day = pd.to_datetime(lines.purchase_date.str.replace("-", ""), format="%Y%m%d", errors="coerce")
    days = (day.max() - day.groupby(lines.user_id).max()).dt.days
    assert np.allclose(got.recency_days, days.fillna(days.median()).reindex(got.index))
    known = lines[lines.product_id.isin(clean.index)]
    spent = known.price.fillna(0).groupby([known.user_id, known.product_id.map(clean.category)]).sum().unstack(fill_value=0)
    spent = spent.reindex(index=got.index, columns=sorted(clean.category.unique()), fill_value=0)
    assert np.allclose(np.stack(got.category_spend), spent.fillna(0), atol=0.011)
    probs = np.stack(got.probs)
    assert np.allclose(probs.sum(axis=1), 1) and (probs.argmax(axis=1) == got.cluster_id).all()

    pairs = known[["user_id", "product_id"]].drop_duplicates()
    buyers = pairs.groupby([pairs.user_id.map(got.cluster_id), "product_id"]).size().reset_index(name="n")
    for user, row in got.iterrows():
        own = buyers[(buyers.user_id == row.cluster_id) & ~buyers.product_id.isin(pairs.product_id[pairs.user_id == user])]
        assert list(row.recommended_products) == own.sort_values(["n", "product_id"], ascending=[False, True]).product_id.head(10).tolist()
    profiles = read_written(spark, f"{scratch}/segment_profiles").toPandas().set_index("cluster_id")
    assert profiles["size"].to_dict() == got.groupby("cluster_id").size().to_dict()


def test_gaps_in_a_ranking(spark):
    ranked = spark.createDataFrame([(0, f"p{i:02}", i) for i in range(1, 16)], "cluster_id int, product_id string, rank int")
    taken = {"none": [], "first": [1, 2, 3], "holes": [2, 4, 12, 15], "most": [*range(1, 14)], "all": [*range(1, 16)]}
    members = spark.createDataFrame([(u, 0) for u in taken] + [("alone", 1)], "user_id string, cluster_id int")
    bought = spark.createDataFrame([(u, f"p{i:02}") for u, ranks in taken.items() for i in ranks], "user_id string, product_id string")
    got = {r.user_id: r.recommended_products for r in unbought_favourites(members, bought, ranked).collect()}
    assert got == {u: [f"p{i:02}" for i in range(1, 16) if i not in ranks][:10] for u, ranks in taken.items()} | {"alone": []}
