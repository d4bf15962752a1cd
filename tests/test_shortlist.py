"""Recommendations from a short list of the catalog against those from all of it."""
import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from mixrank.operators.shortlist import outermost


def made_up(spark, products=6_000, users=80):
    rng = np.random.default_rng(3)
    ids = np.array([f"P{i:05d}" for i in range(products)])
    price = np.round(rng.lognormal(4.5, 0.8, products), 2)
    day = pd.Timestamp("2024-01-01") + pd.to_timedelta(rng.integers(0, 300, products), unit="D")
    p = pd.DataFrame({"product_id": ids, "product_name": ids, "category": rng.choice(["Tools", "Paper"], products), "price": price,
                      "rating": np.round(rng.uniform(1, 5, products), 1), "popularity": rng.integers(0, 5_000, products),
                      "discount_pct": np.round(rng.uniform(0, 40, products), 1), "created_at": day.strftime("%Y-%m-%d"), "brand": "B"})
    names = np.array([f"U{i}" for i in range(users)])
    u = pd.DataFrame({"user_id": names, "preferred_category": rng.choice(["tools ", "Paper", ""], users)})
    # The first user has bought most of the catalog, the last ones nothing.
    lines = [(names[0], i) for i in range(0, products - 200)] + [(names[n], i) for n in range(1, users - 5) for i in rng.integers(0, products, 8)]
    i = pd.DataFrame({"user_id": [n for n, _ in lines], "product_id": [ids[i] for _, i in lines], "price": [price[i] for _, i in lines]})
    return [spark.createDataFrame(t) for t in (p, u, i)]


def test_outermost_posteriors_have_every_largest_affinity():
    probs = np.random.default_rng(5).dirichlet(np.full(5, 0.05), 20_000)
    users = np.random.default_rng(6).dirichlet(np.ones(5), 300)
    for some in (probs, probs[:, [0, 1, 2, 3, 4, 0]] * [.5, 1, 1, 1, 1, .5], probs[:3], np.pad(probs[:, :2], ((0, 0), (0, 3)))):
        u = users if some.shape[1] == 5 else np.column_stack([users, users[:, 0]])
        assert np.allclose((u @ some[outermost(some)].T).max(axis=1), (u @ some.T).max(axis=1), rtol=0, atol=1e-11)
    assert len(outermost(probs)) < len(probs) / 4
