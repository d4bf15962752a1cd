"""The search for the best products against scoring every pair."""
from dataclasses import replace

import numpy as np
import pytest

from mixrank.operators import top_products
from mixrank.operators.top_products import ANY, NONE, ROUND_MARGIN, Products, Ranking, Requests, best_products, largest_affinity


def near_mean_price(q, p):
    """A component made up for the test: whether a product costs about what its user usually pays."""
    near = np.abs(p.price[None, :] - q.price_mean[:, None]) < q.price_sigma[:, None]
    return near.astype(float)


def made_up(seed: int, products: int, requests: int, weights: list[list[float]]):
    rng = np.random.default_rng(seed)
    cluster = rng.integers(0, 4, products)
    probs = np.full((products, 4), 0.02)
    probs[np.arange(products), cluster] = 0.94
    p = Products(probs, rng.choice([5.0, 80.0, 200.0, 99999.0], products) * (1 + cluster), cluster, rng.integers(0, 4, (products, 3)) / 3,
                 rng.random(products), rng.integers(0, 3, products))
    u = rng.dirichlet(np.ones(4), requests)
    mean = np.where(rng.random(requests) < 0.2, np.nan, rng.choice(p.price, requests))
    low = rng.choice([0.0, 0.0, 100.0], requests)
    q = Requests(u, (u @ probs.T).max(axis=1), rng.uniform(0.5, 1.5, requests), mean, np.where(np.isnan(mean), np.nan, 20.0),
                 np.array(weights)[rng.integers(0, len(weights), requests)], rng.choice([0.0, 0.3, 1.5], requests), low,
                 rng.choice([1e6, 300.0], requests), rng.choice([ANY, ANY, 0, 2, NONE], requests), rng.integers(0, 3, requests),
                 rng.choice([0.0, 0.2], requests), rng.choice([0, 1, 10, 400], requests))
    return p, q, np.unique(rng.integers(0, [[requests], [products]], (2, 3 * requests)), axis=1)


@pytest.mark.parametrize("tile, cells", [(4, 40), (16, 1_000_000)])
def test_finds_all_that_can_be_among_the_best(monkeypatch, tile, cells):
    monkeypatch.setattr(top_products, "TILE", tile)
    weights = [[.3, .15, .2, .2, .15, 0, .1], [.2, .1, .1, .1, .1, .4, 0], [-.2, -.1, .3, -.3, .1, -.2, -.1]]
    p, q, bought = made_up(3, 150, 300, weights)
    row, col, scores, _ = best_products(p, q, tuple(bought), cells, (near_mean_price,))
    assert len(set(zip(row, col, strict=True))) == len(row)
    for r in range(len(q)):
        one = q.take(np.array([r]))
        ranking = Ranking(p, np.arange(len(p)), one.weights[0], (near_mean_price,))
        every = np.stack(ranking.score(one, slice(0, len(p))))[:, 0]
        wanted = (ranking.p.price >= one.price_min) & (ranking.p.price <= one.price_max) & ~np.isin(ranking.cols, bought[1][bought[0] == r])
        wanted &= (one.category == ANY) | (ranking.p.category == one.category)
        final = np.sort(every[0][wanted])[::-1]
        cut = final[min(one.limit[0], len(final)) - 1] if len(final) and one.limit[0] else np.inf
        keep = wanted & (every[0] >= cut - ROUND_MARGIN)
        got = dict(zip(col[row == r], scores[:, row == r].T, strict=True))
        assert set(got) == set(ranking.cols[keep])
        assert all(np.allclose(got[c], every[:, i]) for i, c in enumerate(ranking.cols) if keep[i])


def test_scores_few_pairs():
    p, q, bought = made_up(5, 20_000, 200, [[.3, .15, .2, .2, .15, 0]])
    p.catalog_scores = np.random.default_rng(1).random((20_000, 3))
    q.limit[:] = 10
    *_, scored = best_products(p, q, tuple(bought), 1_000_000)
    assert scored < 0.15 * len(p) * len(q)


def test_requests_of_a_user_share_their_purchases():
    p, q, _ = made_up(7, 2_000, 300, [[.3, .15, .2, .2, .15, 0]])
    q = replace(q, user=np.arange(300) // 100)
    user, product = np.nonzero(np.random.default_rng(2).random((3, 2_000)) < 0.8)
    row, col, scores, _ = best_products(p, q, (user, product), 1_000_000)
    pairs = np.concatenate([100 * user + i for i in range(100)]), np.tile(product, 100)
    each = best_products(p, replace(q, user=np.arange(300)), pairs, 1_000_000)
    assert len(row) and set(zip(row, col, strict=True)) == set(zip(*each[:2], strict=True))
    assert not set(zip(q.user[row], col, strict=True)) & set(zip(user, product, strict=True))


def mixed_posteriors(products: int) -> np.ndarray:
    """Made-up posteriors of products that belong mostly to one cluster and a little to any other."""
    return np.random.default_rng(11).dirichlet(np.full(5, 0.05), products)


def test_scores_few_pairs_where_posteriors_are_mixed():
    p, q, bought = made_up(5, 20_000, 200, [[.3, .15, .2, .2, .15, 0]])
    p.probs = mixed_posteriors(20_000)
    p.cluster, p.catalog_scores = p.probs.argmax(axis=1), np.random.default_rng(1).random((20_000, 3))
    q.u, q.limit[:] = np.random.default_rng(4).dirichlet(np.ones(5), 200), 10
    q.cluster_max = (q.u @ p.probs.T).max(axis=1)
    *_, scored = best_products(p, q, tuple(bought), 1_000_000)
    assert scored < 0.1 * len(p) * len(q)


@pytest.mark.parametrize("cells", [500, 1_000_000])
def test_largest_affinity_is_that_over_all_products(cells):
    probs = mixed_posteriors(3_001)
    u = np.concatenate([np.random.default_rng(6).dirichlet(np.ones(5), 100), np.full((3, 5), 0.2), np.zeros((1, 5))])
    for some in (probs, probs[:1], probs[probs.max(axis=1) < 0.7]):
        assert np.allclose(largest_affinity(u, some, cells), (u @ some.T).max(axis=1), rtol=0, atol=1e-11)
