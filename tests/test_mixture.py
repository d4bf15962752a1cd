"""Distributed EM against a small NumPy EM written from the same equations."""

import numpy as np
import pytest

from mixrank.config import MixtureConfig
from mixrank.operators import mixture


def log_densities(X, cov_type, w, mu, cov):
    """ln(weight x density) from explicit inverses and determinants."""
    d = X.shape[1]
    full = {"full": lambda j: cov[j], "tied": lambda j: cov, "diag": lambda j: np.diag(cov[j]),
            "spherical": lambda j: cov[j] * np.eye(d)}[cov_type]
    out = []
    for j in range(len(w)):
        c, diff = full(j), X - mu[j]
        distance = np.sum(diff @ np.linalg.inv(c) * diff, axis=1)
        out.append(np.log(w[j]) - 0.5 * (distance + np.log(np.linalg.det(2 * np.pi * c))))
    return np.stack(out, axis=1)


def numpy_em(X, labels, k, cov_type, reg=1e-6, tol=1e-3, max_iter=300):
    """Reference EM on one machine: M-step from hard labels, then E/M until
    the mean log-likelihood changes by less than tol."""
    n, d = X.shape
    resp = np.zeros((n, k))
    resp[np.arange(n), labels] = 1.0

    def mstep(resp):
        nk = resp.sum(0) + 10 * np.finfo(float).eps
        mu = resp.T @ X / nk[:, None]
        if cov_type == "full":
            cov = np.stack([((resp[:, j, None] * (X - mu[j])).T @ (X - mu[j])) / nk[j] + reg * np.eye(d)
                            for j in range(k)])
        elif cov_type == "tied":
            cov = sum(((resp[:, j, None] * (X - mu[j])).T @ (X - mu[j])) for j in range(k)) / nk.sum() + reg * np.eye(d)
        else:
            cov = np.stack([(resp[:, j, None] * (X - mu[j]) ** 2).sum(0) / nk[j] + reg for j in range(k)])
            if cov_type == "spherical":
                cov = cov.mean(1)
        return nk / nk.sum(), mu, cov

    w, mu, cov = mstep(resp)
    prev, it, conv = -np.inf, 0, False
    for it in range(1, max_iter + 1):
        lp = log_densities(X, cov_type, w, mu, cov)
        lse = np.log(np.exp(lp).sum(1))
        lb = lse.mean()
        w, mu, cov = mstep(np.exp(lp - lse[:, None]))
        if abs(lb - prev) < tol:
            conv = True
            break
        prev = lb
    lp = log_densities(X, cov_type, w, mu, cov)
    return np.exp(lp) / np.exp(lp).sum(1, keepdims=True), it, conv


def planted(seed=0, n=300, d=3, k=3):
    rng = np.random.default_rng(seed)
    centers = rng.normal(0, 4, size=(k, d))
    lab = rng.integers(0, k, size=n)
    X = centers[lab] + rng.normal(0, 1, size=(n, d))
    start = (lab + (rng.random(n) < 0.2)) % k  # a noisy start
    return X, lab, start


def frame(spark, X, start, parts):
    rows = [(f"P{i:05d}", X[i].tolist(), int(start[i])) for i in range(len(X))]
    return spark.createDataFrame(rows, "product_id string, features array<double>, label int").repartition(parts)


@pytest.mark.parametrize("cov_type", ["full", "tied", "diag", "spherical"])
def test_em_matches_numpy(spark, cov_type):
    X, _, start = planted()
    ref, ref_iter, ref_conv = numpy_em(X, start, 3, cov_type)
    df = frame(spark, X, start, 3)
    data = mixture.prepare_features(df, cols=("features", "label"))
    st = mixture.fit_from_labels(data, 3, X.shape[1], cov_type, MixtureConfig())
    assert st.n_iter == ref_iter and st.converged == ref_conv
    post = mixture.assign(df, st.model()).toPandas().sort_values("product_id")
    got = np.stack(post["probs"].to_numpy())
    assert np.allclose(got, ref, atol=1e-6)
    assert np.allclose(got.sum(1), 1.0, atol=1e-6)


def test_fit_does_not_depend_on_partitioning(spark):
    X, _, start = planted(seed=1)
    cfg = MixtureConfig(n_init=3)
    out = []
    for parts in (1, 5):
        data = mixture.prepare_features(frame(spark, X, start, parts), min_partitions=parts)
        runs = mixture.fit_candidates(data, X.shape[1], [("diag", 3)], cfg)[0]
        out.append([(r.n_iter, round(r.lower_bound, 9)) for r in runs])
    assert out[0] == out[1]


def test_restarts_recover_planted_clusters_and_search_selects_lowest_bic(spark):
    X, lab, start = planted(seed=2, n=240)
    data = mixture.prepare_features(frame(spark, X, start, 2))
    cfg = MixtureConfig(covariance_types=("diag", "spherical"), n_components=(2, 3), n_init=3)
    log, best, _ = mixture.search_log(spark, data, X.shape[1], cfg)
    rows = log.toPandas()
    assert rows["selected"].sum() == 1
    sel = rows[rows["selected"]].iloc[0]
    assert sel["bic"] == rows[~rows["failed"]]["bic"].min()
    assert best.k == 3
    p = mixture.assign(frame(spark, X, start, 2), best).toPandas().sort_values("product_id")
    got = p["primary_cluster"].to_numpy()
    # Agreement up to relabelling.
    agree = max(np.mean(np.array([perm[g] for g in got]) == lab)
                for perm in ([0, 1, 2], [0, 2, 1], [1, 0, 2], [1, 2, 0], [2, 0, 1], [2, 1, 0]))
    assert agree > 0.95
    n, d, L = len(X), X.shape[1], sel["log_likelihood"]
    p_count = mixture.n_parameters(sel["covariance_type"], int(sel["n_components"]), d)
    assert abs(sel["bic"] - (-2 * n * L + p_count * np.log(n))) < 1e-6 * abs(sel["bic"])


def test_models_of_a_pass_share_its_matrix_products(spark, monkeypatch):
    """A pass takes one product for all restarts of a candidate, however many there are, and gives each its own sums."""
    X, _, start = planted(seed=3)
    data = mixture.prepare_features(frame(spark, X, start, 1), min_partitions=1)
    d, specs = X.shape[1], []
    for r in range(10):
        means = X[r:r + 3]
        specs.append(mixture._Spec("gmm", 3, "full", np.full(3, 1 / 3), means, np.stack([np.eye(d)] * 3)))
    scanned = []
    monkeypatch.setattr(mixture, "_scan", lambda *args, scan=mixture._scan: scanned.append(scan(*args)) or scanned[-1])
    sums = mixture.run_pass(data, specs, d)
    assert len(scanned[0]) == 2
    for spec, got in zip(specs, sums, strict=True):
        lp = log_densities(X, "full", spec.weights, spec.means, np.stack([np.eye(d)] * 3))
        total = np.log(np.exp(lp).sum(1))
        share = np.exp(lp - total[:, None])
        assert np.isclose(got.log_likelihood, total.sum())
        assert np.allclose(got.s0, share.sum(0)) and np.allclose(got.s1, share.T @ X)
        assert np.allclose(got.s2, np.einsum("ij,ia,ib->jab", share, X, X))


def test_equal_centers_leave_their_rows_to_the_first(spark):
    X = np.repeat([[0.0, 1.0], [3.0, 0.0]], 4, axis=0)
    data = mixture.prepare_features(frame(spark, X, np.zeros(8), 2))
    centers = np.array([[3.0, 0.0], [0.0, 1.0], [0.0, 1.0]])
    got = mixture.run_pass(data, [mixture._Spec("kmeans", 3, "tied", centers=centers)], 2)[0]
    assert got.s0.tolist() == [4, 4, 0]


def test_unknown_selection_metric_is_rejected():
    with pytest.raises(ValueError):
        MixtureConfig(metric="loglik")
