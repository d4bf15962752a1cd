"""NumPy kernels for Gaussian mixtures, run inside Spark tasks.

A log-density is linear in a row's features and their products, so one matrix
product gives those of many models at once, and another one their sums
(sufficient statistics). Spark adds the sums of all tasks, so only k x d x d
numbers per model ever reach the driver. Features should be on a common scale,
as the encoder's are: products of very large values would lose digits.
"""

from __future__ import annotations

import numpy as np

LOG_2PI = float(np.log(2.0 * np.pi))
_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of each element."""
    with np.errstate(over="ignore"):
        z = x.astype(np.uint64)
        z = (z ^ (z >> np.uint64(30))) * _M1
        z = (z ^ (z >> np.uint64(27))) * _M2
        return z ^ (z >> np.uint64(31))


def uniform01(row_keys: np.ndarray, *salt: int) -> np.ndarray:
    """Reproducible uniforms in (0, 1) from row keys and integer salts."""
    with np.errstate(over="ignore"):
        h = row_keys.astype(np.int64).view(np.uint64)
        for s in salt:
            h = mix64(h ^ mix64(np.array([np.uint64(s & 0xFFFFFFFFFFFFFFFF)], dtype=np.uint64)))
        h = mix64(h)
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def precision_cholesky(cov_type: str, cov: np.ndarray) -> np.ndarray:
    """Cholesky factor of the precision; raises LinAlgError when not positive definite."""
    if cov_type == "full":
        out = np.empty_like(cov)
        for j in range(cov.shape[0]):
            low = np.linalg.cholesky(cov[j])
            out[j] = np.linalg.solve(low, np.eye(cov.shape[1])).T
        return out
    if cov_type == "tied":
        low = np.linalg.cholesky(cov)
        return np.linalg.solve(low, np.eye(cov.shape[0])).T
    if np.any(cov <= 0):
        raise np.linalg.LinAlgError("non-positive variance")
    return 1.0 / np.sqrt(cov)


def log_prob(X: np.ndarray, cov_type: str, weights: np.ndarray, means: np.ndarray,
             prec: np.ndarray) -> np.ndarray:
    """ln pi_j + ln N(x_i; mu_j, Sigma_j) for every row i and cluster j."""
    n, d = X.shape
    out = np.empty((n, len(means)))
    with np.errstate(divide="ignore"):
        constant = np.log(weights) - 0.5 * d * LOG_2PI
    for j, mean in enumerate(means):
        scale = prec if cov_type == "tied" else prec[j]
        # A matrix for full and tied covariances, else one factor per feature or one for all.
        matrix = np.ndim(scale) == 2
        whitened = (X - mean) @ scale if matrix else (X - mean) * scale
        root_det = np.log(np.diag(scale) if matrix else np.broadcast_to(scale, d)).sum()
        out[:, j] = constant[j] + root_det - 0.5 * np.einsum("ij,ij->i", whitened, whitened)
    return out


def logsumexp_rows(a: np.ndarray) -> np.ndarray:
    m = np.max(a, axis=1)
    m = np.where(np.isfinite(m), m, 0.0)
    with np.errstate(divide="ignore"):
        return m + np.log(np.sum(np.exp(a - m[:, None]), axis=1))


class Terms:
    """The terms that log-densities of a covariance type are linear in: 1, the features, and their products.

    Diagonal types need squares only. Clusters with a tied covariance share their products, so
    these drop out of the comparison of clusters and are left to `tied_distance`.
    """

    def __init__(self, cov_type: str, d: int):
        self.d, self.cov_type = d, cov_type
        self.a, self.b = {"full": np.triu_indices(d), "tied": (np.zeros(0, int),) * 2}.get(cov_type, (np.arange(d),) * 2)
        self.size = 1 + d + len(self.a)

    def of(self, X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of the terms that are not 0 in all rows, and their values: one line per term."""
        used = X.any(axis=0)
        pairs = np.flatnonzero(used[self.a] & used[self.b])
        features = np.flatnonzero(used)
        columns = np.ascontiguousarray(X.T)
        values = np.empty((1 + len(features) + len(pairs), len(X)))
        values[0] = 1.0
        values[1:1 + len(features)] = columns[features]
        np.multiply(columns[self.a[pairs]], columns[self.b[pairs]], out=values[1 + len(features):])
        return np.concatenate([[0], 1 + features, 1 + self.d + pairs]), values

    def log_density(self, weights: np.ndarray, means: np.ndarray, prec: np.ndarray) -> np.ndarray:
        """Factors of the terms in ln pi_j + ln N(x; mu_j, Sigma_j), one line per cluster."""
        k, d = means.shape
        if self.cov_type in ("full", "tied"):
            roots = np.broadcast_to(prec, (k, d, d))
            inverse = roots @ roots.transpose(0, 2, 1)
            linear = np.einsum("jab,jb->ja", inverse, means)
            root_det = np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(axis=1)
            products = inverse[:, self.a, self.b] * np.where(self.a == self.b, -0.5, -1.0)
        else:
            roots = np.broadcast_to(prec.reshape(k, -1), (k, d))
            linear, root_det, products = roots ** 2 * means, np.log(roots).sum(axis=1), -0.5 * roots ** 2
        with np.errstate(divide="ignore"):
            constant = np.log(weights) - 0.5 * d * LOG_2PI + root_det - 0.5 * np.einsum("ja,ja->j", linear, means)
        return np.column_stack([constant, linear, products])

    def nearness(self, centers: np.ndarray) -> np.ndarray:
        """Factors of the terms in a score that is highest for the nearest center, the first of equal ones."""
        out = np.zeros((len(centers), self.size))
        out[:, 0], out[:, 1:1 + self.d] = -0.5 * (centers ** 2).sum(axis=1), centers
        repeated = np.setdiff1d(np.arange(len(centers)), np.unique(centers, axis=0, return_index=True)[1])
        out[repeated, 0] = -np.inf
        return out

    def unpack(self, sums: np.ndarray, products: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of 1, x and xx' per cluster. With a tied covariance `products` has the last, for all clusters together."""
        s0, s1, s2 = sums[:, 0], sums[:, 1:1 + self.d], sums[:, 1 + self.d:]
        if self.cov_type == "full":
            square = np.empty((len(sums), self.d, self.d))
            square[:, self.a, self.b] = square[:, self.b, self.a] = s2
            s2 = square
        return s0, s1, products if self.cov_type == "tied" else s2


def tied_distance(prec: np.ndarray, products: np.ndarray) -> float:
    """Sum over rows of x' inverse(Sigma) x, from the sum of xx'."""
    return float(np.sum((prec @ prec.T) * products))


def squared_distances(X: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Of every row to every center. Small ones are taken from the differences, so equal points are at 0."""
    size = (X ** 2).sum(axis=1)[:, None] + (centers ** 2).sum(axis=1)
    out = size - 2.0 * (X @ centers.T)
    row, center = np.nonzero(out < 1e-6 * size)
    out[row, center] = ((X[row] - centers[center]) ** 2).sum(axis=1)
    return out


def m_step(cov_type: str, s0: np.ndarray, s1: np.ndarray, s2: np.ndarray,
           reg: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights, means and covariances from the sums of `Terms.unpack`."""
    k, d = s1.shape
    nk = s0 + 10.0 * np.finfo(np.float64).eps
    means = s1 / nk[:, None]
    if cov_type in ("full", "tied"):
        cross = np.einsum("ja,jb->jab", s1, means)
        around = cross + cross.transpose(0, 2, 1) - s0[:, None, None] * np.einsum("ja,jb->jab", means, means)
        cov = (s2 - around) / nk[:, None, None] if cov_type == "full" else (s2 - around.sum(axis=0)) / nk.sum()
        cov[..., np.arange(d), np.arange(d)] += reg
    else:
        cov = np.maximum(s2 - 2.0 * s1 * means + s0[:, None] * means * means, 0.0) / nk[:, None] + reg
        if cov_type == "spherical":
            cov = cov.mean(axis=1)
    weights = nk / nk.sum()
    return weights, means, cov
