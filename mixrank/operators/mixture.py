"""Gaussian mixture models over product feature vectors.

Fitting is distributed EM: every pass is one Spark job in which each task
turns its feature rows into per-model partial sums (Arrow batches in,
NumPy sums out); the sums of all tasks are added after a shuffle by model and
only k x d x d numbers per model reach the driver, which takes the M-step.
All restarts and all grid candidates advance in the same pass, so a search
costs about max_iter scans of the catalog, not one scan per model per
iteration. Seeds come from hashes of product ids, never from row order, so
a fit does not depend on how rows are partitioned.

The stand-in model (price-bucket labels, one diagonal M-step on the seven
numeric z-scores) is computed with aggregate queries and its posteriors
with column expressions, so it stays JVM-side end to end.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import MixtureConfig
from ..functions import gaussian as G
from ..functions.columns import first_argmax
from ..session import cache, ship_code
from ..sources.tables import current_version, write_table

COV_TYPES = ("full", "tied", "diag", "spherical")


@dataclass(frozen=True)
class MixtureModel:
    """Fitted mixture parameters; covariances are nested lists whose shape
    depends on the covariance type (k x d x d, d x d, k x d or k)."""

    covariance_type: str
    weights: tuple
    means: tuple
    covariances: tuple
    converged: bool = True
    n_iter: int = 0
    lower_bound: float | None = None

    @property
    def k(self) -> int:
        return len(self.weights)

    @property
    def d(self) -> int:
        return len(self.means[0])

    def arrays(self):
        return (np.asarray(self.weights, float), np.asarray(self.means, float),
                np.asarray(self.covariances, float))

    def n_parameters(self) -> int:
        return n_parameters(self.covariance_type, self.k, self.d)

    def to_json(self) -> str:
        return json.dumps({"covariance_type": self.covariance_type, "weights": list(self.weights),
                           "means": [list(m) for m in self.means],
                           "covariances": _tolist(self.covariances), "converged": self.converged,
                           "n_iter": self.n_iter, "lower_bound": self.lower_bound})

    @staticmethod
    def from_json(text: str) -> "MixtureModel":
        d = json.loads(text)
        return MixtureModel(d["covariance_type"], tuple(d["weights"]),
                            tuple(tuple(m) for m in d["means"]), _totuple(d["covariances"]),
                            d["converged"], d["n_iter"], d["lower_bound"])

    @staticmethod
    def from_arrays(cov_type, weights, means, cov, converged=True, n_iter=0, lower_bound=None):
        return MixtureModel(cov_type, tuple(float(x) for x in weights), _totuple(means.tolist()),
                            _totuple(np.asarray(cov).tolist()), bool(converged), int(n_iter),
                            None if lower_bound is None else float(lower_bound))

    def save(self, spark, path: str) -> str:
        return write_table(spark.createDataFrame([(self.to_json(),)], "model string").coalesce(1), path, "json")

    @staticmethod
    def load(spark, path: str) -> "MixtureModel":
        return MixtureModel.from_json(spark.read.schema("model string").json(current_version(spark, path)).first()["model"])

    def parameters_table(self, spark) -> DataFrame:
        """k rows: weight, mean vector and covariance (flattened) per cluster."""
        w, m, c = self.arrays()
        rows = []
        for j in range(self.k):
            if self.covariance_type == "full":
                cj = c[j].ravel().tolist()
            elif self.covariance_type == "tied":
                cj = c.ravel().tolist()
            elif self.covariance_type == "diag":
                cj = c[j].tolist()
            else:
                cj = [float(c[j])]
            rows.append((j, float(w[j]), m[j].tolist(), cj))
        return spark.createDataFrame(
            rows, "cluster_id int, weight double, mean array<double>, covariance array<double>")


def _tolist(x):
    return [_tolist(v) for v in x] if isinstance(x, (list, tuple)) else x


def _totuple(x):
    return tuple(_totuple(v) for v in x) if isinstance(x, (list, tuple)) else x


def n_parameters(cov_type: str, k: int, d: int) -> int:
    c = {"full": k * d * (d + 1) // 2, "tied": d * (d + 1) // 2, "diag": k * d, "spherical": k}[cov_type]
    return k * d + (k - 1) + c


# --------------------------------------------------------------------------
# Stand-in model: bucket labels, one diagonal M-step, expression posteriors.
# --------------------------------------------------------------------------

def bucket_labels(labels: tuple[str, ...], col: str = "price_bucket") -> Column:
    """Cluster of each price bucket in bin order; the 'nan' bucket joins the last."""
    expr = None
    for i, lab in enumerate(labels):
        cond = F.col(col) == F.lit(lab)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(labels) - 1))


def diag_mstep_from_labels(df: DataFrame, x: Column, label: Column, k: int, d: int,
                           reg: float = 1e-6) -> MixtureModel:
    """One diagonal M-step from hard labels: pi = n_j / n, mean and population
    variance (+ reg) per cluster. A cluster with no rows has pi 0."""
    flat = df.select(label.alias("_lab"), *[x[i].alias(f"x{i}") for i in range(d)])
    rows = {r["_lab"]: r for r in flat.groupBy("_lab").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(d)],
        *[F.var_pop(f"x{i}").alias(f"v{i}") for i in range(d)]).collect()}
    n = sum(r["n"] for r in rows.values())
    weights, means, var = [], [], []
    for j in range(k):
        r = rows.get(j)
        if r is None:
            weights.append(0.0)
            means.append(tuple([0.0] * d))
            var.append(tuple([1.0] * d))
        else:
            weights.append(r["n"] / n)
            means.append(tuple(float(r[f"m{i}"]) for i in range(d)))
            var.append(tuple(float(r[f"v{i}"]) + reg for i in range(d)))
    return MixtureModel("diag", tuple(weights), tuple(means), tuple(var), True, 0, None)


def diag_log_terms(model: MixtureModel, x: Column) -> list[Column | None]:
    """ln pi_j + ln N(x; mu_j, diag var_j) as column expressions; None for an
    empty cluster (pi 0), whose posterior is 0."""
    out = []
    w, m, v = model.arrays()
    if model.covariance_type == "spherical":
        v = np.repeat(v[:, None], model.d, axis=1)
    for j in range(model.k):
        if w[j] <= 0:
            out.append(None)
            continue
        const = math.log(w[j]) - 0.5 * sum(math.log(2 * math.pi * v[j][i]) for i in range(model.d))
        q = None
        for i in range(model.d):
            t = (x[i] - F.lit(float(m[j][i]))) * (x[i] - F.lit(float(m[j][i]))) / F.lit(float(v[j][i]))
            q = t if q is None else q + t
        out.append(F.lit(const) - F.lit(0.5) * q)
    return out


def assign_expr(df: DataFrame, model: MixtureModel, x: Column, with_ll: bool = False) -> DataFrame:
    """Posteriors, primary cluster and its probability, with JVM expressions
    (diagonal and spherical models)."""
    terms = diag_log_terms(model, x)
    live = [t for t in terms if t is not None]
    names = {j: f"_ll{j}" for j, t in enumerate(terms) if t is not None}
    df = df.withColumns({names[j]: terms[j] for j in names})
    mx = F.greatest(*[F.col(c) for c in names.values()]) if len(live) > 1 else F.col(next(iter(names.values())))
    df = df.withColumn("_mx", mx)
    s = None
    for c in names.values():
        e = F.exp(F.col(c) - F.col("_mx"))
        s = e if s is None else s + e
    df = df.withColumn("_lse", F.col("_mx") + F.log(s))
    probs = [F.exp(F.col(names[j]) - F.col("_lse")) if j in names else F.lit(0.0) for j in range(model.k)]
    df = df.withColumn("probs", F.array(*probs))
    df = df.withColumn("primary_cluster", first_argmax(F.col("probs"), model.k))
    df = df.withColumn("primary_prob", F.array_max("probs"))
    if with_ll:
        df = df.withColumn("log_likelihood", F.col("_lse"))
    return df.drop(*names.values(), "_mx", "_lse")


# --------------------------------------------------------------------------
# Distributed passes: partial sums per task, reduced per model.
# --------------------------------------------------------------------------

@dataclass
class _Spec:
    kind: str            # "gmm", "kmeans", "label", "seed"
    k: int
    cov_type: str = "diag"
    weights: np.ndarray | None = None
    means: np.ndarray | None = None
    prec: np.ndarray | None = None
    centers: np.ndarray | None = None
    salt: tuple = ()


#: Rows whose densities under all models are taken at once.
CHUNK = 1024


def _features(batch: pa.RecordBatch, d: int, name: str = "features") -> np.ndarray:
    col = batch.column(batch.schema.get_field_index(name))
    return col.flatten().to_numpy(zero_copy_only=False).reshape(-1, d).astype(np.float64, copy=False)


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(batch.schema.get_field_index(name)).to_numpy(zero_copy_only=False)


def _first_highest(score: np.ndarray) -> np.ndarray:
    """Marks the first highest value along the middle axis."""
    highest = score == score.max(axis=1, keepdims=True)
    found = highest[:, 0].copy()
    for j in range(1, score.shape[1]):
        highest[:, j] &= ~found
        found |= highest[:, j]
    return highest


def _blob(group: int, stats: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"model": pa.array([group], pa.int32()), "stats": pa.array([stats.tobytes()], pa.binary())})


def _seed_kernel(specs: list[_Spec], d: int):
    """Weighted sampling by exponential race: key = E / D^2; the smallest wins."""
    def run(batches):
        best = [(np.inf, np.inf)] * len(specs)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            X, hk = _features(batch, d), _column(batch, "hkey")
            for m, sp in enumerate(specs):
                key = -np.log(G.uniform01(hk, *sp.salt))
                if sp.centers is not None and len(sp.centers):
                    d2 = G.squared_distances(X, sp.centers).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, key / d2, np.inf)
                first = np.flatnonzero(key == key.min())
                i = first[np.argmin(hk[first])]
                best[m] = min(best[m], (key[i], float(hk[i]), *X[i]))
        for m, found in enumerate(best):
            if len(found) > 2:
                yield _blob(m, np.array(found))
    return run


def _sums_kernel(groups: list[tuple[str, int, np.ndarray | None]], kind: str, d: int):
    """Sums for groups of models with one covariance type and k: per model the log-likelihood, per cluster those of the terms.

    The last sum, numbered after the groups, is xx' over all rows."""
    terms = {cov_type: G.Terms(cov_type, d) for cov_type, _, _ in groups}

    def run(batches):
        sums = [np.zeros((k if factors is None else len(factors), terms[cov_type].size + 1)) for cov_type, k, factors in groups]
        products = np.zeros((d, d))
        for batch in batches:
            whole = _features(batch, d)
            for at in range(0, len(whole), CHUNK):
                X = whole[at:at + CHUNK]
                if "tied" in terms:
                    products += X.T @ X
                values = {cov_type: t.of(X) for cov_type, t in terms.items()}
                for (cov_type, k, factors), total in zip(groups, sums, strict=True):
                    used, T = values[cov_type]
                    if kind == "label":
                        share = (np.arange(k)[:, None] == _column(batch, "label")[at:at + CHUNK])[None].astype(np.float64)
                    else:
                        share = (factors[:, used] @ T).reshape(-1, k, len(X))
                    if kind == "kmeans":
                        share = _first_highest(share).astype(np.float64)
                    elif kind == "gmm":
                        top = share.max(axis=1, keepdims=True)
                        share -= top
                        np.exp(share, out=share)
                        density = share.sum(axis=1, keepdims=True)
                        share /= density
                        total[::k, -1] += (top + np.log(density)).sum(axis=(1, 2))
                    total[:, used] += share.reshape(-1, len(X)) @ T.T
        for g, total in enumerate([*sums, products]):
            yield _blob(g, total)
    return run


def _scan(data: DataFrame, kernel, better) -> dict[int, np.ndarray]:
    """Runs a kernel on all rows. `better` makes one result of two tasks' results with the same number."""
    ship_code(data.sparkSession)

    def merge(batches):
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, stats in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = np.frombuffer(stats.as_buffer(), dtype=np.float64)
                merged[number] = better(merged[number], found) if number in merged else found
        for number, found in merged.items():
            yield _blob(number, found)

    schema = "model int, stats binary"
    parts = data.mapInArrow(kernel, schema).repartition(data.sparkSession.sparkContext.defaultParallelism, "model")
    return {r["model"]: np.frombuffer(r["stats"], dtype=np.float64) for r in parts.mapInArrow(merge, schema).collect()}


def seed_pass(data: DataFrame, specs: list[_Spec], d: int) -> list[np.ndarray | None]:
    """One scan of the feature rows; returns the race's key, the row's hash and its features per spec."""
    found = _scan(data, _seed_kernel(specs, d), lambda a, b: min(a, b, key=lambda found: (found[0], found[1])))
    return [found.get(m) for m in range(len(specs))]


@dataclass
class Sums:
    """What a pass adds up for one model: log-likelihood and the sums that an M-step needs."""

    n: float
    log_likelihood: float
    s0: np.ndarray
    s1: np.ndarray
    s2: np.ndarray


def run_pass(data: DataFrame, specs: list[_Spec], d: int) -> list[Sums]:
    """One scan of the feature rows for all specs, which are of one kind."""
    if not specs:
        return []
    alike: dict[tuple[str, int], list[int]] = {}
    for m, sp in enumerate(specs):
        alike.setdefault((sp.cov_type, sp.k), []).append(m)
    kind, groups = specs[0].kind, []
    for (cov_type, k), members in alike.items():
        terms = G.Terms(cov_type, d)
        factors = {"gmm": lambda sp: terms.log_density(sp.weights, sp.means, sp.prec), "kmeans": lambda sp: terms.nearness(sp.centers)}
        groups.append((cov_type, k, None if kind == "label" else np.concatenate([factors[kind](specs[m]) for m in members])))
    found = _scan(data, _sums_kernel(groups, kind, d), np.add)
    products = found[len(groups)].reshape(d, d)
    out: list = [None] * len(specs)
    for g, ((cov_type, k), members) in enumerate(alike.items()):
        terms = G.Terms(cov_type, d)
        # Labels give the same sums to all models of a group.
        total = np.broadcast_to(found[g].reshape(-1, k, terms.size + 1), (len(members), k, terms.size + 1))
        for m, sums in zip(members, total, strict=True):
            ll = sums[0, -1]
            if kind == "gmm" and cov_type == "tied":
                ll -= 0.5 * G.tied_distance(specs[m].prec, products)
            s0, s1, s2 = terms.unpack(sums[:, :-1], products)
            out[m] = Sums(float(s0.sum()), float(ll), s0, s1, s2)
    return out


# --------------------------------------------------------------------------
# EM driver.
# --------------------------------------------------------------------------

@dataclass
class FitState:
    """One EM run in progress."""

    run_key: tuple
    cov_type: str
    k: int
    weights: np.ndarray | None = None
    means: np.ndarray | None = None
    cov: np.ndarray | None = None
    prec: np.ndarray | None = None
    lower_bound: float = -np.inf
    first_lower_bound: float | None = None
    n_iter: int = 0
    converged: bool = False
    failed: bool = False
    error: str | None = None
    done: bool = False

    def set_params(self, w, m, c):
        self.weights, self.means, self.cov = w, m, c
        self.prec = G.precision_cholesky(self.cov_type, c)

    def model(self) -> MixtureModel:
        return MixtureModel.from_arrays(self.cov_type, self.weights, self.means, self.cov,
                                        self.converged, self.n_iter, self.lower_bound)


def prepare_features(df: DataFrame, cols: tuple[str, ...] = ("features",), min_partitions: int | None = None,
                     rows_per_partition: int = 50_000, key: str = "product_id") -> DataFrame:
    """Persist the feature rows the passes scan repeatedly, with a stable
    hash key per product (or other key column) for seeding."""
    spark = df.sparkSession
    base = df.select(*cols, F.xxhash64(key).alias("hkey"))
    n = base.count()
    par = min_partitions or spark.sparkContext.defaultParallelism
    nparts = max(1, min(par, math.ceil(n / 1000)), math.ceil(n / rows_per_partition))
    # Indicators end a vector. Rows with the same ones lie together, so most products of features are 0 in a whole chunk.
    out = cache(base.repartition(nparts, "hkey").sortWithinPartitions(F.reverse(cols[0])), "catalog")
    out.count()
    return out


def _mstep_into(st: FitState, sums: Sums, reg: float) -> None:
    """The M-step; a covariance that is not positive definite fails the run."""
    try:
        st.set_params(*G.m_step(st.cov_type, sums.s0, sums.s1, sums.s2, reg))
    except np.linalg.LinAlgError as e:
        st.failed, st.done, st.error = True, True, f"ill-defined covariance: {e}"


def run_em(data: DataFrame, states: list[FitState], d: int, cfg: MixtureConfig) -> None:
    """Advance all runs together until each converges, fails or hits max_iter."""
    for it in range(1, cfg.max_iter + 1):
        active = [s for s in states if not s.done]
        if not active:
            break
        specs = [_Spec("gmm", s.k, s.cov_type, s.weights, s.means, s.prec) for s in active]
        res = run_pass(data, specs, d)
        for s, sums in zip(active, res):
            lb = sums.log_likelihood / sums.n
            prev = s.lower_bound
            s.lower_bound = lb
            s.n_iter = it
            if s.first_lower_bound is None:
                s.first_lower_bound = lb
            _mstep_into(s, sums, cfg.reg_covar)
            if not s.failed and abs(lb - prev) < cfg.tol:
                s.converged, s.done = True, True
    for s in states:
        s.done = True


def score_models(data: DataFrame, states: list[FitState], d: int) -> list[float | None]:
    """Mean log-likelihood of each model's final parameters."""
    ok = [s for s in states if not s.failed]
    res = run_pass(data, [_Spec("gmm", s.k, s.cov_type, s.weights, s.means, s.prec) for s in ok], d)
    by = {id(s): r.log_likelihood / r.n for s, r in zip(ok, res)}
    return [by.get(id(s)) for s in states]


def kmeans_labels_start(data: DataFrame, runs: list[FitState], d: int, cfg: MixtureConfig,
                        restart_salts: list[tuple]) -> None:
    """Seeded k-means (k-means++ by hash-keyed weighted sampling, then Lloyd
    passes), then one M-step from its hard labels, for every run at once."""
    kmax = max(r.k for r in runs)
    centers = [np.zeros((0, d)) for _ in runs]
    for step in range(kmax):
        idx = [i for i, r in enumerate(runs) if r.k > step]
        specs = [_Spec("seed", runs[i].k, centers=centers[i], salt=restart_salts[i] + (step,)) for i in idx]
        res = seed_pass(data, specs, d)
        for i, st in zip(idx, res):
            if st is None or not np.isfinite(st[0]):
                # Fewer distinct points than clusters: repeat the last center.
                centers[i] = np.vstack([centers[i], centers[i][-1:]])
            else:
                centers[i] = np.vstack([centers[i], st[2:][None, :]])
    # Lloyd iterations; tolerance scaled by the mean feature variance.
    var_stats = run_pass(data, [_Spec("kmeans", 1, "diag", centers=np.zeros((1, d)))], d)[0]
    tol = 1e-4 * float(np.mean(var_stats.s2[0] / var_stats.n - (var_stats.s1[0] / var_stats.n) ** 2))
    live = list(range(len(runs)))
    for _ in range(cfg.kmeans_max_iter):
        if not live:
            break
        # Means need no products of features, as with a tied covariance.
        res = run_pass(data, [_Spec("kmeans", runs[i].k, "tied", centers=centers[i]) for i in live], d)
        nxt = []
        for i, st in zip(live, res):
            new = np.where(st.s0[:, None] > 0, st.s1 / np.maximum(st.s0, 1e-300)[:, None], centers[i])
            shift = float(((new - centers[i]) ** 2).sum())
            centers[i] = new
            if shift > tol:
                nxt.append(i)
        live = nxt
    specs = [_Spec("kmeans", r.k, r.cov_type, centers=centers[i]) for i, r in enumerate(runs)]
    res = run_pass(data, specs, d)
    for r, sums in zip(runs, res):
        _mstep_into(r, sums, cfg.reg_covar)


def labels_start(data: DataFrame, runs: list[FitState], d: int, cfg: MixtureConfig) -> None:
    """One M-step from the hard labels in the data's label column."""
    res = run_pass(data, [_Spec("label", r.k, r.cov_type) for r in runs], d)
    for r, sums in zip(runs, res):
        _mstep_into(r, sums, cfg.reg_covar)


# --------------------------------------------------------------------------
# Posteriors of any fitted model, in Arrow batches.
# --------------------------------------------------------------------------

def assign(df: DataFrame, model: MixtureModel, features: str = "features",
           keep: tuple[str, ...] = ("product_id",), with_ll: bool = False) -> DataFrame:
    """Posteriors, primary cluster (first maximum) and its probability."""
    ship_code(df.sparkSession)
    w, m, c = model.arrays()
    prec = G.precision_cholesky(model.covariance_type, c)
    d = model.d
    cov_type = model.covariance_type
    src = df.select(*(list(keep) if features in keep else list(keep) + [features]))
    key_fields = [f for f in src.schema.fields if f.name in keep]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    schema += ", probs array<double>, primary_cluster int, primary_prob double, log_likelihood double"

    def run(batches):
        for b in batches:
            if b.num_rows == 0:
                continue
            X = _features(b, d, features)
            lp = G.log_prob(X, cov_type, w, m, prec)
            lse = G.logsumexp_rows(lp)
            P = np.exp(lp - lse[:, None])
            arg = np.argmax(P, axis=1)
            cols = {k: b.column(b.schema.get_field_index(k)) for k in keep}
            cols["probs"] = pa.FixedSizeListArray.from_arrays(pa.array(P.ravel()), P.shape[1]).cast(
                pa.list_(pa.float64()))
            cols["primary_cluster"] = pa.array(arg.astype(np.int32))
            cols["primary_prob"] = pa.array(P[np.arange(len(arg)), arg])
            cols["log_likelihood"] = pa.array(lse)
            yield pa.RecordBatch.from_pydict(cols)

    out = src.mapInArrow(run, schema)
    return out if with_ll else out.drop("log_likelihood")


# --------------------------------------------------------------------------
# Fits, restarts and the candidate search.
# --------------------------------------------------------------------------

def fit_from_labels(data: DataFrame, k: int, d: int, cov_type: str, cfg: MixtureConfig) -> FitState:
    """EM from the hard labels in the data's label column (0..k-1)."""
    st = FitState(("labels", cov_type, k), cov_type, k)
    labels_start(data, [st], d, cfg)
    if not st.failed:
        run_em(data, [st], d, cfg)
    return st


def restart_salt(seed: int, cov_type: str, k: int, restart: int) -> tuple:
    """Seeding salt of one restart; the same for every partition layout."""
    return (seed, COV_TYPES.index(cov_type), k, restart)


def fit_candidates(data: DataFrame, d: int, candidates: list[tuple[str, int]],
                   cfg: MixtureConfig) -> list[list[FitState]]:
    """Fit every (covariance type, k) candidate with cfg.n_init seeded
    restarts; all runs share each pass over the data."""
    runs, salts = [], []
    for cov_type, k in candidates:
        for r in range(1, cfg.n_init + 1):
            runs.append(FitState((cov_type, k, r), cov_type, k))
            salts.append(restart_salt(cfg.seed, cov_type, k, r))
    kmeans_labels_start(data, runs, d, cfg, salts)
    run_em(data, [r for r in runs if not r.failed], d, cfg)
    out, i = [], 0
    for _ in candidates:
        out.append(runs[i:i + cfg.n_init])
        i += cfg.n_init
    return out


def best_restart(runs: list[FitState]) -> FitState | None:
    """Highest final lower bound; the lowest restart number on ties."""
    ok = [r for r in runs if not r.failed]
    if not ok:
        return None
    return max(ok, key=lambda r: (r.lower_bound, -r.run_key[-1]))


def search_log(spark, data: DataFrame, d: int, cfg: MixtureConfig):
    """Grid search; returns the log DataFrame, the chosen model and all winners.

    Each candidate keeps its best restart. Criteria use the mean
    log-likelihood of the final parameters. The lowest criterion among
    non-failed runs is selected, the earliest run on ties; unconverged fits
    may win. All candidates failing is an error.
    """
    candidates = [(t, k) for t in cfg.covariance_types for k in cfg.n_components]
    fits = fit_candidates(data, d, candidates, cfg)
    winners = [best_restart(runs) for runs in fits]
    scores = score_models(data, [w for w in winners if w is not None], d)
    score_by = dict(zip([id(w) for w in winners if w is not None], scores))
    n = data.count()
    rows = []
    for run, ((t, k), w) in enumerate(zip(candidates, winners), start=1):
        if w is None:
            rows.append((run, t, k, None, None, None, False, 0, True))
            continue
        L = score_by[id(w)]
        p = n_parameters(t, k, d)
        bic = -2.0 * n * L + p * math.log(n)
        aic = -2.0 * n * L + 2.0 * p
        rows.append((run, t, k, float(L), float(bic), float(aic), bool(w.converged), int(w.n_iter), False))
    ok = [r for r in rows if not r[8]]
    if not ok:
        raise RuntimeError("every candidate fit failed")
    crit = 4 if cfg.metric == "bic" else 5
    chosen = min(ok, key=lambda r: (r[crit], r[0]))
    log = spark.createDataFrame(
        [r + (r[0] == chosen[0],) for r in rows],
        "run int, covariance_type string, n_components int, log_likelihood double, bic double, "
        "aic double, converged boolean, n_iter int, failed boolean, selected boolean")
    best = winners[chosen[0] - 1].model()
    return log, best, winners
