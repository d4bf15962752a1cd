"""Scoring the catalog for users and requests.

Every score is per (request, product), so the work is requests x products.
The blocked scorer never materialises those pairs as rows: requests are
hashed into blocks and the catalog into shards of bounded size; each task
receives one block of requests with their users' purchases and one shard
of the catalog (a cogroup) and emits only the rows that can reach each
request's top N (see `top_products`, which scores a part of the pairs).
A Spark window then ranks those few rows exactly, and names, prices and
other details of the products are joined to the ranked rows. Memory per
task is bounded by the block and shard sizes, whatever the table sizes.

The catalog-wide maxima that normalise the cluster and diversity scores
are taken over the whole clean catalog before any filter. The diversity
maximum has a closed form over per-cluster newness extremes (k rows); the
cluster maximum is computed in the same task when the catalog is one
shard, else by a first pass over the shards.

A catalog of several shards is searched only for the few requests whose best
products a short list of it cannot settle (see `shortlist`).

Besides the six components, a request can add weight to the products of one
category (match_key, match_w), which makes a component of its user. Components
that follow from a user's own purchases come from `tastes`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import EPS, ReasonThresholds, ScorerLayout
from ..functions.columns import minmax, parse_timestamp_strict
from ..session import cache, ship_code
from .shortlist import Unlisted, category_number, settled, shortlist
from .tastes import TaskTastes, Tastes, TasteScore
from .top_products import ANY, NONE, Products, Requests, UserComponent, best_products, largest_affinity

SCORE_COLS = ("cluster_probability_score", "price_similarity_score", "popularity_score",
              "rating_score", "discount_score", "diversity_score")


# --------------------------------------------------------------------------
# Catalog components.
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class CatalogScales:
    """Fitted min-max bounds of the catalog score components."""

    popularity: tuple[float | None, float | None]
    rating: tuple[float | None, float | None]
    discount: tuple[float | None, float | None]
    created: tuple[int | None, int | None]


def fit_catalog_scales(clean: DataFrame, with_price: bool = False):
    """Min-max bounds of the catalog scores; with_price also returns the
    price range from the same aggregate."""
    ts = F.unix_micros(parse_timestamp_strict("created_at"))
    r = clean.agg(F.min("popularity"), F.max("popularity"), F.min("rating"), F.max("rating"),
                  F.min("discount_pct"), F.max("discount_pct"), F.min(ts), F.max(ts),
                  F.min("price"), F.max("price")).first()
    sc = CatalogScales((r[0], r[1]), (r[2], r[3]), (r[4], r[5]), (r[6], r[7]))
    return (sc, (float(r[8]), float(r[9]))) if with_price else sc


def with_components(clean: DataFrame, sc: CatalogScales) -> DataFrame:
    """Add created_ts and the four [0, 1] catalog scores (a constant column
    scales to 1; an invalid date takes the earliest valid time; no valid
    date at all gives newness 1)."""
    ts = parse_timestamp_strict("created_at")
    lo, hi = sc.created
    if lo is None:
        newness = F.lit(1.0)
    elif lo == hi:
        newness = F.lit(1.0)
    else:
        micros = F.coalesce(F.unix_micros(ts), F.lit(lo))
        newness = (micros - F.lit(lo)).cast("double") / F.lit(float(hi - lo))
    return clean.withColumns({
        "created_ts": ts,
        "popularity_score": minmax("popularity", *sc.popularity),
        "rating_score": minmax("rating", *sc.rating),
        "discount_score": minmax("discount_pct", *sc.discount),
        "newness_score": newness,
    })


# --------------------------------------------------------------------------
# Blocked scorer.
# --------------------------------------------------------------------------

@dataclass(frozen=True)
class NewnessExtremes:
    """Per primary cluster: whether any product has it, and its newness range."""

    present: tuple[bool, ...]
    max_new: tuple[float, ...]
    min_new: tuple[float, ...]


def newness_extremes(catalog: DataFrame, k: int) -> tuple[NewnessExtremes, int]:
    """Per-cluster newness range (k rows) and the catalog size, in one aggregate."""
    rows = {r[0]: r for r in catalog.groupBy("primary_cluster")
            .agg(F.max("newness_score"), F.min("newness_score"), F.count(F.lit(1))).collect()}
    ne = NewnessExtremes(tuple(j in rows for j in range(k)),
                         tuple(float(rows[j][1]) if j in rows else 0.0 for j in range(k)),
                         tuple(float(rows[j][2]) if j in rows else 0.0 for j in range(k)))
    return ne, int(sum(r[3] for r in rows.values()))


def _diversity_max(U: np.ndarray, w: np.ndarray, ne: NewnessExtremes) -> np.ndarray:
    """max over products of (1-w)(1-u[c]) + w*newness, exactly, from the
    per-cluster newness extremes (the first term is constant in a cluster)."""
    best = np.full(U.shape[0], -np.inf)
    for c, ok in enumerate(ne.present):
        if not ok:
            continue
        nw = np.where(w >= 0, w * ne.max_new[c], w * ne.min_new[c])
        best = np.maximum(best, (1.0 - w) * (1.0 - U[:, c]) + nw)
    return best


def _arr(series: pd.Series, k: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, k))
    return np.stack([np.asarray(v, dtype=np.float64) for v in series.to_numpy()])


_NUMPY_TYPES = {"double": np.float64, "float": np.float32, "bigint": np.int64, "int": np.int32,
                "smallint": np.int16, "tinyint": np.int8, "boolean": np.bool_}


def _empty(out_types: list[tuple[str, str]]) -> pd.DataFrame:
    """A zero-row frame whose columns carry the output types."""
    return pd.DataFrame({c: np.array([], dtype=_NUMPY_TYPES.get(t, object)) for c, t in out_types})


def _codes(levels: dict, wanted: pd.Series, absent: int) -> np.ndarray:
    """Numbers of category names; those that no product has are `absent`."""
    return np.array([levels.get(v, absent) for v in wanted], dtype=np.int64)


def _kernel(keys: list[str], out_types: list[tuple[str, str]], k: int, n_extra: int, ne: NewnessExtremes,
            chunk_cells: int, mode: str, components: tuple[UserComponent, ...], tastes: tuple[TasteScore, ...], unlisted: Unlisted | None = None):
    out_fields = [c for c, _ in out_types]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        req = left[left["_kind"] == 0].reset_index(drop=True)
        if len(req) == 0 or len(right) == 0:
            return _empty(out_types)
        right = right.sort_values("product_id", kind="stable").reset_index(drop=True)
        num = lambda frame, c: frame[c].to_numpy(dtype=np.float64)
        U, P = _arr(req["u"], k), _arr(right["probs"], k)
        step = max(1, chunk_cells // len(right)) if tastes else len(req)
        liked = TaskTastes(left, req["user_id"], right["product_id"], tastes) if tastes else None
        if mode == "max":
            most = liked.largest(step) if liked else np.zeros((len(req), 0))
            return req[keys].assign(_cmax=largest_affinity(U, P, chunk_cells), _tmax=list(most))[out_fields]

        codes, names = pd.factorize(right["category_lc"])
        levels = {name: i for i, name in enumerate(names)}
        base = np.column_stack([num(right, c) for c in ("popularity_score", "rating_score", "discount_score")]
                               + ([_arr(right["extra"], n_extra)] if n_extra else []))
        products = Products(P, num(right, "price"), right["primary_cluster"].to_numpy(dtype=np.int64), base,
                            num(right, "newness_score"), codes)
        user, users = pd.factorize(req["user_id"], use_na_sentinel=False)
        cmax, div_w = num(req, "_cmax"), num(req, "div_w")
        if np.isnan(cmax).any():
            cmax = largest_affinity(U, P, chunk_cells)
        requests = Requests(
            U, cmax, _diversity_max(U, div_w, ne), num(req, "price_mean"), num(req, "price_sigma"),
            _arr(req["w"], 6 + n_extra + len(components) + len(tastes)), div_w, num(req, "price_min"), num(req, "price_max"),
            np.where(req["cat_key"].isna(), ANY, _codes(levels, req["cat_key"], NONE)), _codes(levels, req["match_key"], NONE),
            num(req, "match_w"), req["lim"].to_numpy(dtype=np.int64), user)

        # Products that the users of the requests have bought.
        pur = left.loc[left["_kind"] == 1, ["user_id", "product_id"]]
        buyer, col = pd.Index(users).get_indexer(pur["user_id"]), pd.Index(right["product_id"]).get_indexer(pur["product_id"])
        known = np.flatnonzero((buyer >= 0) & (col >= 0))
        known = known[np.argsort(buyer[known], kind="stable")]
        bought = buyer[known], col[known]
        found = []
        for at in range(0, len(req), step):
            part = np.arange(at, min(at + step, len(req)))
            more = ()
            if liked:
                sums = liked.sums(part)
                most = sums.max(axis=2) if req["_tmax"].isna().any() else _arr(req["_tmax"].iloc[part], len(tastes)).T
                sums /= np.where(liked.relative[:, None], most + EPS, 1.0)[:, :, None]
                more = tuple(lambda q, p, of=of, at=at: of[np.ix_(q.number - at, p.number)] for of in sums)
            row, col, scores, _ = best_products(products, requests.take(part), bought, chunk_cells, components + more)
            found.append((row + at, col, scores))
        row, col, scores = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
        if unlisted:
            # Requests that the rest of the catalog could serve better get no rows here.
            wanted, match = (np.array([category_number(v) for v in req[c].astype(object).where(req[c].notna(), None)]) for c in ("cat_key", "match_key"))
            sure = settled(row, scores[0], requests.limit, unlisted.reach(requests, wanted, match, base.shape[1], chunk_cells))[row]
            row, col, scores = row[sure], col[sure], scores[:, sure]
        final, cluster, price, diversity, *users = scores
        out = {c: req[c].to_numpy()[row] for c in keys} | {
            "product_id": right["product_id"].to_numpy()[col], "final_score": final, "cluster_probability_score": cluster,
            "price_similarity_score": price, "popularity_score": base[col, 0], "rating_score": base[col, 1],
            "discount_score": base[col, 2], "diversity_score": diversity}
        if n_extra or components or tastes:
            out["extra_scores"] = list(np.column_stack([base[col, 3:], *users]))
        return pd.DataFrame(out)[out_fields]
    return run


def score_requests(requests: DataFrame, catalog: DataFrame, purchases: DataFrame, keys: list[str],
                   k: int, n_extra: int = 0, one_per_user: bool = False,
                   layout: ScorerLayout = ScorerLayout(), components: tuple[UserComponent, ...] = (),
                   tastes: Tastes | None = None) -> DataFrame:
    """Top rows per request, before the exact rank window.

    requests: keys..., user_id, u, price_mean, price_sigma, w (6 + n_extra
    weights), div_w, price_min, price_max, cat_key (lower-case filter or
    null), lim (rows wanted), and if wanted match_key (lower-case category)
    with match_w (its weight). catalog: product_id, price, category_lc, probs,
    primary_cluster, the four catalog scores and extra (n_extra values).
    purchases: distinct (user_id, product_id). components: added scores of
    user and product, computed in the scorer's blocks; their weights end w, and
    extra_scores has them after the catalog-level ones. tastes: components from
    what users have, after those.
    """
    spark = requests.sparkSession
    ship_code(spark)
    ne, n_cat = newness_extremes(catalog, k)
    if "match_w" not in requests.columns:
        requests = requests.withColumns({"match_key": F.lit(None).cast("string"), "match_w": F.lit(0.0)})
    # The request side is read by the size check, the salting counts and the
    # cogroup; persist it once instead of recomputing its lineage.
    requests = cache(requests, "requests")
    n_req = requests.count()
    S = max(1, math.ceil(n_cat / layout.shard_products))
    search = partial(_search, purchases=purchases, keys=keys, k=k, n_extra=n_extra, one_per_user=one_per_user, layout=layout,
                     components=components, tastes=tastes, ne=ne)
    listed = shortlist(requests, catalog, k, n_extra, S, layout.shard_products) if S > 1 and not tastes else None
    if not listed:
        return search(requests, n_req, catalog, S)
    products, unlisted = listed
    first = cache(search(requests, n_req, products, 1, unlisted=unlisted), "requests")
    done = first.select(*[F.col(c).alias(f"_done_{c}") for c in keys]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_done_{c}")) for c in keys]
    left = cache(requests.where("lim > 0").join(done, same, "left_anti"), "requests")
    n_left = left.count()
    return first.unionByName(search(left, n_left, catalog, S)) if n_left else first


def _search(requests: DataFrame, n_req: int, catalog: DataFrame, S: int, purchases: DataFrame, keys: list[str], k: int, n_extra: int,
            one_per_user: bool, layout: ScorerLayout, components: tuple[UserComponent, ...], tastes: Tastes | None,
            ne: NewnessExtremes, unlisted: Unlisted | None = None) -> DataFrame:
    """Scores blocks of requests with S shards of the given products."""
    par = requests.sparkSession.sparkContext.defaultParallelism
    # Enough (block, shard) groups to occupy the cluster, without copying the
    # catalog to more blocks than the request volume needs.
    B = max(math.ceil(n_req / layout.block_requests), math.ceil(2 * par / S), 1)

    cat_cols = ["product_id", "price", "category_lc", "probs", "primary_cluster", "popularity_score",
                "rating_score", "discount_score", "newness_score"] + (["extra"] if n_extra else [])
    cat = (catalog.select(*cat_cols).withColumn("_shard", F.pmod(F.xxhash64("product_id"), F.lit(S)).cast("int"))
           .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(B - 1)))))

    req_cols = list(dict.fromkeys(keys + ["user_id", "u", "price_mean", "price_sigma", "w", "div_w", "price_min",
                                          "price_max", "cat_key", "lim", "match_key", "match_w"]))
    rq = requests.select(*req_cols)
    salt = F.lit(0)
    if not one_per_user:
        counts = rq.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / F.lit(layout.salt_requests)).alias("_nsalt"))
        rq = rq.join(counts, "user_id")
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.col("_nsalt"))
    rq = rq.withColumn("_block", F.pmod(F.xxhash64("user_id") + salt, F.lit(B)).cast("int"))

    # A user's purchases go once to each block that holds a request of theirs.
    if unlisted:
        purchases = purchases.join(catalog.select("product_id"), "product_id", "left_semi")
    pur = (purchases.select("user_id", "product_id").join(rq.select("user_id", "_block").distinct(), "user_id")
           .withColumn("_shard", F.pmod(F.xxhash64("product_id"), F.lit(S)).cast("int")))
    rq = rq.withColumns({"_cmax": F.lit(None).cast("double"), "_tmax": F.lit(None).cast("array<double>")})
    facts, taste_scores = None, ()
    if tastes:
        taste_scores = tastes.scores
        facts = tastes.by_task(rq.select("user_id", "_block").distinct(), F.pmod(F.xxhash64("product_id"), F.lit(S)).cast("int"), S)
    if S > 1:
        # First pass: the largest cluster and taste scores of each request over all shards.
        cmax = _cogroup(rq, cat, pur.limit(0), keys, k, n_extra, ne, S, layout, "max", req_cols, components, facts, taste_scores)
        most = F.array(*[F.max(F.col("_tmax")[i]) for i in range(len(taste_scores))]).cast("array<double>")
        cmax = cmax.groupBy(*keys).agg(F.max("_cmax").alias("_cmax"), most.alias("_tmax"))
        rq = rq.drop("_cmax", "_tmax").join(cmax, keys)
    return _cogroup(rq, cat, pur, keys, k, n_extra, ne, S, layout, "rank", req_cols, components, facts, taste_scores, unlisted)


def _cogroup(rq, cat, pur, keys, k, n_extra, ne, S, layout, mode, req_cols, components, facts, tastes, unlisted=None):
    rq = rq.withColumn("_shard", F.explode(F.sequence(F.lit(0), F.lit(S - 1))))
    left_cols = req_cols + ["_cmax", "_tmax"]
    req_side = rq.select(F.lit(0).alias("_kind"), "_block", "_shard", *left_cols,
                         F.lit(None).cast("string").alias("product_id"))
    pur_side = pur.select(F.lit(1).alias("_kind"), "_block", "_shard",
                          *[F.col(c) if c == "user_id" else F.lit(None).cast(req_side.schema[c].dataType).alias(c)
                            for c in left_cols],
                          "product_id")
    left = req_side.unionByName(pur_side)
    if facts is not None:
        left = left.unionByName(facts, allowMissingColumns=True)
    fields = [req_side.schema[c] for c in keys]
    if mode == "max":
        fields += [T.StructField("_cmax", T.DoubleType()), T.StructField("_tmax", T.ArrayType(T.DoubleType()))]
    else:
        fields += [T.StructField("product_id", T.StringType())]
        fields += [T.StructField(c, T.DoubleType()) for c in ("final_score",) + SCORE_COLS]
        if n_extra or components or tastes:
            fields.append(T.StructField("extra_scores", T.ArrayType(T.DoubleType())))
    out_types = [(f.name, f.dataType.simpleString()) for f in fields]
    fn = _kernel(keys, out_types, k, n_extra, ne, layout.chunk_cells, mode, components, tastes, unlisted)
    return (left.groupBy("_block", "_shard").cogroup(cat.groupBy("_block", "_shard"))
            .applyInPandas(fn, T.StructType(fields)))


def with_details(ranked: DataFrame, catalog: DataFrame, columns: list[str]) -> DataFrame:
    """Ranked rows with columns of their products."""
    return ranked.join(catalog.select("product_id", *columns), "product_id")


def rank_top(scored: DataFrame, keys: list[str], lim: Column | int) -> DataFrame:
    """Exact ranking: final score rounded to 6 places descending, then
    product id ascending; keep ranks 1..lim."""
    w = Window.partitionBy(*keys).orderBy(F.round("final_score", 6).desc(), F.col("product_id").asc())
    lim_c = F.lit(lim) if isinstance(lim, int) else lim
    return scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= lim_c)


# --------------------------------------------------------------------------
# Reasons.
# --------------------------------------------------------------------------

def all_users_reasons() -> Column:
    """' | '-joined labels of the all-users scorer."""
    labels = F.array_compact(F.array(
        F.when(F.col("rating_score") > 0.70, F.lit("Highly rated")),
        F.when(F.col("cluster_probability_score") > 0.60, F.lit("Matches your preference")),
        F.when(F.col("popularity_score") > 0.75, F.lit("Top seller")),
        F.when(F.col("discount_score") > 0.70, F.lit("Great discount")),
        F.when(F.col("price_similarity_score") > 0.70, F.lit("Good price match")),
    ))
    return F.when(F.size(labels) == 0, F.lit("Recommended for you")).otherwise(F.concat_ws(" | ", labels))


def request_reasons(strategy: Column, th: ReasonThresholds = ReasonThresholds()) -> Column:
    """Ordered labels of the request scorer; strategy-bound labels follow the
    resolved strategy name."""
    labels = F.array_compact(F.array(
        F.when(F.col("rating_score") > th.highly_rated, F.lit("Highly rated")),
        F.when(F.col("price_similarity_score") > th.price_match, F.lit("Matches your price preference")),
        F.when(F.col("cluster_probability_score") > th.preferred_cluster,
               F.lit("Popular in your preferred cluster")),
        F.when(F.col("popularity_score") > th.top_seller, F.lit("Top seller")),
        F.when(F.col("discount_score") > th.great_discount, F.lit("Great discount available")),
        F.when((strategy == "value") & (F.col("discount_score") > th.best_value),
               F.lit("Best value for money")),
        F.when((strategy == "new") & (F.col("diversity_score") > th.new_arrival), F.lit("New arrival")),
        F.when(strategy == "diverse", F.lit("Broadens your product mix")),
    ))
    return F.when(F.size(labels) == 0, F.array(F.lit("Recommended for you"))).otherwise(labels)
