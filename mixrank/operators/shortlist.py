"""A short list of products that has the best ones for almost every request.

Products are grouped by category, cluster, price, posteriors and date. From each group
the list takes the first products by the part of the score that does not depend on the
user, for each set of weights. The extremes of the others limit what they can reach,
so a request can tell whether its best products of the list are also those of the
catalog. Requests that cannot tell have to search the catalog.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cache
from .top_products import ROUND_MARGIN, Extremes, Posteriors, Requests

#: Sets of weights that can share a list.
MOST_WEIGHTS = 8

#: Categories are told apart by so many numbers.
CATEGORIES = 16


def category_number(name: str | None) -> int:
    return -1 if name is None else zlib.crc32(name.encode()) % CATEGORIES


@dataclass
class Unlisted:
    """Extremes of the products that a short list lacks, by group. `fixed` has a row for each set of weights."""

    weights: np.ndarray
    fixed: np.ndarray
    extremes: Extremes
    category: np.ndarray

    def reach(self, q: Requests, category: np.ndarray, match: np.ndarray, n_catalog: int, cells: int) -> np.ndarray:
        """The best score that any unlisted product could have for each request, given the numbers of its categories."""
        out = np.full(len(q), np.inf)
        step = max(1, cells // max(1, len(self.category)))
        for weights, fixed in zip(self.weights, self.fixed, strict=True):
            rows = np.flatnonzero((q.weights == weights).all(axis=1))
            for at in range(0, len(rows), step):
                part = rows[at:at + step]
                bounds = self.extremes.bounds(q.take(part), fixed, weights, n_catalog)
                bounds += np.maximum(q.match_w[part], 0.0)[:, None] * (match[part][:, None] == self.category)
                bounds[(category[part][:, None] >= 0) & (category[part][:, None] != self.category)] = -np.inf
                out[part] = bounds.max(axis=1, initial=-np.inf)
        return out


def settled(row: np.ndarray, final: np.ndarray, limit: np.ndarray, unlisted: np.ndarray) -> np.ndarray:
    """Whether each request has `limit` rows that no unlisted product can outdo."""
    order = np.lexsort((-final, row))
    number = np.arange(len(row)) - np.searchsorted(row[order], row[order])
    last = order[number == limit[row[order]] - 1]
    worst = np.full(len(limit), -np.inf)
    worst[row[last]] = final[last]
    return worst - ROUND_MARGIN > unlisted


def outermost(probs: np.ndarray, rounds: int = 60, tol: float = 1e-13) -> np.ndarray:
    """Rows that include, for any user, one with the largest affinity.

    A row that is a weighted mean of others cannot exceed them all. Each round takes
    as many rows as there are clusters and leaves out what lies between them.
    """
    probs = probs[:, probs.max(axis=0, initial=0.0) > 0]
    left, corners = np.arange(len(probs)), []
    tries = [probs.argmax(axis=0)] if len(probs) else []
    while tries and rounds and len(left):
        at, rounds = tries.pop(0), rounds - 1
        try:
            share = np.linalg.solve(probs[at].T, probs[left].T).T
        except np.linalg.LinAlgError:
            continue
        between = (share >= -tol).all(axis=1) & (share.sum(axis=1) <= 1 + 10 * tol) & (np.abs(share @ probs[at] - probs[left]).max(axis=1) < tol)
        if between.any():
            corners.append(at)
        share, left = share[~between], left[~between]
        for far in np.unique(share.argmin(axis=0)) if len(left) else ():
            tries += [np.where(np.arange(len(at)) == j, left[far], at) for j in range(len(at))]
    return np.unique(np.concatenate([left, *corners]))


def _outermost_rows(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.iloc[outermost(np.stack(rows["probs"].to_numpy()))][["product_id", "probs"]]


def shortlist(requests: DataFrame, catalog: DataFrame, k: int, n_extra: int, shards: int, most: int,
              heads: int = 32) -> tuple[DataFrame, Unlisted] | None:
    """The listed products and the extremes of the others; None if the requests differ too
    much in their weights or the list would have more than `most` products.

    The list also has the products that can have the largest affinity to a user.
    """
    kinds = requests.groupBy("w").agg(F.avg("div_w").alias("div_w")).limit(MOST_WEIGHTS + 1).collect()
    if not kinds or len(kinds) > MOST_WEIGHTS:
        return None
    own = [F.col(c) for c in ("popularity_score", "rating_score", "discount_score")] + [F.col("extra")[i] for i in range(n_extra)]
    fixed = [sum((F.lit(w) * c for w, c in zip(r["w"][2:5] + r["w"][6:6 + n_extra], own, strict=True)), F.lit(0.0)) for r in kinds]
    dated = any(r["w"][5] for r in kinds)
    group = {
        "_category": F.coalesce(F.pmod(F.crc32(F.col("category_lc").cast("binary")), F.lit(CATEGORIES)), F.lit(-1)).cast("int"),
        "_cluster": F.col("primary_cluster").cast("int"),
        "_price": F.floor(4 * F.log2(F.greatest("price", F.lit(1.0)))).cast("int"),
        "_share": F.least(F.floor(10 * F.array_max("probs")), F.lit(9)).cast("int"),
        "_date": F.least(F.floor(4 * F.col("newness_score")), F.lit(3)).cast("int") if dated else F.lit(0)}
    grouped = catalog.withColumns(group)
    value = [F.struct(F.lit(i).alias("kind"), (f + F.lit(r["w"][5] * r["div_w"]) * F.col("newness_score")).alias("value"))
             for i, (f, r) in enumerate(zip(fixed, kinds, strict=True))]
    order = Window.partitionBy("kind", *group).orderBy(F.desc("value"), "product_id")
    first = (grouped.select("product_id", *group, F.inline(F.array(*value))).withColumn("place", F.row_number().over(order))
             .where(F.col("place") <= heads).select("product_id"))
    outer = catalog.select("product_id", "probs")
    for parts in (shards, -(-shards // 50)):
        outer = outer.groupBy(F.pmod(F.xxhash64("product_id"), F.lit(parts))).applyInPandas(_outermost_rows, "product_id string, probs array<double>")
    ids = cache(first.unionByName(outer.select("product_id")).distinct(), "requests")
    if ids.count() > most:
        return None
    ends = [f(c) for c in ("price", "newness_score") for f in (F.min, F.max)]
    total = F.aggregate("probs", F.lit(0.0), lambda a, b: a + b)
    found = grouped.join(ids, "product_id", "left_anti").groupBy(*group).agg(
        F.array(*[F.max(f) for f in fixed]).alias("fixed"), F.array(*[F.max(F.col("probs")[j]) for j in range(k)]).alias("most"),
        F.array(*[F.min(F.col("probs")[j]) for j in range(k)]).alias("least"), F.max(total).alias("total"), F.array(*ends).alias("ends")).collect()
    column = lambda name, width: np.array([r[name] for r in found], dtype=np.float64).reshape(len(found), width)
    least, ends = column("least", k), column("ends", 4).T
    extremes = Extremes(Posteriors(column("most", k), least, column("total", 1)[:, 0] - least.sum(axis=1)), *ends,
                        np.array([r["_cluster"] for r in found], dtype=np.int64))
    unlisted = Unlisted(np.array([r["w"] for r in kinds]), column("fixed", len(kinds)).T, extremes, np.array([r["_category"] for r in found], dtype=np.int64))
    return catalog.join(ids, "product_id", "left_semi"), unlisted
