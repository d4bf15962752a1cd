"""The best products for many requests, without scoring every pair.

Requests with the same weights share a list of the products, sorted within each
cluster by the part of the score that does not depend on the user. The lists are
cut into tiles. What a user can give the products of a tile at most follows from
the tile's posteriors, prices and dates, so each request visits its most promising
tiles first and stops when no other tile can reach its N-th best score.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np

from ..config import EPS

#: Products of one tile.
TILE = 128

#: Most groups by price in a cluster.
PRICE_GROUPS = 16

#: Unrounded final scores within this distance of a request's N-th best may
#: still reach the top N once scores are rounded to 6 places.
ROUND_MARGIN = 1.5e-6

#: No category wanted; and a wanted one that no product has.
ANY, NONE = -1, -2


class Rows:
    """Arrays of equal length, taken by row together. `number` tells which rows they were at first."""

    def __post_init__(self):
        if self.number is None:
            self.number = np.arange(len(self))

    def take(self, at: np.ndarray):
        return type(self)(*[getattr(self, f.name)[at] for f in fields(self)])

    def __len__(self) -> int:
        return len(getattr(self, fields(self)[0].name))


@dataclass
class Products(Rows):
    """A shard of the catalog. `catalog_scores` has popularity, rating, discount and any added catalog-level score."""

    probs: np.ndarray
    price: np.ndarray
    cluster: np.ndarray
    catalog_scores: np.ndarray
    newness: np.ndarray
    category: np.ndarray
    number: np.ndarray | None = None


@dataclass
class Requests(Rows):
    """What requests ask for. Without a price profile `price_mean` is NaN.

    `user` numbers the users, who may have several requests; left out, each request has its own.
    `weights` has cluster, price, popularity, rating, discount, diversity, then added
    catalog-level scores, then added user components.
    """

    u: np.ndarray
    cluster_max: np.ndarray
    diversity_max: np.ndarray
    price_mean: np.ndarray
    price_sigma: np.ndarray
    weights: np.ndarray
    div_w: np.ndarray
    price_min: np.ndarray
    price_max: np.ndarray
    category: np.ndarray
    match: np.ndarray
    match_w: np.ndarray
    limit: np.ndarray
    user: np.ndarray | None = None
    number: np.ndarray | None = None

    def __post_init__(self):
        super().__post_init__()
        if self.user is None:
            self.user = self.number


#: A score from 0 to 1 for each request (row) and product (column).
UserComponent = Callable[[Requests, Products], np.ndarray]


def cluster_score(q: Requests, p: Products) -> np.ndarray:
    return q.u @ p.probs.T / (q.cluster_max + EPS)[:, None]


def price_score(q: Requests, p: Products) -> np.ndarray:
    has = ~np.isnan(q.price_mean)
    out = p.price[None, :] - np.where(has, q.price_mean, 0.0)[:, None]
    out /= np.where(has, q.price_sigma, 1.0)[:, None]
    np.multiply(out, out, out=out)
    out *= -0.5
    np.exp(out, out=out)
    out[~has] = 0.5
    return out


def diversity_score(q: Requests, p: Products) -> np.ndarray:
    new = (1.0 - q.div_w)[:, None] * (1.0 - q.u[:, p.cluster]) + q.div_w[:, None] * p.newness[None, :]
    return new / (q.diversity_max + EPS)[:, None]


@dataclass
class Posteriors:
    """Least and largest posteriors of the products in each tile, which limit their affinity to a user.

    `rest` is the largest sum of a product's posteriors without the least ones."""

    most: np.ndarray
    least: np.ndarray
    rest: np.ndarray

    @classmethod
    def of(cls, probs: np.ndarray, starts: np.ndarray) -> Posteriors:
        least = np.minimum.reduceat(probs, starts)
        return cls(np.maximum.reduceat(probs, starts), least, np.maximum.reduceat(probs.sum(axis=1), starts) - least.sum(axis=1))

    def affinity(self, u: np.ndarray) -> np.ndarray:
        """What a tile's products have beyond the least posteriors lies at best all in the user's first cluster."""
        return np.minimum(u @ self.most.T, u @ self.least.T + u.max(axis=1, initial=0.0)[:, None] * self.rest)


def largest_affinity(u: np.ndarray, probs: np.ndarray, cells: int) -> np.ndarray:
    """The largest u @ p over all products for each profile, reading only tiles that can hold it."""
    u, which = np.unique(u, axis=0, return_inverse=True)
    probs = probs[np.lexsort((probs.max(axis=1), probs.argmax(axis=1)))]
    starts = np.arange(0, len(probs), TILE)
    tiles, out = Posteriors.of(probs, starts), np.full(len(u), -np.inf)
    step = max(1, cells // max(len(starts), TILE))
    for at in range(0, len(u), step):
        part, best = u[at:at + step], out[at:at + step]
        bounds = tiles.affinity(part) + 1e-12
        first = bounds.argmax(axis=1)
        for t in np.unique(first):
            who = np.flatnonzero(first == t)
            best[who] = (part[who] @ probs[starts[t]:starts[t] + TILE].T).max(axis=1)
        for t in np.flatnonzero((bounds > best[:, None]).any(axis=0)):
            who = np.flatnonzero(bounds[:, t] > best)
            if len(who):
                best[who] = np.maximum(best[who], (part[who] @ probs[starts[t]:starts[t] + TILE].T).max(axis=1))
    return out[which.ravel()]


@dataclass
class Extremes:
    """Least and largest values of groups of products, each of one cluster, which limit their scores."""

    posteriors: Posteriors
    cheapest: np.ndarray
    dearest: np.ndarray
    oldest: np.ndarray
    newest: np.ndarray
    cluster: np.ndarray

    def bounds(self, q: Requests, fixed: np.ndarray, weights: np.ndarray, n_catalog: int) -> np.ndarray:
        """The best score that each group could have for each request, without what a matching category adds.

        `fixed` has the best part of the score that does not depend on the user, `n_catalog` the number of catalog-level scores."""
        cluster_w, price_w, diversity_w, user_w = weights[0], weights[1], weights[5], weights[3 + n_catalog:]
        out = fixed[None, :] + max(cluster_w, 0.0) * (self.posteriors.affinity(q.u) / (q.cluster_max + EPS)[:, None])
        has = ~np.isnan(q.price_mean)
        mean, sigma = np.where(has, q.price_mean, 0.0)[:, None], np.where(has, q.price_sigma, 1.0)[:, None]
        far = np.maximum(np.maximum(self.cheapest - mean, mean - self.dearest), 0.0) / sigma
        out += max(price_w, 0.0) * np.where(has[:, None], np.exp(-0.5 * far * far), 0.5)
        if diversity_w:
            w = q.div_w[:, None]
            other = (1.0 - w) * (1.0 - q.u[:, self.cluster])
            share = diversity_w / (q.diversity_max + EPS)[:, None]
            out += np.maximum(share * (other + w * self.oldest), share * (other + w * self.newest))
        out += np.maximum(user_w, 0.0).sum() + 1e-9
        out[(self.dearest < q.price_min[:, None]) | (self.cheapest > q.price_max[:, None])] = -np.inf
        return out


class Ranking:
    """The products of a shard as requests with one set of weights and one category see them."""

    def __init__(self, products: Products, cols: np.ndarray, weights: np.ndarray, components: tuple[UserComponent, ...]):
        catalog = products.catalog_scores.shape[1]
        self.components, self.weights = components, weights
        self.own = np.concatenate([weights[2:5], weights[6:3 + catalog]])
        self.cluster_w, self.price_w, self.diversity_w, self.user_w = weights[0], weights[1], weights[5], weights[3 + catalog:]
        fixed = products.catalog_scores[cols] @ self.own
        group = self.alike(products, cols)
        order = np.lexsort((-fixed, group))
        self.cols, self.fixed = cols[order], fixed[order]
        self.p = p = products.take(self.cols)
        first = np.flatnonzero(np.diff(group[order], prepend=-1))
        run = np.repeat(first, np.diff(np.append(first, len(cols))))
        self.starts = np.flatnonzero((np.arange(len(cols)) - run) % TILE == 0)
        self.ends = np.append(self.starts[1:], len(cols))
        highest, lowest = (lambda v, f=f: f.reduceat(v, self.starts) for f in (np.maximum, np.minimum))
        self.extremes = Extremes(Posteriors.of(p.probs, self.starts), lowest(p.price), highest(p.price),
                                 lowest(p.newness), highest(p.newness), p.cluster[self.starts])

    @staticmethod
    def alike(products: Products, cols: np.ndarray) -> np.ndarray:
        """Numbers groups of products of one cluster with similar prices."""
        cluster = products.cluster[cols]
        order = np.lexsort((products.price[cols], cluster))
        first = np.flatnonzero(np.diff(cluster[order], prepend=-1))
        size = np.diff(np.append(first, len(cols)))
        within = np.arange(len(cols)) - np.repeat(first, size)
        parts = np.maximum(1, np.minimum(PRICE_GROUPS, size // TILE))
        out = np.empty(len(cols), dtype=np.int64)
        out[order] = cluster[order] * PRICE_GROUPS + within * np.repeat(parts, size) // np.repeat(size, size)
        return out

    def bounds(self, q: Requests) -> np.ndarray:
        """The best score that each tile could have for each request."""
        out = self.extremes.bounds(q, self.fixed[self.starts], self.weights, self.p.catalog_scores.shape[1])
        return out + np.maximum(q.match_w, 0.0)[:, None]

    def score(self, q: Requests, tile: slice) -> tuple[np.ndarray, ...]:
        """Final score, then cluster, price, diversity and user components, of each product of a tile."""
        p = self.p.take(tile)
        cluster, price = cluster_score(q, p), price_score(q, p)
        diversity = diversity_score(q, p)
        users = [f(q, p) for f in self.components]
        out = self.cluster_w * cluster + self.price_w * price + self.fixed[tile][None, :]
        for w, part in zip((self.diversity_w, *self.user_w), (diversity, *users), strict=True):
            if w:
                out += w * part
        if q.match_w.any():
            out += q.match_w[:, None] * (p.category[None, :] == q.match[:, None])
        return out, cluster, price, diversity, *users

    def search(self, q: Requests, bought: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Request, product and scores of all rows that can be among a request's best, and the number of pairs scored.

        `bought` has users, numbered from 0 as in `q`, and places in this ranking, sorted by place."""
        users = int(q.user.max(initial=-1)) + 1
        bounds = self.bounds(q)
        visits = np.argsort(-bounds, axis=1)
        reach = np.full(len(q), -np.inf)
        held = [np.zeros((4 + len(self.components), 0))], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        bought_at = np.searchsorted(bought[1], np.append(self.starts, len(self.cols)))
        done, width, scored = 0, 1, 0
        while done < visits.shape[1]:
            turn = visits[:, done:done + width]
            best = np.take_along_axis(bounds, turn, 1)
            request, at = np.nonzero((best >= reach[:, None] - ROUND_MARGIN) & (best > -np.inf))
            if not len(request):
                break
            tile = turn[request, at]
            by_tile = np.argsort(tile, kind="stable")
            for rows in np.split(by_tile, np.flatnonzero(np.diff(tile[by_tile])) + 1):
                t, who = tile[rows[0]], request[rows]
                cut = slice(self.starts[t], self.ends[t])
                part = q.take(who)
                scores = self.score(part, cut)
                scored += scores[0].size
                price = self.p.price[cut][None, :]
                ok = (price >= part.price_min[:, None]) & (price <= part.price_max[:, None])
                theirs = slice(bought_at[t], bought_at[t + 1])
                if theirs.start < theirs.stop:
                    free = np.ones((users, cut.stop - cut.start), dtype=bool)
                    free[bought[0][theirs], bought[1][theirs] - cut.start] = False
                    ok &= free[part.user]
                value = np.where(ok, scores[0], -np.inf)
                most = int(part.limit.max())
                if most < value.shape[1]:
                    ok &= value >= -np.partition(-value, most - 1, axis=1)[:, most - 1:most] - ROUND_MARGIN
                r, c = np.nonzero(ok & (value >= reach[who][:, None] - ROUND_MARGIN))
                for kept, new in zip(held, (np.stack([s[r, c] for s in scores]), who[r], c + cut.start), strict=True):
                    kept.append(new)
            scores, who, col = (np.concatenate(x, axis=-1) for x in held)
            order = np.lexsort((-scores[0], who))
            number = np.arange(len(who)) - np.searchsorted(who[order], who[order])
            last = order[number == q.limit[who[order]] - 1]
            reach[who[last]] = scores[0, last]
            good = scores[0] >= reach[who] - ROUND_MARGIN
            held = [scores[:, good]], [who[good]], [col[good]]
            done, width = done + width, 2 * width
        return held[1][0], self.cols[held[2][0]], held[0][0], scored


def best_products(p: Products, q: Requests, bought: tuple[np.ndarray, np.ndarray], cells: int,
                  components: tuple[UserComponent, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """For each request the products that can be among its `limit` best: request, product, scores, and pairs scored.

    `bought` has pairs of user and product numbers that are left out. They are never repeated
    for each request of a user, as one user can have many of both. About `cells` numbers are
    held at once. Ties with the last place are all returned.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((4 + len(components), 0)), 0)]
    wanted = np.flatnonzero((q.limit > 0) & (q.category != NONE))
    kinds, kind = np.unique(np.column_stack([q.weights[wanted], q.category[wanted]]), axis=0, return_inverse=True)
    order = np.argsort(kind.ravel(), kind="stable")
    size = np.bincount(kind.ravel(), minlength=len(kinds))
    ends = np.cumsum(size)
    by_user = np.argsort(bought[0], kind="stable")
    buyer, product = bought[0][by_user], bought[1][by_user]
    for values, start, end in zip(kinds, ends - size, ends, strict=True):
        cols = np.arange(len(p)) if values[-1] == ANY else np.flatnonzero(p.category == values[-1])
        if not len(cols):
            continue
        ranking = Ranking(p, cols, values[:-1], components)
        place = np.full(len(p), -1)
        place[ranking.cols] = np.arange(len(cols))
        rows = np.sort(wanted[order[start:end]])
        step = max(1, cells // (2 * max(len(ranking.starts), TILE)))
        for at in range(0, len(rows), step):
            part = q.take(rows[at:at + step])
            users, part.user = np.unique(part.user, return_inverse=True)
            first = np.searchsorted(buyer, users)
            count = np.searchsorted(buyer, users, "right") - first
            theirs = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            user, at_place = np.repeat(np.arange(len(users)), count), place[product[theirs]]
            offered = np.flatnonzero(at_place >= 0)
            offered = offered[np.argsort(at_place[offered], kind="stable")]
            who, col, scores, scored = ranking.search(part, (user[offered], at_place[offered]))
            found.append((rows[at + who], col, scores, scored))
    who, col, scores, scored = zip(*found, strict=True)
    return np.concatenate(who), np.concatenate(col), np.concatenate(scores, axis=1), sum(scored)
