"""Score components that follow from what a user has and what products relate to.

A user holds amounts of some keys, such as products bought or brands liked, and a
product relates to keys by shares. The score of a user and a product is the sum of
amount times share over the keys that both have. Users x products is never a table:
the scorer's tasks get the amounts of their users and the shares of their products,
and add them up for a few users at a time. The shares of one shard of the catalog
with the keys of one block of users have to fit into a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TasteScore:
    """`relative` divides each score by the user's largest over the whole catalog; others lie between 0 and 1 as they are."""

    name: str
    weight: float
    relative: bool = False


@dataclass(frozen=True)
class Tastes:
    """held: user_id, score, key, amount. related: score, key, product_id, share.

    `score` is a position in `scores`. Amounts and shares are not negative, and keys are not null.
    """

    scores: tuple[TasteScore, ...]
    held: DataFrame
    related: DataFrame

    def by_task(self, blocks: DataFrame, shard: Column, shards: int) -> DataFrame:
        """The rows each task needs. `blocks` has user_id and the block of the user's requests."""
        held = self.held.join(blocks, "user_id")
        wanted = held.select("_block", "score", "key").distinct()
        # One row per key and shard, at most as long as the shard, is far cheaper to copy than one per product.
        lists = (self.related.withColumn("_shard", shard).groupBy("_shard", "score", "key")
                 .agg(F.collect_list(F.struct("product_id", "share")).alias("links")))
        related = lists.join(wanted, ["score", "key"]).select(
            F.lit(3).alias("_kind"), "_block", "_shard", "score", "key", F.col("links.product_id").alias("products"), F.col("links.share").alias("shares"))
        return held.select(F.lit(2).alias("_kind"), "_block", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("_shard"),
                           "user_id", "score", "key", "amount").unionByName(related, allowMissingColumns=True)


class TaskTastes:
    """The taste scores of one task's users and products, computed for a few users at a time."""

    def __init__(self, rows: pd.DataFrame, users: pd.Series, products: pd.Series, scores: tuple[TasteScore, ...]):
        self.relative = np.array([s.relative for s in scores])
        self.shape = len(scores), len(products)
        held, related = (rows[rows["_kind"] == kind] for kind in (2, 3))
        names = pd.MultiIndex.from_frame(related[["score", "key"]])
        count = related["products"].map(len).to_numpy(dtype=np.int64)
        self.starts = np.append(0, np.cumsum(count))
        self.share = np.concatenate([np.zeros(0), *related["shares"]])
        # One row of numbers holds all scores of a user, so a place names score and product.
        self.place = np.repeat(related["score"].to_numpy(dtype=np.int64) * len(products), count) + pd.Index(products).get_indexer(
            np.concatenate([np.zeros(0, object), *related["products"]]))
        key = names.get_indexer(pd.MultiIndex.from_frame(held[["score", "key"]])) if len(names) else np.full(len(held), -1)
        held = pd.DataFrame({"user_id": held["user_id"].to_numpy(), "key": key, "amount": held["amount"].to_numpy(dtype=np.float64)})
        held = pd.DataFrame({"user_id": users.to_numpy(), "row": np.arange(len(users))}).merge(held[key >= 0], on="user_id").sort_values("row")
        self.key, self.amount = held["key"].to_numpy(dtype=np.int64), held["amount"].to_numpy()
        self.ends = np.searchsorted(held["row"], np.arange(len(users) + 1))

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Scores x users x products, before any division."""
        out = np.zeros((self.shape[0], len(rows), self.shape[1]))
        for at, row in enumerate(rows):
            mine = slice(self.ends[row], self.ends[row + 1])
            first = self.starts[self.key[mine]]
            count = self.starts[self.key[mine] + 1] - first
            links = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            added = np.bincount(self.place[links], np.repeat(self.amount[mine], count) * self.share[links], out[:, at].size)
            out[:, at] = added.reshape(self.shape)
        return out

    def largest(self, step: int) -> np.ndarray:
        """The largest sum of each user (row) and score (column)."""
        every = np.arange(len(self.ends) - 1)
        return np.concatenate([self.sums(every[a:a + step]).max(axis=2).T for a in range(0, len(every), step)])
