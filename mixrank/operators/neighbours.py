"""The nearest rows of a table by Euclidean distance, exactly.

Equal vectors count as one point, so thousands of copies cost no more than one.
Points are sorted along a curve through their coordinates and cut into cells. Each
point finds its nearest in its own cell, which limits how far better ones can be,
and then visits only the cells whose bounding box reaches into that distance.
Points per cell and the number of cells both grow with the square root of the points.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cache, checkpoint_dir, ship_code

#: Points of a cell: this many times the square root of all points.
CELL = 8
#: Distances are compared at this many decimal places.
PLACES = 6
#: Numbers of a distance matrix held at once in a task.
CELLS_AT_ONCE = 2_000_000


def curve(points: DataFrame, leading: int, vector: str = "features", bits: int = 4) -> Column:
    """Place of each row on a Z-order curve through the quantiles of its leading coordinates."""
    shares = [i / 2 ** bits for i in range(1, 2 ** bits)]
    axes = points.select(*[F.col(vector)[i].alias(f"x{i}") for i in range(leading)])
    edges = axes.approxQuantile(axes.columns, shares, 0.01)
    levels = [sum((F.col(vector)[i] >= F.lit(e)).cast("long") for e in cuts) if cuts else F.lit(0).cast("long")
              for i, cuts in enumerate(edges)]
    return reduce(Column.bitwiseOR, [F.shiftleft(F.shiftright(level, b).bitwiseAND(F.lit(1)), b * leading + i)
                                     for i, level in enumerate(levels) for b in range(bits)])


def near_pairs(X: np.ndarray, Y: np.ndarray, most: int, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of X and Y, with squared distances, that are among the `most` nearest of X and within its reach.

    Those that rounding could bring level with the last one are included.
    """
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    lengths, step = (Y ** 2).sum(axis=1), max(1, CELLS_AT_ONCE // max(1, len(Y)))
    for at in range(0, len(X) if len(Y) else 0, step):
        part = X[at:at + step]
        own = (part ** 2).sum(axis=1)
        squares = own[:, None] + lengths[None, :] - 2.0 * part @ Y.T
        slack = 1e-12 * (1.0 + own + lengths.max())
        last = reach[at:at + step] ** 2
        if most < len(Y):
            last = np.minimum(last, np.partition(squares, most - 1, axis=1)[:, most - 1] + slack)
        cut = (np.sqrt(np.maximum(last, 0.0)) + 2 * 10.0 ** -PLACES) ** 2 + slack
        row, col = np.nonzero(squares <= cut[:, None])
        # Differences give a pair the same distance in both directions.
        found.append((row + at, col, ((part[row] - Y[col]) ** 2).sum(axis=1)))
    row, col, squares = (np.concatenate(x) for x in zip(*found, strict=True))
    return row, col, squares


def _matrix(series: pd.Series) -> np.ndarray:
    return np.stack(series.to_numpy()) if len(series) else np.zeros((0, 1))


def nearest(rows: DataFrame, key: str, n: int, leading: int, vector: str = "features") -> DataFrame:
    """For each row its n nearest other rows: key, rank, similar_id and distance, ties by similar_id.

    `key` is unique text, and `vector` an array of numbers without nulls. Its `leading` first
    coordinates order the rows, which affects the work but not the result.
    """
    spark = rows.sparkSession
    ship_code(spark)
    checkpoint_dir(spark)
    rows = rows.select(F.col(key).alias("id"), F.col(vector).alias("x"))
    # The first n + 1 ids of equal vectors are all that any list can need.
    first = Window.partitionBy("x").orderBy("id")
    points = (rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= n + 1)
              .groupBy("x").agg(F.array_sort(F.collect_list("id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    points = cache(points, "requests")
    total = points.count()
    size = math.ceil(CELL * math.sqrt(total))
    cells = math.ceil(total / size)
    # Written out once: the cell of a point must not change when a lost task runs again.
    held = (points.select("point", "x", F.slice("x", leading + 1, 1 << 30).alias("rest"), curve(points, leading, "x").alias("on"))
            .repartitionByRange(cells, "rest", "on", "point").select("point", "x", F.spark_partition_id().alias("cell")).checkpoint())
    axis = held.select("cell", F.posexplode("x").alias("axis", "v")).groupBy("cell", "axis").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    boxes = axis.groupBy("cell").agg(F.array_sort(F.collect_list(F.struct("axis", "lo", "hi"))).alias("sides")).orderBy("cell").collect()
    cell_ids = np.array([b.cell for b in boxes], dtype=np.int64)
    low, high = (np.array([[s[side] for s in b.sides] for b in boxes]) for side in ("lo", "hi"))

    def at_home(cell: pd.DataFrame) -> pd.DataFrame:
        X = _matrix(cell["x"])
        row, col, squares = near_pairs(X, X, n + 1, np.full(len(X), np.inf))
        reach = np.full(len(X), np.inf)
        if len(X) > n:
            order = np.lexsort((squares, row))
            reach = np.sqrt(squares[order][np.searchsorted(row[order], np.arange(len(X))) + n])
        visits = []
        near = np.maximum(np.maximum(low - X.max(axis=0), X.min(axis=0) - high), 0.0)
        for c in np.flatnonzero((np.sqrt((near ** 2).sum(axis=1)) <= reach.max() + 1e-5) & (cell_ids != cell["cell"].iloc[0])):
            gap = np.maximum(np.maximum(low[c] - X, X - high[c]), 0.0)
            who = np.flatnonzero(np.sqrt((gap ** 2).sum(axis=1)) <= reach + 1e-5)
            visits.append(pd.DataFrame({"point": cell["point"].to_numpy()[who], "reach": reach[who], "visit": cell_ids[c]}))
        ids = cell["point"].to_numpy()
        found = pd.DataFrame({"point": ids[row], "other": ids[col], "squares": squares})
        return pd.concat([found, *visits]).reindex(columns=["point", "other", "squares", "reach", "visit"]).astype({"visit": "Int64"})

    home = cache(held.groupBy("cell").applyInPandas(at_home, "point string, other string, squares double, reach double, visit long"), "requests")

    def away(visitors: pd.DataFrame, cell: pd.DataFrame) -> pd.DataFrame:
        row, col, squares = near_pairs(_matrix(visitors["x"]), _matrix(cell["x"]), n, visitors["reach"].to_numpy(dtype=np.float64))
        return pd.DataFrame({"point": visitors["point"].to_numpy()[row], "other": cell["point"].to_numpy()[col], "squares": squares})

    # A cell with many visitors is copied, so that no task gets more than a few cells' worth of them.
    visits = home.where("visit is not null").select("point", "reach", F.col("visit").alias("cell"))
    copies = visits.groupBy("cell").agg(F.ceil(F.count("*") / F.lit(4 * size)).alias("copies"))
    visits = (visits.join(copies, "cell").withColumn("copy", F.pmod(F.xxhash64("point"), "copies"))
              .join(held.select("point", "x"), "point").select("point", "x", "reach", "cell", "copy"))
    hosts = held.join(copies, "cell").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    met = visits.groupBy("cell", "copy").cogroup(hosts.select("point", "x", "cell", "copy").groupBy("cell", "copy")).applyInPandas(
        away, "point string, other string, squares double")

    pairs = home.where("other is not null").select("point", "other", "squares").unionByName(met)
    named = pairs.join(points.select(F.col("point").alias("other"), "ids"), "other").select(
        "point", F.round(F.sqrt("squares"), PLACES).alias("distance"), F.explode("ids").alias("similar_id"))
    order = Window.partitionBy("point").orderBy("distance", "similar_id")
    best = (named.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n + 1)
            .groupBy("point").agg(F.array_sort(F.collect_list(F.struct("distance", "similar_id"))).alias("best")))
    # Rows with equal vectors share one list, each without itself.
    lists = points.select("point", "x").join(best, "point").select("x", "best")
    others = F.slice(F.filter("best", lambda b: b["similar_id"] != F.col("id")), 1, n)
    listed = rows.join(lists, "x").select("id", others.alias("others")).select("id", F.posexplode("others").alias("at", "other"))
    return listed.select(F.col("id").alias(key), (F.col("at") + 1).alias("rank"), F.col("other.similar_id"), F.col("other.distance"))
