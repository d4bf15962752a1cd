"""Exact medians of columns of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to this many rows, one task may hold all distinct values of a column.
ONE_TASK_ROWS = 2_000_000
#: Sections that a range of values is cut into by one pass.
SECTIONS = 4096


def medians(df: DataFrame, columns: tuple[str, ...]) -> dict[str, float | None]:
    """The exact median of each numeric column; nulls are left out, a column without values gives None.

    Small tables take Spark's own median, which ends in one task. Others are
    counted in sections: see `by_counting`.
    """
    if df.count() > ONE_TASK_ROWS:
        return by_counting(df, columns)
    row = df.agg(*[F.median(F.col(c).cast("double")).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def by_counting(df: DataFrame, columns: tuple[str, ...]) -> dict[str, float | None]:
    """The same medians by passes that count values in sections and go on with the section that holds the middle.

    Only counts and ends of sections leave the tasks. A pass narrows the range of
    values 4096 times, so a few passes lead to single values.
    """
    values = {c: F.col(c).cast("double") for c in columns}
    ends = df.agg(*[f(v) for v in values.values() for f in (F.count, F.min, F.max)]).first()
    # Each column has one or two middle ranks: (column, rank within the range, low, high).
    open_ranks, found = [], {c: [] for c in columns}
    for i, c in enumerate(columns):
        n, low, high = ends[3 * i:3 * i + 3]
        open_ranks += [(c, rank, low, high) for rank in ((n - 1) // 2, n // 2) if n]
    while open_ranks:
        ranges = sorted({(c, low, high) for c, _, low, high in open_ranks if low < high})
        sections: dict = {}
        if ranges:
            # Subtracting and multiplying keep the order of doubles, so sections are in order too.
            cells = [F.when(values[c].between(low, high), F.struct(
                F.lit(i).alias("range"), F.floor((values[c] - low) * min(SECTIONS / (high - low), 1e300)).alias("section"), values[c].alias("value")))
                for i, (c, low, high) in enumerate(ranges)]
            rows = df.select(F.explode(F.array_compact(F.array(*cells))).alias("s")).groupBy("s.range", "s.section").agg(
                F.count("*").alias("n"), F.min("s.value").alias("low"), F.max("s.value").alias("high"))
            for r in sorted(rows.collect()):
                sections.setdefault(ranges[r["range"]], []).append(r)
        later = []
        for c, rank, low, high in open_ranks:
            if low == high:
                found[c].append(low)
                continue
            for s in sections[c, low, high]:
                if rank < s["n"]:
                    # Of two values, the first is the lowest and the second the highest.
                    edge = {0: s["low"], s["n"] - 1: s["high"]}.get(rank)
                    later.append((c, rank, *((s["low"], s["high"]) if edge is None else (edge, edge))))
                    break
                rank -= s["n"]
        open_ranks = later
    return {c: sum(v) / 2 if v else None for c, v in found.items()}
