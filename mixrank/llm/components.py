"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixrank.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of each linked id: columns id, component.

    `links` has two long columns a and b. Links are rewired towards the
    smallest neighbour of each id, in turn among larger and smaller ids, until
    each component is a star. A round costs a few shuffles of the links; the
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the checkpoint folder. Ids without a link are not returned.
    """
    a, b = F.col("a"), F.col("b")
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("least").alias("b"))
        large = large.union(least.where(F.col("least") < a).select("a", F.col("least").alias("b"))).distinct()
        parent = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(parent, "a").select(b.alias("a"), F.col("least").alias("b")).where(a != b)
        edges = written(small.union(parent.select("a", F.col("least").alias("b"))).distinct(), "links")
        parents = edges.select(b.alias("a")).distinct()
        several = edges.groupBy("a").count().where("count > 1").select("a")
        if edges.join(parents, "a", "left_semi").select("a").union(several).isEmpty():
            return edges.select(a.alias("id"), b.alias("component")).union(parents.select("a", "a")).distinct()
