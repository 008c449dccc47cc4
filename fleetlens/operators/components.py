"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.sources.workspace import materialize


def _toward_smallest(links: DataFrame) -> DataFrame:
    """One pass of rewiring: every node's larger neighbours, then its smaller ones, move to the
    smallest node known in its neighbourhood.  `links` has a > b."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    large = (both.join(least, "a").where("b > a")
             .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    return (large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                    .alias("link"))
            .select("link.*").where("a > b").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every linked node that is not itself its component's smallest node.

    `links` has two columns of one ordered type; direction, repeats and self-links don't matter.
    Works by star contraction: passes repeat until one changes nothing, their number grows with
    the logarithm of the component size, and no component is ever gathered in one task.  A node
    absent from the result is its own component.
    """
    first, second = (F.col(f"`{c}`") for c in links.columns[:2])
    stars = materialize(links.select(F.greatest(first, second).alias("a"),
                                     F.least(first, second).alias("b"))
                        .where("a > b").distinct(), "components")
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        stars = materialize(_toward_smallest(stars), "components")
