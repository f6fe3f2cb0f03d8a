"""Connected components of a link table, without gathering a component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.session import materialize


def _hooked(pairs: DataFrame) -> DataFrame:
    """Each node of the directed ``pairs`` (node, other) beside its smallest neighbour."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(smallest, "node")


def _state(pairs: DataFrame) -> tuple:
    row = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """The smallest member of every linked node's component.

    ``links`` has two columns of one ordered type, without nulls.  Returns
    (node, root): one row per node that has a link, except the roots
    themselves.  Links are rewired towards smaller neighbours until every
    component is a star, which takes a number of passes that grows with the
    logarithm of the longest chain.  Each pass shuffles link rows only and
    is cut from its lineage by a checkpoint.
    """
    a, b = links.columns
    pairs = materialize(links.filter(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct())
    before = _state(pairs)
    while before[0]:
        both = pairs.unionByName(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        # Larger neighbours move to the smallest node in reach.
        large = (_hooked(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.least("node", "least").alias("other")).distinct())
        # Smaller neighbours, and the node itself, move to the smallest of them.
        small = _hooked(large)
        pairs = materialize(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .filter("node != other").distinct())
        after = _state(pairs)
        if after == before:
            break
        before = after
    return pairs.withColumnRenamed("other", "root")
