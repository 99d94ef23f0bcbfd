"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Scratch


def _towards_least(directed: DataFrame) -> DataFrame:
    """Each row (node, near) with ``least``, the smallest of the node and all it is next to.

    The minimum is combined before the shuffle and joined back, so the many
    links of one hub are spread over tasks by the skew-join handling.
    """
    least = directed.groupBy("node").agg(F.min("near").alias("least"))
    return directed.join(least, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """The component of every linked node: (node, component), component the smallest node reachable.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, self links and nulls do not
    matter.  Nodes without a link to another node get no row; an empty table gives an empty result.
    Every pass writes its links to the shared folder and stops when they no longer change; the number
    of passes grows with the logarithm of the longest chain.
    """
    scratch = Scratch(links.sparkSession, job)

    def store(df: DataFrame) -> tuple[DataFrame, tuple]:
        table = scratch.write(df.distinct())
        seen = table.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        return table, tuple(seen)

    edges, mark = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = edges.selectExpr("inline(array(struct(a as node, b as near), struct(b as node, a as near)))")
        large = _towards_least(both).where("near > node").selectExpr("near as a", "least as b").distinct()
        small = _towards_least(large.selectExpr("a as node", "b as near"))
        small = small.selectExpr("inline(array(struct(near as a, least as b), struct(node as a, least as b)))")
        new, new_mark = store(small.where("a <> b"))
        scratch.drop(len(scratch.written) - 2)
        edges, done, mark = new, new_mark == mark, new_mark
        if done:
            break
    return edges.selectExpr("a as node", "b as component")
