"""Centrality of ports and destination states in the graph of traveller flows.

The graph has a node per port city and per destination code, and an edge
each way between a port and a destination weighted by the arrivals between
them.  PageRank runs as repeated joins of the rank vector with the
normalised edge list; the edge list is aggregated once, and the lineage is
cut every few iterations by checkpointing to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.relational import BROADCAST_ROW_LIMIT
from ..session import checkpoint_root
from .analytics import PORT

DAMPING = 0.85


def flow_edges(clean: DataFrame) -> DataFrame:
    """Directed, weighted edges ``(src, dst, w)`` in both directions."""
    pairs = clean.groupBy(
        F.concat(F.lit("port|"), F.col(PORT)).alias("p"),
        F.concat(F.lit("state|"), F.col("i94AddressTo")).alias("s"),
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    forward = pairs.select(F.col("p").alias("src"), F.col("s").alias("dst"), "w")
    backward = pairs.select(F.col("s").alias("src"), F.col("p").alias("dst"), "w")
    return forward.unionByName(backward)


def pagerank(edges: DataFrame, damping: float = DAMPING, tol: float = 1e-9, max_iter: int = 300, every: int = 10) -> DataFrame:
    """PageRank with uniform teleport over the nodes of ``edges``: ``(node, rank)``.

    Every node here has an outgoing edge, so no rank leaks.  Iterates until
    the largest change is below ``tol`` (checked every ``every`` steps) and
    fails if ``max_iter`` steps do not reach that.
    The node count is measured once; when it is within the broadcast limit
    the rank vector is broadcast to the edge partitions, so each step
    shuffles only the partial sums, and otherwise the steps join by shuffle.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    norm = edges.join(out_weight, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
    norm = norm.checkpoint()
    nodes = norm.select(F.col("src").alias("node")).distinct().checkpoint()
    n = nodes.count()
    small = n <= BROADCAST_ROW_LIMIT

    def side(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if small else df

    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank")).checkpoint()
    done = 0
    while done < max_iter:
        current = ranks
        for _ in range(every):
            contrib = norm.join(side(current.withColumnRenamed("node", "src")), "src").groupBy("dst").agg(
                F.sum(F.col("rank") * F.col("p")).alias("_c")
            )
            current = nodes.join(side(contrib.withColumnRenamed("dst", "node")), "node", "left").select(
                "node", (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("_c", F.lit(0.0))).alias("rank")
            )
        current = current.checkpoint()
        done += every
        change = current.join(side(ranks.withColumnRenamed("rank", "_old")), "node").agg(
            F.max(F.abs(F.col("rank") - F.col("_old")))
        ).first()[0]
        ranks = current
        if change is None or change < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {change} after {done} steps")


def port_state_flow_rank(clean: DataFrame) -> DataFrame:
    """PageRank of every port city and destination code: ``(node, node_type, rank)``."""
    ranks = pagerank(flow_edges(clean))
    kind = F.split(F.col("node"), "\\|", 2)
    return ranks.select(F.get(kind, 1).alias("node"), F.get(kind, 0).alias("node_type"), "rank")
