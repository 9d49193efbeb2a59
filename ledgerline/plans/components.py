"""Connected components of an undirected graph held as an edge DataFrame.

Every vertex starts labelled with the smallest vertex among itself and its
neighbours. Each round then (1) lowers each label to the smallest label among
the vertex's neighbours and (2) jumps each label to its own label's label,
which halves the distance to the component's smallest vertex. Labels only
decrease and always name a vertex of the same component, so the loop stops
exactly when every component carries its smallest vertex; there is no round
limit.

Each round is a join and an aggregate, with no per-component collection, so a
component holding a third of all vertices is spread over many tasks (adaptive
execution splits its hub's join partitions). Labels are checkpointed each
round so the plan never grows with the number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.storage import ensure_checkpoint_dir


def fewer_links(edges: DataFrame) -> DataFrame:
    """Links that connect the same vertices, most vertices being linked to one smaller vertex only.

    The smaller neighbours of a vertex are linked to the smallest of them
    instead. Vertices of a close group have the same few of these, so its links
    come down to about one for each vertex.
    """
    apart = edges.filter(F.col("src") != F.col("dst"))
    e = apart.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    e = e.join(e.groupBy("src").agg(F.min("dst").alias("_least")), "src")
    others = e.filter(F.col("dst") != F.col("_least")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return e.select("src", F.col("_least").alias("dst")).unionByName(others).distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    e = fewer_links(edges).checkpoint()
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every vertex that has an edge with its component's smallest vertex.

    ``edges`` has columns src and dst of one orderable type. Returns
    (vertex, label). Vertices without edges are not in the output.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    adj = _both_ways(edges).checkpoint()
    labels = adj.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("_m"))
    labels = labels.select("vertex", F.least("vertex", "_m").alias("label")).checkpoint()
    while True:
        # (1) smallest label among the neighbours
        nbr = adj.join(labels.withColumnRenamed("vertex", "dst"), on="dst").groupBy(
            F.col("src").alias("vertex")
        ).agg(F.min("label").alias("_nl"))
        lowered = labels.join(nbr, on="vertex").select("vertex", F.least("label", "_nl").alias("label"))
        # (2) pointer jump: take the label of the vertex named by the label
        hop = lowered.select(F.col("vertex").alias("label"), F.col("label").alias("_hop"))
        jumped = lowered.join(hop, on="label", how="left").select(
            "vertex", F.least("label", F.coalesce("_hop", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "_old"), on="vertex").filter(
            F.col("label") != F.col("_old")
        )
        if changed.isEmpty():
            return jumped
        labels = jumped
