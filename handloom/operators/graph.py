"""Connected components, labelled with the smallest id they hold.

``components`` works on plain links. It alternates two steps until nothing changes: every node ties
its larger neighbours to the smallest node it can see, then ties itself and its smaller neighbours
to the smallest of them. Long chains fold up quickly, so the number of rounds grows with the
logarithm of the longest chain, and the number of links never grows. Each round is checkpointed in
the shared folder, so the lineage stays short.

``connected_components`` labels records that share key values (an email, a name and birthday). The
records of one key value are tied to the smallest of them rather than to each other, so a key value
shared by a third of all records adds one link per record, not one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from handloom.session import shared_folder


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an undirected link table with the smallest node of its component.

    Returns (node, component) with one row per node that has a link to another node; self-links and
    rows with a NULL end are ignored, repeated links count once.
    """
    shared_folder(links.sparkSession)
    a, b = F.col(left), F.col(right)
    ties = (links.filter(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
            .distinct().checkpoint())
    before = None
    while (now := _state(ties)) != before:
        before = now
        both = ties.selectExpr("hi AS node", "lo AS other").unionAll(ties.selectExpr("lo AS node", "hi AS other"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).selectExpr("node", "least(node, low) AS low")
        outward = both.filter("other > node").join(lowest, "node").selectExpr("other AS hi", "low AS lo")
        root = outward.groupBy("hi").agg(F.min("lo").alias("root"))
        inward = outward.join(root, "hi").filter("lo > root").selectExpr("lo AS hi", "root AS lo")
        ties = inward.unionAll(root.selectExpr("hi", "root AS lo")).distinct().checkpoint()
    roots = ties.select(F.col("lo").alias("node")).distinct()
    return ties.selectExpr("hi AS node", "lo AS component").unionAll(roots.selectExpr("node", "node AS component"))


def connected_components(memberships: DataFrame, node: str, group: str, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node id in its component.

    ``memberships`` holds (node, group) rows: a node belongs to a group key value. ``nodes``
    optionally lists every node (nodes in no group are their own component). Returns (node, label).
    """
    shared_folder(memberships.sparkSession)
    member = memberships.select(node, group).filter(F.col(group).isNotNull()).distinct().checkpoint()
    first = member.groupBy(group).agg(F.min(node).alias("_first"))
    labels = components(member.join(first, group), node, "_first").withColumnRenamed("node", "_node")
    everyone = (nodes.select(node) if nodes is not None else member.select(node)).distinct()
    return everyone.join(labels, everyone[node] == labels["_node"], "left").select(
        node, F.coalesce("component", node).alias("label"))
