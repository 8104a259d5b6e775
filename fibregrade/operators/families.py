"""Group providers that have ever shared a partner id into families.

Families are the connected components of the link graph. They are found by alternating the
large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). The edge count never grows, and paths shrink geometrically rather than one hop at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibregrade.functions.ids import normalize_id
from fibregrade.operators.combine import skew_safe_join
from fibregrade.operators.filters import drop_null_rows
from fibregrade.sources.scratch import IterationCheckpointer


def _min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent")).toDF(join_key, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    joined = skew_safe_join(edges, _min_parents(edges, "parent"), "parent", how="left")
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    parent = F.col("parent")
    min_parent = F.col("least")
    child = F.when(parent == min_parent, F.col("node")).otherwise(parent)
    joined = skew_safe_join(edges, _min_parents(edges, "node"), "node")
    return joined.select(child.alias("node"), min_parent.alias("parent")).distinct()


def _is_flat(edges: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("uses")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("uses") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (node, parent) edges with `parent < node` to one edge per node.

    Each edge points to the component's root, its minimum node. Roots have no row of their own.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.store(edges)
    while not _is_flat(edges):
        edges = checkpointer.store(_small_star(_large_star(edges)))
    return edges


def account_families(accounts: DataFrame) -> DataFrame:
    """Return each provider's family id (the minimum provider id) and family size.

    Both current and historical links are included.
    """
    links = (
        drop_null_rows(accounts, "csp_id")
        .select(normalize_id(F.col("csp_id")).alias("csp_id"), "partner_id")
        .distinct()
    )

    # Connect each partner's providers to their minimum id instead of building all pairwise edges.
    min_ids = links.groupBy("partner_id").agg(F.min("csp_id").alias("parent"))
    edges = skew_safe_join(links, min_ids, "partner_id").filter(
        F.col("parent") < F.col("csp_id")
    )
    roots = connected_components(edges.select(F.col("csp_id").alias("node"), "parent"))

    labelled = skew_safe_join(links, roots.toDF("csp_id", "root"), "csp_id", how="left")
    labelled = labelled.withColumn("family_id", F.coalesce("root", "csp_id"))
    sizes = labelled.groupBy("family_id").agg(
        F.count_distinct("csp_id").alias("providers"),
        F.count_distinct("partner_id").alias("partners"),
    )
    return skew_safe_join(
        labelled.select("csp_id", "family_id").distinct(), sizes, "family_id"
    )
