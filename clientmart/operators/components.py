"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never increases, and the number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from clientmart.functions.sql import aliased_columns
from clientmart.operators.joins import salted_lookup_join
from clientmart.runtime import materialize, create_scratch_folder
from clientmart.sources.files import Folder


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, parent, parent, node) AS (node, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Point each edge at its parent's smallest parent."""
    grandparents = (
        edges.groupBy("node")
        .agg(*aliased_columns(grandparent="min(parent)"))
        .toDF("parent", "grandparent")
    )
    joined = salted_lookup_join(edges, grandparents, "parent", salt_from="node")
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Point each node, and its other parents, at its smallest parent."""
    min_parents = edges.groupBy("node").agg(*aliased_columns(smallest="min(parent)"))
    joined = salted_lookup_join(edges, min_parents, "node", salt_from="parent")
    return joined.selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(*aliased_columns(degree="count(*)", parents="count_if(neighbour < node)"))
    )
    return degrees.where("parents > 0 AND degree > 1").count() == 0


def find_roots(edges: DataFrame, scratch_folder: Folder) -> DataFrame:
    """Return the ``root`` of every non-root node. Each edge must point from a ``node`` to a smaller ``parent``."""
    edges = materialize(edges, scratch_folder)
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), scratch_folder)), scratch_folder
        )
    return edges.toDF("node", "root")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Find the components of nodes connected directly or transitively by shared groups.

    ``memberships`` has the columns ``node`` and ``group``. The result maps each non-root ``node`` to its ``root``,
    the smallest node in its component. Each group contributes one edge per member, pointing to its smallest
    member, which avoids generating all pairs.
    """
    group_parents = (
        memberships.groupBy("group")
        .agg(*aliased_columns(parent="min(node)", size="count(*)"))
        .where("size > 1")
    )
    members = salted_lookup_join(
        memberships, group_parents, "group", salt_from="node", how="inner"
    )
    return find_roots(
        members.where("node > parent").select("node", "parent"),
        create_scratch_folder(memberships.sparkSession),
    )
