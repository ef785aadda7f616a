"""Find connected components of members that are transitively connected by shared links.

The algorithm is randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). In each iteration, every node picks the lowest-hashing node among
itself and its neighbours as its leader, and the graph is contracted onto those leaders. The graph
shrinks by a constant factor per iteration regardless of topology, so even long chains converge in
a logarithmic number of iterations, and fully contracted components drop out immediately. No task
has to hold a whole component or a node's full adjacency list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgercheck.operators.joins import lookup
from ledgercheck.scratch import WorkingSpace, materialize, replace_materialized


def group_linked_members(links: DataFrame, member: str, link: str) -> DataFrame:
    """Map each ``member`` to a ``group_code``, the smallest member of its connected component.

    Members that share no link with another are excluded. Neither input column may be null.
    """
    # An edge from each member to its link's smallest member avoids generating all pairs.
    min_members = links.groupBy(link).agg(F.min(member).alias("low"))
    edges = lookup(
        links.select(link, F.col(member).alias("high")), min_members, link, "inner"
    )
    roots = find_connected_components(edges)
    group_codes = roots.groupBy("root").agg(F.min("node").alias("group_code"))
    return lookup(roots, group_codes, "root").select(
        F.col("node").alias(member), "group_code"
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` connected to another node to the ``root`` that identifies its component.

    Edge endpoints are in the ``low`` and ``high`` columns.
    """
    with WorkingSpace() as scratch:
        leader_mappings = []
        edges = materialize(_clean_edges(edges))
        while not edges.isEmpty():
            leader_mappings.append(
                materialize(_leaders(edges, seed=len(leader_mappings)))
            )
            edges = replace_materialized(
                edges, _clean_edges(_contract_edges(edges, leader_mappings[-1]))
            )

        roots = (leader_mappings.pop() if leader_mappings else edges).toDF(
            "node", "root"
        )
        for leaders in reversed(leader_mappings):
            roots = lookup(
                leaders, roots.withColumnRenamed("node", "leader"), "leader"
            ).select("node", F.coalesce("root", "leader").alias("root"))
        return scratch.keep(roots)


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.select("low", "high").filter("low <> high").distinct()


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("low", "high")
    ]
    return (
        edges.select(
            F.explode(F.array("low", "high")).alias("node"),
            F.least(*hashed_endpoints).alias("best"),
        )
        .groupBy("node")
        .agg(F.min("best")["node"].alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = lookup(
            edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, "inner"
        )
    leader_columns = ["low_leader", "high_leader"]
    return edges.select(
        F.least(*leader_columns).alias("low"), F.greatest(*leader_columns).alias("high")
    )
