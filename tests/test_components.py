import random

import pyarrow as pa

from ledgercheck.operators import components


def collect_components(spark, edges):
    members, keys = zip(*edges)
    edges_df = spark.createDataFrame(pa.table({"member": members, "link": keys}))
    return dict(components.group_linked_members(edges_df, "member", "link").collect())


def reference_components(edges):
    component_ids = {member: member for member, _ in edges}
    for member, key in edges:
        connected = {
            component_ids[neighbor]
            for neighbor, neighbor_key in edges
            if neighbor_key == key
        }
        component_ids = {
            node: min(connected) if label in connected else label
            for node, label in component_ids.items()
        }
    labels = list(component_ids.values())
    return {
        member: label
        for member, label in component_ids.items()
        if labels.count(label) > 1
    }


def test_components_match_reference_with_hot_key_and_duplicate_edges(
    spark, many_partitions
):
    randrange = random.Random(1).randrange
    edges = [(f"n{randrange(300)}", f"n{randrange(300)}") for _ in range(300)]
    edges += (
        [(f"n{randrange(300)}", "hub") for _ in range(40)] + edges[:20] + [("", "n1")]
    )
    assert collect_components(spark, edges) == reference_components(edges)


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    seeds, original_leaders = [], components._leaders

    def spy_on_leaders(edges, seed):
        seeds.append(seed)
        return original_leaders(edges, seed)

    monkeypatch.setattr(components, "_leaders", spy_on_leaders)
    chain_edges = [
        (f"{member:04}", f"{member + step}")
        for member in range(3000)
        for step in (0, 1)
    ]
    assert collect_components(spark, chain_edges) == {
        f"{member:04}": "0000" for member in range(3000)
    }
    assert len(seeds) <= 16
