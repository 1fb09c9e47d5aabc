"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkmart.functions.expressions import aliased_columns
from chalkmart.operators.lookup import Lookup
from chalkmart.sources.folders import checkpoint


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node of its `component`.

    Each iteration assigns every node to a nearby leader, chosen by a newly seeded hash, and
    contracts the graph to the edges between leaders. This removes a roughly constant fraction of
    the nodes, so even a long chain takes O(log n) iterations, each cheaper than the last.
    """
    leader_dfs = []
    edges_df = _materialize_sorted_edges(edges_df)
    for seed in count():
        leader_dfs.append(checkpoint(_elect_leaders(edges_df, seed)))
        edges_df = _materialize_sorted_edges(_contract_edges(edges_df, leader_dfs[-1]))
        if edges_df.isEmpty():
            break
    labels_df = leader_dfs.pop()
    for leaders_df in reversed(leader_dfs):
        label_lookup = Lookup(
            labels_df.selectExpr("node AS leader", "leader AS label"), ("leader",)
        )
        joined_df = label_lookup.join(leaders_df, "left")
        labels_df = checkpoint(
            joined_df.selectExpr("node", "coalesce(label, leader) AS leader")
        )
    return labels_df.withColumnRenamed("leader", "component")


def star_edges(members_df: DataFrame, key_col: str, node_col: str) -> DataFrame:
    """Connect nodes that share a key to that key's smallest node, avoiding all-pairs edges.

    `members_df` is scanned twice, so it should come from a checkpointed or stored table.
    """
    hubs_df = members_df.groupBy(key_col).agg(
        *aliased_columns(a=f"min({node_col})", last=f"max({node_col})")
    )
    joined_df = Lookup(
        checkpoint(hubs_df.filter("a < last").drop("last")), (key_col,)
    ).join(members_df)
    return joined_df.selectExpr("a", f"{node_col} AS b").filter("a <> b")


def _materialize_sorted_edges(edges_df: DataFrame) -> DataFrame:
    """Deduplicate, sort and checkpoint the undirected edges.

    Sorting by both endpoints co-locates related nodes but splits high-degree nodes across tasks.
    """
    deduped_df = edges_df.selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    ).distinct()
    return checkpoint(deduped_df.orderBy("a", "b"))


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash reachable within one edge batch.

    The candidates always include the node's neighbors, and usually its whole component.
    """

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = pa.concat_arrays([batch["a"], batch["b"]])
            hash_order = np.argsort(
                np.concatenate([batch["hash_a"], batch["hash_b"]]), kind="stable"
            )
            encoded = endpoints.take(hash_order).dictionary_encode()
            node_indices = np.empty(len(endpoints), dtype=np.int64)
            node_indices[hash_order] = encoded.indices
            a, b = np.split(node_indices, 2)
            root = np.arange(len(encoded.dictionary))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]
            nodes = encoded.dictionary
            yield pa.record_batch([nodes, nodes.take(root)], names=["node", "offer"])

    node_type = dict(edges_df.dtypes)["a"]
    hash_exprs = (
        f"xxhash64({seed}, {endpoint}) AS hash_{endpoint}" for endpoint in "ab"
    )
    candidates_df = edges_df.selectExpr("*", *hash_exprs).mapInArrow(
        find_local_leaders, f"node {node_type}, offer {node_type}"
    )
    leader_expr = f"min(struct(xxhash64({seed}, offer), offer)).offer"
    return candidates_df.groupBy("node").agg(*aliased_columns(leader=leader_expr))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    lookup = Lookup(leaders_df, ("node",))
    for endpoint in "ab":
        joined_df = lookup.join(edges_df.withColumnRenamed(endpoint, "node"))
        edges_df = joined_df.drop("node").withColumnRenamed("leader", endpoint)
    return edges_df.filter("a <> b")
