"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.relational import get_hot_key_salts, salted_join, settle

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each `node` in the materialized edge list (`a`, `b`) with its smallest reachable node, as `component`.

    Each contraction shrinks the graph by a constant factor in expectation, regardless of topology. Once at most
    `edges_per_task` edges remain, a single task labels the components in memory.
    """
    if edges.count() <= edges_per_task:
        labels = edges.repartition(1).mapInArrow(
            _label_components_in_memory, "node long, component long"
        )
        return settle(labels, "components")

    # Seed the hash with the edge count so that the node ordering changes between contraction rounds.
    random_priority = F.xxhash64("b", F.lit(edges.count()))
    endpoint_pairs = F.array(
        *(
            F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
            for a in "ab"
            for b in "ab"
        )
    )
    representatives = (
        edges.select(F.inline(endpoint_pairs))
        .groupBy(F.col("a").alias("node"))
        .agg(F.min_by("b", random_priority).alias("hub"))
    )
    degrees = settle(
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .groupBy("node")
        .count(),
        "degrees",
    )
    representatives = settle(representatives, "hubs")
    hot_key_salts = get_hot_key_salts(degrees, "node", "count")

    partially_mapped_edges = salted_join(
        edges, representatives.toDF("a", "hub_a"), ["a"], hot_key_salts, F.col("b")
    )
    mapped_edges = salted_join(
        partially_mapped_edges,
        representatives.toDF("b", "hub_b"),
        ["b"],
        hot_key_salts,
        F.col("a"),
    ).where("hub_a != hub_b")
    contracted_edges = mapped_edges.select(
        F.least("hub_a", "hub_b").alias("a"), F.greatest("hub_a", "hub_b").alias("b")
    ).distinct()
    contracted_components = connected_components(
        settle(contracted_edges, "links"), edges_per_task
    ).toDF("hub", "root")

    node_roots = salted_join(
        representatives,
        contracted_components,
        ["hub"],
        hot_key_salts,
        F.col("node"),
        "left",
    )
    node_roots = settle(
        node_roots.select("node", F.coalesce("root", "hub").alias("root")), "roots"
    )
    component_ids = settle(
        node_roots.groupBy("root").agg(
            F.min("node").alias("component"), F.count("*").alias("n")
        ),
        "names",
    )
    labelled_nodes = salted_join(
        node_roots,
        component_ids,
        ["root"],
        get_hot_key_salts(component_ids, "root", "n"),
        F.col("node"),
    )
    return settle(labelled_nodes.select("node", "component"), "components")


def _label_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoint_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoint_indices])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
