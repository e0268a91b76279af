"""Connected components over an edge list, used to cluster similar pairs."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches, rebatch_by_key
from tillwork.llm.frames import store

EDGE_SCHEMA = "item long, parent long"

_EDGES_PER_BATCH = 500_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    is_child = root != np.arange(len(nodes))
    return nodes[is_child], nodes[root[is_child]]


def _contract_edges(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "item", _EDGES_PER_BATCH):
        star_edges = to_star_edges(edges["item"].to_numpy(), edges["parent"].to_numpy())
        yield pa.record_batch(list(star_edges), ["item", "parent"])


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``item`` in ``edges_df`` with its ``root``, the smallest item in its component.

    Each iteration partitions the edges by item, contracts them within each task and repoints them
    to their smallest grandparent, until every component is a star. Edges are only grouped by their
    larger endpoint, so a high-degree root does not cause skew.
    """
    endpoint_cols = ("item", "parent")
    edges_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("item"),
        F.least(*endpoint_cols).alias("parent"),
    )
    while True:
        partitioned_df = edges_df.repartition("item").sortWithinPartitions("item")
        edges_df = store(
            map_batches(partitioned_df, _contract_edges, EDGE_SCHEMA), "links"
        )
        parents_df = edges_df.select(
            F.col("parent").alias("item"), F.lit(None).alias("parent")
        )
        unconverged_df = store(
            edges_df.unionByName(parents_df)
            .groupBy("item")
            .agg(F.min("parent").alias("above"), F.count("*").alias("mentions"))
            .filter(F.col("above").isNotNull() & (F.col("mentions") > 1))
            .select(F.col("item").alias("parent"), "above"),
            "unsettled",
        )
        if unconverged_df.isEmpty():
            roots_df = edges_df.select("parent").distinct().select("parent", "parent")
            return edges_df.union(roots_df).toDF("item", "root")
        edges_df = edges_df.join(unconverged_df, "parent", "left")
        edges_df = edges_df.select(
            "item", F.coalesce("above", "parent").alias("parent")
        )


def with_component_min(
    items_df: DataFrame, edges_df: DataFrame, value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its minimum over each item's connected component."""
    components_df = store(
        items_df.select("item", value_col).join(connected_components(edges_df), "item"),
        "linked",
    )
    root_min_df = store(
        components_df.groupBy("root").agg(F.min(value_col).alias("minimum")), "minima"
    )
    item_min_df = components_df.join(root_min_df, "root").select("item", "minimum")
    merged_df = items_df.join(item_min_df, "item", "left").withColumn(
        value_col, F.coalesce("minimum", value_col)
    )
    return merged_df.drop("minimum")
