"""Stop identity groups: connected components of IDs and names that co-occur.

Nodes are stop keys (``id:<id>`` and ``name:<normalised name>``); a row with
both an ID and a name joins its two nodes.  Components are found by
iterative minimum-label propagation over DataFrames: each round every node
takes the least label among itself and its neighbours, until no label
changes.  Each round's labels are checkpointed to the shared checkpoint
folder, so lineage stays short and a lost executor only repeats one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopcounts.config import shared_dir
from stopcounts.functions import text


def identity_edges(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, undirected edges) per dataset from rows with stop_id / stop_name."""
    id_node = F.when(F.col("stop_id").isNotNull(), F.concat(F.lit("id:"), F.col("stop_id")))
    name_node = F.when(F.col("stop_name").isNotNull(), F.concat(F.lit("name:"), text.name_key(F.col("stop_name"))))
    pairs = rows.select("dataset_id", id_node.alias("a"), name_node.alias("b")).distinct()
    nodes = (
        pairs.select("dataset_id", F.col("a").alias("node"))
        .unionByName(pairs.select("dataset_id", F.col("b").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    both = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    edges = both.select("dataset_id", F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        both.select("dataset_id", F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return nodes, edges


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least node label of each node's component, per dataset.

    Runs until a round changes no label; the number of rounds grows with the
    component diameter, not with the data size.
    """
    spark = nodes.sparkSession
    shared_dir(spark)
    edges = edges.checkpoint()
    labels = nodes.select("dataset_id", "node", F.col("node").alias("label")).checkpoint()
    while True:
        offers = edges.join(
            labels.select("dataset_id", F.col("node").alias("src"), F.col("label").alias("offer")),
            ["dataset_id", "src"],
        ).select("dataset_id", F.col("dst").alias("node"), F.col("offer").alias("label"))
        new = (
            labels.unionByName(offers)
            .groupBy("dataset_id", "node")
            .agg(F.min("label").alias("label"))
            .checkpoint()
        )
        previous = labels.select("dataset_id", "node", F.col("label").alias("previous"))
        changed = new.join(previous, ["dataset_id", "node"]).where(F.col("label") != F.col("previous")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def stop_identity_groups(rows: DataFrame) -> DataFrame:
    """One row per dataset and stop key with its group's least key and size."""
    nodes, edges = identity_edges(rows)
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("dataset_id", "label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, ["dataset_id", "label"]).select(
        "dataset_id", F.col("node").alias("stop_key"), F.col("label").alias("group_key"), "group_size"
    )
