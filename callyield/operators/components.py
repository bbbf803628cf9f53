"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.operators.lookup import Lookup
from callyield.storage.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node of the undirected bigint ``edges`` ``(a, b)``.

    Each iteration maps every node to the one with the lowest random rank among itself and its
    neighbours. This removes a constant fraction of the nodes regardless of topology, so even long
    chains converge in O(log n) iterations, each on a smaller graph and with fewer tasks.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = materialize(_normalise_edges(edges))
    mappings: list[Lookup] = []
    while num_edges := edges.count():
        num_partitions = max(parallelism, num_edges // EDGES_PER_TASK)
        targets = _lowest_ranked_neighbours(edges, seed=len(mappings))
        mappings.append(Lookup(targets.coalesce(num_partitions), ["node"], "degree"))
        edges = materialize(
            _contract_edges(edges, mappings[-1]).coalesce(num_partitions)
        )
    if not mappings:
        return edges.toDF("node", "component")

    members = mappings[0].table.selectExpr("node AS member", "target AS node")
    for mapping in mappings[1:]:
        members = mapping.join(members, "left").selectExpr(
            "member", "nvl(target, node) AS node"
        )
        if not mapping.is_small:
            members = materialize(members)
    return members.toDF("node", "component")


def _lowest_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(4, a, b, b, a, a, a, b, b) AS (node, neighbour)"
    )
    # For a fixed seed the hash of one bigint is a permutation, so ranks never tie.
    rank = F.xxhash64(F.lit(seed), "neighbour")
    return adjacency.groupBy("node").agg(
        F.min_by("neighbour", rank).alias("target"), F.count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, mapping: Lookup) -> DataFrame:
    for endpoint in ("a", "b"):
        joined = mapping.join(edges.withColumnRenamed(endpoint, "node"))
        edges = joined.drop("node", "degree").withColumnRenamed("target", endpoint)
    return _normalise_edges(edges)


def _normalise_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
