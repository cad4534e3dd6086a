"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.joins import salted_left_join
from marketlens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two node columns, in either order. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.

    Large-star and small-star steps alternate until every component is a star around its smallest
    node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The edge count
    never grows, and each iteration roughly halves long chains. Each step salts a node's edges by
    their other endpoint, so a giant component is spread across all tasks instead of causing skew.
    """
    endpoints = edges.columns
    edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    edges = materialize(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _smallest_neighbour(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root")).toDF(node_alias, "smallest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = salted_left_join(
        edges, _smallest_neighbour(edges, "root"), ["root"], spread_by="node"
    )
    return joined.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_left_join(
        edges, _smallest_neighbour(edges, "node"), ["node"], spread_by="root"
    )
    return joined.select(node.alias("node"), F.col("smallest").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    nodes = edges.select(F.posexplode(F.array("root", "node")).alias("is_upper", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("n") > 1)).count() == 0
