"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is an aggregate and an equi-join, so a high-degree node is partially aggregated before the shuffle
and its skewed partition is split by adaptive query execution. Edges are materialised after every pair of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from barflow.llm.corpus import prepare_for_skew_join
from barflow.session import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to its component's smallest node, the ``root``. Roots get no row."""
    edges = edges.filter("a != b").select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialise(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialise(_small_star(_large_star(edges)))
    return edges


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        _min_root_per_node(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_root_per_node(edges), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) as node", "lowest as root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one edge."""
    endpoints = edges.selectExpr("posexplode(array(root, node)) as (has_root, node)")
    degrees = endpoints.groupBy("node").agg(
        F.max("has_root").alias("has_root"), count("*").alias("links")
    )
    return degrees.filter("has_root = 1 and links > 1").isEmpty()
