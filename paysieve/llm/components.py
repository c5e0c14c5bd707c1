"""Connected components via alternating small-star and large-star steps, implemented with joins and aggregations.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Edges always point from the larger node id
to the smaller. Adjacency lists are never collected: each step needs only the minimum neighbour, which Spark aggregates
map-side. The minima of the few high-degree nodes are broadcast, so their edges are never shuffled to a single task.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, when

from paysieve.operators.joins import skew_aware_lookup_join
from paysieve.workspace import stored


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest id reachable from it.

    The smallest node in each component has no output row. Edges with a null endpoint are ignored.
    """
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("component"),
    )
    edges = edges.where(col("node") != col("component"))
    steps = cycle([_small_star, _large_star])
    while True:
        edges = stored(edges.distinct(), "edges")
        centres = stored(_aggregate_neighbours(edges), "centres")
        if _is_star_forest(centres):
            return edges
        edges = next(steps)(edges, centres)


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    """Return each node as ``centre``, with its ``degree`` and the ``smallest`` id among itself and its neighbours."""
    endpoints = edges.select(
        explode(array("node", "component")).alias("centre"), "component"
    )
    return endpoints.groupBy("centre").agg(
        count("*").alias("degree"), F.min("component").alias("smallest")
    )


def _is_star_forest(centres: DataFrame) -> bool:
    """Check for convergence: every node with an outgoing edge has degree 1."""
    return centres.where(
        (col("smallest") < col("centre")) & (col("degree") > 1)
    ).isEmpty()


def _small_star(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = skew_aware_lookup_join(
        edges, centres.withColumnRenamed("centre", "node"), "node", "degree"
    )
    source_node = when(col("component") == col("smallest"), col("node")).otherwise(
        col("component")
    )
    return joined.select(source_node.alias("node"), col("smallest").alias("component"))


def _large_star(edges: DataFrame, centres: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined = skew_aware_lookup_join(
        edges, centres.withColumnRenamed("centre", "component"), "component", "degree"
    )
    return joined.select("node", col("smallest").alias("component"))
