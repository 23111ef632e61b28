"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from airledger.operators.joins import skew_aware_join
from airledger.session import Materializer


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Assign a ``component`` to each ``node`` linked to another by an edge (``one``, ``other``).

    Each iteration merges every node into the node with the smallest hash among itself and its
    neighbours. Rehashing on each iteration shrinks any graph by a constant fraction on average, so
    even a long chain converges in a logarithmic number of iterations, and the edge count never
    grows (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each label
    is the ID of a node in the component.
    """
    mappings = []
    labels = edges.selectExpr("one AS node", "one AS component").limit(0)
    for step in count():
        edges = materializer(
            edges.filter("one != other")
            .selectExpr("least(one, other) AS one", "greatest(one, other) AS other")
            .distinct()
        )
        if edges.isEmpty():
            break
        endpoints = ", ".join(
            f"struct(xxhash64({col}, {step}), {col} AS id)" for col in edges.columns
        )
        mapping = (
            edges.selectExpr(
                "explode(array(one, other)) AS node", f"least({endpoints}) AS target"
            )
            .groupBy("node")
            .agg(expr("min(target).id AS component"))
        )
        mappings.append(mapping)
        edges = relabel(relabel(edges, "one", mapping), "other", mapping)
    for mapping in reversed(mappings):
        labels = relabel(mapping, "component", labels)
    return labels


def relabel(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``component``. Unlabelled nodes are unchanged."""
    lookup = labels.selectExpr(f"node AS {column}", "component AS _label")
    joined = skew_aware_join(rows, lookup, [column], "left")
    return joined.withColumn(column, coalesce("_label", column)).drop("_label")
