"""Connected components by iterative graph contraction."""

from itertools import count

from pyspark.sql import DataFrame

from tiffin.operators.grouping import summarize
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another by a ``source``/``target`` edge.

    The component ID is an arbitrary node of the component. Each iteration maps every node to a
    representative, the minimum of itself and its neighbours, and contracts the graph onto those
    representatives. The first iteration ranks targets first, which immediately collapses a star whose
    edges point at its centre. Later iterations rank by a fresh hash, which removes a constant fraction of
    the nodes on average, even along a chain, so the iteration count is logarithmic in the size of the
    largest component (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    A high-degree node costs one partial aggregate, and each iteration is materialized.
    """
    graph = materialize(
        edges.where("source != target").select("source", "target"), "links"
    )
    mappings = []
    for iteration in count():
        target_rank, source_rank = (
            (f"xxhash64({iteration}, target)", f"xxhash64({iteration}, source)")
            if iteration
            else (0, 1)
        )
        min_endpoint = f"least(struct({target_rank} AS rank, target AS near), struct({source_rank} AS rank, source AS near))"
        candidates = graph.selectExpr(
            "explode(array(source, target)) AS node", f"{min_endpoint} AS lesser_end"
        )
        mapping = materialize(
            summarize(candidates, ["node"], component="min(lesser_end).near"), "moves"
        )
        mappings.append(mapping)
        for side in ("source", "target"):
            graph = (
                graph.join(mapping.withColumnRenamed("node", side), side)
                .drop(side)
                .withColumnRenamed("component", side)
            )
        graph = materialize(_normalize_edges(graph), "links")
        if graph.isEmpty():
            break
    components = mappings.pop()
    for mapping in reversed(mappings):
        labels = components.selectExpr("node AS component", "component AS final")
        components = lookup_join(mapping, labels, ["component"]).selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.where("source != target").selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return ordered.distinct()
