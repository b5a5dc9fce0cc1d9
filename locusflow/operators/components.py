"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from pyspark.sql import DataFrame

from locusflow.runtime.frames import summarize
from locusflow.runtime.scratch import materialize


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    unique_edges = (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize(unique_edges, "links")


def _leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: whichever of itself and its neighbours has the lowest seeded hash."""
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS node)"
        for endpoint in "ab"
    )
    candidates = edges.selectExpr(
        f"least({a}, {b}) AS offer", "explode(array(a, b)) AS node"
    )
    return materialize(
        summarize(candidates, ["node"], component="min(offer).node"), "leaders"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with edge columns ``a`` and ``b``.

    Returns ``node`` and ``component``, an arbitrary representative node of its component. Nodes
    with no edge to another node are omitted.

    Each iteration merges every node into its leader, shrinking the graph by a constant fraction in
    expectation. Even a long chain therefore takes a logarithmic number of progressively cheaper
    iterations, and a high-degree node costs no more than a partial aggregation.
    """
    remaining_edges = _deduplicate_edges(edges)
    contractions = []
    while not remaining_edges.isEmpty():
        leaders = _leaders(remaining_edges, seed=len(contractions))
        contractions.append(leaders)
        remaining_edges = _deduplicate_edges(
            remaining_edges.join(
                leaders.selectExpr("node AS a", "component AS leader_a"), "a"
            )
            .join(leaders.selectExpr("node AS b", "component AS leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )

    if not contractions:
        return remaining_edges.selectExpr("a AS node", "b AS component")
    labels = contractions.pop()
    for leaders in reversed(contractions):
        component_mapping = labels.selectExpr(
            "node AS component", "component AS merged_into"
        )
        labels = leaders.join(component_mapping, "component", "left").selectExpr(
            "node", "coalesce(merged_into, component) AS component"
        )
    return labels
