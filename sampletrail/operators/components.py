"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame

from sampletrail.functions.aggregates import summarize
from sampletrail.operators.joins import join_lookup
from sampletrail.operators.materialize import materialize_to_parquet


def link_by_shared_value(
    memberships: DataFrame, node_col: str, *value_cols: str
) -> DataFrame:
    """Return edges ``(a, b)`` linking nodes that share ``value_cols``, as one star per group rather than all pairs."""
    hubs = summarize(
        memberships, value_cols, a=f"min({node_col})", members="count(*)"
    ).filter("members > 1")
    return join_lookup(memberships, hubs, value_cols, "inner").selectExpr(
        "a", f"{node_col} AS b"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` that the edges ``(a, b)`` link to another node.

    A component's ID is one of its nodes. Each iteration merges every node into whichever of itself and its
    neighbours has the lowest hash. A new hash seed removes a constant fraction of the nodes regardless of
    topology, so even a long path takes O(log n) iterations, each on a smaller graph. Each seed is used twice,
    which collapses any star. Neighbours are aggregated, never collected, so high-degree nodes need no extra memory.
    """
    edges = materialize_to_parquet(_normalize_edges(edges))
    mappings = []
    for iteration in count():
        if mappings and edges.isEmpty():
            break
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) AS (node, other)"
        )
        component_expr = (
            f"min_by(other, struct(xxhash64({iteration // 2}, other), other))"
        )
        mappings.append(
            materialize_to_parquet(
                summarize(neighbours, ["node"], component=component_expr)
            )
        )
        edges = materialize_to_parquet(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    label_lookup = labels.selectExpr(f"node AS {column}", "component AS _new")
    return df.join(label_lookup, column, "left").selectExpr(
        *(
            f"coalesce(_new, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
