"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetwake.functions.columns import named_columns
from fleetwake.session import write_scratch_table

_PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with the representative node of its ``component``.

    Each pass merges every node into the lowest-hash node among itself and its neighbours. A new hash
    seed shrinks any graph by a constant fraction, so even a long chain converges in a logarithmic
    number of passes, each on fewer rows than the last. Each seed is reused for a few passes, because
    the representatives it selected become hubs and absorb their remaining neighbours immediately.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        adjacency_df = edges.selectExpr(
            "stack(4, a, a, a, b, b, b, b, a) AS (node, neighbour)"
        )
        representative_expr = f"min(struct(xxhash64(neighbour, {len(mappings) // _PASSES_PER_HASH}), neighbour)).neighbour"
        mapping_df = write_scratch_table(
            adjacency_df.groupBy("node").agg(
                *named_columns(component=representative_expr)
            )
        )
        mappings.append(mapping_df)
        edges = write_scratch_table(
            edges.join(mapping_df.toDF("a", "into_a"), "a")
            .join(mapping_df.toDF("b", "into_b"), "b")
            .filter("into_a != into_b")
            .selectExpr("least(into_a, into_b) AS a", "greatest(into_a, into_b) AS b")
            .distinct()
        )

    labels = mappings.pop()
    for mapping_df in reversed(mappings):
        joined_df = mapping_df.join(
            labels.toDF("component", "final"), "component", "left"
        )
        labels = joined_df.selectExpr("node", "coalesce(final, component) AS component")
    return labels
