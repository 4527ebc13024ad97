"""Label connected components with their minimum member ID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tickwarden.operators.components import connected_components
from tickwarden.operators.joins import lookup
from tickwarden.sources.scratch import materialize


def with_component_id(
    nodes: DataFrame, edges: DataFrame, *, node: str, member: str
) -> DataFrame:
    """Add ``component`` and ``component_id`` columns to ``nodes`` and materialize the result.

    ``component`` is the minimum ``node`` in the connected component, and ``component_id`` is the minimum ``member``.
    ``edges`` has two columns of node IDs. An isolated node forms its own component.
    """
    roots = connected_components(edges).toDF(node, "component")
    component_ids = materialize(
        roots.join(nodes, node)
        .groupBy("component")
        .agg(F.min(member).alias("component_id"))
    )
    labeled_nodes = nodes.join(
        lookup(roots, component_ids, ["component"], spread=node), node, "left"
    )
    singleton_defaults = {
        "component": coalesce("component", node),
        "component_id": coalesce("component_id", member),
    }
    return materialize(labeled_nodes.withColumns(singleton_defaults))
