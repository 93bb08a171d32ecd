"""Cluster near-duplicates into connected components."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from dayzero.operators.components import connected_components
from dayzero.operators.skew import with_group_min


def with_component_id(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each `node`'s connected component."""
    components_df = nodes.join(connected_components(edges), "node", "left")
    components_df = components_df.withColumn("root", coalesce("root", "node"))
    return with_group_min(components_df, "root", "first_id", "component_id").drop(
        "root"
    )
