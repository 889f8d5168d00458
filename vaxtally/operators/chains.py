"""Resolve pointer chains to their terminal nodes by pointer jumping, in O(log length) steps."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, count_if, struct, when

from vaxtally.workspace import materialize


def resolve_chain_ends(edges: DataFrame, node_col: str, pointer_col: str) -> DataFrame:
    """Return each node's terminal node as ``chain_end`` and the distance to it as ``hops``.

    A chain ends at a node whose pointer is null or dangling. Both columns are null for nodes that
    lead into a cycle. Nodes must be unique and not null.

    Each iteration replaces a node's target with its target's target, doubling the distance covered.
    If any unresolved nodes lead to a terminal node, the nearest one resolves in the next iteration.
    So if an iteration resolves nothing, all remaining nodes lead into cycles.
    """
    nodes = edges.select(col(node_col).alias("_next"))
    is_terminal = col("_next").isNull()
    state, unresolved_count = _store(
        edges.join(nodes, col(pointer_col) == col("_next"), "left").select(
            node_col,
            coalesce("_next", node_col).alias("target"),
            (~is_terminal).cast("long").alias("hops"),
            is_terminal.alias("closed"),
        )
    )
    prev_unresolved_count = None
    while unresolved_count not in (0, prev_unresolved_count):
        prev_unresolved_count = unresolved_count
        state, unresolved_count = _store(_jump_pointers(state, node_col))

    return state.select(
        node_col,
        when(col("closed"), col("target")).alias("chain_end"),
        when(col("closed"), col("hops")).alias("hops"),
    )


def _jump_pointers(state: DataFrame, node_col: str) -> DataFrame:
    target_state = state.select(
        col(node_col).alias("target"),
        struct("target", "hops", "closed").alias("onward"),
    )
    updated = (
        state.where(~col("closed"))
        .join(target_state, "target")
        .select(
            node_col,
            "onward.target",
            (col("hops") + col("onward.hops")).alias("hops"),
            "onward.closed",
        )
    )
    return state.where("closed").unionByName(updated)


def _store(state: DataFrame) -> tuple[DataFrame, int]:
    """Materialize one iteration's state and count its unresolved nodes in the same pass."""
    observation = Observation()
    materialized = materialize(
        state.observe(observation, count_if(~col("closed")).alias("open")), "chains"
    )
    return materialized, observation.get["open"]
