"""Connected components by randomized contraction.

Each pass merges every node into the neighbour with the lowest hash. This removes a constant fraction of
the nodes regardless of graph topology, so a chain of length n takes about log n passes (Bögeholz, Brand
and Todor, "In-database connected component analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditloom.operators.skew import HotKeys, join_parents
from creditloom.runtime.scratch import Scratch, materialize

# After one pass, a hub has the lowest hash in its neighbourhood. Reusing the seed lets it absorb all its neighbours next.
_PASSES_PER_SEED = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the undirected graph with edges ``(a, b)``.

    Each component is identified by one of its nodes. Nodes missing from the result are singleton
    components. Contraction repeats until no edges remain. Each pass is checkpointed to shared storage,
    so losing an executor requires recomputing at most one pass.
    """
    with Scratch(edges.sparkSession, "contraction") as scratch:
        edges = scratch.keep(_normalize_edges(edges))
        mappings = []
        while not edges.isEmpty():
            mappings.append(
                scratch.keep(
                    _choose_representatives(
                        edges, seed=len(mappings) // _PASSES_PER_SEED
                    )
                )
            )
            edges = scratch.keep(_contract_edges(edges, mappings[-1]))
        labels = (mappings.pop() if mappings else edges).toDF("node", "component")
        for mapping in reversed(mappings):
            labelled = join_parents(
                mapping, [labels.toDF("host", "component")], ["host"], spread_by="node"
            )
            labels = labelled.select(
                "node", F.coalesce("component", "host").alias("component")
            )
            if mapping is not mappings[0]:
                labels = scratch.keep(labels)
        return materialize(labels, "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its representative (``host``): itself or a neighbour, whichever has the lowest hash."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(node_col, F.lit(seed))

    best_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), best_endpoint.alias("host")
    )
    return candidates.groupBy("node").agg(
        F.min_by("host", hash_node("host")).alias("host")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, dropping self-loops and duplicate edges."""

    def with_representative(
        df: DataFrame, endpoint: str, other_endpoint: str
    ) -> DataFrame:
        lookup = representatives.toDF(endpoint, f"host_{endpoint}")
        return join_parents(
            df,
            [lookup],
            [endpoint],
            spread_by=other_endpoint,
            hot_keys=lambda: HotKeys.find(edges, [endpoint]),
        )

    remapped = with_representative(with_representative(edges, "a", "b"), "b", "a")
    return _normalize_edges(remapped.select("host_a", "host_b").toDF("a", "b"))
