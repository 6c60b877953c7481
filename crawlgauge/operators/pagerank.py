"""PageRank (Brin and Page, 1998), computed for all crawl graphs at once.

In each iteration, a vertex's rank becomes ``reset * bias`` plus ``1 - reset`` times the weighted
ranks of its in-neighbours. The rank of sinks (vertices with no outgoing edges) isn't redistributed.
Final ranks are normalised so that each crawl's ranks sum to its vertex count.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from crawlgauge.operators.graph import (
    BY_CRAWL,
    short_vertex_key,
    vertex_key,
    vertices,
    with_weights,
)
from crawlgauge.operators.ordering import running_total
from crawlgauge.operators.skew import lookup, broadcast_join_stats
from crawlgauge.sources.workspace import materialize

RESET_PROBABILITY = 0.15
ITERATIONS = 10
ITERATIONS_PER_CHECKPOINT = 10

# Above this out-degree, a skew-aware join spreads a source's edges across tasks.
HUB_OUT_DEGREE = 100_000


@dataclass(frozen=True)
class ConvergenceResult:
    """Converged ``ranks``, with the iteration count and the final iteration's largest change."""

    ranks: DataFrame
    iterations: int
    last_change: float


def rank(
    edges: DataFrame,
    reset: float = RESET_PROBABILITY,
    iterations: int = ITERATIONS,
    *,
    by: Sequence[str] = BY_CRAWL,
    nodes: DataFrame | None = None,
    strength: str | None = None,
    mostly_sinks: bool = False,
) -> DataFrame:
    """Return the vertices with their ``pagerank`` after a fixed number of iterations.

    Args:
        edges: distinct edges, read several times. An existing ``weight`` column is used as is.
        nodes: the graph's vertices. Extra columns are preserved. An optional ``bias`` column
            sets the initial ranks and the reset distribution, instead of the default of 1.
        strength: the column used to weight each source's outgoing edges.
        mostly_sinks: optimise for graphs where most targets are sinks. Sinks don't affect other
            ranks, so edges into them are processed only in the last iteration. The result is
            unchanged.
    """
    graph = _TransitionGraph(edges, reset, by, nodes, strength)
    transitions = graph.without_sinks() if mostly_sinks else graph.transitions
    ranks = graph.start
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
        is_last = iteration == iterations - 1
        ranks = graph.step(ranks, graph.transitions if is_last else transitions)
    return graph.scaled(pagerank=ranks)


def rank_until_converged(
    edges: DataFrame,
    reset: float = RESET_PROBABILITY,
    tolerance: float = 1e-3,
    max_iterations: int = 1000,
) -> ConvergenceResult:
    """Iterate until every ``pagerank`` is within a relative ``tolerance`` of its limit.

    The result also includes ``early_pagerank``, the value after the default ten iterations. If no
    rank changes by more than ``c`` in an iteration, the relative error is at most ``c / reset``,
    and normalisation at most doubles it. The tolerance is therefore guaranteed, not estimated.
    """
    graph = _TransitionGraph(edges, reset, BY_CRAWL)
    ranks = graph.start
    for _ in range(ITERATIONS):
        ranks = graph.step(ranks)
    early_ranks = ranks = materialize(ranks)
    # Closed components (spider traps) converge slowest: their error is multiplied by exactly
    # +/-(1 - reset) per iteration. One relaxation step with each of these sizes cancels it.
    for step_size in (1 / (2 - reset), 1 / reset):
        ranks = graph.step(
            ranks, rank=graph.held + step_size * (graph.inflow - graph.held)
        )

    for iteration in range(ITERATIONS + 3, max_iterations + 1):
        if iteration % ITERATIONS_PER_CHECKPOINT:
            ranks = graph.step(ranks)
            continue
        ranks = materialize(
            graph.step(ranks, rank=graph.inflow, change=graph.inflow - graph.held)
        )
        max_change = ranks.agg(F.max(F.abs("change"))).first()[0] or 0.0
        if max_change / reset <= tolerance / (2 + tolerance):
            return ConvergenceResult(
                graph.scaled(pagerank=ranks, early_pagerank=early_ranks),
                iteration,
                max_change,
            )
    raise RuntimeError(f"the ranks have not settled after {max_iterations} iterations")


def with_bias(nodes: DataFrame, preference_col: str) -> DataFrame:
    """Normalise a non-negative ``preference_col`` to a ``bias`` with mean 1 per crawl.

    Nulls are treated as 0.
    """
    preferences = nodes.withColumn("bias", F.zeroifnull(preference_col)).drop(
        preference_col
    )
    return _normalise_by_mean(preferences, BY_CRAWL, ["bias"])


def assign_rank_levels(
    ranks: DataFrame, by: Sequence[str], gap: float = 1e-6
) -> DataFrame:
    """Group sorted ranks into numbered levels, starting a new level at each jump above ``gap``.

    Ranks are bucketed into bins of width ``gap``. Ranks in a bin share a level, and a bin can only
    extend the level of the bin directly below it, so joining adjacent bins avoids a full sort.
    """
    bins = ranks.groupBy(*by, F.floor(F.col("pagerank") / gap).alias("cell")).agg(
        F.min("pagerank").alias("low"),
        F.max("pagerank").alias("high"),
        F.count("*").alias("n"),
    )
    bins = materialize(bins)
    lower_bins = bins.select(
        *by, (F.col("cell") + 1).alias("cell"), F.col("high").alias("below")
    )
    is_new_level = F.coalesce(F.col("low") - F.col("below") > gap, F.lit(True)).cast(
        "int"
    )
    adjacent_bins = bins.join(lower_bins, [*by, "cell"], "left")
    return (
        running_total(adjacent_bins, by, ["cell"], is_new_level, "level")
        .groupBy(*by, "level")
        .agg(F.min("low").alias("pagerank"), F.sum("n").alias("n_vertices"))
    )


class _TransitionGraph:
    """A graph representation in which each iteration takes one join and one aggregation.

    Every vertex gets an extra self-transition that contributes only the reset term. This retains
    vertices with no incoming edges without joining back to a vertex table.
    """

    def __init__(
        self,
        edges: DataFrame,
        reset: float,
        by: Sequence[str],
        nodes: DataFrame | None = None,
        strength: str | None = None,
    ) -> None:
        if not 0 < reset <= 1:
            raise ValueError(f"reset must be above 0 and at most 1, not {reset}")
        nodes = vertices(edges, by) if nodes is None else nodes
        edges = (
            edges if "weight" in edges.columns else with_weights(edges, by, strength)
        )
        # 64-bit keys make iterations much faster but can collide across billions of vertices.
        # Fall back to the long keys only if there is a collision.
        for key_fn in (short_vertex_key, vertex_key):
            self._by = by
            self._nodes = nodes.withColumn("vertex", key_fn("id", by))
            links = edges.withColumns(
                {"vertex": key_fn("src", by), "target": key_fn("dst", by)}
            )
            self.transitions = materialize(_with_self_transitions(links, self._nodes))
            max_vertices_per_key, max_out_degree = _max_counts_per_key(self.transitions)
            if max_vertices_per_key <= 1:
                break
        self._has_hub = max_out_degree > HUB_OUT_DEGREE
        self.start = self.transitions.select(
            "vertex", F.col("bias").alias("rank")
        ).dropna()

        # A transition's contribution to its target's next rank (inflow) and current rank (held).
        is_self_transition = F.col("bias").isNotNull()
        current_rank = F.col("rank")
        edge_contribution = (1 - reset) * F.col("weight") * current_rank
        self.inflow = F.when(is_self_transition, reset * F.col("bias")).otherwise(
            edge_contribution
        )
        self.held = F.when(is_self_transition, current_rank).otherwise(0.0)

    def without_sinks(self) -> DataFrame:
        """Return the transitions whose target has outgoing edges."""
        sources = self.transitions.dropna(subset=["weight"]).select(
            F.col("vertex").alias("target")
        )
        return materialize(lookup(self.transitions, sources.distinct(), ["target"]))

    def step(
        self, ranks: DataFrame, transitions: DataFrame | None = None, **terms: Column
    ) -> DataFrame:
        """Sum ``terms`` over each vertex's incoming transitions. By default, compute its next rank.

        Spark shuffles the transitions once per checkpoint and reuses that shuffle. The ranks are
        co-partitioned, so each iteration shuffles only partially aggregated contributions. The
        ranks are the build side of a shuffle hash join, which avoids sorting the edges.
        """
        transitions = self.transitions if transitions is None else transitions
        if self._has_hub:
            joined = lookup(transitions, ranks, ["vertex"], "left")
        else:
            joined = transitions.join(ranks.hint("shuffle_hash"), "vertex", "left")
        sums = (
            F.sum(term).alias(name)
            for name, term in (terms or {"rank": self.inflow}).items()
        )
        return joined.groupBy(F.col("target").alias("vertex")).agg(*sums)

    def scaled(self, **named_ranks: DataFrame) -> DataFrame:
        """Return the vertices with a column for each rank set, normalised to mean 1 per graph."""
        nodes = self._nodes
        for name, ranks in named_ranks.items():
            renamed_ranks = ranks.select("vertex", F.col("rank").alias(name))
            nodes = nodes.join(renamed_ranks.hint("shuffle_hash"), "vertex")
        return _normalise_by_mean(nodes.drop("vertex"), self._by, list(named_ranks))


def _with_self_transitions(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Union ``(vertex, target, weight)`` links with per-vertex self-loops that hold ``bias``."""
    bias = F.col("bias") if "bias" in nodes.columns else F.lit(1.0).alias("bias")
    loops = nodes.select("vertex", F.col("vertex").alias("target"), bias)
    return links.select("vertex", "target", "weight").unionByName(
        loops, allowMissingColumns=True
    )


def _max_counts_per_key(transitions: DataFrame) -> Row:
    """Return the maximum vertex count and the maximum outgoing edge count for any key."""
    counts = transitions.groupBy("vertex").agg(
        F.count("bias").alias("n_vertices"), F.count("weight").alias("n_edges")
    )
    return counts.agg(
        F.zeroifnull(F.max("n_vertices")), F.zeroifnull(F.max("n_edges"))
    ).first()


def _normalise_by_mean(
    nodes: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Divide each column by its per-graph mean. If the mean is 0, all values become 1."""
    nodes = materialize(nodes)
    means = nodes.groupBy(*by).agg(
        F.struct(*(F.avg(c).alias(c) for c in columns)).alias("_mean")
    )
    normalised = {
        c: F.coalesce(F.try_divide(c, F.col("_mean")[c]), F.lit(1.0)) for c in columns
    }
    return broadcast_join_stats(nodes, means, by).withColumns(normalised).drop("_mean")
