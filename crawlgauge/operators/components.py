"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration labels every vertex with the minimum pseudo-random key in its neighbourhood and
merges vertices with the same label. The graph shrinks by a constant factor in expectation
regardless of its shape, so even a long chain needs only a logarithmic number of iterations.

As in a partial aggregation, each task first replaces its edges with star graphs that connect the
same vertices. This reduces shuffle size and avoids most iterations. The partition count decreases
as the graph shrinks, and the algorithm stops after the first single-partition iteration.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlgauge.operators.graph import digest, vertex_key, vertices
from crawlgauge.operators.skew import lookup
from crawlgauge.sources.workspace import materialize

# Target number of edges per task, which bounds task memory.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(crawl, id, component, component_size)``, treating edges as undirected.

    A component is identified by its minimum vertex id. Reads ``edges`` twice.
    """
    labels = component_labels(edges.select(vertex_key("src"), vertex_key("dst")))
    members = vertices(edges).withColumn("group", vertex_key("id"))
    members = materialize(relabel(members, "group", labels))
    components = members.groupBy("group").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return lookup(members, components, ["group"]).drop("group")


def component_labels(pairs: DataFrame) -> DataFrame:
    """Return ``(vertex, label)`` for edges given as two columns of pseudo-random binary keys.

    Connected vertices share a label. Vertices that have only self-loops are omitted.
    """
    pairs = pairs.toDF("hub", "tip")
    mappings = []
    n_partitions = None
    while n_partitions != 1:
        edges = materialize(pairs.filter(F.col("hub") != F.col("tip")).distinct())
        n_partitions = max(math.ceil(edges.count() / EDGES_PER_TASK), 1)
        partitioned = edges.repartition(n_partitions)
        stars = materialize(
            partitioned.mapInArrow(_to_star_edges, "hub binary, tip binary")
        )
        mappings.append(_assign_min_labels(stars))
        pairs = relabel(relabel(stars, "hub", mappings[-1]), "tip", mappings[-1])

    # Later iterations have fewer vertices, so composing the mappings in reverse is cheapest.
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = relabel(mappings[-1], "label", last_mapping)
    return mappings[0]


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the vertices in ``column`` with their labels, leaving unlabelled ones unchanged."""
    labels = labels.select(
        F.col("vertex").alias(column), F.col("label").alias("_label")
    )
    labelled = lookup(df, labels, [column], "left")
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite each component within a partition as a star with its minimum key as the ``hub``."""
    if batch_list := list(batches):
        endpoints = pa.concat_arrays(
            [batch[col] for col in ("hub", "tip") for batch in batch_list]
        )
        keys = pc.unique(endpoints).sort()
        pairs = pc.index_in(endpoints, keys).to_numpy().reshape(2, -1)
        root = np.arange(len(keys))
        while np.any(root[pairs[0]] != root[pairs[1]]):
            np.minimum.at(root, root[pairs].max(axis=0), root[pairs].min(axis=0))
            while np.any(root != root[root]):
                root = root[root]
        leaves = np.flatnonzero(root != np.arange(len(keys)))
        yield pa.record_batch(
            {"hub": keys.take(root[leaves]), "tip": keys.take(leaves)}
        )


def _assign_min_labels(stars: DataFrame) -> DataFrame:
    """Return ``(vertex, label)``, hashing the minimum key to re-randomise the next iteration."""
    endpoints = stars.select("hub", F.explode(F.array("hub", "tip")).alias("vertex"))
    return materialize(
        endpoints.groupBy("vertex").agg(digest(F.min("hub")).alias("label"))
    )
