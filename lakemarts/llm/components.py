"""Corpus-wide connected components, computed from the links found by individual tasks."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.runtime import materialize

# Distributed graph contraction continues until at most this many edges remain.
EDGES_PER_TASK = 1_000_000
# Per-task output: a node, its local component root and the number of links found for it.
LINKS_SCHEMA = "node long, root long, links long"

_CELLS_PER_STRIP = 1 << 20


@dataclass(frozen=True)
class WeightedNodes:
    """The nodes on one side of a comparison and the number of identical rows each represents."""

    nodes: np.ndarray
    copies: np.ndarray


def summarise_links(
    adjacency: np.ndarray, left: WeightedNodes, right: WeightedNodes
) -> np.ndarray:
    """Reduce an adjacency matrix to a row per :data:`LINKS_SCHEMA` field, a column per linked node.

    Connectivity and link counts are preserved, but a clique of n nodes produces n Spark rows
    instead of n^2. If ``left`` is ``right``, the matrix is symmetric and its diagonal is ignored.
    """
    is_self_join = left is right
    right_offset = 0 if is_self_join else len(left.nodes)
    nodes = left.nodes if is_self_join else np.concatenate([left.nodes, right.nodes])
    if is_self_join:
        np.fill_diagonal(adjacency, False)
    order = np.argsort(nodes)
    rank = np.argsort(order)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)
    batch_size = max(1, _CELLS_PER_STRIP // len(right.nodes))
    for start in range(0, len(left.nodes), batch_size):
        rows, columns = np.nonzero(adjacency[start : start + batch_size])
        rows += start
        np.add.at(link_counts, rows, right.copies[columns])
        if not is_self_join:
            np.add.at(link_counts, columns + right_offset, left.copies[rows])
        roots = _union_edges(roots, rank[rows], rank[columns + right_offset])
    return np.stack([nodes, nodes[order[roots[rank]]], link_counts])[:, link_counts > 0]


def links_to_record_batch(summary: np.ndarray) -> pa.RecordBatch:
    """Convert the result of :func:`summarise_links` to an Arrow record batch."""
    return pa.record_batch(
        list(map(np.ascontiguousarray, summary)), ["node", "root", "links"]
    )


def links_to_edges(links: DataFrame) -> DataFrame:
    """Convert :data:`LINKS_SCHEMA` rows to an edge list (a, b)."""
    return links.filter("node != root").select("root", "node").toDF("a", "b")


def with_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, ``n_links`` and the component ``root`` to classes of identical rows.

    ``classes`` has a unique ``node``, a row count ``copies`` and the minimum row id ``first_id``.
    The component id is the component's minimum ``first_id``. Exact duplicates count as links.
    """
    links = materialize(links)
    with_roots = materialize(
        classes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(find_connected_components(links_to_edges(links)), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    # Materializing forces a new shuffle, so Spark can split a join skewed by a giant component.
    component_ids = materialize(
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return (
        with_roots.join(component_ids, "root")
        .withColumn("n_links", n_links)
        .drop("links")
    )


def find_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, depth: int = 0
) -> DataFrame:
    """Return each ``node`` in the edge list (a, b) with the ``root`` of its connected component.

    Each node is assigned the lowest-ranked of itself and its neighbours as leader, and the
    contracted graph of leaders is then solved. The first round ranks by node id, which collapses
    cliques and stars immediately. Later rounds rank pseudo-randomly, which shrinks any graph by a
    constant factor per round.
    """

    def rank_endpoint(endpoint: str) -> Column:
        rank = F.xxhash64(endpoint, F.lit(depth)) if depth else F.col(endpoint)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    leaders = materialize(
        edges.withColumn("best", F.least(rank_endpoint("a"), rank_endpoint("b")))
        .select(F.explode(F.array("a", "b")).alias("node"), "best")
        .groupBy("node")
        .agg(F.min_by("best.node", "best.rank").alias("root"))
    )
    contracted_edges = materialize(
        edges.join(leaders.toDF("a", "x"), "a")
        .join(leaders.toDF("b", "y"), "b")
        .filter("x != y")
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )
    edge_count = contracted_edges.count()
    if not edge_count:
        return leaders
    if edge_count > edges_per_task:
        leader_roots = find_connected_components(
            contracted_edges, edges_per_task, depth + 1
        )
    else:
        leader_roots = contracted_edges.groupBy().applyInArrow(
            _find_local_components, "node long, root long"
        )
    joined = leaders.join(leader_roots.toDF("root", "top"), "root", "left")
    return joined.select("node", F.coalesce("top", "root").alias("root"))


def _find_local_components(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
    )
    roots = _union_edges(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.table({"node": nodes, "root": nodes[roots]})


def _union_edges(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorised union-find, mapping each node directly to the smallest node in its set."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
