"""Exact near-duplicate detection for embeddings using cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemarts.llm.components import (
    LINKS_SCHEMA,
    WeightedNodes,
    links_to_record_batch,
    summarise_links,
    with_components,
)
from lakemarts.llm.cover_tree import (
    NODE_DTYPE,
    DISTANCE_TOLERANCE,
    CoverTree,
    chord_distance,
    find_similar_pairs,
)
from lakemarts.llm.runtime import prepare_workers, shuffle_partitions, materialize
from lakemarts.operators.ordering import with_row_number

MIN_COSINE = 0.93
VECTORS_PER_TREE = 4096

_TREES_SCHEMA = (
    "space binary, tree long, centre array<double>, radius double,"
    " points binary, nodes binary, members binary, copies binary"
)
# Vectors are Z-ordered on a grid over their leading dimensions.
_GRID_AXES = 12
_GRID_BITS = 5
_ROOT_SALTS = 32


def with_cosine_components(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    within: str | None = "label",
    vectors_per_tree: int = VECTORS_PER_TREE,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept``, linking all pairs at ``min_cosine`` or above.

    Vectors are compared in double precision, and only if they have the same dimension and
    ``within`` value. They are deduplicated, sorted for locality and partitioned into cover trees
    of bounded size, regardless of group size. Tree pairs are pruned at the roots: a task traverses
    two trees only if their covering radii allow a match.

    A row with a null ``within``, or whose vector is null, empty, zero or contains a null or
    non-finite value, forms a singleton component. Duplicate rows are preserved and linked to each
    other. Rows with a null id are compared but never supply the component id. Existing columns
    with the output names are overwritten. Empty input produces empty output.
    """
    if not -1 <= min_cosine <= 1 or vectors_per_tree < 1:
        raise ValueError("a cosine lies between -1 and 1, and a tree needs a vector")
    prepare_workers(embeddings.sparkSession)
    values = F.col(vector).cast("array<double>")
    group = F.col(within) if within else F.lit(0)
    is_valid = (
        group.isNotNull()
        & F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(values, lambda x: x != 0)
    )
    digest = _digest(group, F.col(vector))
    distinct_vectors = materialize(
        embeddings.filter(is_valid)
        .select(
            F.col(vec_id).cast("long").alias("id"),
            digest.alias("digest"),
            _digest(group, F.size(values)).alias("space"),
            values.alias("vector"),
        )
        .groupBy("digest", "space")
        .agg(
            F.min("id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    classes = with_row_number(
        _with_z_order_cell(distinct_vectors), ["space", "cell", "digest"], "node"
    )
    links = _find_cosine_links(
        _build_cover_trees(classes, vectors_per_tree), min_cosine
    )
    components = with_components(
        classes.select("node", "digest", "first_id", "copies"), links
    )
    components = materialize(
        components.select(
            F.struct("digest", "n_links", "component_id").alias("__class")
        )
    )

    component_id = F.coalesce("__class.component_id", F.col(vec_id).cast("long"))
    output_columns = {
        "n_links": F.coalesce("__class.n_links", F.lit(0)),
        "component_id": component_id,
        "kept": F.col(vec_id).eqNullSafe(component_id),
    }
    joined = embeddings.drop("__class").join(
        components, digest == F.col("__class.digest"), "left"
    )
    return joined.withColumns(output_columns).drop("__class")


def _digest(group: Column, value: Column) -> Column:
    return F.unhex(
        F.md5(F.to_json(F.struct(group.alias("group"), value.alias("value"))))
    )


def _with_z_order_cell(vectors: DataFrame) -> DataFrame:
    """Add a Z-order index by interleaving the bits of the quantised leading coordinates."""
    midpoint = 2 ** (_GRID_BITS - 1)
    bucket_columns = {}
    bit_exprs = []
    for axis in range(_GRID_AXES):
        bucket = f"floor((coalesce(get(vector, {axis}), 0) / scale + 1) * {midpoint})"
        bucket_columns[f"step{axis}"] = F.expr(f"least({bucket}, {2 * midpoint - 1})")
        for bit in range(_GRID_BITS):
            bit_exprs.append(
                f"shiftleft(bigint(getbit(step{axis}, {bit})), {bit * _GRID_AXES + axis})"
            )
    scaled = vectors.withColumn(
        "scale", F.greatest(F.array_max("vector"), -F.array_min("vector"))
    )
    return scaled.withColumns(bucket_columns).select(
        *vectors.columns, F.expr("|".join(bit_exprs)).alias("cell")
    )


def _build_cover_trees(classes: DataFrame, vectors_per_tree: int) -> DataFrame:
    return materialize(
        classes.select("space", "node", "copies", "vector")
        .withColumn("run", F.expr(f"node DIV {vectors_per_tree}"))
        .repartition(shuffle_partitions(classes.sparkSession), "space", "run")
        .groupBy("space", "run")
        .applyInArrow(_build_tree, _TREES_SCHEMA)
    )


def _tree_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return candidate tree pairs, salting the join to spread a large ``space`` across tasks."""
    roots = trees.select("space", F.struct("tree", "centre", "radius"))
    left = roots.toDF("space", "a").withColumn(
        "salt", F.pmod(F.hash("a.tree"), _ROOT_SALTS)
    )
    right = roots.toDF("space", "b").withColumn(
        "salt", F.explode(F.lit([*range(_ROOT_SALTS)]))
    )
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda x, y: (x - y) * (x - y))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return (
        left.join(right, ["space", "salt"])
        .filter("a.tree <= b.tree")
        .filter(
            distance - F.col("a.radius") - F.col("b.radius")
            <= float(chord_distance(min_cosine)) + DISTANCE_TOLERANCE
        )
        .select(F.col("a.tree").alias("low"), F.col("b.tree").alias("high"))
    )


def _find_cosine_links(trees: DataFrame, min_cosine: float) -> DataFrame:
    tree_id = F.explode(F.array_distinct(F.array("low", "high")))
    return (
        trees.join(_tree_pairs(trees, min_cosine).withColumn("tree", tree_id), "tree")
        .repartition(shuffle_partitions(trees.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(lambda pair: _traverse_tree_pair(pair, min_cosine), LINKS_SCHEMA)
    )


def _build_tree(rows: pa.Table) -> pa.Table:
    points = rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    # Scaling by a power of two is exact and prevents overflow or underflow in the norm.
    points = np.ldexp(points, -np.frexp(np.abs(points).max(axis=1, keepdims=True))[1])
    tree, order = CoverTree.build(
        points / np.linalg.norm(points, axis=1, keepdims=True)
    )
    members = rows["node"].to_numpy()[order]
    row = {
        "space": rows["space"][0].as_py(),
        "tree": members.min(),
        "centre": tree.points[0],
        "radius": tree.nodes["radius"][0],
        "points": tree.points.tobytes(),
        "nodes": tree.nodes.tobytes(),
        "members": members.tobytes(),
        "copies": rows["copies"].to_numpy()[order].tobytes(),
    }
    return pa.Table.from_pylist([row])


def _traverse_tree_pair(pair: pa.Table, min_cosine: float) -> pa.Table:
    def unpack_tree(row: dict) -> tuple[CoverTree, WeightedNodes]:
        points = np.frombuffer(row["points"]).reshape(-1, len(row["centre"]))
        members = WeightedNodes(
            *(np.frombuffer(row[name], np.int64) for name in ("members", "copies"))
        )
        return CoverTree(points, np.frombuffer(row["nodes"], NODE_DTYPE)), members

    trees, members = zip(*map(unpack_tree, pair.to_pylist()))
    adjacency = find_similar_pairs(trees[0], trees[-1], min_cosine)
    return pa.Table.from_batches(
        [links_to_record_batch(summarise_links(adjacency, members[0], members[-1]))]
    )
