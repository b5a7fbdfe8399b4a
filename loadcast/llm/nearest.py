"""Approximate nearest neighbours by a forest of random-projection trees.

The trees are fitted on a bounded sample of the vectors and every vector is then filed under
one leaf of each tree.  A query walks all trees through one priority queue, most promising
branch first, and the vectors of the leaves it reaches are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadcast.session import ensure_checkpoint_dir


@dataclass
class Forest:
    """Split planes of all trees.  A child of 0 or more is a node, a negative one is leaf ``~child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    n_leaves: int


def fit_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int) -> Forest:
    """Split the sample at the median along the line through two of its points, until leaves are small."""
    rng = np.random.default_rng(seed)
    normals, offsets, children, leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal leaves
        if len(rows) > leaf_rows:
            a, b = sample[rng.choice(rows, 2, replace=False)]
            along = sample[rows] @ (a - b)
            cut = float(np.median(along))
            right = along > cut
            if right.any():
                node = len(normals)
                normals.append(a - b)
                offsets.append(cut)
                children.append([0, 0])
                children[node] = [grow(rows[~right]), grow(rows[right])]
                return node
        leaves += 1
        return ~(leaves - 1)

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    dim = sample.shape[1]
    return Forest(np.array(normals).reshape(-1, dim), np.array(offsets), np.array(children, int).reshape(-1, 2), roots, leaves)


def leaves_of(forest: Forest, vectors: np.ndarray) -> np.ndarray:
    """Leaf of every vector in every tree, shape (vectors, trees)."""
    out = np.empty((len(vectors), len(forest.roots)), int)
    for t, root in enumerate(forest.roots):
        at = np.full(len(vectors), root)
        while (rows := np.flatnonzero(at >= 0)).size:
            node = at[rows]
            right = np.einsum("ij,ij->i", vectors[rows], forest.normals[node]) > forest.offsets[node]
            at[rows] = forest.children[node, right.astype(int)]
        out[:, t] = ~at
    return out


def search_leaves(forest: Forest, vector: np.ndarray, visits: int) -> list[int]:
    """The ``visits`` most promising leaves over all trees, by the worst margin on the way to each."""
    margins = forest.normals @ vector - forest.offsets
    queue = [(-np.inf, root) for root in forest.roots]
    found: list[int] = []
    while queue and len(found) < visits:
        worst, node = heapq.heappop(queue)
        if node < 0:
            found.append(~node)
            continue
        for side, child in enumerate(forest.children[node]):
            margin = margins[node] if side else -margins[node]
            heapq.heappush(queue, (max(worst, -margin), int(child)))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _file(forest, blocks: int) -> Callable:
    """Index rows: one per vector and tree, dealt over ``blocks`` parts of its leaf."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaves_of(Forest(**forest.value), _unit(_matrix(batch.column("vector"))))
            rows = pa.array(np.repeat(np.arange(len(batch)), leaf.shape[1]))
            block = batch.column("root").to_numpy() % blocks
            filed = [pa.array(leaf.ravel()), pa.array(np.repeat(block, leaf.shape[1]))]
            yield pa.RecordBatch.from_arrays([*filed, *batch.take(rows).columns], ["leaf", "block", *batch.schema.names])

    return run


def _ask(forest, blocks: int, visits: int) -> Callable:
    """Query rows: one per leaf to visit and part of that leaf."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, vector in enumerate(_unit(_matrix(batch.column("vector")))):
                leaf = np.repeat(search_leaves(Forest(**forest.value), vector, visits), blocks)
                block = np.tile(np.arange(blocks), len(leaf) // blocks)
                row = batch.take(pa.array(np.full(len(leaf), i)))
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(block), *row.columns], ["leaf", "block", *batch.schema.names])

    return run


def _rank(keep: int) -> Callable:
    """Exact cosines of the queries and vectors that meet in one part of a leaf; the best of each query."""

    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        queries, vectors = queries.combine_chunks(), vectors.combine_chunks()
        schema = pa.schema([("query", pa.int64()), ("root", pa.int64()), ("ids", pa.list_(pa.int64())), ("score", pa.float64())])
        if not len(queries) or not len(vectors):
            return schema.empty_table()
        q, v = (_matrix(pa.concat_arrays(t["vector"].chunks)) for t in (queries, vectors))
        q_norm, v_norm = (np.sqrt((x * x).sum(axis=1)) for x in (q, v))
        rough = (q @ v.T) / v_norm
        # The product of matrices may round differently from block to block: take a few more and redo them one by one.
        near = np.argsort(-rough, axis=1)[:, : keep + 10]
        query = np.repeat(np.arange(len(q)), near.shape[1])
        near = near.ravel()
        score = (q[query] * v[near]).sum(axis=1) / (q_norm[query] * v_norm[near])
        hits = vectors.select(["root", "ids"]).take(pa.array(near))
        return pa.Table.from_arrays([queries["root"].take(pa.array(query)), hits["root"], hits["ids"], pa.array(score)], schema=schema)

    return run


def nearest_neighbours(
    table: DataFrame, is_query, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
    trees: int = 16, visits: int = 400, sample_rows: int = 20_000, leaf_rows: int = 64, block_rows: int = 4096, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows found for each row that ``is_query`` (a column) selects.

    Returns ``(query_id, rank, id_col, score)``: exact cosine in double precision, nearest first,
    ties to the smaller id, the query's own id left out.  Rows without an id and vectors that are
    null, empty, all zero or hold a null, NaN or infinity take no part; a shorter vector counts as
    padded with zeros; repeated rows count once.

    Equal vectors are searched as one, known by their ``k + 1`` smallest ids, so a vector shared
    by much of the table costs no more than another.  The forest is fitted on at most
    ``sample_rows`` vectors; all vectors are filed.  Leaves grow with the table and are therefore
    ranked in parts of about ``block_rows``.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")).where(F.col("id").isNotNull() & sound)
    dim = rows.agg(F.max(F.size("vector"))).first()[0]
    if dim is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    zero = F.lit(0).cast(rows.schema["vector"].dataType.elementType)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(zero, F.lit(dim) - F.size("vector"))))

    smallest = Window.partitionBy("vector").orderBy("id")
    distinct = (
        rows.select("id", "vector").withColumn("nth", F.dense_rank().over(smallest)).where(F.col("nth") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids"))
        .select(F.col("ids")[0].alias("root"), "ids", "vector").checkpoint()
    )
    asked = rows.where("asks").select("id", "vector").distinct().join(distinct.select("root", "vector"), "vector").select("id", "root").checkpoint()

    sample = distinct.orderBy(F.xxhash64("vector", F.lit(seed)), "root").limit(sample_rows).select("vector").toArrow().combine_chunks()
    fitted = fit_forest(_unit(_matrix(pa.concat_arrays(sample["vector"].chunks))), trees, leaf_rows, seed)
    forest = spark.sparkContext.broadcast(vars(fitted))
    blocks = -(-distinct.count() * trees // (fitted.n_leaves * block_rows))

    vector_type = distinct.schema["vector"].dataType.simpleString()
    filed = distinct.mapInArrow(_file(forest, blocks), f"leaf long, block long, root long, ids array<long>, vector {vector_type}")
    asking = distinct.join(asked.select("root").distinct(), "root", "left_semi").select("root", "vector")
    asking = asking.mapInArrow(_ask(forest, blocks, visits), f"leaf long, block long, root long, vector {vector_type}")
    hits = asking.groupBy("leaf", "block").cogroup(filed.groupBy("leaf", "block")).applyInArrow(_rank(k + 1), "query long, root long, ids array<long>, score double")

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = (
        hits.groupBy("query", "root").agg(F.first("ids").alias("ids"), F.first("score").alias("score"))
        .select("query", "score", F.explode("ids").alias("id"))
        .withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).select("query", "score", "id")
    )
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        asked.select(F.col("id").alias("query_id"), F.col("root").alias("query")).join(found, "query").where("id <> query_id")
        .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
