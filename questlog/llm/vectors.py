"""Near duplicates among embedding vectors, found with a forest of random-projection trees.

Each tree splits the space again and again at the median of a random direction. Vectors close to
a split go to both sides (spill), and several trees split differently, so that close vectors meet
in some leaf nearly always. Vectors are compared within leaves only, in double precision. Trees
are fitted on a bounded sample; every vector is indexed and compared.

The more vectors, the deeper the trees and the more links each of them loses. The number of trees
therefore follows from measured recall: a bounded set of vectors, some of them from the largest groups,
is compared with all others, and trees are added until enough of the links found meet in a leaf.

Equal vectors count as one with a weight. A pair that shares several leaves is counted in the
first of them only, so leaves can report numbers of links and connected groups instead of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from questlog.config import ensure_checkpoint_dir
from questlog.llm.components import connected_components

BLOCK = 1024
RANDOM_QUERIES, GROUP_QUERIES = 512, 128
_LINKS = "rep bigint, links bigint, root bigint"


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


class _Forest:
    """Trees as lists of nodes: (direction, low, high, left, right), or None for a leaf.

    A forest with more trees begins with those of a smaller one.
    """

    def __init__(self, sample: np.ndarray, trees: int, depth: int, spill: float, seed: int):
        self.trees = []
        rng = np.random.default_rng(seed)
        for _ in range(trees):
            nodes: list = []
            self._grow(nodes, sample, depth, spill, rng)
            self.trees.append(nodes)

    def _grow(self, nodes: list, rows: np.ndarray, depth: int, spill: float, rng) -> int:
        at = len(nodes)
        nodes.append(None)
        if depth and len(rows) >= 8:
            direction = rng.standard_normal(rows.shape[1])
            along = rows @ direction
            low, high = np.quantile(along, [0.5 - spill, 0.5 + spill])
            if low < high:
                left = self._grow(nodes, rows[along <= high], depth - 1, spill, rng)
                right = self._grow(nodes, rows[along >= low], depth - 1, spill, rng)
                nodes[at] = (direction, low, high, left, right)
        return at

    def leaves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for every leaf that holds a row; leaves are numbered across the trees."""
        found, base = [], 0
        for nodes in self.trees:
            waiting = [(0, np.arange(len(rows)))]
            while waiting:
                at, own = waiting.pop()
                if nodes[at] is None:
                    found.append((own, np.full(len(own), base + at)))
                    continue
                direction, low, high, left, right = nodes[at]
                along = rows[own] @ direction
                waiting += [(left, own[along <= high]), (right, own[along >= low])]
            base += len(nodes)
        rows_of, leaf = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((leaf, rows_of))
        return rows_of[order], leaf[order]


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 1))


def _assign(forest: _Forest):
    """A row for each leaf of each vector, with all its leaves in order."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, leaf = forest.leaves(_unit(_matrix(batch.column("vector"))))
            counts = np.bincount(rows, minlength=batch.num_rows)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            leaf = leaf.astype(np.int32)
            all_leaves = pa.ListArray.from_arrays(pa.array(offsets), pa.array(leaf))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaf), *(c.take(pa.array(rows)) for c in (*batch.columns, all_leaves))],
                ["leaf", *batch.schema.names, "leaves"],
            )

    return run


def _queries(sample: pa.Table, threshold: float) -> tuple[pa.Table, np.ndarray]:
    """Vectors to measure recall with, and which of them stand for the largest groups.

    The sample is in random order. Members of large groups are those with most links in a part of it.
    """
    part = sample.slice(0, 8 * BLOCK)
    vectors, labels = _unit(_matrix(part["vector"])), part["label_hash"].to_numpy()
    linked = (vectors[:BLOCK] @ vectors.T >= threshold) & (labels[:BLOCK, None] == labels)
    most = np.argsort(-linked.sum(1), kind="stable")[:GROUP_QUERIES]
    chosen = np.concatenate([np.arange(min(RANDOM_QUERIES, len(part))), most])
    return part.take(pa.array(chosen)), np.arange(len(chosen)) >= len(chosen) - len(most)


def _first_meetings(forest: _Forest, queries: pa.Table, large: np.ndarray, threshold: float):
    """Numbers of links of the queries by the first tree that has both ends in a leaf.

    `place` counts trees, and one more for links in no leaf; those of large groups follow the others.
    """
    vectors, trees = _unit(_matrix(queries["vector"])), len(forest.trees)
    labels, reps = queries["label_hash"].to_numpy(), queries["rep"].to_numpy()
    query, query_leaf = forest.leaves(vectors)
    ends = np.cumsum([len(nodes) for nodes in forest.trees])

    def run(batches):
        total = np.zeros(2 * (trees + 1), np.int64)
        for batch in batches:
            rows = _unit(_matrix(batch.column("vector"))) if batch.num_rows else np.empty((0, vectors.shape[1]))
            linked = (rows @ vectors.T >= threshold) & (batch.column("label_hash").to_numpy()[:, None] == labels)
            linked &= batch.column("rep").to_numpy()[:, None] != reps
            some = np.flatnonzero(linked.any(1))
            if not len(some):
                continue
            linked, copies = linked[some], batch.column("copies").to_numpy()[some]
            row, leaf = forest.leaves(rows[some])
            order = np.argsort(leaf, kind="stable")
            row, leaf = row[order], leaf[order]
            first = np.full(linked.shape, trees)
            for own in np.unique(query_leaf)[::-1]:
                inside = row[slice(*np.searchsorted(leaf, [own, own + 1]))]
                first[np.ix_(inside, query[query_leaf == own])] = np.searchsorted(ends, own, "right")
            a, b = np.nonzero(linked)
            np.add.at(total, first[a, b] + large[b] * (trees + 1), copies[a])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "links"])

    return run


def _fitted(own: DataFrame, sample: pa.Table, depth: int, trees: int, spill: float, seed: int, threshold: float, recall: float) -> _Forest:
    """A forest of at least `trees` trees that finds the share `recall` of links, in large groups too."""
    vectors = _unit(_matrix(sample["vector"]))
    forest = _Forest(vectors, trees, depth, spill, seed)
    if not depth:
        return forest
    queries, large = _queries(sample, threshold)
    while True:
        measured = own.mapInArrow(_first_meetings(forest, queries, large, threshold), "place bigint, links bigint")
        links = np.zeros(2 * (len(forest.trees) + 1))
        for place, n in measured.groupBy("place").agg(F.sum("links")).collect():
            links[place] = n
        links = links.reshape(2, -1)
        found = np.cumsum(links, 1)[:, :-1] >= recall * links.sum(1, keepdims=True)
        enough = np.flatnonzero(found.all(0)) + 1
        if len(enough):
            forest.trees = forest.trees[: max(trees, enough[0])]
            return forest
        forest = _Forest(vectors, 2 * len(forest.trees), depth, spill, seed)


def _joined_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Groups (each named by its smallest row) after joining those of rows a[i] and b[i]."""
    while True:
        x, y = roots[a], roots[b]
        open_ = x != y
        if not open_.any():
            return roots
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots != roots[roots]).any():
            roots = roots[roots]


def _compare(threshold: float):
    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        leaf, table = key[0].as_py(), table.sort_by("rep")
        vectors = _matrix(table["vector"])
        norms = np.sqrt((vectors * vectors).sum(1))
        reps, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        lists = table["leaves"].combine_chunks()
        member = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        other = lists.flatten().to_numpy()
        member, other = member[other < leaf], other[other < leaf]
        names, other = np.unique(other, return_inverse=True)
        earlier = np.zeros((len(lists), len(names) // 8 + 1), np.uint8)  # a bit for each leaf
        np.bitwise_or.at(earlier, (member, other // 8), (1 << other % 8).astype(np.uint8))
        links, roots = np.zeros(len(reps), np.int64), np.arange(len(reps))
        for low in range(0, len(reps), BLOCK):
            for left in range(0, low + 1, BLOCK):
                rows, columns = slice(low, low + BLOCK), slice(left, left + BLOCK)
                cosine = vectors[rows] @ vectors[columns].T / np.outer(norms[rows], norms[columns])
                a, b = np.nonzero(cosine >= threshold)
                a, b = a + low, b + left
                new = a > b
                a, b = a[new], b[new]
                for at in range(0, len(a), BLOCK * 16):
                    part = slice(at, at + BLOCK * 16)
                    met = (earlier[a[part]] & earlier[b[part]]).any(1)
                    x, y = a[part][~met], b[part][~met]
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    roots = _joined_roots(roots, x, y)
        some = np.flatnonzero(links)
        return pa.table({"rep": reps[some], "links": links[some], "root": reps[roots[some]]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    trees: int = 5,
    leaf_rows: int = 4000,
    spill: float = 0.12,
    sample_rows: int = 50_000,
    seed: int = 17,
    recall: float = 0.95,
) -> DataFrame:
    """Group vectors of equal label whose cosine similarity is at least `threshold`.

    Returns for each row its id, `n_links` (other rows linked with it), `component_id` (smallest id
    that links reach from it, its own included) and `kept` (whether that is its own). Rows whose
    label is null and vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing; so do vectors of different lengths with each other. Links are never wrong, but a
    few of those near the threshold may be missed. Repeated rows count as separate vectors. The
    trees are fitted on at most `sample_rows` vectors and split until leaves hold about `leaf_rows`
    of all vectors. There are at least `trees` of them, and as many more as it takes to find the share
    `recall` of the links, measured on a sample of vectors.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    good = (
        F.col("label").isNotNull()
        & F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("vector", lambda x: x != 0)
    )
    usable = rows.where(good)
    classes = (
        usable.groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
        .withColumn("width", F.size("vector")).checkpoint()
    )
    found = None
    for width, total in [tuple(r) for r in classes.groupBy("width").count().collect()]:
        own = classes.where(F.col("width") == width).withColumn("label_hash", F.xxhash64("label"))
        sample = own.orderBy(F.xxhash64("rep", F.lit(seed))).limit(sample_rows).select("vector", "rep", "label_hash").toArrow()
        depth = max(0, int(np.ceil(np.log2(total / leaf_rows))))
        forest = _fitted(own, sample, depth, trees, spill, seed, threshold, recall)
        spread = own.select("label", "rep", "copies", "vector").mapInArrow(
            _assign(forest),
            f"leaf int, label {rows.schema['label'].dataType.simpleString()}, rep bigint, "
            "copies bigint, vector array<double>, leaves array<int>",
        )
        part = spread.groupBy("leaf", "label").applyInArrow(_compare(threshold), _LINKS)
        found = part if found is None else found.union(part)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], _LINKS)
    found = found.checkpoint()
    groups = connected_components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = (
        classes.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
        .join(groups, F.col("rep") == F.col("node"), "left")
        .where("copies > 1 or links > 0")
        .select(
            "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
            F.coalesce("component", "rep").alias("component"), F.lit(True).alias("usable"),
        )
    )
    component = F.coalesce("component", "id")
    return (
        rows.withColumn("usable", F.coalesce(good, F.lit(False)))
        .join(known, ["label", "vector", "usable"], "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            component.alias("component_id"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
