"""Near-duplicate embeddings: all pairs of vectors whose cosine reaches a threshold.

Vectors of one direction and length lie in blocks. Each block is a cover tree: centres on nested levels whose radii
halve, every vector within reach of a centre. Two trees are searched together from the top; a pair
of nodes is dropped if even the nearest vectors that they can hold are too far apart. What is left are
single pairs, decided by their exact cosine.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm.components import connected_components, roots
from crawlstat.session import materialize

THRESHOLD = 0.9
BLOCK_ROWS = 4096
_RADII = (0.5, 0.25, 0.125)
#: Pairs of vectors compared at a time, and children of two nodes from which a matrix product pays.
_PAIRS = 1 << 20
_LARGE = 1 << 14


def cover(x: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of a cover tree over unit vectors, from the root down to single vectors.

    A level has the centres, how far the farthest vector below each is, and its children: their
    order and where those of each node start. Centres stay centres on all lower levels.
    """
    owner, centres, levels = np.zeros(len(x), np.int64), np.array([0]), []
    near = x.astype(np.float32)
    apart = np.sqrt(np.maximum(0, 2 - 2 * (near @ near.T)))
    for radius in (*_RADII, 0.0):
        below = owner.copy()
        if radius:
            new, far = list(centres), apart[np.arange(len(x)), owner]
            for i in np.flatnonzero(far > radius):
                if far[i] > radius:  # no centre of this level is near yet
                    new.append(i)
                    closer = (apart[i] < far) & (owner == owner[i])
                    far[closer], below[closer] = apart[i][closer], i
                    far[i], below[i] = 0, i
            new = np.array(new)
        else:
            new = np.arange(len(x))
            below = new
        node = np.searchsorted(np.sort(centres), owner[new])
        order = np.argsort(node, kind="stable")
        centres = np.sort(centres)
        reach = np.zeros(len(x))
        np.maximum.at(reach, owner, np.linalg.norm(x - x[owner], axis=1))
        levels.append((centres, reach[centres], new[order], np.searchsorted(node[order], np.arange(len(centres) + 1))))
        owner, centres = below, new
    return levels


def _near(x: np.ndarray, reach_x: np.ndarray, y: np.ndarray, reach_y: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes that may hold vectors within ``most`` of each other, by their centres' inner product.

    Single precision errs on the side of keeping a pair. Single vectors and wide nodes are compared
    apart, so that one limit for each row decides almost all pairs.
    """
    found = []
    for group in (np.flatnonzero(reach_y <= 0.05), np.flatnonzero(reach_y > 0.05)):
        if len(group):
            product = x @ y[group].T
            limit = 1 - (most + reach_x + reach_y[group].max()) ** 2 / 2 - 1e-5
            i, j = np.divmod(np.flatnonzero(product >= limit.astype(np.float32)[:, None]), len(group))
            keep = product[i, j] >= 1 - (most + reach_x[i] + reach_y[group[j]]) ** 2 / 2 - 1e-5
            found.append((i[keep], group[j[keep]]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def tree_pairs(x: np.ndarray, left: list, y: np.ndarray, right: list, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Arrays (i, j) of all pairs with cosine ``threshold`` or more, from vectors and their trees."""
    most = sqrt(max(0.0, 2 - 2 * threshold)) + 1e-6
    rough_x, rough_y = x.astype(np.float32), y.astype(np.float32)
    todo = [(0, np.array([0]), np.array([0]))]
    while todo:
        level, a, b = todo.pop()
        if level == len(left):
            cosine = np.einsum("nd,nd->n", x[a], y[b])
            keep = cosine >= threshold
            yield a[keep], b[keep]
            continue
        (_, _, child_a, at_a), (_, _, child_b, at_b) = left[level], right[level]
        if level + 1 < len(left):
            (below_a, reach_a, _, _), (below_b, reach_b, _, _) = left[level + 1], right[level + 1]
        else:  # single vectors
            below_a, below_b, reach_a, reach_b = np.arange(len(x)), np.arange(len(y)), np.zeros(len(x)), np.zeros(len(y))
        wide, deep = at_a[a + 1] - at_a[a], at_b[b + 1] - at_b[b]
        large = wide * deep > _LARGE
        for i, j in zip(a[large], b[large]):
            theirs = np.searchsorted(below_b, child_b[at_b[j] : at_b[j + 1]])
            for part in np.array_split(child_a[at_a[i] : at_a[i + 1]], -(-int(at_a[i + 1] - at_a[i]) * len(theirs) // _PAIRS)):
                mine = np.searchsorted(below_a, part)
                u, v = _near(rough_x[part], reach_a[mine], rough_y[below_b[theirs]], reach_b[theirs], most)
                todo.append((level + 1, mine[u], theirs[v]))
        # All pairs of small nodes at once, in runs of bounded size.
        a, b, wide, deep = a[~large], b[~large], wide[~large], deep[~large]
        run = np.cumsum(wide * deep) // _PAIRS
        for k in np.unique(run):
            i, j, n, m = (z[run == k] for z in (a, b, wide, deep))
            size = n * m
            at, m = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size), np.repeat(m, size)
            u = np.searchsorted(below_a, child_a[np.repeat(at_a[i], size) + at // m])
            v = np.searchsorted(below_b, child_b[np.repeat(at_b[j], size) + at % m])
            product = np.einsum("nd,nd->n", rough_x[below_a[u]], rough_y[below_b[v]])
            keep = product >= 1 - (most + reach_a[u] + reach_b[v]) ** 2 / 2 - 1e-5
            todo.append((level + 1, u[keep], v[keep]))


def _links(mine: tuple, theirs: tuple, same: bool, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vector, links, one vector that stands for those it reaches) between two blocks, or in one."""
    (ids, copies, x, left), (others, more, y, right) = mine, theirs
    nodes = np.concatenate([ids, others])
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for i, j in tree_pairs(_unit(x), left, _unit(y), right, threshold):
        if len(i):
            np.add.at(links, i, more[j])
            if not same:
                np.add.at(links, len(ids) + j, copies[i])
            i, j = np.concatenate([i, np.arange(len(nodes))]), np.concatenate([len(ids) + j, root])
            root = roots(len(nodes), i, j)
    if same:
        links[: len(ids)] -= 1  # itself; further copies are links
    keep = (links != 0) | (root != np.arange(len(nodes)))
    return nodes[keep], links[keep], nodes[root][keep]


def _distinct(rows: pa.Table) -> pa.Table:
    """One row for each key, with the smallest id and the number of copies."""
    rows = rows.append_column("row", pa.array(np.arange(len(rows))))
    found = rows.group_by("key").aggregate([("first", "min"), ("copies", "sum"), ("row", "min")])
    return pa.table({"key": found["key"], "first": found["first_min"], "copies": found["copies_sum"], "embedding": rows["embedding"].take(found["row_min"])})


def _unit(x: np.ndarray) -> np.ndarray:
    x = x.astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal vectors of a batch as one row, so that a very common vector is not sent to one task row by row."""
    for batch in batches:
        yield from _distinct(pa.Table.from_batches([batch])).combine_chunks().to_batches()


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for a partition: by length, its distinct vectors and their tree."""
    rows = None
    for batch in batches:
        more = pa.Table.from_batches([batch])
        rows = _distinct(more if rows is None else pa.concat_tables([rows, more]))
    if rows is None or not len(rows):
        return
    trees, length = {}, pc.list_value_length(rows["embedding"])
    for size in pc.unique(length).to_pylist():
        same = rows.filter(pc.equal(length, size))
        x = pc.list_flatten(same["embedding"]).to_numpy().reshape(-1, size)
        levels = [(a.astype(np.int32), reach, b.astype(np.int32), c.astype(np.int32)) for a, reach, b, c in cover(_unit(x))]
        trees[size] = same["first"].to_numpy(), same["copies"].to_numpy(), x, levels
    yield pa.RecordBatch.from_pydict({"tree": pa.array([pickle.dumps(trees)], pa.binary())})


def near_duplicates(vectors: DataFrame, threshold: float = THRESHOLD, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id): how many other vectors are linked to each, and its component.

    Vectors are linked if their cosine, in double precision, is ``threshold`` or more. The component is the
    smallest vec_id that a vector reaches. A vector that is null or zero or holds a null, NaN or
    infinite component is linked with nothing, nor are vectors of different lengths. Equal vectors
    are searched as one and counted as many.

    Each block of vectors is stored once; the tasks that compare two blocks read them from there, so the
    disk used grows with the vectors and not with the pairs of blocks.
    """
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False))) & F.exists("embedding", lambda v: v != 0)
    own = vectors.select("vec_id", F.when(usable, F.unhex(F.sha2(F.col("embedding").cast("string"), 256))).alias("key"), "embedding")
    blocks = own.agg(F.approx_count_distinct("key")).first()[0] // block_rows + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each vector within the task's pairs of blocks, and the smallest vector that it reaches there."""
        found = [(np.array([], np.int64),) * 3]
        for batch in batches:
            for same, mine, theirs in zip(*(batch[name] for name in ("same", "tree", "other_tree"))):
                trees, others = pickle.loads(mine.as_py()), pickle.loads(theirs.as_py())
                for size in trees.keys() & others.keys():
                    found.append(_links(trees[size], others[size], same.as_py(), threshold))
            first, links, root = (np.concatenate(x) for x in zip(*found))
            ids, at = np.unique(np.concatenate([first, root]), return_inverse=True)
            total = np.zeros(len(ids), np.int64)
            np.add.at(total, at[: len(first)], links)
            found = [(ids, total, ids[roots(len(ids), at[: len(first)], at[len(first) :])])]
        first, links, root = found[0]
        keep = (links != 0) | (root != first)
        yield pa.RecordBatch.from_pydict({"first": first[keep], "links": links[keep], "root": root[keep]})

    each = own.where("key is not null").select("key", F.col("vec_id").alias("first"), F.lit(1).cast("long").alias("copies"), "embedding")
    dealt = each.mapInArrow(_combine, each.schema).repartition(blocks, "key")
    planted = materialize(dealt.mapInArrow(_plant, "tree binary").withColumn("block", F.monotonically_increasing_id()))
    planted = planted.coalesce(min(blocks, max(12, blocks // 8)))
    other = planted.select(F.col("block").alias("other"), F.col("tree").alias("other_tree"))
    # Of the two orders of a pair a hash picks one, so that all tasks have pairs to compare.
    once = (F.col("block") == F.col("other")) | ((F.col("block") < F.col("other")) == (F.xxhash64(F.col("block") + F.col("other")) > 0))
    pairs = planted.hint("shuffle_replicate_nl").join(other, once).select((F.col("block") == F.col("other")).alias("same"), "tree", "other_tree")
    found = materialize(pairs.mapInArrow(search, "first long, links long, root long"))
    links = found.groupBy("first").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("first").alias("a"), F.col("root").alias("b")))
    ids = own.select("vec_id", "key")
    result = ids.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first"))
    result = result.join(links, "first", "left").join(component, F.col("first") == F.col("node"), "left")
    result = result.select("key", "links", F.coalesce("component", "first").alias("component_id"))
    return ids.join(result, "key", "left").select("vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector; one vector of each component is kept."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
