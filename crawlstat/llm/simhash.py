"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Fingerprints within ``distance`` bits agree in all but ``distance`` of their 8 bytes. Spark brings
together fingerprints that agree in such a set of bytes; as they are distinct, a group can't hold
more than 256 to the power of ``distance``, whatever the corpus. In a group, fingerprints are sorted by Gray
rank, so that neighbours share most bits. Runs of them form nodes, runs of nodes form the next
level, and each node keeps the bits that all below it share. Pairs of nodes are followed from the top,
and whole pairs of groups are pruned once the shared bits alone differ too often.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import words
from crawlstat.llm.components import connected_components, roots
from crawlstat.session import materialize

SHINGLE = 3
DISTANCE = 2
SEED = 42
_FAN = 8


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words."""
    split = (text or "").encode().translate(words.LOWER).split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    last = ends[shingle - 1 :] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], np.uint64)
    octets = hashes.view(np.uint8).reshape(-1, 8)
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ bits for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(text: str, shingle: int = SHINGLE):
    """Column of fingerprints as signed 64-bit integers."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    return of(F.col(text))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the order in which neighbours differ by one bit."""
    for k in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(k))
    return codes


def close_pairs(codes: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions in one group whose codes differ in at most ``distance`` bits."""
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    # From single fingerprints up: what all below a node share (mask, bits), and its first child.
    levels = [(~np.zeros_like(codes), codes, None)]
    while len(np.unique(group)) < len(group):
        mask, bits, _ = levels[-1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        first = np.flatnonzero(place % _FAN == 0)
        ones = np.bitwise_and.reduceat(bits & mask, first)
        zeros = np.bitwise_and.reduceat(~bits & mask, first)
        levels.append((ones | zeros, ones, np.append(first, len(group))))
        group = group[first]
    a = b = np.arange(len(group))
    for (mask, bits, _), (_, _, child) in zip(levels[-2::-1], levels[:0:-1]):
        wide, deep = child[a + 1] - child[a], child[b + 1] - child[b]
        size = wide * deep
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        a, b, deep = np.repeat(child[a], size), np.repeat(child[b], size), np.repeat(deep, size)
        a, b = a + at // deep, b + at % deep
        differ = np.bitwise_count((bits[a] ^ bits[b]) & mask[a] & mask[b])
        keep = (a <= b) & (differ <= distance)
        a, b = a[keep], b[keep]
    return order[a[a < b]], order[b[a < b]]


def linked_fingerprints(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect the same ``fingerprint`` values as all pairs within ``distance`` bits."""
    masks = [sum(0xFF << 8 * k for k in range(8) if k not in free) for free in combinations(range(8), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("kind"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("agreed")) for i, m in enumerate(signed)))
    alike = (
        codes.select("fingerprint").distinct().select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key.kind", "key.agreed").agg(F.collect_list("fingerprint").alias("members")).where("size(members) > 1")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            codes = members.flatten().to_numpy(zero_copy_only=False)
            group = np.repeat(np.arange(len(members)), members.value_lengths().to_numpy(zero_copy_only=False))
            root = roots(len(codes), *close_pairs(codes.view(np.uint64), group, distance))
            link = np.flatnonzero(root != np.arange(len(codes)))
            yield pa.RecordBatch.from_pydict({"a": codes[link], "b": codes[root[link]]})

    return alike.select("members").mapInArrow(search, "a long, b long").distinct()


def _members(first: DataFrame, distance: int) -> DataFrame:
    """(fingerprint, first, component) from distinct fingerprints; the component is its smallest fingerprint."""
    component = connected_components(linked_fingerprints(first, distance))
    return first.join(component, first.fingerprint == component.node, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )


def near_duplicates(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints within ``distance`` bits.

    The component is the smallest doc_id that a document reaches over such links, its own included.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. A text of fewer
    than ``shingle`` words is one shingle. Repeated rows stay; rows without id are left out of the
    minimum, and a component of only such rows has a null id.
    """
    own = documents.select("doc_id", fingerprints("text", shingle).alias("fingerprint"))
    own = materialize(own)
    member = _members(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), distance)
    smallest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    return own.join(member.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def one_of_each(documents: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row of each group of near copies: the smallest doc_id, and of rows that share it the smallest hash.

    Groups are told apart by their texts alone, so groups without ids or with the same id each keep a
    row. Rows without id come last.
    """
    # Two hashes of the whole row, so that different rows without id don't meet by chance.
    rest = [c for c in documents.columns if c != "doc_id"]
    place = F.struct(F.isnull("doc_id").alias("missing"), F.coalesce("doc_id", F.lit(0)).alias("id"), *(F.xxhash64(F.lit(k), *rest).alias(f"hash{k}") for k in (0, 1)))
    placed = documents.withColumn("_place", place)
    own = materialize(placed.select("_place", fingerprints("text", shingle).alias("fingerprint")))
    member = _members(own.groupBy("fingerprint").agg(F.min("_place").alias("first")), distance)
    kept = member.groupBy("component").agg(F.min("first").alias("_place")).select("_place")
    return placed.join(kept, "_place", "left_semi").dropDuplicates(["_place"]).drop("_place")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
