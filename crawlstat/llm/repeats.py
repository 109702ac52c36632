"""Remove passages that already stand in an earlier document.

A passage repeats if ``window`` consecutive words also start in a document with a smaller id.
Every document is cut into fixed blocks, short enough that each window covers a whole one
wherever it starts. The blocks are indexed and probed with every rolling run of words of the same
length. Only around a hit, on both sides, are whole windows compared; windows that stand earlier
are merged, which extends each hit to the longest exact repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import exchange, words

WINDOW = 13
_LAST = np.iinfo(np.int64).max


def _runs(hashes: np.ndarray, left: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all runs of ``n`` words that stay within their text."""
    at = np.flatnonzero(left >= n)
    out = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(words.powers(0xA24BAED4963EE407, n + 1)[1:]):
        out += hashes[at + k] * factor
    return at, words.mix(out)


class _Shard:
    """Word hashes of a shard, the document of each word, its place there and the words left from it."""

    def __init__(self, docs: pa.Table):
        parts = [words.split(texts) for _, texts in words.slices(docs["text"])]
        self.hashes = np.concatenate([np.zeros(0, np.uint64), *(h for h, _ in parts)])
        self.counts = np.concatenate([np.zeros(0, np.int64), *(n for _, n in parts)])
        self.ids = np.array([_LAST if i is None else i for i in docs["doc_id"].to_pylist()], np.int64)
        self.doc = np.repeat(np.arange(len(self.counts)), self.counts)
        self.ends = np.cumsum(self.counts)
        self.place = np.arange(len(self.hashes)) - (self.ends - self.counts)[self.doc]
        self.left = self.counts[self.doc] - self.place


def _sorted(docs: pa.Table) -> pa.Table:
    """The same order of rows in every pass."""
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def repeated_passages(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each document its number of words, the repeated passages and the text that is left.

    Returns doc_id, n_words, repeats (array of first word and word after the last) and kept (the
    other words, joined by one space). Words are separated by ASCII white space. Windows are
    compared as they stand in the input, not in what is left. A null or empty text has no words. A
    null id counts as later than all others, and rows that share an id do not repeat each other.
    Columns other than doc_id and text are ignored.
    """
    block = (window + 1) // 2
    docs, buckets = exchange.shard(documents)

    def rolling(s: _Shard) -> tuple[np.ndarray, ...]:
        at, keys = _runs(s.hashes, np.where(s.counts[s.doc] >= window, s.left, 0), block)
        order, first, run = exchange.groups(keys)
        return at, keys, order, first, run

    def ask_blocks(docs: pa.Table) -> pa.Table:
        """A run is marked 1 if it stands at the start of a fixed block and 2 if two documents have it."""
        s = _Shard(docs := _sorted(docs))
        at, keys, order, first, _ = rolling(s)
        doc, fixed = s.ids[s.doc[at]][order], (s.place[at] % block == 0)[order]
        if not len(at):
            return exchange.requests(0, keys, np.zeros(0, np.uint8), buckets)
        mark = np.maximum.reduceat(fixed, first) + 2 * (np.minimum.reduceat(doc, first) != np.maximum.reduceat(doc, first))
        return exchange.requests(docs["shard"][0].as_py(), keys[order][first], mark.astype(np.uint8), buckets, 5)

    def find_blocks(asked: pa.Table) -> pa.Table:
        keys, mark, bounds = exchange.received(asked, np.uint8, 5)
        order, first, run = exchange.groups(keys)
        either = np.bitwise_or.reduceat(mark[order], first)
        many = (either & 2 > 0) | (np.diff([*first, len(keys)]) > 1)
        return exchange.replies(asked, ((either & 1 > 0) & many)[run], bounds)

    def candidates(s: _Shard, hits: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Windows that hold a run found among another document's blocks."""
        at, _, _, _, run = rolling(s)
        near = np.zeros(len(s.hashes) + 1, np.int64)
        near[at + 1] = exchange.answers(hits, bool)[run]
        near = np.cumsum(near)
        whole = np.flatnonzero(s.left >= window)
        whole = whole[near[whole + window - block + 1] > near[whole]]
        left = np.zeros(len(s.hashes), np.int64)
        left[whole] = window
        return _runs(s.hashes, left, window)

    def ask_windows(docs: pa.Table, hits: pa.Table) -> pa.Table:
        s = _Shard(docs := _sorted(docs))
        at, keys = candidates(s, hits)
        order, first, _ = exchange.groups(keys)
        if not len(at):
            return exchange.requests(0, keys, np.zeros(0, np.int64), buckets)
        return exchange.requests(docs["shard"][0].as_py(), keys[order][first], np.minimum.reduceat(s.ids[s.doc[at]][order], first), buckets)

    def find_windows(asked: pa.Table) -> pa.Table:
        keys, doc, bounds = exchange.received(asked, np.int64)
        order, first, run = exchange.groups(keys)
        return exchange.replies(asked, np.minimum.reduceat(doc[order], first)[run], bounds)

    def cut(docs: pa.Table, found: pa.Table) -> pa.Table:
        s = _Shard(docs := _sorted(docs))
        hits, earliest = found.filter(pc.equal(found["step"], 1)), found.filter(pc.equal(found["step"], 2))
        at, keys = candidates(s, hits)
        later = at[exchange.answers(earliest, np.int64)[exchange.groups(keys)[2]] < s.ids[s.doc[at]]]
        cover = np.zeros(len(s.hashes) + 1, np.int64)
        np.add.at(cover, later, 1)
        np.add.at(cover, later + window, -1)
        gone = np.cumsum(cover[:-1]) > 0
        spans, kept = [], []
        for text, end, n in zip(docs["text"].cast(pa.large_binary()).to_pylist(), s.ends, s.counts):
            own = gone[end - n : end]
            edge = np.flatnonzero(np.diff(np.concatenate(([False], own, [False])).astype(np.int8)))
            spans.append([{"first": a, "after": b} for a, b in edge.reshape(-1, 2).tolist()])
            left = (text or b"").split()
            for a, b in edge.reshape(-1, 2)[::-1]:
                del left[a:b]
            kept.append(b" ".join(left).decode())
        pair = pa.struct([("first", pa.int64()), ("after", pa.int64())])
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(s.counts), "repeats": pa.array(spans, pa.list_(pair)), "kept": kept})

    by_shard = docs.groupBy("shard")
    hits = by_shard.applyInArrow(ask_blocks, exchange.REQUEST).groupBy("bucket").applyInArrow(find_blocks, exchange.REPLY)
    earliest = (
        by_shard.cogroup(hits.groupBy("shard")).applyInArrow(ask_windows, exchange.REQUEST)
        .groupBy("bucket").applyInArrow(find_windows, exchange.REPLY)
    )
    found = hits.withColumn("step", F.lit(1)).unionByName(earliest.withColumn("step", F.lit(2)))
    return by_shard.cogroup(found.groupBy("shard")).applyInArrow(
        cut, "doc_id long, n_words long, repeats array<struct<first: long, after: long>>, kept string"
    )


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and a digest of what is left, for each document."""
    found = repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, x: n + x["after"] - x["first"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), "repeats")
