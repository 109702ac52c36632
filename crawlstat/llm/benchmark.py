"""Find passages of benchmark questions and answers in documents.

All runs of ten consecutive words of the benchmark go into one Aho-Corasick automaton, which reads
each text once. Case and punctuation are ignored; passages are given as offsets in the text as it is.
"""

from __future__ import annotations

from functools import cache, reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import words
from crawlstat.session import materialize

WINDOW = 10
#: Bytes of benchmark text in one automaton; it takes some 600 bytes of memory for each. A larger benchmark is searched in several parts.
AUTOMATON_BYTES = 300_000
FOUND = "struct<n_words: long, passages: array<struct<first: long, after: long, start: long, end: long, items: array<string>>>>"


def _normalised(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(words.ALNUM).split()


def windows(text: str | None, window: int = WINDOW) -> list[bytes]:
    """Runs of ``window`` words; a shorter text is one run, one without words none."""
    split = _normalised(text)
    return [b" ".join(split[i : i + window]) for i in range(max(1, len(split) - window + 1))] if split else []


@cache
def _automaton(items: tuple[tuple[str | None, str | None], ...], window: int) -> ahocorasick.Automaton:
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for run in windows(text, window):
            owners.setdefault(run, set()).update([] if item is None else [item])
    automaton = ahocorasick.Automaton()
    for run, ids in owners.items():
        # Bytes stand for characters, so that the automaton can read UTF-8; spaces keep whole words.
        automaton.add_word(f" {run.decode('latin-1')} ", (run.count(b" ") + 1, sorted(ids)))
    automaton.make_automaton()
    return automaton


def scan(text: str | None, items: tuple[tuple[str | None, str | None], ...], window: int = WINDOW) -> dict:
    """Number of words and the passages of ``items``, by words and by code points of the text."""
    split = _normalised(text)
    automaton = _automaton(items, window)
    joined = f" {b' '.join(split).decode('latin-1')} "
    found = list(automaton.iter(joined)) if len(automaton) and split else []
    if not found:
        return {"n_words": len(split), "passages": []}
    data = np.frombuffer(text.encode(), np.uint8)
    gap = np.frombuffer(text.encode().translate(words.ALNUM), np.uint8) == 0x20
    edge = np.diff(np.concatenate(([True], gap, [True])).astype(np.int8))
    points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    starts, ends = points[np.flatnonzero(edge == -1)], points[np.flatnonzero(edge == 1)]
    spaces = np.cumsum([0, *(len(w) + 1 for w in split)])
    passages = []
    for at, (n, ids) in found:
        after = int(np.searchsorted(spaces, at))
        passages.append({"first": after - n, "after": after, "start": int(starts[after - n]), "end": int(ends[after - 1]), "items": ids})
    return {"n_words": len(split), "passages": passages}


def _parts(benchmark: DataFrame, part_bytes: int) -> list[tuple[tuple[str | None, str | None], ...]]:
    """The items in parts of about ``part_bytes``; one part reaches the driver at a time."""
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    n = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes + 1
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(n))
    return [tuple(map(tuple, items.where(part == k).collect())) for k in range(n)]


def _passages(text: str, items: tuple[tuple[str | None, str | None], ...], window: int) -> Column:
    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        number = [(k, pa.int64()) for k in ("first", "after", "start", "end")]
        passage = pa.struct([*number, ("items", pa.list_(pa.string()))])
        return pa.array([scan(t.as_py(), items, window) for t in texts], pa.struct([("n_words", pa.int64()), ("passages", pa.list_(passage))]))

    return of(F.col(text))


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """(doc_id, n_words, passages): every place where a run of words of the benchmark stands.

    A passage has its first word and the word after its last, its start and end in code points and the
    ids of the items that hold it. An item of fewer than ``window`` words must stand whole. Null, empty and
    wordless texts have no passages, nor do such items match anything; an item without id is found
    but not named. Repeated documents are each reported.
    """
    parts = _parts(benchmark, part_bytes)
    found = [documents.select("doc_id", F.xxhash64("text").alias("own"), _passages("text", p, window).alias("found")) for p in parts]
    if len(parts) > 1:
        rows = reduce(DataFrame.unionAll, found).groupBy("doc_id", "own").agg(
            F.struct(F.max("found.n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("found.passages"))).alias("passages")).alias("found"),
            (F.count("*") / len(parts)).cast("int").alias("copies"),
        )
        found = [rows.select("doc_id", "found", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))]
    return found[0].select("doc_id", "found.n_words", "found.passages")


def without_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, part_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """The documents, unchanged, that hold no passage of the benchmark."""
    parts = _parts(benchmark, part_bytes)
    for items in parts:
        documents = documents.where(F.size(_passages("text", items, window)["passages"]) == 0)
        documents = materialize(documents) if len(parts) > 1 else documents
    return documents


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and a digest of the items found."""
    found = benchmark_passages(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    # Passages in order of their start add the words that no earlier one has covered.
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    ordered = F.array_sort(F.transform("passages", lambda p: F.struct(p["first"], p["after"])))
    hit = F.aggregate(ordered, start, lambda s, p: F.struct(
        (s["n"] + F.greatest(F.lit(0), p["after"] - F.greatest(s["upto"], p["first"]))).alias("n"),
        F.greatest(s["upto"], p["after"]).alias("upto"),
    ), lambda s: s["n"])
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("passages", lambda p: p["items"]))))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
