"""Compare the vocabularies of sources: how far apart two sources of a language are, and by which terms each stands out.

Texts consist of few different chunks between white space. Chunks are counted by document, each distinct
chunk is split into terms once, and its terms take over its counts. A term can stand in several chunks
of one document, so adding up documents gives only an upper bound, and its most frequent chunk a lower
one. Where these bounds leave open whether a term is in enough documents, its few documents are counted
one by one.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlstat.llm.tables import stored

LEAST_DOCS = 30
TOP = 50
#: Rows of one group in the comparison of all sources, about.
GROUP_ROWS = 1 << 16
#: The filter of chunks has so many 64-bit rows at most and is broadcast; when full it only saves less.
FILTER_ROWS = 1 << 18

_GROUP = ("lang", "source")


def _named(documents: DataFrame) -> DataFrame:
    own = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    text = F.col("text")
    for space in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    # Splitting at a single character needs no pattern; the empty chunks between two spaces have no terms.
    return own.select("lang", "source", F.split(text, " ", -1).alias("chunks"))


def terms(text: Column) -> Column:
    """Runs of ASCII letters and non-ASCII characters, A to Z in lower case."""
    low = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(low, F.lit(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"), F.lit(0))


def _slot() -> tuple[Column, Column]:
    """Row and bit of a chunk of a language in the filter."""
    key = F.xxhash64("lang", "chunk")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 58).cast("int"))
    return key.bitwiseAND(F.lit(FILTER_ROWS - 1)).alias("slot"), bit.alias("bit")


def kept_terms(documents: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """(lang, source, term, n): occurrences of the terms that ``least_docs`` documents of their language hold."""
    own = _named(documents)
    seen = own.select("lang", F.explode(F.array_distinct("chunks")).alias("chunk")).groupBy("lang", "chunk").agg(F.count("*").alias("docs"))
    seen = stored(seen)
    split = seen.select("chunk").distinct().select("chunk", F.explode(terms(F.col("chunk"))).alias("term")).groupBy("chunk", "term").agg(F.count("*").alias("times"))
    parts = stored(seen.join(split, "chunk"))
    bounds = parts.groupBy("lang", "term").agg((F.max("docs") >= least_docs).alias("sure"), F.sum("docs").alias("most")).where(F.col("most") >= least_docs)
    likely = stored(parts.join(bounds, ["lang", "term"]).select("lang", "chunk", "term", "times", "sure"))

    bits = likely.select(*_slot(), "sure").groupBy("slot").agg(F.bit_or("bit").alias("wanted"), F.bit_or(F.when(~F.col("sure"), F.col("bit")).otherwise(0)).alias("open"))
    each = own.withColumn("doc", F.monotonically_increasing_id()).select("lang", "source", "doc", F.explode("chunks").alias("chunk"))
    each = each.select("*", *_slot()).join(F.broadcast(bits), "slot").where(F.col("wanted").bitwiseAND(F.col("bit")) != 0)
    single = F.when(F.col("open").bitwiseAND(F.col("bit")) != 0, F.col("doc"))
    counted = each.select("lang", "source", "chunk", single.alias("doc")).groupBy("lang", "source", "chunk", "doc").agg(F.count("*").alias("n"))
    found = counted.join(likely, ["lang", "chunk"]).groupBy("lang", "source", "term", F.when(~F.col("sure"), F.col("doc")).alias("doc"))
    found = stored(found.agg(F.sum(F.col("n") * F.col("times")).alias("n")))

    single = found.where("doc is not null")
    enough = single.groupBy("lang", "term").agg(F.count("*").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "term")
    single = single.join(enough, ["lang", "term"]).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    return found.where("doc is null").select("lang", "source", "term", "n").unionAll(single.select("lang", "source", "term", "n"))


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of a term in billionths, in exact arithmetic."""
    wide = (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", wide, (total + kept * 5).cast("decimal(20,0)")).cast("long")


def _compare(key: tuple[pa.Scalar, ...], groups: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum of the absolute differences of each two sources over the terms of one block."""
    groups = groups.sort_by("source")
    names = groups["source"].to_pylist()
    none = groups["none"].to_numpy()
    at = {s: i for i, s in enumerate(names)}
    source = np.fromiter((at[s] for s in counts["source"].to_pylist()), np.int64, counts.num_rows)
    term = counts["term"].combine_chunks().dictionary_encode()
    term, n_terms = term.indices.to_numpy().astype(np.int64), len(term.dictionary)
    order = np.argsort(source, kind="stable")
    source, term, share = source[order], term[order], counts["share"].to_numpy()[order]
    bounds = np.searchsorted(source, np.arange(len(names) + 1))
    out = np.zeros((len(names), len(names)), np.int64)
    for i in range(len(names)):
        row = np.full(n_terms, none[i])
        row[term[bounds[i] : bounds[i + 1]]] = share[bounds[i] : bounds[i + 1]]
        # First as if no other source had any of the terms, from sorted shares and their sums ...
        ranked = np.sort(row)
        sums = np.concatenate(([0], np.cumsum(ranked)))
        k = np.searchsorted(ranked, none)
        out[i] = none * k - sums[k] + sums[-1] - sums[k] - none * (n_terms - k)
        # ... then corrected for the terms that they have.
        fix = np.concatenate(([0], np.cumsum(np.abs(row[term] - share) - np.abs(row[term] - none[source]))))
        out[i] += fix[bounds[1:]] - fix[bounds[:-1]]
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    names = pa.array(names, pa.string())
    return pa.table({"lang": pa.array([key[0].as_py()] * len(a), pa.string()), "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": pa.array(out[a, b])})


def divergence(documents: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP) -> DataFrame:
    """(lang, source, part, item, value, rank) for each language and source of ``documents``.

    Rows of part ``pair`` name every other source of the language, the most different one first: value is
    the sum, over all kept terms, of the difference between the smoothed shares in billionths. Rows of part
    ``term`` are the ``top`` terms whose share exceeds that of the whole language most. Null text, lang and
    source count as empty; repeated rows are documents of their own; a language without kept terms
    has pairs of value 0, and a source that is alone in its language none.
    """
    counts = stored(kept_terms(documents, least_docs))
    groups = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in _GROUP)).distinct()
    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"))
    langs = whole.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("all_n").alias("all_total"))
    totals = groups.join(counts.groupBy(*_GROUP).agg(F.sum("n").alias("total")), [*_GROUP], "left").join(langs, "lang", "left")
    totals = stored(totals.fillna(0, ["total", "kept", "all_total"]))

    shares = counts.join(totals, [*_GROUP]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("kept")))
    rows = shares.join(whole, ["lang", "term"])
    above = F.col("share") - _share(F.col("all_n"), F.col("all_total"), F.col("kept"))
    ranked = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    best = rows.select(*_GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value")).where("value > 0")
    best = best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    blocks = counts.count() // GROUP_ROWS + 1
    none = F.when(F.col("kept") > 0, _share(F.lit(0), F.col("total"), F.greatest("kept", F.lit(1)))).otherwise(0)
    every = totals.select(*_GROUP, none.alias("none"), F.explode(F.sequence(*(F.lit(b).cast("long") for b in (0, blocks - 1)))).alias("block"))
    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block")
    pairs = every.groupBy("lang", "block").cogroup(shares.select(*_GROUP, "term", "share", block).groupBy("lang", "block"))
    pairs = pairs.applyInArrow(_compare, "lang string, source string, item string, value long").groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select(*_GROUP, F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return pairs.unionAll(best)


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in vocabulary, over all documents."""
    return divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
