"""Find license notices by an exact set-similarity join of text blocks with known notices.

Words are ordered by how rare they are in the whole corpus. A block that holds enough of a notice's words
must hold one of its few rarest (prefix filter), and must have enough words left from there on
(length and positional filters). Only blocks that pass are compared with the notice.

Short notices are compared in blocks of one size. Whole paragraphs of licenses are found through an index from
their rarest words to the paragraphs, each in blocks of its own length.
"""

from __future__ import annotations

import re
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import license_texts

THRESHOLD = 0.8


class Notice(NamedTuple):
    label: str
    text: str
    phrase: bool = False  # the words must stand together, in this order


PHRASES = (Notice("mit", "mit license", True), Notice("apache", "apache license", True), Notice("gpl", "general public license", True))
NOTICES = (
    *PHRASES,
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache", "licensed under the apache license version 2 0"),
    Notice("gpl", "licensed under the gnu general public license version 3"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", True),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", True),
    Notice("all-rights-reserved", "all rights reserved", True),
)

_WORD = re.compile("[a-z0-9]+")
#: Paragraphs of license texts, as words.
PARAGRAPHS = tuple(
    Notice(label, " ".join(_WORD.findall(line.lower())))
    for label, text in (("mit", license_texts.MIT), ("bsd", license_texts.BSD), ("apache", license_texts.APACHE), ("gpl", license_texts.GPL))
    for line in text.strip().splitlines()
)


def tokens(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    low = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), lambda w: w != "")


def _ranks(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """The notices' words by the number of documents that hold them, rarest first."""
    known = sorted({w for n in notices for w in n.text.split()})
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word")).groupBy("word").count()
    count = {r["word"]: r["count"] for r in held.collect()}
    return {w: i for i, w in enumerate(sorted(known, key=lambda w: (count.get(w, 0), w)))}


def _paragraph_matches(rank: dict[str, int], paragraphs: tuple[Notice, ...], threshold: float) -> Column:
    """Paragraphs (number, share of its words) of which some block of the column ``words`` holds enough.

    A paragraph's blocks are twice as long as it and overlap by half, so each of its copies lies in one.
    """
    index: dict[str, list[int]] = {}
    ordered = [sorted({*p.text.split()}, key=rank.get) for p in paragraphs]
    need = [ceil(threshold * len(words)) for words in ordered]
    for i, words in enumerate(ordered):
        for word in words[: len(words) - need[i] + 1]:
            index.setdefault(word, []).append(i)
    lookup = F.create_map(*(x for word, owners in index.items() for x in (F.lit(word), F.array(*map(F.lit, owners)))))
    of = [F.array(*map(F.lit, values)) for values in ([len(p.text.split()) for p in paragraphs], need)]
    wanted = F.array(*(F.array(*map(F.lit, words)) for words in ordered))

    rare = F.filter(F.transform("words", lambda w, k: F.when(w.isin(*index), F.struct(w.alias("word"), k.alias("at")))), lambda x: x.isNotNull())

    def blocks(x: Column) -> Column:
        def of_paragraph(i: Column) -> Column:
            block = F.floor(x["at"] / F.get(of[0], i)).cast("int")
            return F.array(F.struct(i.alias("i"), (block - 1).alias("block")), F.struct(i.alias("i"), block.alias("block")))

        return F.flatten(F.transform(F.element_at(lookup, x["word"]), of_paragraph))

    def compare(c: Column) -> Column:
        length, least = F.get(of[0], c["i"]), F.get(of[1], c["i"])
        own = F.slice("words", c["block"] * length + 1, 2 * length)
        overlap = F.size(F.array_intersect(F.get(wanted, c["i"]), own))
        share = F.struct(c["i"].alias("paragraph"), (overlap / F.size(F.get(wanted, c["i"]))).alias("share"))
        return F.when((F.size(own) >= least) & (overlap >= least), share)

    candidates = F.filter(F.array_distinct(F.flatten(F.transform(rare, blocks))), lambda c: c["block"] >= 0)
    return F.filter(F.transform(candidates, compare), lambda m: m.isNotNull())


def license_notices(
    documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, threshold: float = THRESHOLD, paragraphs: tuple[Notice, ...] = PARAGRAPHS
) -> DataFrame:
    """(doc_id, n_words, matches, paragraphs): every block of words that holds ``threshold`` of a notice's or paragraph's words.

    Blocks are twice as long as the longest notice and overlap by half, so each notice lies in one.
    A match has the notice's number, the share of its words found and, for phrases, the places where
    it stands, each in one block only. Null and empty texts have no matches; repeated rows each have theirs.
    """
    words = documents.select("doc_id", tokens(F.col("text")).alias("words"))
    rank = _ranks(words, notices + paragraphs)
    step = max(len(n.text.split()) for n in notices)
    held, rare = [], set()
    for i, notice in enumerate(notices):
        ordered = sorted({*notice.text.split()}, key=rank.get)
        need = len(ordered) if notice.phrase else ceil(threshold * len(ordered))
        rare |= {*(prefix := ordered[: len(ordered) - need + 1])}
        held.append((i, notice, ordered, prefix, need))
    known = F.array(*(F.lit(w) for w in sorted({w for n in notices for w in n.text.split()}, key=rank.get)))

    def matches(block: Column) -> Column:
        own = F.slice("words", block * step + 1, 2 * step)
        # Of the block's words only those of notices can overlap; they come in order of rank.
        common = F.array_intersect(known, own)
        return F.filter(F.array(*(compare(block, own, common, *x) for x in held)), lambda m: m.isNotNull())

    def compare(block: Column, own: Column, common: Column, i: int, notice: Notice, ordered: list[str], prefix: list[str], need: int) -> Column:
        wanted = F.array(*map(F.lit, ordered))
        # Words left in the block from the first one that is also in the notice's prefix.
        first = F.array_min(F.array(*(F.nullif(F.array_position(common, w), F.lit(0)) for w in prefix)))
        overlap = F.size(F.array_intersect(common, wanted))
        phrase = notice.text.split()
        start = F.filter(
            F.transform(F.slice(own, 1, step), lambda w, k: F.when((w == phrase[0]) & (F.slice(own, k + 1, len(phrase)) == F.array(*map(F.lit, phrase))), k + block * step)),
            lambda k: k.isNotNull(),
        ) if notice.phrase else F.array().cast("array<int>")
        found = F.struct(F.lit(i).alias("notice"), (overlap / len(ordered)).alias("share"), start.alias("places"))
        enough = (F.size(common) - first + 1 >= need) & (overlap >= need)
        return F.when(first.isNotNull() & enough & ((F.size(start) > 0) if notice.phrase else F.lit(True)), found)

    near = F.filter(F.transform("words", lambda w, k: F.when(w.isin(*rare), F.floor(k / step).cast("int"))), lambda b: b.isNotNull())
    blocks = F.filter(F.array_distinct(F.flatten(F.transform(near, lambda b: F.array(b - 1, b)))), lambda b: b >= 0)
    return words.withColumn("blocks", blocks).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.flatten(F.transform("blocks", matches)).alias("matches"),
        _paragraph_matches(rank, paragraphs, threshold).alias("paragraphs"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels of the license notices in each document, and the places of the plain license names."""
    found = license_notices(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def labels(*found: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*found))), ",")

    def named(matches: str, number: str, notices: tuple[Notice, ...]) -> Column:
        names = F.array(*(F.lit(n.label) for n in notices))
        return F.transform(matches, lambda m: F.get(names, m[number]))

    base = F.filter("matches", lambda m: m["notice"] < len(PHRASES))
    found = found.withColumn("base", base).withColumn("places", F.flatten(F.transform("base", lambda m: m["places"])))
    shares = F.concat(*(F.transform(c, lambda m: m["share"]) for c in ("matches", "paragraphs")))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"), labels(named("base", "notice", NOTICES)).alias("base_labels"),
        labels(named("matches", "notice", NOTICES), named("paragraphs", "paragraph", PARAGRAPHS)).alias("labels"),
        F.coalesce(F.array_max(shares), F.lit(0.0)).alias("score"),
    )
