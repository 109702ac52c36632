"""Count the tokens that a byte-pair tokenizer gives for each text, without building them.

The tokenizer's file names pairs of symbols by rank. A word starts as single characters in a linked
list; a heap holds its adjacent pairs, and the one of lowest rank is merged until none is left. Each
merge takes one symbol away, so a word has as many tokens as characters less merges.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER = "word_bpe_49k.json"
LIMIT = 2048
#: Runs and words whose counts a Python worker remembers from text to text, and the longest that it does.
REMEMBERED, LONGEST = 1 << 19, 256

_RUN = re.compile(r"[^\x20\x09-\x0D]+")


class PairCounter:
    """Token counts by the definition in a ``tokenizer`` file of the tokenizers library, given as its text.

    It must be a byte-pair model that drops white space, so that words can be counted one by one.
    """

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges") or model.get("unk_token") or model.get("continuing_subword_prefix"):
            raise ValueError("only plain byte-pair tokenizers can be counted by merges")
        self.rank = {tuple(m.split(" ") if isinstance(m, str) else m): i for i, m in enumerate(model["merges"])}
        self.known, self.end = set(model["vocab"]), model.get("end_of_word_suffix") or ""
        self.tokenizer = Tokenizer.from_str(definition)
        if [piece for piece, _ in self._pieces("a \n b")] != ["a", "b"]:
            raise ValueError("the tokenizer keeps white space, so words can't be counted one by one")
        # Strings of special tokens stand for one token each wherever they occur; longer ones win.
        special = sorted((t.content for t in self.tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.runs: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def _pieces(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        """The words that the tokenizer splits a text into, each with its place."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)

    def merged(self, piece: str) -> int:
        """Tokens of one piece, by merging its pairs in order of rank, leftmost first."""
        part: list[str | None] = [*piece[:-1], piece[-1] + self.end]
        part = [p for p in part if p in self.known]
        n = count = len(part)
        rank = self.rank
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank[pair], i) for i, pair in enumerate(zip(part, part[1:])) if pair in rank]
        heapify(heap)
        while heap:
            best, i = heappop(heap)
            # Entries whose symbols were merged with others in the meantime are stale.
            if part[i] is None or (j := after[i]) == n or rank.get((part[i], part[j])) != best:
                continue
            part[i], part[j] = part[i] + part[j], None
            after[i] = k = after[j]
            count -= 1
            if k < n:
                before[k] = i
                if (new := rank.get((part[i], part[k]))) is not None:
                    heappush(heap, (new, i))
            if (h := before[i]) >= 0 and (new := rank.get((part[h], part[i]))) is not None:
                heappush(heap, (new, h))
        return count

    def _plain(self, runs: list[str]) -> None:
        """Count runs that hold neither white space of any kind nor special tokens, all in one pass."""
        counts, at, end = [0] * len(runs), -1, -1
        for piece, (start, after) in self._pieces(" ".join(runs)):
            at += start != end  # pieces of one run touch
            end = after
            if (n := self.pieces.get(piece)) is None:
                n = self.pieces[piece] = self.merged(piece)
            counts[at] += n
        self.runs.update(zip(runs, counts))

    def _odd(self, run: str) -> int:
        """Tokens of a run that may hold special tokens or white space outside ASCII."""
        texts = self.special.split(run)
        return len(texts) - 1 + sum(self.merged(piece) for text in texts if text for piece, _ in self._pieces(text))

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; null has none."""
        runs = _RUN.findall(text or "")
        if new := {*runs}.difference(self.runs):
            odd = {r for r in new if r.split() != [r] or self.special.search(r)}
            self._plain([*(new - odd)])
            self.runs.update((r, self._odd(r)) for r in odd)
        total = sum(map(self.runs.__getitem__, runs))
        for known in (self.runs, self.pieces):
            if len(known) > REMEMBERED:
                known.clear()
        for run in new:
            if len(run) > LONGEST:
                self.runs.pop(run, None)
                self.pieces.clear()
        return total


@lru_cache(maxsize=1)
def _counter(definition: str) -> PairCounter:
    """The counter of a Python worker, which keeps what it remembers from task to task."""
    return PairCounter(definition)


def n_tokens(text: Column | str, definition: str) -> Column:
    """Number of tokens of a text column under a tokenizer's definition."""

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        counter = _counter(definition)
        return pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    return count(text)


def token_counts(documents: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every document; null texts count as empty, repeated rows each count."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = documents.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text, definition).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_report(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens; the tokenizer's folder defaults to ``TOKENIZER_DIR``.

    The file, of a few MB at most, is read where the job starts and sent along with it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    return token_counts(spark.read.parquet(f"{data_dir}/documents.parquet"), definition)
