"""Score texts by a log-bilinear neural language model over word types.

Every word that is frequent enough for the size of the corpus is a type of its own, so more text
brings more types; the rarer words share types by their last two bytes, and within such a type they are
drawn by their counts in the whole corpus. The network predicts the next type from the two before it:
first its class, then the type within the class. Both are normalised exactly, and a word costs
about the square root of the vocabulary.

It is trained on every token of the training texts, by the exact likelihood of class and type. Every task
trains on its own texts from a common start; the rows that tasks changed are averaged, which is the start of
the next round.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import exchange, words
from crawlstat.session import materialize

#: Types: the end of a text, which also stands before its start, then word endings, then frequent words.
END, ENDINGS = 0, 23
WORDS = ENDINGS + 1
#: A word is frequent from this part of the square root of all tokens on, and twice at least.
FREQUENT = 1 / 50
#: Samples that a small corpus repeats its tokens for.
LEAST_SAMPLES = 3_000_000
#: Tokens of a step.
STEP = 1024
ROUNDS = 3
SMOOTH = 0.1
#: Rows of the network that are averaged together, scores held at a time, and tokens sorted by class at a time.
_ROWS, _SCORES, _PICKED = 1 << 12, 1 << 17, 1 << 19


class Network(NamedTuple):
    """Scores of a type or class: (mix[0] * inputs[a] + mix[1] * inputs[b], 1) @ outputs.T.

    Class k holds the types from k**2 up to (k + 1)**2, so frequent types are in small classes. Outputs have the
    classes after the types.
    """

    inputs: np.ndarray
    outputs: np.ndarray
    mix: np.ndarray

    def context(self, in_a: np.ndarray, in_b: np.ndarray) -> np.ndarray:
        """What outputs are multiplied with after types of these inputs."""
        known = np.ones((len(in_a), in_a.shape[1] + 1), np.float32)
        np.multiply(in_a, self.mix[0], out=known[:, :-1])
        known[:, :-1] += in_b * self.mix[1]
        return known


def class_of(types: np.ndarray) -> np.ndarray:
    return np.sqrt(types).astype(np.int64)


def new_network(counts: np.ndarray, size: int = 24, seed: int = 1) -> Network:
    """Untrained: every context gives each type its share of ``counts``."""
    rng, n = np.random.default_rng(seed), len(counts)
    share = (counts + 1.0) / (counts + 1.0).sum()
    group = np.bincount(class_of(np.arange(n)), share)
    bias = np.log(np.concatenate([share / group[class_of(np.arange(n))], group]))
    inputs, outputs = (rng.normal(0, 0.1, (k, size)) for k in (n, n + len(group)))
    return Network(inputs.astype(np.float32), np.column_stack([outputs, bias]).astype(np.float32), np.ones((2, size), np.float32))


def _by_class(group: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each class and its places in ``group``, in their order."""
    order = np.argsort(group, kind="stable")
    for places in np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(order) else []:
        yield int(group[places[0]]), places


def _scores(context: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    """Scores of all ``outputs``; rows are shifted if floats would not hold their exponentials."""
    scores = context @ outputs.T
    if max(scores.max(), -scores.min()) > 40:
        scores -= scores.max(axis=1, keepdims=True)
    return scores


class Trainer:
    """Maximum likelihood by Adagrad, over all classes and over all types of the class of each word."""

    def __init__(self, net: Network, counts: np.ndarray, seed: int = 1):
        self.net, self.rng = Network(*(p.copy() for p in net)), np.random.default_rng(seed)
        self.memory = Network(*(np.full_like(p, 1e-2) for p in net))
        self.times = max(1, LEAST_SAMPLES / max(1, counts.sum()))
        #: How often each type was in a context, and each type or class was scored.
        self.seen = np.zeros(len(net.inputs), np.int64), np.zeros(len(net.outputs), np.int64)
        self._place = np.zeros(len(net.inputs), np.int64)

    def order(self, n: int) -> np.ndarray:
        """Places of ``n`` tokens in random order: each once, or more often in a small corpus."""
        rounds = [self.rng.permutation(n) for _ in range(int(np.ceil(self.times)))]
        return np.concatenate(rounds)[: int(np.ceil(self.times * n))]

    def _learn(self, name: str, at: slice | np.ndarray, slope: np.ndarray) -> None:
        value, held = getattr(self.net, name), getattr(self.memory, name)
        old, now = (x[at] if isinstance(at, slice) else x.take(at, axis=0) for x in (value, held))
        now = now + slope * slope
        held[at] = now
        slope *= 0.1
        slope /= np.sqrt(now)
        value[at] = old - slope

    def _distinct(self, types: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The distinct ``types``, and the place of each of ``types`` among them."""
        self._place[types] = every = np.arange(len(types))
        distinct = types[self._place[types] == every]
        self._place[distinct] = every[: len(distinct)]
        return distinct, self._place[types]

    def _choose(self, a: np.ndarray, b: np.ndarray, own: np.ndarray, at: slice) -> None:
        """Learn that output ``own`` among those ``at`` follows ``a`` and ``b``."""
        net, n = self.net, len(own)
        in_a, in_b, outputs = net.inputs.take(a, axis=0), net.inputs.take(b, axis=0), net.outputs[at]
        context = net.context(in_a, in_b)
        # Shares of all outputs less the right one, still to be divided by ``total``.
        error = _scores(context, outputs)
        total = np.exp(error, out=error) @ np.ones(len(outputs), np.float32)
        error[np.arange(n), own] -= total
        part = 1 / (n * total[:, None])
        back = error @ outputs[:, :-1]
        back *= part
        context *= part
        rows, place = self._distinct(np.concatenate([a, b]))
        width = back.shape[1]
        inputs = np.zeros(len(rows) * width, np.float32)
        cells = (place * width)[:, None] + np.arange(width)
        np.add.at(inputs, cells.ravel(), np.concatenate([back * net.mix[0], back * net.mix[1]]).ravel())
        every = np.ones(n, np.float32)
        self._learn("outputs", at, error.T @ context)
        self._learn("mix", slice(None), np.stack([every @ (back * in_a), every @ (back * in_b)]))
        self._learn("inputs", rows, inputs.reshape(-1, width))
        self.seen[0][rows] += np.bincount(place)
        self.seen[1][at] += n

    def step(self, a: np.ndarray, b: np.ndarray, word: np.ndarray) -> None:
        """Learn that ``word`` follows ``a`` and ``b``: the classes of all words, and the words of each class."""
        types, group = len(self.net.inputs), class_of(word)
        parts = [(slice(k, k + STEP), group, 0, slice(types, None)) for k in range(0, len(word), STEP)]
        for k, places in _by_class(group):
            first, last = k**2, min((k + 1) ** 2, types)
            if last - first > 1:
                parts += [(places[i : i + STEP], word, first, slice(first, last)) for i in range(0, len(places), STEP)]
        for i in self.rng.permutation(len(parts)):
            some, own, first, at = parts[i]
            self._choose(a[some], b[some], own[some] - first, at)


def _log_softmax(context: np.ndarray, outputs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """log10 probability of output ``at`` for each context, normalised over all ``outputs``."""
    found, step = np.empty(len(at)), _SCORES // len(outputs) + 1
    for k in range(0, len(at), step):
        scores = _scores(context[k : k + step], outputs)
        own = scores[np.arange(len(scores)), at[k : k + step]]
        found[k : k + step] = own - np.log(np.exp(scores, out=scores) @ np.ones(len(outputs), np.float32))
    return found / np.log(10)


def log_probabilities(net: Network, a: np.ndarray, b: np.ndarray, word: np.ndarray) -> np.ndarray:
    """log10 probability that ``word`` follows; over all types, those of a context sum to one."""
    context, group, types = net.context(net.inputs.take(a, axis=0), net.inputs.take(b, axis=0)), class_of(word), len(net.inputs)
    found = _log_softmax(context, net.outputs[types:], group)
    for k, places in _by_class(group):
        first, last = k**2, min((k + 1) ** 2, types)
        found[places] += _log_softmax(context[places], net.outputs[first:last], word[places] - first)
    return found


def train(texts: DataFrame, net: Network, counts: np.ndarray, read: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]) -> Network:
    """Train on all tokens of ``texts``; ``read`` gives the two types before each type, and the type, of a batch."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The rows that this task changed, in blocks, with how often each was used."""
        trainer = None
        for batch in batches:
            for two, before, word in read(batch):
                trainer = trainer or Trainer(net, counts, seed=len(word))
                picked = trainer.order(len(word))
                for k in range(0, len(picked), _PICKED):
                    at = picked[k : k + _PICKED]
                    trainer.step(two[at], before[at], word[at])
        if trainer:
            inputs, outputs = trainer.seen
            for name, value, seen in zip(Network._fields, trainer.net, (inputs, outputs, np.full(2, inputs.sum()))):
                for k in range(0, len(value), _ROWS):
                    rows = np.flatnonzero(seen[k : k + _ROWS])
                    if len(rows):
                        yield pa.RecordBatch.from_pydict({"part": [name], "first": [k], "rows": [rows.tobytes()], "n": [seen[k + rows].tobytes()], "value": [value[k + rows].tobytes()]})

    def average(parts: pa.Table) -> pa.Table:
        """Each row weighted by how often a task used it."""
        total, n = 0, np.zeros(_ROWS)
        for r in parts.to_pylist():
            rows, seen = np.frombuffer(r["rows"], np.int64), np.frombuffer(r["n"], np.int64)
            value = np.frombuffer(r["value"], np.float32).reshape(len(rows), -1)
            total = total if n.any() else np.zeros((_ROWS, value.shape[1]))
            total[rows] += value * seen[:, None]
            n[rows] += seen
        rows = np.flatnonzero(n)
        mean = (total[rows] / n[rows, None]).astype(np.float32)
        return pa.table({"part": parts["part"][:1], "first": parts["first"][:1], "rows": [rows.tobytes()], "value": [mean.tobytes()]})

    for k in range(ROUNDS):
        some = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == k)
        parts = some.mapInArrow(learn, "part string, first long, rows binary, n binary, value binary")
        merged = parts.groupBy("part", "first").applyInArrow(average, "part string, first long, rows binary, value binary").collect()
        net = Network(*(p.copy() for p in net))
        for r in merged:
            value, rows = getattr(net, r["part"]), np.frombuffer(r["rows"], np.int64) + r["first"]
            value[rows] = np.frombuffer(r["value"], np.float32).reshape(len(rows), *value.shape[1:])
    return net


def is_held_out(doc_id: int | None) -> bool:
    """A tenth of all documents, by the CRC-32 of the id; rows without id are trained on."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0


def _read(docs: pa.Table | pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts: the first row, word hashes, their ending types and the words of each text."""
    for first, texts in words.slices(docs["text"]):
        hashes, counts = words.split(texts, lower=True)
        data = np.frombuffer(b"\n" + b"\n".join(texts).translate(words.LOWER) + b"\n", np.uint8)
        gap = words.SPACE[data]
        last = np.flatnonzero(~gap[1:-1] & gap[2:]) + 1
        ending = (data[last].astype(np.int64) * 7 + data[last - 1]) % ENDINGS + 1
        yield first, hashes, ending, counts


def _types(hashes: np.ndarray, ending: np.ndarray, frequent: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``frequent`` is ascending; a word in it has the type ``places`` names."""
    if not len(frequent):
        return ending
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, places[at], ending)


def _with_ends(types: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Types with an end after each text, the two types before each, and where the ends are."""
    ends = np.cumsum(counts + 1) - 1
    full = np.full(len(types) + len(counts), END, np.int64)
    full[np.delete(np.arange(len(full)), ends)] = types
    before = np.concatenate(([END], full[:-1]))
    start = np.concatenate(([0], ends[:-1] + 1))[: len(ends)]
    two = np.concatenate(([END, END], full[:-2]))[: len(full)]
    two[start] = END
    return full, two, before, ends


def score_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score).

    Scores are log10 probabilities of the whole lower-cased text and its end: ``base_score`` by smoothed counts of
    single words, ``score`` by the network. Counts and network come from the documents that are not held
    out. ``n_known`` are the tokens seen there. A null, empty or blank text is one end token. Repeated
    rows are each counted and scored.
    """
    docs, buckets = exchange.shard(documents)

    def ask(docs: pa.Table) -> pa.Table:
        """Each distinct word with its ending type and its count in training texts."""
        weight = np.array([not is_held_out(i) for i in docs["doc_id"].to_pylist()])
        parts = [(h, e, np.repeat(weight[at : at + len(n)], n)) for at, h, e, n in _read(docs)]
        hashes, ending, trained = (np.concatenate(x) for x in zip(*parts))
        order, first, run = exchange.groups(hashes)
        n = np.bincount(run, trained, len(first)).astype(np.int64)
        return exchange.requests(docs["shard"][0].as_py(), hashes[order][first], n * 64 + ending[order][first], buckets)

    def count(asked: pa.Table) -> pa.Table:
        """Replies, then the bucket's words that training texts repeat, then its words and tokens by ending type."""
        keys, extra, bounds = exchange.received(asked, np.int64)
        order, first, run = exchange.groups(keys)
        total = np.bincount(run, extra // 64, len(first)).astype(np.int64)
        ending = extra[order][first] % 64
        out = exchange.replies(asked, total[run], bounds).append_column("kind", pa.array([0] * len(asked), pa.int64()))
        empty = {"word": pa.int64(), "type": pa.int64(), "n": pa.int64()}
        for name, kind in empty.items():
            out = out.append_column(name, pa.nulls(len(out), kind))
        top = np.flatnonzero(total > 1)
        seen = total > 0
        size = np.bincount(ending[seen], minlength=WORDS), np.bincount(ending, total, WORDS).astype(np.int64)
        rows = [(1, keys[order][first][top].view(np.int64), ending[top], total[top]), (2, size[0], np.arange(WORDS), size[1])]
        for kind, word, types, n in rows:
            new = {"shard": pa.nulls(len(n), pa.int64()), "bucket": pa.nulls(len(n), pa.int64()), "reply": pa.nulls(len(n), pa.binary()), "kind": pa.array([kind] * len(n), pa.int64()), "word": word, "type": types, "n": n}
            out = pa.concat_tables([out, pa.table(new)])
        return out

    asked = docs.groupBy("shard").applyInArrow(ask, exchange.REQUEST)
    counted = materialize(asked.groupBy("bucket").applyInArrow(count, exchange.REPLY + ", kind long, word long, type long, n long"))
    vocabulary, tokens = np.zeros(WORDS, np.int64), np.zeros(WORDS, np.int64)
    for r in counted.where("kind = 2").groupBy("type").agg(F.sum("word").alias("words"), F.sum("n").alias("n")).collect():
        vocabulary[r["type"]], tokens[r["type"]] = r["words"], r["n"]
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    ends = documents.where(~held).count()
    all_words, all_tokens = int(vocabulary.sum()) + (ends > 0), int(tokens.sum()) + ends
    top = counted.where((F.col("kind") == 1) & (F.col("n") >= max(2, int(isqrt(all_tokens) * FREQUENT)))).select("word", "type", "n").toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")])
    hashes, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(hashes)
    frequent, places = hashes[order], order + WORDS
    # They leave the types of their endings.
    vocabulary -= np.bincount(top["type"].to_numpy(), minlength=WORDS)
    tokens -= np.bincount(top["type"].to_numpy(), n, WORDS).astype(np.int64)
    counts = np.concatenate([[ends], tokens[1:], n])

    def read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _, hashes, ending, lengths in _read(batch):
            full, two, before, _ = _with_ends(_types(hashes, ending, frequent, places), lengths)
            yield two, before, full

    net = train(documents.where(~held).select(F.col("text").cast("string")), new_network(counts), counts, read)

    def score(docs: pa.Table, found: pa.Table) -> pa.Table:
        known = exchange.answers(found, np.int64)
        parts = list(_read(docs))
        run = exchange.groups(np.concatenate([h for _, h, _, _ in parts]))[2]
        rows, at = {k: [] for k in ("n_tokens", "n_known", "base_score", "score")}, 0
        for _, hashes, ending, counts in parts:
            c = known[run[at : at + len(hashes)]]
            at += len(hashes)
            types = _types(hashes, ending, frequent, places)
            full, two, before, ends_at = _with_ends(types, counts)
            by_type = log_probabilities(net, two, before, full)
            count = np.full(len(full), ends, np.int64)
            inside = np.zeros(len(full))
            place = np.delete(np.arange(len(full)), ends_at)
            count[place] = c
            within = np.log10((c + SMOOTH) / (tokens[ending] + SMOOTH * (vocabulary[ending] + 1)))
            inside[place] = np.where(types >= WORDS, 0, within)
            doc = np.repeat(np.arange(len(counts)), counts + 1)
            rows["n_tokens"].append(counts + 1)
            rows["n_known"].append(np.bincount(doc, count > 0, len(counts)).astype(np.int64))
            rows["base_score"].append(np.bincount(doc, np.log10((count + SMOOTH) / (all_tokens + SMOOTH * (all_words + 1))), len(counts)))
            rows["score"].append(np.bincount(doc, by_type + inside, len(counts)))
        ids = docs["doc_id"]
        return pa.table({
            "doc_id": ids, "held_out": [is_held_out(i) for i in ids.to_pylist()], "n_tokens": np.concatenate(rows["n_tokens"]), "n_known": np.concatenate(rows["n_known"]),
            "train_tokens": np.full(len(ids), all_tokens, np.int64), "base_score": np.concatenate(rows["base_score"]), "score": np.concatenate(rows["score"]),
        })

    answers = counted.where("kind = 0").select("shard", "bucket", "reply")
    return docs.groupBy("shard").cogroup(answers.groupBy("shard")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
