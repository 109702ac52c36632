"""Score texts for toxicity with a classifier that should not mind who is mentioned.

A logistic model over short letter sequences learns from labelled documents. Each training text that names a
group of people is also seen with another group's name instead, and the fit is penalised for any
change of score between the two, so that a neutral mention does not count as toxic.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import words

#: Terms that may stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("black", "white", "asian", "latino"), ("immigrants", "citizens", "refugees"), ("disabled", "deaf", "blind"),
)
#: Labelled rows that the classifier is fitted on at most, and bytes of a text that can be among them.
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 50_000
FEATURES = 400
#: A sequence that a text holds once, twice and three times or more counts as one, two and three features.
REPEATS = 3
_GRAM = 5
_BITS = 20


class Model(NamedTuple):
    slots: np.ndarray  # of each hashed letter sequence and repeat, or -1
    weights: np.ndarray
    bias: float


def _grams(text: str | None) -> np.ndarray:
    """Hashed runs of five bytes of the lower-cased words, one space between them, each with how often it repeats."""
    joined = b" ".join((text or "").encode().translate(words.ALNUM).split())
    data = np.frombuffer(b" " + joined + b" ", np.uint8).astype(np.uint64)
    n = max(0, len(data) - _GRAM + 1)
    code = sum((data[k : k + n] << np.uint64(8 * k) for k in range(_GRAM)), np.zeros(n, np.uint64))
    grams, count = np.unique((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BITS), return_counts=True)
    again = [(grams[count > k] + np.uint64(k * 0x9E3779B1)) % np.uint64(1 << _BITS) for k in range(REPEATS)]
    return np.unique(np.concatenate(again)).astype(np.int64)


def swapped(text: str) -> str:
    """``text`` with every identity term replaced by the next one of its group."""
    after = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
    return re.sub(r"[A-Za-z]+", lambda m: after.get(m[0].lower(), m[0]), text)


def fit(texts: list[str | None], toxic: np.ndarray, fairness: float = 10.0, ridge: float = 1.0) -> Model:
    """Newton's method for the logistic loss, a ridge term and the squared change of score under swaps."""
    grams = [_grams(t) for t in texts]
    total = max(1, len(texts))
    n1 = max(1, toxic.sum())
    n0 = max(1, total - n1)
    ones = np.bincount(np.concatenate([np.zeros(0, np.int64), *(g for g, y in zip(grams, toxic) if y)]), minlength=1 << _BITS)
    zeros = np.bincount(np.concatenate([np.zeros(0, np.int64), *(g for g, y in zip(grams, toxic) if not y)]), minlength=1 << _BITS)
    share = (ones + zeros + 0.5) / (total + 1)
    score = np.abs(ones / n1 - zeros / n0) / np.sqrt(share * (1 - np.minimum(share, 0.999)) * (1 / n1 + 1 / n0))
    chosen = np.argsort(-score, kind="stable")[:FEATURES]
    slots = np.full(1 << _BITS, -1, np.int16)
    slots[chosen] = np.arange(len(chosen))

    def matrix(rows: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(rows), FEATURES + 1), np.float32)
        x[:, -1] = 1
        for i, own in enumerate(rows):
            x[i, own[own >= 0]] = 1
        return x

    x = matrix([slots[g] for g in grams])
    pairs = [(i, other) for i, t in enumerate(texts) if t and (other := swapped(t)) != t]
    change = x[[i for i, _ in pairs]] - matrix([slots[_grams(other)] for _, other in pairs])
    penalty = ridge * np.eye(FEATURES + 1) + 2 * fairness * (change.T @ change)
    penalty[-1, -1] = 1e-3
    w = np.zeros(FEATURES + 1)
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        spread = np.maximum(p * (1 - p), 1e-6).astype(np.float32)
        step = np.linalg.solve((x.T * spread) @ x + penalty, x.T @ (toxic - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return Model(slots, w[:-1], float(w[-1]))


def score(text: str | None, model: Model) -> float:
    own = model.slots[_grams(text)]
    z = model.bias + model.weights[np.unique(own[own >= 0])].sum()
    return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def labelled_sample(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[list[str | None], np.ndarray]:
    """Texts and labels of up to ``rows`` labelled documents, in an order given by a hash of their ids."""
    chosen = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows)
    short = documents.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= SAMPLE_BYTES).select("doc_id", "text")
    sample = short.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(rows).select("text", "toxic").collect()
    return [r["text"] for r in sample], np.array([r["toxic"] for r in sample], np.int64)


def toxicity(text: str, model: Model) -> Column:
    """Probability from 0 to 1 that each text, null or empty ones included, is toxic."""
    known = np.flatnonzero(model.slots >= 0), model.slots[model.slots >= 0]  # small enough to send to every task
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        slots = np.full(1 << _BITS, -1, np.int16)
        slots[known[0]] = known[1]
        own = Model(slots, weights, bias)
        return pa.array([score(t.as_py(), own) for t in texts], pa.float64())

    return of(F.col(text))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score of every document; a fifth of the labelled ones is held out from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit(*labelled_sample(documents, labels.where(~held_out)))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
