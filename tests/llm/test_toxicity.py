import random

import numpy as np

from crawlstat.llm.toxicity import fit, labelled_sample, score, swapped, toxicity

# Made-up sentences; "blurg" stands for an insult.
WORDS = "the market opened early and people talked about rain while trains were late".split()


def sentence(rng, *extra):
    words = [rng.choice(WORDS) for _ in range(12)] + list(extra)
    rng.shuffle(words)
    return " ".join(words)


def sample(rng):
    """Toxic sentences name muslims far more often than others, as in skewed training data."""
    texts = [(sentence(rng, "blurgs", *(["muslims"] if rng.random() < 0.7 else [])), 1) for _ in range(150)]
    texts += [(sentence(rng, *(["christians"] if rng.random() < 0.3 else [])), 0) for _ in range(450)]
    return [t for t, _ in texts], np.array([y for _, y in texts])


def test_held_out_accuracy_and_neutral_mentions():
    rng = random.Random(6)
    texts, toxic = sample(rng)
    fair, plain = fit(texts, toxic), fit(texts, toxic, fairness=0)
    held = sample(rng)
    right = [(score(t, fair) >= 0.5) == y for t, y in zip(*held)]
    assert np.mean(right) > 0.97
    gap = [abs(score(t, m) - score(swapped(t), m)) for m in (fair, plain) for t in ("the muslims talked about rain",)]
    assert gap[0] < gap[1] / 3
    assert score("the muslims talked about rain", fair) < 0.5


def test_odd_texts_and_labels(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 0), (4, 0)], "doc_id long, toxic int")
    docs = documents([(1, "blurg"), (2, None), (3, "x"), (4, ""), (None, "y" * 200000)])
    texts, toxic = labelled_sample(docs, labels)
    assert sorted(zip(map(str, texts), toxic)) == [("", 0), ("", 0), ("None", 0), ("blurg", 1)]
    scores = [r[0] for r in docs.select(toxicity("text", fit(texts, toxic))).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for s in scores)
    assert 0 <= score("a", fit([], np.zeros(0, np.int64))) <= 1
