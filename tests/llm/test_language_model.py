import math
import random
from collections import Counter

import numpy as np
import pytest

from crawlstat.llm import exchange
from crawlstat.llm.language_model import END, Trainer, is_held_out, log_probabilities, new_network, score_documents


def test_base_score_counts_and_held_out_gain(documents, monkeypatch):
    monkeypatch.setattr(exchange.shard, "__defaults__", (20000,))
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 30000)
    rng = random.Random(1)
    tongues = [[f"{c}{i}" for i in range(60)] for c in "xyz"]
    rows = [(i, " ".join(rng.choices(rng.choice(tongues), k=rng.randint(1, 60)))) for i in range(900)] + [(2000, None), (2001, " "), (2002, "X1 NEW É")]
    split = {i: (t or "").lower().split() + ["\n"] for i, t in rows}
    count = Counter(w for i, ws in split.items() if not is_held_out(i) for w in ws)
    total = sum(count.values())
    got = {r.doc_id: r for r in score_documents(documents(rows)).collect()}
    assert got.keys() == split.keys()
    for i, ws in split.items():
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (is_held_out(i), len(ws), sum(count[w] > 0 for w in ws), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in ws))
    held = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_network_is_normalised_and_learns_the_context():
    counts = np.ones(64)
    counts[[2, 4]] = 500
    trainer = Trainer(new_network(counts), counts)
    rng = np.random.default_rng(1)
    for _ in range(800):
        before = rng.choice([1, 3], 1024)
        trainer.step(np.full(1024, END), before, before + 1)
    every = np.arange(64)
    after = [log_probabilities(trainer.net, np.full(64, END), np.full(64, b), every) for b in (1, 3)]
    assert np.allclose([(10**x).sum() for x in after], 1)
    assert after[0][2] > math.log10(0.7) and after[1][4] > math.log10(0.7)


def test_every_token_is_trained_on():
    counts = np.full(64, 1e6)
    assert sorted(Trainer(new_network(counts), counts).order(5000)) == list(range(5000))
    few = np.bincount(Trainer(new_network(counts), np.full(64, 20_000)).order(5000), minlength=5000)
    assert set(few) == {2, 3}


def test_words_of_a_class_are_learned_together(monkeypatch):
    tokens, types = 50_000, 10_000
    sizes, choose = [], Trainer._choose
    monkeypatch.setattr(Trainer, "_choose", lambda self, *args: sizes.append(len(args[2])) or choose(self, *args))
    rng = np.random.default_rng(1)
    trainer = Trainer(new_network(np.ones(types)), np.ones(types))
    trainer.step(*rng.integers(1, types, (3, tokens)))
    # Every token teaches its class and its type, in few steps of a bounded size.
    assert sum(sizes) == 2 * tokens and max(sizes) <= 1024
    assert len(sizes) <= 2 * tokens / 1024 + types**0.5 + 1


def test_words_beyond_the_most_frequent_have_their_own_context(documents):
    # Pairs of made-up words with one ending and one frequency: only their order tells them apart.
    rng = random.Random(4)
    pairs = [(f"a{i}xx", f"b{i}xx") for i in range(150)]
    rows = [(i, " ".join(w for p in rng.choices(pairs, k=20) for w in p)) for i in range(1500)]
    right, wrong = ([i for i in range(5000, 5400) if is_held_out(i)][k::2] for k in (0, 1))
    rows += [(i, " ".join(pairs[k])) for k, i in enumerate(right)] + [(i, f"{pairs[k][0]} {pairs[k + 1][1]}") for k, i in enumerate(wrong)]
    score = {r.doc_id: r.score for r in score_documents(documents(rows)).collect()}
    assert sum(score[a] > score[b] + 0.5 for a, b in zip(right, wrong)) >= 0.9 * min(len(right), len(wrong))


def test_empty_table(documents):
    assert score_documents(documents([])).count() == 0
