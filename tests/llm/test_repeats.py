import random
import re

from crawlstat.llm import exchange
from crawlstat.llm.repeats import repeated_passages


def brute_force(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            key = tuple(w[k : k + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


def result(frame):
    return sorted(((r.doc_id, r.n_words, sum(x["after"] - x["first"] for x in r.repeats), r.kept) for r in frame.collect()), key=repr)


def test_matches_brute_force_over_several_shards(documents, monkeypatch):
    monkeypatch.setattr(exchange.shard, "__defaults__", (3000,))
    monkeypatch.setattr(exchange, "BUCKET_BYTES", 5000)
    rng = random.Random(5)
    shared = [[rng.choice("abcdefgh") for _ in range(rng.randint(5, 40))] for _ in range(12)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 6)):
            words += rng.choice(shared) if rng.random() < 0.5 else [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(1, 30))]
        rows.append((i * 3, rng.choice([" ", "\n", " \t "]).join(words)))
    assert result(repeated_passages(documents(rows))) == brute_force(rows, 13)


def test_odd_rows(documents):
    long = " ".join(f"é{i}" for i in range(5000))
    rows = [(1, None), (2, ""), (3, " \n "), (4, long), (5, long), (5, long), (7, "x " * 40), (8, "x " * 12), (9, "x " * 13), (10, " ".join("abc"))]
    assert result(repeated_passages(documents(rows))) == brute_force(rows, 13)


def test_a_row_without_id_comes_last(documents):
    text = " ".join(map(str, range(20)))
    got = {r.doc_id: r.kept for r in repeated_passages(documents([(None, text), (4, text)])).collect()}
    assert got == {None: "", 4: text}


def test_empty_table(documents):
    assert repeated_passages(documents([])).count() == 0


def test_rows_without_id_are_spread_over_shards(documents, monkeypatch):
    monkeypatch.setattr(exchange.shard, "__defaults__", (3000,))
    rng = random.Random(6)
    shared = [" ".join(rng.choices("abcdefgh", k=20)) for _ in range(6)]
    rows = [(i if i % 3 else None, f"{rng.choice(shared)} w{i} {rng.choice(shared)}") for i in range(300)]
    frame = documents(rows)
    sizes = [r["count"] for r in exchange.shard(frame)[0].where("doc_id is null").groupBy("shard").count().collect()]
    assert len(sizes) > 3 and max(sizes) < 60
    last = 10**6
    want = brute_force([(last if i is None else i, t) for i, t in rows], 13)
    assert result(repeated_passages(frame)) == sorted(((None if i == last else i, *rest) for i, *rest in want), key=repr)
