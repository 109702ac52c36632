"""The text reports as a whole, counts and digests included, against plain definitions."""

import hashlib
import random
import re

import numpy as np
import xxhash

from crawlstat.llm import benchmark, embeddings, mixing, repeats, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus(seed):
    """Made-up texts that share passages, with odd rows."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choices([f"w{k}" for k in range(300)] + ["É", "a-b"], k=rng.randint(8, 40))) for _ in range(30)]
    rows = [(i, rng.choice([" ", "\n\t"]).join(rng.choices(passages, k=rng.randint(0, 6)) + [f"own{i}"] * rng.randint(0, 20))) for i in range(120)]
    return passages, rows + [(500, None), (501, ""), (502, " \n "), (503, passages[0] + " x" * 30000), (504, "one")]


def report(job, spark, folder, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return sorted(tuple(r) for r in job(spark, str(folder)).collect())


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def components(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        before = dict(root)
        for a in nodes:
            for b in nodes:
                if linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
        if root == before:
            break
    return root


def test_repeated_passages(spark, documents, tmp_path):
    _, rows = corpus(1)
    first = {}
    split = {i: WORD.findall(t or "") for i, t in rows}
    for i, words in split.items():
        for k in range(len(words) - 12):
            first[tuple(words[k : k + 13])] = min(i, first.get(tuple(words[k : k + 13]), i))
    want = []
    for i, words in split.items():
        gone = {j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < i for j in range(k, k + 13)}
        want.append((i, len(words), len(gone), digest(" ".join(w for k, w in enumerate(words) if k not in gone))))
    got = report(repeats.repeat_report, spark, tmp_path, documents=documents(rows))
    assert [r[:4] for r in got] == sorted(want) and any(r[2] for r in got)


def test_benchmark_passages(spark, documents, tmp_path):
    passages, rows = corpus(2)
    items = [(f"q{k}", p.upper() + "?") for k, p in enumerate(passages[:12])] + [("short", "own7, OWN7"), ("none", "?!"), ("null", None)]
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    runs = {}
    for item, text in items:
        words = plain(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            runs.setdefault(tuple(words[k : k + 10]), set()).add(item)
    want = []
    for i, text in rows:
        words, hit, found = plain(text), set(), set()
        for size in {len(r) for r in runs}:
            for k in range(len(words) - size + 1):
                if own := runs.get(tuple(words[k : k + size])):
                    hit |= {*range(k, k + size)}
                    found |= own
        want.append((i, len(words), len(hit), len(found), digest(",".join(sorted(found))), bool(hit)))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = report(benchmark.contamination_report, spark, tmp_path, documents=documents(rows), benchmark=table)
    assert [r[:6] for r in got] == sorted(want) and any(r[5] for r in got)


def test_near_copies_by_text(spark, documents, tmp_path):
    _, rows = corpus(3)
    rows += [(600 + i, t + " end" if i % 2 else t) for i, t in rows[:40]]

    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    own = {i: fingerprint(t) for i, t in rows}
    root = components(sorted(own), lambda a, b: (own[a] ^ own[b]).bit_count() <= 2)
    got = report(simhash.near_duplicate_report, spark, tmp_path, documents=documents(rows))
    assert [r[:3] for r in got] == sorted((i, f"{f:016x}", root[i]) for i, f in own.items())


def test_near_copies_by_vector(spark, tmp_path):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(25, 8))
    vectors = {i: (base[i % 25] * rng.choice([0.5, 3]) + rng.normal(size=8) * rng.choice([0, 0.1, 0.4])).astype(np.float32).tolist() for i in range(150)}
    odd = {200: None, 201: [0.0] * 8, 202: [float("nan")] * 8, 203: [None, *[1.0] * 7], 204: [1.0, 2.0], 205: [2.0, 4.0]}
    rows = vectors | odd
    valid = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows.items() if i not in (200, 201, 202, 203)}

    def linked(a, b):
        return a != b and a in valid and b in valid and len(valid[a]) == len(valid[b]) and valid[a] @ valid[b] >= 0.9

    root = components(sorted(rows), linked)
    want = [(i, sum(linked(i, j) for j in rows), root[i], root[i] == i) for i in sorted(rows)]
    table = spark.createDataFrame([(i, v) for i, v in rows.items()], "vec_id long, embedding array<float>")
    got = report(embeddings.near_duplicate_report, spark, tmp_path, embeddings=table)
    assert [r[:4] for r in got] == want


def test_mixed_sources(spark, documents, tmp_path):
    _, rows = corpus(5)
    rows = [(i, t, None, random.Random(i).choice(["a", "b", None])) for i, t in rows]
    got = report(mixing.mixing_report, spark, tmp_path, documents=documents(rows))
    size = {i: len(WORD.findall(t or "")) for i, t, _, _ in rows}
    source = {i: s for i, _, _, s in rows}
    total = {s: sum(size[i] for i in size if source[i] == s) for s in ("a", "b", None)}
    for i, own, whole, target, taken in got:
        assert (own, whole) == (size[i], total[source[i]])
        assert taken in [own * k for k in range(4)] and target <= 3 * whole
    assert abs(sum({source[r[0]]: r[3] for r in got}.values()) - sum(total.values())) < 1e-6 * sum(total.values())
    assert sorted(tuple(r) for r in mixing.mixing_report(spark, str(tmp_path)).collect()) == got
