import random

import numpy as np
import xxhash

from crawlstat.llm.components import connected_components, roots
from crawlstat.llm.simhash import close_pairs, fingerprint, linked_fingerprints, near_duplicates


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + n]), 42) for i in range(max(1, len(words) - n + 1))] if words else []
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_fingerprint_by_definition():
    for text in (None, "", "  ", "One", "one TWO", "a b c", "É b\tc  d\ne", "the cat sat on the mat " * 50):
        assert fingerprint(text) == plain_fingerprint(text)


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(3)
    codes = np.unique(rng.integers(0, 2**63, 40, np.uint64)[rng.integers(0, 40, 1500)] ^ (np.uint64(1) << rng.integers(0, 12, 1500).astype(np.uint64)) ^ (np.uint64(1) << rng.integers(0, 12, 1500).astype(np.uint64)))
    group = rng.integers(0, 3, len(codes))
    a, b = close_pairs(codes, group, 2)
    near = (np.bitwise_count(codes[:, None] ^ codes) <= 2) & (group[:, None] == group)
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist())} == {frozenset(p) for p in zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near, 1))))}


def test_links_connect_what_all_pairs_connect(spark):
    rng = random.Random(2)
    codes = {0, -1}
    for _ in range(25):
        code = rng.getrandbits(64) - 2**63
        for _ in range(rng.randint(1, 6)):
            codes.add(code)
            code ^= (1 << rng.randint(0, 62)) ^ (1 << rng.randint(0, 62))
    found = connected_components(linked_fingerprints(spark.createDataFrame([(c,) for c in codes], "fingerprint long")))
    got = {r.node: r.component for r in found.collect()}
    want = components(sorted(codes), lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
    assert {c: got.get(c, c) for c in codes} == want


def test_long_chain_and_hub(spark):
    links = [(i, i + 1) for i in range(1, 70)] + [(200, i) for i in range(100, 200)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 71)} | {i: 100 for i in range(100, 201)}
    assert roots(5, np.array([4, 1]), np.array([3, 3])).tolist() == [0, 1, 2, 1, 1]


def test_documents(documents):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(9, text), (4, text + " end"), (7, None), (3, ""), (3, ""), (5, "one"), (6, "One"), (None, "two")]
    got = {(r.doc_id, r.component_id) for r in near_duplicates(documents(rows)).collect()}
    close = (fingerprint(text) ^ fingerprint(text + " end")).bit_count() <= 2
    assert got == {(9, 4 if close else 9), (4, 4), (7, 3), (3, 3), (5, 5), (6, 5), (None, None)}
    assert near_duplicates(documents([])).count() == 0
