"""SimHash fingerprints and near-duplicate groups against plain loops."""

from __future__ import annotations

import random

import xxhash

from metrolens.llm.components import components
from metrolens.llm.simhash import keep_first_of_group, near_duplicates, near_links, simhash

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def plain_simhash(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", text) if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots_of(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and root[b] < root[a]:
                    root[a] = root[b]
                    changed = True
    return root


def test_simhash_equals_the_definition():
    for text in [None, "", " \n", "One", "Two wörds", "a b c", "ÀB c d\x0be F f f f f", "x y z " * 40]:
        assert simhash(text) == plain_simhash(text)


def test_components_of_chains_and_stars(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    both = {frozenset(x) for x in links}
    nodes = {n for x in links for n in x}
    want = roots_of(sorted(nodes), lambda a, b: frozenset((a, b)) in both)
    got = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def test_links_reach_all_within_the_distance(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(4))) for c in centres for _ in range(40)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    for bits in (0, 1, 2):
        want = roots_of(sorted(signed), lambda a, b: bin((a ^ b) & (2 ** 64 - 1)).count("1") <= bits)
        links = near_links(frame, bits)
        got = {r.node: r.root for r in components(links).collect()}
        assert got == {n: r for n, r in want.items() if n != r}, bits


def test_documents_with_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(30_000))
    rows = [(7, "a b c d", "x", 1), (3, "A B  C d", None, None), (5, None, "y", 2), (4, "", "y", 2),
            (9, long_text, "z", 3), (9, long_text, "z", 3), (None, "only one", "z", 3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(((r.doc_id or -1), r.component_id) for r in near_duplicates(docs).collect())
    assert got == [(-1, None), (3, 3), (4, 4), (5, 4), (7, 3), (9, 9), (9, 9)]
    kept = keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 4, 9]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_repeated_id_does_not_take_another_group_along(spark):
    rows = [(1, "one two three four", "x", 1), (2, "one two three four", "x", 1), (2, "nothing like the others here", "y", 2)]
    kept = keep_first_of_group(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, rows[0][1]), (2, rows[2][1])]
