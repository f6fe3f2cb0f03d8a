"""Token pieces against the plain tokenizer, and packings against their rules."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrolens.llm.packing import pack, pack_documents, packing_plan
from metrolens.llm.tokens import Encoder, default_tokenizer, token_pieces

PLAIN = Tokenizer.from_file(default_tokenizer())
ENCODER = Encoder(Path(default_tokenizer()).read_text(encoding="utf-8"))
ALPHABET = st.sampled_from(list("aZ é9'.,!\n\t\x0b\x1c\x85 　ß漢😀") + ["'s", "<|endoftext|>", "  "])


@settings(max_examples=300, deadline=None)
@given(st.lists(ALPHABET, max_size=30).map("".join))
def test_ids_by_word_equal_ids_of_the_whole_text(text):
    got = np.frombuffer(ENCODER.ids(text), "<u4").tolist()
    assert got == PLAIN.encode(text, add_special_tokens=False).ids


def check_plan(counts, capacity):
    plan = packing_plan(counts, capacity)
    placed = defaultdict(list)
    ranks = defaultdict(list)
    for run in plan.runs:
        ranks[run.length] += range(run.first_rank, run.first_rank + run.count)
        for i in range(run.count):
            placed[run.first_sequence + i].append((run.offset, run.length))
    assert {n: len(r) for n, r in ranks.items()} == {n: c for n, c in counts.items() if c}
    assert all(sorted(r) == list(range(len(r))) for r in ranks.values())
    assert len(placed) == plan.sequences
    for parts in placed.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return plan


def test_plans_are_gapless_and_near_the_fewest():
    rng = random.Random(1)
    assert packing_plan({}, 64).sequences == 0
    for _ in range(30):
        check_plan(dict(Counter(rng.randrange(1, 65) for _ in range(rng.randrange(1, 400)))), 64)
    counts = dict(Counter(min(2048, int(rng.lognormvariate(6.3, 1)) + 1) for _ in range(20_000)))
    plan = check_plan(counts, 2048)
    assert plan.sequences <= 1.003 * sum(n * c for n, c in counts.items()) / 2048


def test_documents_round_trip(spark):
    texts = ["Hello world", None, "", "a " * 500, "Hello world", "wörd, " * 131 + "x<|endoftext|>"]
    rows = [(i if i != 4 else 0, t, 7, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, offset string")
    want = Counter()
    for doc_id, text, *_ in rows:
        want[doc_id, tuple(PLAIN.encode(text or "", add_special_tokens=False).ids + [0])] += 1
    whole = pack(token_pieces(docs, default_tokenizer(), 64), 64).collect()
    by_start = defaultdict(list)
    for r in whole:
        assert r.length == len(r.ids) // 4 <= 64 and (r.piece == 0 or r.length == 64)
        by_start[r.doc_id].append(r)
    for (doc_id, ids), times in want.items():
        mine = sorted(by_start[doc_id], key=lambda r: r.start)
        joined = b"".join(r.ids for r in mine[::times])
        assert tuple(np.frombuffer(joined, "<u4").tolist()) == ids
    room = defaultdict(int)
    for r in sorted(whole, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == room[r.sequence_id]
        room[r.sequence_id] += r.length
    assert max(room.values()) <= 64
    assert pack_documents(docs.filter(F.lit(False)), capacity=64).count() == 0
