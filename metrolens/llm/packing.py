"""Best-fit packing of token pieces into as few training sequences as possible.

The packing is planned on the number of pieces of each length, a table of at
most ``capacity`` rows however many documents there are.  The plan is a list
of runs: so many pieces of one length, each in the next sequence, at one
offset.  Pieces then look up their run by length and rank.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.tokens import default_tokenizer, token_pieces
from metrolens.session import materialize

CAPACITY = 2048
#: Groups of equal cardinality whose lengths are rounded up to the largest.
GROUPS = 48
#: Shares of the composed sequences to open; the share that needs the fewest sequences wins.
SHARES = (0.1, 0.25, 0.5, 0.75)
#: Pieces of at most this share of a sequence are small and fill the gaps last.
SMALL_SHARE = 1 / 16
#: One length's pieces are ranked in so many parts at least, each of about so many rows at most.
RANK_PARTS, RANK_ROWS = 64, 100_000


class Run(NamedTuple):
    """``count`` pieces of ``length``, from ``first_rank`` on, one in each sequence from ``first_sequence`` on."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def grouped(counts: dict[int, int], groups: int) -> list[list[list[int]]]:
    """Lengths in falling order dealt into groups of equal cardinality: lists of [length, count]."""
    total = sum(counts.values())
    out, room = [[]], -(-total // groups) if total else 0
    size = room
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append([])
                room = size
            take = min(left, room)
            out[-1].append([length, take])
            left -= take
            room -= take
    return [g for g in out if g]


def best_configuration(values: np.ndarray, sizes: list[int], capacity: int) -> np.ndarray:
    """How often to take each size for the largest total value that fits one sequence."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for i, size in enumerate(sizes):
        for _ in range(capacity // size):
            found = best[:-size] + values[i]
            better = found > best[size:] + 1e-12
            if not better.any():
                break
            best[size:][better] = found[better]
            last[size:][better] = i
    taken, room = np.zeros(len(sizes)), capacity
    while room >= 0 and last[room] >= 0:
        taken[last[room]] += 1
        room -= sizes[last[room]]
    return taken


def configurations(sizes: list[int], demand: list[int], capacity: int) -> list[tuple[np.ndarray, float]]:
    """How many sequences of each configuration of few sizes hold the demand in the fewest sequences.

    Solves the linear relaxation by adding one profitable configuration at
    a time, so the numbers may be fractions.
    """
    k = len(sizes)
    basis = np.diag([float(capacity // s) for s in sizes])
    demand_ = np.array(demand, float)
    amount = demand_ / np.diag(basis)
    for _ in range(12 * k):
        inverse = np.linalg.inv(basis)
        prices = inverse.sum(axis=0)
        new = best_configuration(prices, sizes, capacity)
        if prices @ new <= 1 + 1e-7:
            break
        change, amount = inverse @ new, inverse @ demand_
        steps = np.where(change > 1e-9, np.maximum(amount, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(steps))] = new
        amount = np.linalg.solve(basis, demand_)
    return [(column, x) for column, x in zip(basis.T.astype(int), amount) if x > 0]


class Plan:
    """Sequences opened so far, by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.runs: list[Run] = []
        self.ranks: dict[int, int] = defaultdict(int)
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, count)
        self.rooms = 0  # bit r is set if some open sequence has room r

    def place(self, length: int, count: int, first: int, room: int) -> None:
        if not count:
            return
        self.runs.append(Run(length, self.ranks[length], count, first, self.capacity - room))
        self.ranks[length] += count

    def leave(self, first: int, count: int, room: int) -> None:
        if count and room:
            self.open[room].append((first, count))
            self.rooms |= 1 << room

    def fill(self, lengths: list[int], count: int) -> None:
        """Open ``count`` sequences that each hold ``lengths``."""
        room = self.capacity
        for length in lengths:
            self.place(length, count, self.sequences, room)
            room -= length
        self.leave(self.sequences, count, room)
        self.sequences += count

    def best_fit(self, length: int, count: int) -> None:
        """Put pieces where they leave the least room, else in new sequences."""
        while count:
            fitting = self.rooms >> length
            if not fitting:
                each = self.capacity // length
                if count >= each:
                    self.fill([length] * each, count // each)
                    count %= each
                if count:
                    self.fill([length] * count, 1)
                return
            room = length + (fitting & -fitting).bit_length() - 1
            first, there = self.open[room].pop()
            if not self.open[room]:
                self.rooms ^= 1 << room
            used = min(count, there)
            self.place(length, used, first, room)
            self.leave(first, used, room - length)
            self.leave(first + used, there - used, room)
            count -= used


def taken(queue: list[list[int]], count: int) -> list[list[int]]:
    """Remove ``count`` pieces from the front of a queue of [length, count]."""
    out = []
    while count:
        length, there = queue[0]
        used = min(count, there)
        out.append([length, used])
        queue[0][1] -= used
        if used == there:
            queue.pop(0)
        count -= used
    return out


def composed(counts: dict[int, int], queues: dict[int, list[list[int]]],
             compositions: list[tuple[np.ndarray, float]], share: float, capacity: int) -> Plan:
    """The plan that opens ``share`` of the composed sequences and places the other pieces by best fit."""
    plan, left = Plan(capacity), dict(counts)
    plan.fill([capacity], left.pop(capacity, 0))
    queues = {size: [list(x) for x in queue] for size, queue in queues.items()}
    for column, amount in compositions:
        slots = [q for q, n in zip(queues.values(), column) for _ in range(n)]
        times = int(amount * share)
        actual = [taken(q, times) for q in (slots[:-1] or slots)]
        while times:
            same = min(segments[0][1] for segments in actual)
            lengths = [taken(segments, same)[0][0] for segments in actual]
            plan.fill(lengths, same)
            for length in lengths:
                left[length] -= same
            times -= same
    for length in sorted(left, reverse=True):
        plan.best_fit(length, left[length])
    return plan


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> Plan:
    """Plan the packing of so many pieces of each length.

    Large lengths are dealt into groups of equal cardinality and rounded up
    to each group's largest; sequences are composed of these few sizes; the
    actual lengths take the places of the rounded ones.  The last and
    smallest place of a composition stays free, as the room there differs
    from the rounded size.  The pieces left over, from large to small, go
    where they fit best.
    """
    large = {n: c for n, c in counts.items() if capacity * SMALL_SHARE < n < capacity}
    queues: dict[int, list[list[int]]] = {}
    for queue in grouped(large, groups):  # groups that round to one size are one
        queues.setdefault(queue[0][0], []).extend(queue)
    demand = [sum(c for _, c in q) for q in queues.values()]
    compositions = configurations(list(queues), demand, capacity) if queues else []
    return min((composed(counts, queues, compositions, share, capacity) for share in SHARES),
               key=lambda plan: plan.sequences)


def pack(pieces: DataFrame, capacity: int = CAPACITY, groups: int = GROUPS) -> DataFrame:
    """Add sequence_id and offset to every piece.

    ``pieces`` needs doc_id, piece and length (1 to ``capacity``); its other
    columns are kept.  Pieces of a sequence lie without gaps from offset 0.
    Leave out token ids that the result doesn't need: all columns are
    written once to the shared checkpoint folder.  An empty table gives an
    empty one.
    """
    columns = pieces.columns
    pieces = materialize(pieces.select(F.struct("*").alias("row"), "length", F.xxhash64("*").alias("order")))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = max(RANK_PARTS, sum(counts.values()) // RANK_ROWS)
    pieces = pieces.withColumn("part", F.pmod("order", F.lit(parts)))
    before = (pieces.groupBy("length", "part").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("length", "part", F.coalesce("before", F.lit(0)).alias("before")))
    in_part = F.row_number().over(Window.partitionBy("length", "part").orderBy("order"))
    ranked = (pieces.withColumn("rank", in_part - 1).join(before, ["length", "part"])
              .withColumn("rank", F.col("rank") + F.col("before")))
    runs = packing_plan(counts, capacity, groups).runs
    plan = pieces.sparkSession.createDataFrame(
        [tuple(map(int, r)) for r in runs], "size long, first_rank long, count long, first_sequence long, at long")
    # The plan's size depends on the capacity alone.
    mine = ((F.col("length") == F.col("size")) & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("count")))
    return (ranked.join(F.broadcast(plan), mine)
            .select(*[F.col("row").getField(c).alias(c) for c in columns],
                    (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"),
                    F.col("at").alias("offset")))


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_path or default_tokenizer(), capacity)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), capacity)


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
