"""Token ids of whole texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
#: Unicode white space, as the tokenizer's split pattern knows it.
SPACE = "\t-\r \x85\xa0  -     　"
#: A word with the white space before it; marks after a letter or digit are a word of their own.
WORD = re.compile(f"[{SPACE}]*[^{SPACE}.,;:!?]++(?<=[^\\W_])(?=[.,;:!?])|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Letters up to here are letters in every edition of Unicode that is in use.
LAST_LATIN = "\u024f"
#: Half of the words whose ids one worker remembers, and the longest of them.
CACHE_WORDS, CACHE_CHARS = 300_000, 64


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def byte_alphabet() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Encoder(dict):
    """Encodes texts with a tokenizer file, remembering the ids of frequent words.

    A byte-level BPE tokenizer never joins a character that isn't white
    space with white space after it, nor a letter or digit with a mark after
    it, so the ids of a text are those of its words.  Texts with added
    tokens, and tokenizers of other kinds, are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        split = config.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                        and split.get("use_regex", True) and not config.get("normalizer"))
        self.model = self.tokenizer.model
        self.alphabet = byte_alphabet()
        self.added = [t["content"] for t in config.get("added_tokens", [])]
        self.older: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word) or self.new_ids(word)
        if len(word) <= CACHE_CHARS:
            if len(self) >= CACHE_WORDS:  # words that aren't met again before the next time are forgotten
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def new_ids(self, word: str) -> bytes:
        letters = word.removeprefix(" ")
        if letters.isalpha() and max(letters) <= LAST_LATIN:  # letters are one unit of the model
            unit = word.encode().decode("latin-1").translate(self.alphabet)
            return packed([token.id for token in self.model.tokenize(unit)])
        return self.whole(word)

    def ids(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of the text."""
        text = text or ""
        if not self.by_word or any(t in text for t in self.added):
            return self.whole(text)
        return b"".join(map(self.__getitem__, WORD.findall(text)))


@lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """The encoder of this Python worker, which keeps what it remembers from task to task."""
    return Encoder(tokenizer_json)


def pieces(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, end) of a document's pieces: all full but perhaps the first."""
    first = length % capacity or capacity
    cuts = [0, *range(min(first, length), length + 1, capacity)]
    return list(zip(cuts, cuts[1:]))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """The tokens of every document, closed by an end id and cut to ``capacity``.

    Returns doc_id, piece (from 0), start (ids of the document before it),
    length and ids (binary, little-endian unsigned 32-bit).  A null text is
    an empty one and gives the end id alone; only documents longer than
    ``capacity`` are cut.  Repeated rows give repeated pieces; other columns
    are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text(encoding="utf-8"))
    end = struct.pack("<I", END_ID)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembering = encoder(shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows, piece, start, ids = [], [], [], []
                for i, text in enumerate(batch.column(1)):
                    tokens = remembering.ids(text.as_py()) + end
                    for n, (a, b) in enumerate(pieces(len(tokens) // 4, capacity)):
                        rows.append(i)
                        piece.append(n)
                        start.append(a)
                        ids.append(tokens[4 * a:4 * b])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int32())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary")
