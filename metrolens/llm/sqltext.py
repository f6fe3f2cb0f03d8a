"""Pieces of SQL shared by the operators that stay within Spark's own functions."""

from __future__ import annotations

#: Regular expressions of white space and of anything between normalised words.
SPACES = r"[\\x20\\x09-\\x0D]+"
SEPARATORS = r"[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to a value that is worked out once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def spaced_words(text: str) -> str:
    """SQL for the words of a text: runs of anything but ASCII white space; none for null."""
    return f"array_remove(split(coalesce({text}, ''), '{SPACES}'), '')"


def normal_words(text: str) -> str:
    """SQL for the normalised words of a text: digits, letters with A-Z in lower case, none for null."""
    return f"array_remove(split(translate(coalesce({text}, ''), '{UPPER}', '{LOWER}'), '{SEPARATORS}'), '')"
