"""Cut members out of JSON text without touching anything else in it.

Parsing and writing JSON again changes numbers and drops all but the last of
a repeated key.  These helpers find where the parts of a text lie instead.
They expect valid JSON.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

SPACE = re.compile(r"[ \t\n\r]*")
# Numbers stay text: only the place of a value counts, however long it is.
READER = json.JSONDecoder(strict=False, parse_int=str, parse_float=str)


def after_space(text: str, at: int) -> int:
    return SPACE.match(text, at).end()


def items(text: str, start: int) -> Iterator[tuple[int, int]]:
    """Start and end of each element of the array that begins at ``start``; none if it is no array."""
    at = after_space(text, start + 1)
    while text[start] == "[" and text[at] != "]":
        _, end = READER.raw_decode(text, at)
        yield at, end
        at = after_space(text, end)
        at = after_space(text, at + 1) if text[at] == "," else at


def members(text: str, start: int) -> Iterator[tuple[str, int, int, int]]:
    """Key, start, start of the value and end of each member of the object that begins at ``start``; none if it is no object."""
    at = after_space(text, start + 1)
    while text[start] == "{" and text[at] != "}":
        key, key_end = READER.raw_decode(text, at)
        value = after_space(text, after_space(text, key_end) + 1)
        _, end = READER.raw_decode(text, value)
        yield key, at, value, end
        at = after_space(text, end)
        at = after_space(text, at + 1) if text[at] == "," else at


def values_of(text: str, start: int, key: str) -> list[int]:
    """Where the values of a key begin, one for each time that the object names it."""
    return [value for name, _, value, _ in members(text, start) if name == key]


def without_keys(text: str, start: int, keys: frozenset[str]) -> tuple[int, str] | None:
    """End of the object that begins at ``start`` and its text without ``keys``; None if it has none of them."""
    found = list(members(text, start))
    kept = [text[at:end] for name, at, _, end in found if name not in keys]
    if len(kept) == len(found):
        return None
    return after_space(text, found[-1][3]) + 1, "{" + ",".join(kept) + "}"
