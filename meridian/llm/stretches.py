"""Exact division of texts at places that no byte-level tokenizer reads across.

Byte-level tokenizers first split a text by a pattern in which a single space always
begins a new match when it stands between two other characters.  Cutting there and
tokenizing the parts gives the same tokens as tokenizing the whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

CUT = re.compile(r"(?<=\S) (?=\S)")
STRETCH_CHARS = 1 << 20


def stretches(text: str, size: int = STRETCH_CHARS) -> Iterator[str]:
    """The text in consecutive parts of about ``size`` characters, so that long texts need little memory."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pieces(stretch: str) -> tuple[str, list[str]]:
    """The first piece as it stands, and all later pieces without the space that leads each of them."""
    first, *rest = CUT.split(stretch)
    return first, rest
