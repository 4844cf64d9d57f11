"""Words of long texts, some at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

BLANK = re.compile(rb"[ \t\n\x0b\f\r]")
BLOCK_BYTES = 1 << 20


def word_blocks(data: bytes, size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """The words of a text, some at a time, so that long texts need little memory."""
    start = 0
    while start < len(data):
        blank = BLANK.search(data, start + size)
        end = blank.start() if blank else len(data)
        yield data[start:end].split()
        start = end
