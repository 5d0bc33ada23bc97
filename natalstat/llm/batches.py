"""Texts as Arrow hands them to a Python worker, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SLICE_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> list[bytes]:
    """The texts in UTF-8; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list[bytes]]:
    """Runs of whole texts that hold about ``limit`` bytes; a longer text stands alone."""
    held: list[bytes] = []
    size = 0
    for start in range(0, len(texts), 256):
        for text in text_bytes(texts.slice(start, 256)):
            if held and size + len(text) > limit:
                yield held
                held, size = [], 0
            held.append(text)
            size += len(text)
    if held:
        yield held
