"""Tokenizing by text chunks that repeat.

A tokenizer that drops white space never merges across a space or line break, so the
ids of a text are the ids of the chunks between them, one after the other. Most chunks
repeat, and each is encoded once while it stays in a bounded cache.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable

import numpy as np

#: Token ids in memory and between tasks: little-endian unsigned 32-bit.
IDS = np.dtype("<u4")
#: Chunks that a Python worker holds before it starts afresh, and the longest that is held.
CACHED_CHUNKS = 150_000
CACHED_LENGTH = 64


def pack(ids: list[int]) -> bytes:
    """Token ids as IDS."""
    return struct.pack(f"<{len(ids)}I", *ids)


class ChunkEncoder:
    """Encodes texts with a function from a list of chunks to the packed ids of each; holds about ``cached`` chunks."""

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]], cached: int = CACHED_CHUNKS):
        self._cached = cached
        self._encode_chunks = encode_chunks
        self._cache: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids of a text, packed as IDS; null is empty."""
        cache = self._cache
        if len(cache) > self._cached:
            cache.clear()
        chunks = (text or "").replace("\n", " ").split(" ")
        missing = [c for c in set(chunks) if c not in cache]
        if missing:
            cache.update(zip(missing, self._encode_chunks(missing), strict=True))
        packed = b"".join([cache[c] for c in chunks])
        for chunk in missing:
            if len(chunk) > CACHED_LENGTH:
                del cache[chunk]
        return packed
