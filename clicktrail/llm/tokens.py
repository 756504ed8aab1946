"""Encoding texts chunk by chunk with a memory of the chunks already seen.

Natural text repeats its words, and tokenizers never merge across certain
spaces. Texts are therefore cut there, and each distinct chunk is encoded once
per Python worker. Token ids are held as little-endian unsigned 32-bit
integers, so a text's ids are its chunks' bytes joined.
"""

from __future__ import annotations

import sys
from array import array
from collections.abc import Callable, Iterable

#: Chunks remembered by one worker, about 200 bytes each; the memory starts afresh when it is full.
REMEMBERED = 800_000


def packed_ids(ids: Iterable[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class ChunkMemory:
    """Ids of chunks; ``encode`` turns a list of new chunks into their ids."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}

    def ids(self, chunked: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as the list of its chunks."""
        if len(self.known) > self.limit:
            self.known.clear()
        new = list(set().union(*chunked).difference(self.known))
        self.known.update(zip(new, self.encode(new)))
        get = self.known.__getitem__
        return [b"".join(map(get, chunks)) for chunks in chunked]
