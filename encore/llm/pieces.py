"""Token ids of whole texts for a vocabulary with word ends.

That tokenizer lower-cases, drops white space and merges inside words only, so
a word has the same ids wherever it stands. A slice of texts is therefore split
into words by array operations, each distinct word is encoded once by the
tokenizers library, and the ids are put back in order. Stretches between white
space whose splits depend on more than ASCII classes and Latin letters go to
the library whole.
"""

from __future__ import annotations

import hashlib
import struct
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from encore.llm.textarrays import Slice, byte_sums, list_bounds, range_hashes

MOST_KNOWN = 1_000_000
_SPACE, _LETTER, _DIGIT, _OTHER = range(4)


def _classes() -> tuple[np.ndarray, np.ndarray]:
    """Class of every byte, and whether it makes its stretch an odd one."""
    kinds = np.full(256, _OTHER, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = _SPACE
    kinds[0x30:0x3A] = _DIGIT
    kinds[0x41:0x5B] = kinds[0x61:0x7B] = kinds[0x80:] = _LETTER
    odd = np.zeros(256, bool)
    odd[[*range(0x09), *range(0x0E, 0x20), 0x7F, ord("'"), ord("<"), 0xC2, *range(0xCA, 0x100)]] = True
    return kinds, odd


_KINDS, _ODD = _classes()


class PieceEncoder:
    """Encodes slices of texts; keeps the ids of words it has met, up to a bound."""

    def __init__(self, content: bytes) -> None:
        self.tokenizer = Tokenizer.from_str(content.decode("utf-8"))
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[int, bytes] = {}

    def encode(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice in order, and the offsets of each text's ids."""
        starts, ends, hashes = self._split(part)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        if len(self.known) > MOST_KNOWN:
            self.known.clear()
        coded = list(map(self.known.get, keys))
        new = [at for at, ids in enumerate(coded) if ids is None]
        data = part.data.tobytes()
        words = [data[starts[first[at]] : ends[first[at]]].decode("utf-8") for at in new]
        for at, found in zip(new, self.tokenizer.encode_batch(words, add_special_tokens=False), strict=True):
            self.known[keys[at]] = coded[at] = struct.pack(f"<{len(found)}I", *found.ids)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        flat = np.frombuffer(b"".join(coded), np.uint32)
        lengths = sizes[which]
        bounds = list_bounds(lengths)
        ids = flat[np.arange(bounds[-1]) + np.repeat(list_bounds(sizes)[which] - bounds[:-1], lengths)]
        return ids, bounds[np.searchsorted(starts, part.offsets)]

    def _split(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = _KINDS[part.data]
        changes = np.ones(len(kinds) + 1, bool)
        changes[1:-1] = kinds[1:] != kinds[:-1]
        spaces = np.ones(len(kinds) + 1, bool)
        spaces[1:-1] = (kinds[1:] == _SPACE) | (kinds[:-1] == _SPACE)
        spaces[part.offsets] = changes[part.offsets] = True
        digits = kinds == _DIGIT
        changes[:-1] |= digits
        changes[1:] |= digits
        odd = _ODD[part.data]
        latin = np.flatnonzero(part.data[:-1] == 0xC3) if len(kinds) else np.zeros(0, np.int64)
        odd[latin] = np.isin(part.data[latin + 1], (0x97, 0xB7))
        if odd.any():
            edges = np.flatnonzero(spaces)
            stretches = np.unique(np.searchsorted(edges, np.flatnonzero(odd), "right") - 1)
            for low, high in zip(edges[stretches], edges[stretches + 1], strict=True):
                changes[low + 1 : high] = False
        edges = np.flatnonzero(changes)
        starts, ends = edges[:-1], edges[1:]
        words = kinds[starts] != _SPACE
        starts, ends = starts[words], ends[words]
        hashes = range_hashes(byte_sums(part.data), starts, ends)
        tags = np.flatnonzero(part.data == ord("<"))
        for at in np.unique(np.searchsorted(starts, tags, "right") - 1):
            exact = part.data[starts[at] : ends[at]].tobytes()
            hashes[at] = int.from_bytes(hashlib.blake2b(exact, digest_size=8).digest(), "little")
        return starts, ends, hashes


@lru_cache(maxsize=1)
def piece_encoder(content: bytes) -> PieceEncoder:
    """The encoder of a vocabulary file's bytes, built once per Python worker."""
    return PieceEncoder(content)
