"""A static range asymmetric numeral system over token ids, in numpy.

A block's symbols are dealt in turn to `LANES` coder states that advance
together, one array operation at a time. All blocks share one frequency table.
Every `CHECKPOINT_STEPS` steps a checkpoint keeps the states and the place in
the stream, so that decoding can start there.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

SCALE_BITS = 20
LANES = 1024
CHECKPOINT_STEPS = 128
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)
_SLOTS = np.uint64((1 << SCALE_BITS) - 1)


class FrequencyTable:
    """Counts scaled to a sum of 2**SCALE_BITS, at least 1 for every symbol that occurs."""

    def __init__(self, counts: np.ndarray) -> None:
        total, room = int(counts.sum()), 1 << SCALE_BITS
        if np.count_nonzero(counts) > room:
            raise ValueError("more symbols than the table has room for")
        scaled = np.where(counts > 0, np.maximum(1, counts * (room / max(total, 1))), 0).astype(np.int64)
        excess = int(scaled.sum()) - room
        if total and excess < 0:
            scaled[scaled.argmax()] -= excess
        while excess > 0:
            spare = np.maximum(scaled - 1, 0)
            taken = np.minimum(spare, np.ceil(spare * (excess / spare.sum())).astype(np.int64))
            over = np.cumsum(taken) - excess
            taken = np.where(over > 0, np.maximum(taken - over, 0), taken)
            scaled -= taken
            excess -= int(taken.sum())
        self.frequency = scaled.astype(np.uint64)
        self.start = (np.cumsum(scaled) - scaled).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)


def encode_block(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """A self-contained block with its checkpoints and, at the end, its checksum."""
    steps = -(-len(symbols) // LANES)
    states = np.full(LANES, _LOW, np.uint64)
    words: list[np.ndarray] = [np.zeros(0, np.uint32)] * steps
    kept = []
    for step in range(steps - 1, -1, -1):
        now = symbols[step * LANES : (step + 1) * LANES]
        frequency, lane = table.frequency[now], states[: len(now)]
        full = lane >= frequency << np.uint64(63 - SCALE_BITS)
        words[step] = lane[full].astype(np.uint32)
        lane[full] >>= _WORD
        quotient = lane // frequency
        lane[:] = (quotient << _BITS) + (lane - quotient * frequency) + table.start[now]
        if step % CHECKPOINT_STEPS == 0:
            kept.append((step, states.copy()))
    places = np.cumsum([0, *map(len, words)])
    body = [struct.pack("<QI", len(symbols), len(kept))]
    body += [struct.pack("<Q", places[step]) + saved.tobytes() for step, saved in reversed(kept)]
    body += [part.tobytes() for part in words]
    data = b"".join(body)
    return data + struct.pack("<I", zlib.crc32(data))


def decode_block(data: bytes, table: FrequencyTable, checkpoint: int | None = None) -> np.ndarray:
    """The symbols of a block, or only those from one checkpoint to the next.

    Raises ValueError if the block's checksum does not match.
    """
    if zlib.crc32(data[:-4]) != struct.unpack("<I", data[-4:])[0]:
        raise ValueError("damaged block: its checksum does not match")
    count, kept = struct.unpack_from("<QI", data)
    entry = 8 + 8 * LANES
    words = np.frombuffer(data[12 + kept * entry : -4], np.uint32)
    found = []
    for number in range(kept) if checkpoint is None else [checkpoint]:
        place = struct.unpack_from("<Q", data, 12 + number * entry)[0]
        states = np.frombuffer(data, np.uint64, LANES, 12 + number * entry + 8).copy()
        first = number * CHECKPOINT_STEPS * LANES
        for low in range(first, min(count, first + CHECKPOINT_STEPS * LANES), LANES):
            lane = states[: min(LANES, count - low)]
            slot = lane & _SLOTS
            symbol = table.symbol[slot.astype(np.int64)]
            lane[:] = table.frequency[symbol] * (lane >> _BITS) + slot - table.start[symbol]
            need = np.flatnonzero(lane < _LOW)
            lane[need] = (lane[need] << _WORD) | words[place : place + len(need)]
            place += len(need)
            found.append(symbol)
    return np.concatenate(found) if found else np.zeros(0, np.uint32)
