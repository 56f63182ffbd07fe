"""Words of whole Arrow batches as 64-bit hashes, without a Python object per word.

A text column is one long byte buffer with offsets.  Word boundaries and
hashes are computed on that buffer with NumPy, so a batch costs a few passes
over its bytes.  Hashes are the same in every process.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time; a block ends between two words, so long texts need no more memory.
BLOCK_BYTES = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_class(is_word) -> np.ndarray:
    """A table over the 256 byte values from a predicate."""
    return np.array([bool(is_word(b)) for b in range(256)])


# Everything but ASCII white space.
NON_SPACE = byte_class(lambda b: not (b == 0x20 or 0x09 <= b <= 0x0D))
# ASCII letters and digits, and every byte of a character beyond ASCII.
ALPHANUMERIC = byte_class(lambda b: 0x30 <= b <= 0x39 or 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A or b >= 0x80)


def _byte_codes() -> np.ndarray:
    """A random-looking code per byte; A-Z share the codes of a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[0x41:0x5B] += np.uint64(0x20)
    return mix((folded + np.uint64(1)) * BASE)


BYTE_CODES = _byte_codes()


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


POWERS = _powers(int(BASE), BLOCK_BYTES + 1)
INVERSE_POWERS = _powers(pow(int(BASE), -1, 1 << 64), BLOCK_BYTES + 1)


@dataclass
class Words:
    """Words of a batch of texts: hashes, byte spans in ``data`` and the range of each text."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # words first[i] to first[i + 1] belong to text i

    def __len__(self) -> int:
        return len(self.first) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def _hash_block(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: int) -> np.ndarray:
    """Hashes of words lying in one block that begins at byte ``at``: polynomial sums over their bytes."""
    if not len(starts):
        return np.empty(0, np.uint64)
    block = data[at : int(ends[-1])]
    if len(block) > BLOCK_BYTES:  # a single word longer than a block
        out = np.zeros(len(starts), np.uint64)
        for i, (s, e) in enumerate(zip(starts, ends)):
            for lo in range(s, e, BLOCK_BYTES):
                piece = BYTE_CODES[data[lo : min(e, lo + BLOCK_BYTES)]]
                step = (piece * POWERS[: len(piece)]).sum(dtype=np.uint64)
                with np.errstate(over="ignore"):
                    out[i] = step if lo == s else mix(out[i : i + 1])[0] + step
        return out
    sums = np.empty(len(block) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(BYTE_CODES[block] * POWERS[: len(block)], out=sums[1:])
    return (sums[ends - at] - sums[starts - at]) * INVERSE_POWERS[starts - at]


def words_of(column: pa.Array, word_bytes: np.ndarray = NON_SPACE) -> Words:
    """All words (longest runs of ``word_bytes``) of a text column, A-Z read as a-z."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 1, bool)
    np.take(word_bytes, data, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    ends_after = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]  # texts touch in the buffer, words do not
    ends_after[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(ends_after) + 1
    hashes, done, at = [], 0, 0
    while done < len(starts):
        at = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, at + BLOCK_BYTES, side="right")))
        hashes.append(_hash_block(data, starts[done:upto], ends[done:upto], at))
        done = upto
    hashed = mix(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
    return Words(data, hashed, starts, ends, np.searchsorted(starts, offsets).astype(np.int64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; of the whole sequence when it is shorter."""
    if not len(words):
        return np.empty(0, np.uint64)
    width = min(size, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = mix(out * BASE + words[k : k + n])
    return out


def text_slices(batch: pa.RecordBatch, *columns: int, limit: int = 1 << 20):
    """Cut a batch into slices whose given text columns hold about ``limit`` bytes, one row at least."""
    sizes = sum(np.diff(text_bytes(batch.column(c))[1]) for c in columns)
    total, at = np.cumsum(sizes), 0
    while at < batch.num_rows:
        before = total[at - 1] if at else 0
        upto = max(at + 1, int(np.searchsorted(total, before + limit, side="right")))
        yield batch.slice(at, upto - at)
        at = upto
    # Workers live on between tasks; what this batch took goes back to the system.
    pa.default_memory_pool().release_unused()
