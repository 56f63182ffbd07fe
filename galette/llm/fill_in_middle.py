"""Rearrange documents for fill-in-the-middle training.

A document is cut twice between units, a unit being a run of ASCII letters or
any other single character.  Prefix, suffix and middle are then written with
the middle last, so that a model learns to fill gaps.

Texts lie in fixed blocks of bytes.  A Fenwick tree over the blocks of a whole
slice of documents stores how many units and characters each block begins.
Descending the tree in powers of two finds the block of every cut of the slice
at once; only that block is then searched for the exact place.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.words import byte_class, text_bytes, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 512
LETTERS = byte_class(lambda b: 0x41 <= b <= 0x5A or 0x61 <= b <= 0x7A)

ARRANGED = pa.struct([
    ("text", pa.string()), ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
])


def fenwick_tree(counts: np.ndarray) -> np.ndarray:
    """Node i (from 1) sums the last i & -i of the first i rows of ``counts``; the size is a power of two."""
    tree = np.zeros((1 << len(counts).bit_length(), counts.shape[1]), np.int64)
    tree[1 : len(counts) + 1] = counts
    step = 1
    while step < len(tree):
        tree[2 * step :: 2 * step] += tree[step : len(tree) - step : 2 * step]
        step *= 2
    return tree


def sums_before(tree: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Sums over all blocks before each of the given ones."""
    out, at = np.zeros((len(blocks), tree.shape[1]), np.int64), blocks.copy()
    while at.any():
        out += tree[at]  # node 0 is empty
        at &= at - 1
    return out


def descend(tree: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The block that holds unit number ``target`` (from 0), and the sums before that block."""
    block, before, step = np.zeros(len(target), np.int64), np.zeros((len(target), tree.shape[1]), np.int64), len(tree) // 2
    while step:
        ahead = before + tree[block + step]
        over = ahead[:, 0] <= target
        block, before = block + step * over, np.where(over[:, None], ahead, before)
        step //= 2
    return block, before


class UnitIndex:
    """Where the units of a slice of texts begin, by blocks of bytes that start anew with each text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets
        lengths = np.diff(offsets)
        per_text = -(-lengths // BLOCK_BYTES)
        self.first = np.concatenate([[0], np.cumsum(per_text)])
        within = np.arange(self.first[-1]) - np.repeat(self.first[:-1], per_text)
        self.starts = np.repeat(offsets[:-1], per_text) + within * BLOCK_BYTES
        self.characters = (data & 0xC0) != 0x80
        letter = LETTERS[data]
        self.units = self.characters.copy()
        self.units[1:] &= ~(letter[1:] & letter[:-1])
        self.units[offsets[:-1][lengths > 0]] = True  # words end with their text
        counts = [np.add.reduceat(flags, self.starts, dtype=np.int64) if len(self.starts) else np.zeros(0, np.int64)
                  for flags in (self.units, self.characters)]
        self.tree = fenwick_tree(np.stack(counts, axis=1))
        self.before = sums_before(self.tree, self.first)

    def sizes(self) -> np.ndarray:
        """Units and characters of each text."""
        return np.diff(self.before, axis=0)

    def cut(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each text, the bytes and characters that its first ``units`` units take."""
        sizes = self.sizes()
        block, before = descend(self.tree, self.before[:-1, 0] + units)
        at, characters = np.diff(self.offsets), sizes[:, 1].copy()
        for text in np.flatnonzero(units < sizes[:, 0]):
            start = self.starts[block[text]]
            stop = min(start + BLOCK_BYTES, self.offsets[text + 1])
            skipped = self.before[text, 0] + units[text] - before[text, 0]
            here = start + np.flatnonzero(self.units[start:stop])[skipped]
            at[text] = here - self.offsets[text]
            characters[text] = before[text, 1] - self.before[text, 1] + np.count_nonzero(self.characters[start:here])
        return at, characters


def draws(seed: int, doc_id: int | None) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the seed and the document id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(int.from_bytes(digest[k : k + 4]) for k in range(0, 16, 4))


def arrange(texts: pa.Array, ids: list[int | None], seed: int, plain: int, suffix_first: int) -> pa.Array:
    """Texts in their new form, as ARRANGED."""
    data, offsets = text_bytes(texts)
    index = UnitIndex(data, offsets)
    drawn = np.array([draws(seed, i) for i in ids], np.int64).reshape(-1, 4)
    units = index.sizes()[:, 0]
    (first, to_first), (second, to_second) = (
        index.cut(pick(drawn[:, 0] % (units + 1), drawn[:, 1] % (units + 1))) for pick in (np.minimum, np.maximum))
    marks, out, forms = [mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE)], [], []
    for row in range(len(ids)):
        text = data[offsets[row] : offsets[row + 1]].tobytes()
        a, b = first[row], second[row]
        if not text or drawn[row, 2] % 100 >= 100 - plain or any(mark in text for mark in marks):
            forms.append("plain")
        elif drawn[row, 3] % 100 < suffix_first:
            forms.append("spm")
            text = b"".join([marks[1], text[b:], marks[0], text[:a], marks[2], text[a:b]])
        else:
            forms.append("psm")
            text = b"".join([marks[0], text[:a], marks[1], text[b:], marks[2], text[a:b]])
        out.append(text)
    kept = np.array([form == "plain" for form in forms], bool)
    columns = [pa.array(out, pa.binary()).cast(pa.string()), pa.array(units), pa.array(forms, pa.string()),
               pa.array(to_first, mask=kept), pa.array(to_second - to_first, mask=kept)]
    return pa.StructArray.from_arrays(columns, fields=list(ARRANGED))


def fill_in_middle(documents: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Documents (doc_id, text, ...) with their middle moved to the end of the text.

    All columns stay; text is replaced, and n_units, form, prefix_chars and
    middle_chars are added or replaced.  The cuts depend on ``seed`` and doc_id
    alone.  ``plain`` % of the documents keep their text, as do empty ones and
    those that hold one of the three marks; their form is plain, with null
    lengths.  Of the rest, ``suffix_first`` % begin with the suffix (spm), the
    others with the prefix (psm).  A null text becomes empty.  Rows without
    doc_id share their draws; repeated rows give repeated rows.
    """
    @F.arrow_udf("text string, n_units long, form string, prefix_chars long, middle_chars long")
    def arranged(ids: pa.Array, texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([ids, texts], names=["doc_id", "text"])
        parts = [arrange(part.column(1), part.column(0).to_pylist(), seed, plain, suffix_first) for part in text_slices(batch, 1)]
        return pa.concat_arrays(parts) if parts else pa.array([], ARRANGED)

    made = arranged(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    rows = documents.select(F.struct(*documents.columns).alias("given"), made.alias("made"))
    added = [c for c in ARRANGED.names if c != "text"]
    return rows.select(
        *[F.col("made.text") if c == "text" else F.col("given")[c].alias(c) for c in documents.columns if c not in added],
        *[F.col("made")[c].alias(c) for c in added],
    )


def original_text(text: str = "text", form: str = "form"):
    """The text a document had before ``fill_in_middle``, as a column."""
    parts = F.split(F.col(text), f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    joined = {name: F.concat(*[parts[k] for k in places]) for name, places in order.items()}
    return F.when(F.col(form) == "psm", joined["psm"]).when(F.col(form) == "spm", joined["spm"]).otherwise(F.col(text))
