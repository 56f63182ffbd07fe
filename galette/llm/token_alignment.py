"""Align the tokens that two tokenizers make of the same text.

Tokens and the bytes they cover form a sparse incidence matrix per tokenizer.
The product of one with the transpose of the other, row by row, links the
tokens that overlap.  Where tokens of both end at the same byte, a text can be
cut into groups that hold the same bytes; token-by-group matrices tell which
tokens share a group.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.words import text_bytes, text_slices
from galette.session import scratch_dir

SLICE_BYTES = 1 << 20
# Counts of linked id pairs travel to the tasks in tables of at most so many pairs (16 bytes each).
TABLE_PAIRS = 2_000_000

# The faster byte-level encoder fails on about a million characters of white space in a row.
LONG_TEXT = 300_000

# How byte-level vocabularies split a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOKENS = "doc_id bigint, a binary, b binary"
ALIGNED = {"n_a": pa.int64(), "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "n_group_links": pa.int64(),
           "n_best": pa.int64(), "count_sum": pa.int64(), "groups": pa.string()}


def _printable_bytes() -> dict[str, int]:
    """Byte-level vocabularies write bytes as characters: printable ones as themselves, the others from U+0100 on."""
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xAC or 0xAE <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Tokenizers:
    """A byte-level BPE (a JSON file) and a sentence-piece model, as file contents so that tasks need no files."""

    byte_level: str
    pieces: bytes

    def __getstate__(self):
        return {"byte_level": self.byte_level, "pieces": self.pieces}

    @cached_property
    def vocabulary_a(self) -> list[bytes]:
        """The bytes of each token id."""
        codes, vocab = _printable_bytes(), json.loads(self.byte_level)["model"]["vocab"]
        out = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            out[i] = bytes(codes[c] for c in token)
        return out

    @cached_property
    def vocabulary_b(self) -> list[bytes]:
        model = self._pieces
        names = [model.id_to_piece(i) for i in range(len(model))]
        return [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]

    @cached_property
    def _pieces(self):
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def _fast(self):
        """The byte-level vocabulary in the faster library; merges are tried in the order of ids."""
        from tiktoken import Encoding

        ranks = {token: i for i, token in enumerate(self.vocabulary_a) if token}
        return Encoding("byte_level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _patient(self):
        from tokenizers import Tokenizer

        out = Tokenizer.from_str(self.byte_level)
        out.encode_special_tokens = True
        return out

    def encode_a(self, text: str) -> np.ndarray:
        if len(text) < LONG_TEXT:
            return np.array(self._fast.encode_ordinary(text), np.int32)
        try:
            return np.array(self._fast.encode(text, disallowed_special=()), np.int32)
        except ValueError:
            return np.array(self._patient.encode(text, add_special_tokens=False).ids, np.int32)

    def encode_b(self, texts: list[str]) -> list[list[int]]:
        return self._pieces.encode(texts, num_threads=1)


def load_tokenizers(folder: str | None = None, byte_level: str = "byte_bpe_50k.json", pieces: str = "piece_bpe_32k.model") -> Tokenizers:
    """Read the two vocabulary files of a folder, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return Tokenizers(a.read(), b.read())


@dataclass
class Incidence:
    """A sparse 0/1 matrix by rows: row i has ones in columns[first[i]:first[i + 1]].

    It covers one slice of texts, so 32 bits count its entries.
    """

    first: np.ndarray
    columns: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.first)


def row_products(left: Incidence, right: Incidence) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the non-zero entries of left · right, where equal columns of a row come one after the other.

    Each row of the product merges the rows of ``right`` that the row of ``left`` names.
    """
    sizes = right.sizes[left.columns]
    rows = np.repeat(np.repeat(np.arange(len(left.first) - 1, dtype=np.int32), left.sizes), sizes)
    moved = right.first[left.columns] - (np.cumsum(sizes, dtype=np.int32) - sizes)
    columns = right.columns[np.arange(len(rows), dtype=np.int32) + np.repeat(moved, sizes)]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])
    return rows[new], columns[new]


def row_sums(left: Incidence, right: Incidence) -> np.ndarray:
    """Entries in each row of left · right when no entry arises twice, without listing them."""
    return np.add.reduceat(right.sizes[left.columns], left.first[:-1]) if len(left.columns) else np.zeros(0, np.int64)


def _firsts(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


class Alignment:
    """Links and groups of the tokens of a slice of texts; both sides cover the same bytes of each text."""

    def __init__(self, a: np.ndarray, b: np.ndarray, first_a: np.ndarray, first_b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray):
        self.a, self.b, self.first_a, self.first_b = a, b, first_a, first_b
        starts_a, starts_b = _firsts(lengths_a[a]), _firsts(lengths_b[b])
        size = int(starts_a[-1])
        bytes_of_a = Incidence(starts_a, np.arange(size, dtype=np.int32))
        b_of_bytes = Incidence(np.arange(size + 1, dtype=np.int32), np.repeat(np.arange(len(b), dtype=np.int32), np.diff(starts_b)))
        self.link_a, self.link_b = row_products(bytes_of_a, b_of_bytes)
        self.first_link = np.searchsorted(self.link_a, first_a)
        ends = np.zeros(size + 1, np.int8)
        ends[starts_a] = 1
        ends[starts_b] += 1
        before = np.cumsum(ends == 2, dtype=np.int32) - 1  # ends of both up to each byte, the start of the slice left out
        self.group_a, self.group_b = before[starts_a[:-1]], before[starts_b[:-1]]
        self.n_groups = int(before[-1])
        self.b_of_group = Incidence(_firsts(np.bincount(self.group_b, minlength=self.n_groups)), np.arange(len(b)))

    def groups_per_text(self) -> np.ndarray:
        new = np.concatenate([[0], np.cumsum(np.diff(self.group_a, prepend=-1) > 0)])
        return np.diff(new[self.first_a])

    def group_links_per_text(self) -> np.ndarray:
        """Pairs of tokens that share a group."""
        group_of_a = Incidence(np.arange(len(self.a) + 1), self.group_a)
        return self.sum_per_text(row_sums(group_of_a, self.b_of_group), self.first_a)

    @staticmethod
    def sum_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        return np.diff(_firsts(values)[first])

    def distinct_pairs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct id pairs a * width + b, and which of them each link has."""
        coded = pa.array(self.a[self.link_a] * width + self.b[self.link_b]).dictionary_encode()
        return coded.dictionary.to_numpy(), coded.indices.to_numpy()

    def written_groups(self, digits: pa.Array, width_a: int) -> pa.Array:
        """Groups as text, like ``12,7|5;3|9,4``: ids of the first tokenizer, then those of the second.

        ``digits`` holds the pieces ``id,`` and ``id|`` of the first and ``id,`` and ``id;`` of the second.
        """
        # Every token moves behind the tokens of the other side that come before it.
        at_a = np.arange(len(self.a)) + self.b_of_group.first[self.group_a]
        at_b = np.arange(len(self.b)) + np.cumsum(np.bincount(self.group_a, minlength=self.n_groups))[self.group_b]
        last_a = np.diff(self.group_a, append=self.n_groups) > 0
        last_b = np.diff(self.group_b, append=self.n_groups) > 0
        piece = np.empty(len(self.a) + len(self.b), np.int32)
        piece[at_a] = self.a + last_a * width_a
        piece[at_b] = 2 * width_a + self.b + last_b * ((len(digits) - 2 * width_a) // 2)
        data, offsets = text_bytes(digits.take(pa.array(piece)))
        raw, first = data.tobytes(), offsets[self.first_a + self.first_b]
        return pa.array([raw[i : max(i, j - 1)].decode() for i, j in zip(first[:-1], first[1:])], pa.string())


def _id_type(vocabulary: list[bytes]) -> np.dtype:
    return np.min_scalar_type(len(vocabulary))


def _joined(ids: list[np.ndarray], vocabulary: pa.Array) -> list[bytes]:
    """The bytes of the tokens of each text."""
    data, offsets = text_bytes(vocabulary.take(pa.array(np.concatenate(ids))))
    first = offsets[_firsts(np.array([len(i) for i in ids]))]
    return [data[i:j].tobytes() for i, j in zip(first[:-1], first[1:])]


def _tokenize(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Token ids of (doc_id, text) rows; none where a tokenizer changes the text."""
    both: Tokenizers = shared.value
    vocabularies = [pa.array(v, pa.binary()) for v in (both.vocabulary_a, both.vocabulary_b)]
    kinds = _id_type(both.vocabulary_a), _id_type(both.vocabulary_b)
    for batch in (part for whole in batches for part in text_slices(whole, 1, limit=SLICE_BYTES)):
        texts = [text or "" for text in batch.column(1).to_pylist()]
        ids = [both.encode_a(" " + text) for text in texts], [np.array(b, np.int32) for b in both.encode_b(texts)]
        joined = zip(texts, *(_joined(side, vocabulary) for side, vocabulary in zip(ids, vocabularies)))
        same = [text != "" and a == b == (" " + text).encode() for text, a, b in joined]
        columns = [pa.array([i.astype(kind).tobytes() if ok else b"" for i, ok in zip(side, same)], pa.binary()) for side, kind in zip(ids, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "a", "b"])


def _alignments(batches: Iterator[pa.RecordBatch], both: Tokenizers) -> Iterator[tuple[pa.RecordBatch, Alignment]]:
    """Slices of token rows with their alignment."""
    sizes = [np.array([len(token) for token in v], np.int64) for v in (both.vocabulary_a, both.vocabulary_b)]
    kinds = _id_type(both.vocabulary_a), _id_type(both.vocabulary_b)
    for batch in (part for whole in batches for part in text_slices(whole, 1, 2, limit=SLICE_BYTES)):
        (a, first_a), (b, first_b) = (text_bytes(batch.column(k)) for k in (1, 2))
        # A slice of a buffer need not begin at a multiple of the id size.
        a, b = (np.frombuffer(ids.tobytes(), kind).astype(np.int64) for ids, kind in ((a, kinds[0]), (b, kinds[1])))
        yield batch, Alignment(a, b, first_a // kinds[0].itemsize, first_b // kinds[1].itemsize, *sizes)


def _linked_pairs(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """(pair, documents): how many documents of a slice hold an id pair linked."""
    for _, aligned in _alignments(batches, shared.value):
        pairs, which = aligned.distinct_pairs(len(shared.value.vocabulary_b))
        documents = np.repeat(np.arange(len(aligned.first_link) - 1), np.diff(aligned.first_link))
        held = pa.array(documents * len(pairs) + which).unique().to_numpy()
        counts = np.bincount(held % max(len(pairs), 1), minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "documents"])


def _look_up(table: tuple[np.ndarray, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """Counts of keys in a sorted table; those not in it count 1."""
    at = np.minimum(np.searchsorted(table[0], keys), len(table[0]) - 1)
    return np.where(table[0][at] == keys, table[1][at], 1) if len(table[0]) else np.ones(len(keys), np.int64)


def _align(batches: Iterator[pa.RecordBatch], shared, counts, part: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Add what one table of counts says about the links; the last one completes the rows."""
    both: Tokenizers = shared.value
    width_a, width_b = len(both.vocabulary_a), len(both.vocabulary_b)
    *table, best = counts.value
    digits = pa.array([f"{i}{end}" for width, ends in ((width_a, ",|"), (width_b, ",;")) for end in ends for i in range(width)])
    for batch, aligned in _alignments(batches, both):
        distinct, which = aligned.distinct_pairs(width_b)
        count = _look_up(table, distinct)
        is_best = count == _look_up(best, distinct // width_b)
        here = distinct % parts == part
        sums = [np.array(batch.column(k)) + aligned.sum_per_text((values * here)[which], aligned.first_link) for k, values in ((3, is_best), (4, count))]
        if part + 1 < parts:
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, sums)], names=["doc_id", "a", "b", "n_best", "count_sum"])
            continue
        columns = [np.diff(aligned.first_a), np.diff(aligned.first_b), aligned.groups_per_text(), np.diff(aligned.first_link),
                   aligned.group_links_per_text(), *sums, aligned.written_groups(digits, width_a)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, ALIGNED.values()))], names=["doc_id", *ALIGNED])


def align_tokens(documents: DataFrame, tokenizers: Tokenizers, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers lie on each other in documents (doc_id, text).

    Both see the text behind one space.  Returns one row per input row: doc_id,
    n_a and n_b (tokens), n_groups, n_links (pairs of tokens that overlap),
    n_group_links (pairs that share a group), n_best, count_sum and groups, the
    token ids of each group (``12,7|5;3|9,4``).  A pair of ids counts the
    documents that hold it linked; count_sum adds that up over the links, and
    n_best counts the links whose pair is the commonest of its first id, ties
    included.  Texts that are null or empty, or that a tokenizer changes, have
    no tokens: zeros and empty groups.  Repeated rows count each; other columns
    are ignored.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizers)
    width = len(tokenizers.vocabulary_b)
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = scratch_dir(spark, "token-ids")
    texts.mapInArrow(lambda batches: _tokenize(batches, shared), TOKENS).write.option("compression", "zstd").parquet(path)
    tokens = spark.read.parquet(path)

    linked = tokens.mapInArrow(lambda batches: _linked_pairs(batches, shared), "pair bigint, documents bigint")
    # A pair that is missing from the tables has been seen once.
    linked = linked.groupBy("pair").agg(F.sum("documents").alias("documents")).filter("documents > 1").checkpoint()
    column = lambda table, name: table[name].to_numpy()
    # One row per id of the vocabulary at most.
    best = linked.groupBy(F.floor(F.col("pair") / width).alias("a")).agg(F.max("documents").alias("documents")).orderBy("a").toArrow()
    best = column(best, "a"), column(best, "documents")
    parts = -(-linked.count() // table_pairs) or 1
    zero = F.lit(0).cast("bigint")
    found = tokens.withColumns({"n_best": zero, "count_sum": zero})
    kinds = {pa.int64(): "bigint", pa.string(): "string"}
    for part in range(parts):
        table = linked.filter(F.col("pair") % parts == part).toArrow().sort_by("pair")
        counts = spark.sparkContext.broadcast((column(table, "pair"), column(table, "documents"), best))
        last = ", ".join(f"{name} {kinds[kind]}" for name, kind in ALIGNED.items())
        schema = f"doc_id bigint, {last}" if part + 1 == parts else f"{TOKENS}, n_best bigint, count_sum bigint"
        found = found.mapInArrow(lambda batches, c=counts, k=part: _align(batches, shared, c, k, parts), schema)
    return found
