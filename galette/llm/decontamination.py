"""Find passages of test items in training documents with FM-indexes.

Every slice of documents that a task reads is one index shard: the words that
occur in test items, cut into segments at all other words, are sorted by their
suffixes; the word before each suffix (the Burrows-Wheeler transform) goes into
a wavelet matrix.  Test phrases are searched backwards through its ranks, all
at once, and found occurrences are located over sampled suffix positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.words import ALPHANUMERIC, Words, text_slices, words_of

# Test items go to the tasks in blocks of about so many characters.
BLOCK_CHARS = 4_000_000
SAMPLE_RATE = 8
# Texts in one index.
SHARD_BYTES = 1 << 21


@dataclass
class Phrases:
    """Distinct test phrases as rows of word codes (-1 fills short ones), and the items that hold them."""

    vocabulary: np.ndarray  # sorted word hashes; code = index + 1, 0 is any other word
    codes: np.ndarray
    lengths: np.ndarray
    first: np.ndarray  # items[first[p]:first[p + 1]] hold phrase p
    items: np.ndarray

    @cached_property
    def lookup(self) -> np.ndarray:
        """Candidate code per 16-bit prefix and probe, so that most words need one comparison."""
        return np.searchsorted(self.vocabulary, np.arange(1 << 16, dtype=np.uint64) << np.uint64(48))

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        """Codes of word hashes."""
        out = np.zeros(len(hashes), np.int64)
        if not len(self.vocabulary):
            return out
        at = self.lookup[(hashes >> np.uint64(48)).astype(np.int64)]
        left = np.flatnonzero(at < len(self.vocabulary))
        at = at[left]
        while len(left):
            here, wanted = self.vocabulary[at], hashes[left]
            out[left[here == wanted]] = at[here == wanted] + 1
            more = (here < wanted) & (at + 1 < len(self.vocabulary))
            left, at = left[more], at[more] + 1
        return out


def phrases_of(items: pa.Table, size: int) -> Phrases:
    """All runs of ``size`` words of the items (item_id, text); a shorter item is one phrase."""
    table = items.combine_chunks()
    found: dict[bytes, set[int]] = {}
    for batch in table.to_batches():
        words = words_of(batch.column(1), ALPHANUMERIC)
        for item, a, b in zip(batch.column(0).to_pylist(), words.first[:-1], words.first[1:]):
            for start in range(a, max(b - size, a) + 1 if b > a else a):
                found.setdefault(words.hashes[start : min(start + size, b)].tobytes(), set()).add(item)
    runs = [np.frombuffer(run, np.uint64) for run in found]
    vocabulary = np.unique(np.concatenate(runs)) if runs else np.empty(0, np.uint64)
    codes = np.full((len(runs), size), -1, np.int64)
    for row, run in zip(codes, runs):
        row[: len(run)] = np.searchsorted(vocabulary, run) + 1
    first = np.concatenate([[0], np.cumsum([len(i) for i in found.values()])]).astype(np.int64)
    holders = np.array([x for i in found.values() for x in sorted(i)], np.int64)
    return Phrases(vocabulary, codes, np.array([len(r) for r in runs], np.int64), first, holders)


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Suffix positions in order; code 0 ends a segment, and such ends are ordered by position.

    Prefix doubling that sorts again only the suffixes that are still tied.
    """
    n = len(text)
    order = np.argsort(text, kind="stable")
    ranked = text[order]
    new = np.concatenate([[True], (ranked[1:] != ranked[:-1]) | (ranked[1:] == 0)])
    start = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    rank = np.empty(n, np.int64)
    rank[order] = start
    tied = np.flatnonzero(~new | np.concatenate([~new[1:], [False]]))  # places of groups of two and more
    step = 1
    while len(tied):
        suffixes = order[tied]
        group, follow = rank[suffixes], rank[np.minimum(suffixes + step, n - 1)]
        by = np.argsort(group * n + follow)
        suffixes, group, follow = suffixes[by], group[by], follow[by]
        order[tied] = suffixes
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])])
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~new | np.concatenate([~new[1:], [False]])]
        step *= 2
    return order


class FmIndex:
    """Backward search over one sequence of word codes that ends with 0."""

    def __init__(self, text: np.ndarray):
        order = sort_suffixes(text)
        self.before = text[order - 1]  # the sequence is read as a ring
        self.levels = max(1, int(text.max()).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=(1 << self.levels) + 1))])
        self.ones, self.zeros, column = [], [], self.before
        for level in reversed(range(self.levels)):
            bit = (column >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            self.zeros.append(len(bit) - int(self.ones[-1][-1]))
            column = np.concatenate([column[~bit], column[bit]])
        # Sampled: the first word of each segment and every SAMPLE_RATE-th position.
        sampled = (text[order - 1] == 0) | (order % SAMPLE_RATE == 0)
        self.is_sampled, self.sample_rank, self.samples = sampled, np.cumsum(sampled) - 1, order[sampled]

    def rank(self, code: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often ``code`` stands before the suffixes at places 0 to ``upto`` - 1."""
        low, high = np.zeros_like(upto), upto
        for ones, zeros, level in zip(self.ones, self.zeros, reversed(range(self.levels))):
            right = (code >> level & 1).astype(bool)
            low_ones, high_ones = ones[low], ones[high]
            low = np.where(right, zeros + low_ones, low - low_ones)
            high = np.where(right, zeros + high_ones, high - high_ones)
        return high - low

    def search(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence of every phrase."""
        phrase = np.arange(len(codes))
        low, high = np.zeros(len(codes), np.int64), np.full(len(codes), len(self.before), np.int64)
        for column in reversed(range(codes.shape[1])):
            code = codes[phrase, column]
            moved = code >= 0
            c = code[moved]
            low[moved] = self.smaller[c] + self.rank(c, low[moved])
            high[moved] = self.smaller[c] + self.rank(c, high[moved])
            alive = low < high
            phrase, low, high = phrase[alive], low[alive], high[alive]
        counts = high - low
        places = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        return np.repeat(phrase, counts), self.locate(places)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Positions of the suffixes at the given places: step back to the next sampled one."""
        out, steps = np.zeros(len(places), np.int64), 0
        left = np.arange(len(places))
        while len(left):
            done = self.is_sampled[places]
            out[left[done]] = self.samples[self.sample_rank[places[done]]] + steps
            left, places = left[~done], places[~done]
            code = self.before[places]
            places, steps = self.smaller[code] + self.rank(code, places), steps + 1
        return out


def find_phrases(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, word index) of every occurrence of test phrases in a slice of documents."""
    codes = phrases.encode(words.hashes)
    ends = np.zeros(len(codes) + 1, bool)
    ends[words.first] = True  # a phrase never runs into the next document
    known = np.flatnonzero(codes)
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    breaks = np.concatenate([[True], (np.diff(known) > 1) | ends[known[1:]]])
    at = np.arange(len(known)) + np.cumsum(breaks) - 1
    text, source = np.zeros(int(at[-1]) + 2, np.int64), np.zeros(int(at[-1]) + 2, np.int64)
    text[at], source[at] = codes[known], known
    phrase, position = FmIndex(text).search(phrases.codes, phrases.lengths)
    return phrase, source[position]


HITS = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<bigint>"


def _find(batches: Iterator[pa.RecordBatch], shared, keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Add the hits of one block of phrases to (doc_id, text, n_words, spans, items) rows."""
    phrases: Phrases = shared.value
    for batch in (part for whole in batches for part in text_slices(whole, 1, limit=SHARD_BYTES)):
        words = words_of(batch.column(1), ALPHANUMERIC)
        phrase, start = find_phrases(words, phrases)
        owner = np.searchsorted(words.first, start, side="right") - 1
        order = np.lexsort((start, owner))
        phrase, start, owner = phrase[order], start[order], owner[order]
        spans, items = batch["spans"].to_pylist(), batch["items"].to_pylist()
        for a, b in _runs(owner):
            doc = int(owner[a])
            first = start[a:b] - words.first[doc]
            old = [(s["first"], s["last"]) for s in spans[doc]]
            spans[doc] = merge_spans(old + list(zip(first.tolist(), (first + phrases.lengths[phrase[a:b]] - 1).tolist())))
            held = [phrases.items[phrases.first[p] : phrases.first[p + 1]] for p in np.unique(phrase[a:b])]
            items[doc] = np.union1d(np.array(items[doc], np.int64), np.concatenate(held)).tolist()
        columns = [batch.column(0), *([batch.column(1)] if keep_text else []), pa.array(np.diff(words.first))]
        span_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        columns += [pa.array(spans, span_type), pa.array(items, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", *["text"] * keep_text, "n_words", "spans", "items"])


def _runs(values: np.ndarray):
    """Index ranges of equal neighbours."""
    cuts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]])) if len(values) else np.zeros(1, int)
    return zip(cuts[:-1], cuts[1:])


def merge_spans(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Disjoint (first, last) spans in order; overlapping and touching ones become one."""
    out: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], last)
        else:
            out.append({"first": first, "last": last})
    return out


def find_contamination(documents: DataFrame, benchmark: DataFrame, phrase_words: int = 13) -> DataFrame:
    """Where documents (doc_id, text) repeat ``phrase_words`` consecutive words of test items (item_id, text).

    Returns per document doc_id, n_words, spans (ranges of word numbers to
    remove, merged) and items (ids of the items found).  An item shorter than
    that counts as a whole; one without words or id never occurs.  A null
    text has no words.  Documents are read once; test items travel to the
    tasks in blocks of bounded size, one pass over each slice per block.
    """
    spark = documents.sparkSession
    tested = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    tested = tested.filter("item_id is not null and text is not null")
    chars = tested.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // BLOCK_CHARS) or 1
    found = documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"),
        F.lit(0).cast("bigint").alias("n_words"), F.expr("cast(array() as array<struct<first:bigint,last:bigint>>)").alias("spans"),
        F.expr("cast(array() as array<bigint>)").alias("items"),
    )
    for block in range(blocks):
        rows = tested.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(phrases_of(rows, phrase_words))
        last = block == blocks - 1
        schema = "doc_id bigint, " + "text string, " * (not last) + HITS
        found = found.mapInArrow(lambda batches, s=shared, k=not last: _find(batches, s, k), schema)
    return found
