"""Remove passages of lines that other documents already hold.

A passage is a run of lines with PASSAGE_WORDS words or more.  Around every line
stand two shortest passages, the one that begins and the one that ends with it.
A repeated run of any length is made up of such shortest passages, and each of
them depends on its own lines alone.  So their digests find every repeated run
whole, wherever it stands and whatever surrounds it.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.words import text_slices

# Repeated runs of fewer words are left; a single line can be long enough.
PASSAGE_WORDS = 50
# At 128 bits, equal digests mean equal text.
DIGEST_BYTES = 16

PASSAGES = "passage binary, doc_id bigint, first int, lines int"


def _digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=DIGEST_BYTES).digest()


def _shortest_passages(words: list[int]) -> Iterator[tuple[int, int]]:
    """First line and end of the shortest passages that begin or end with each line, from the words per line."""
    start = total = 0
    for end, n in enumerate(words, 1):
        total += n
        if total < PASSAGE_WORDS and start:
            yield start - 1, end
        while total >= PASSAGE_WORDS:
            yield start, end
            total -= words[start]
            start += 1


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shortest passages of (doc_id, text) rows, by the numbers of their lines that are not blank."""
    for batch in (part for whole in batches for part in text_slices(whole, 1)):
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words, digests = [], []
            for line in text.split(b"\n"):
                # Words beyond PASSAGE_WORDS need no counting.
                if n := len(line.split(None, PASSAGE_WORDS)):
                    words.append(n)
                    digests.append(_digest(line))
            joined = b"".join(digests)
            for first, end in _shortest_passages(words):
                rows.append((_digest(joined[first * DIGEST_BYTES : end * DIGEST_BYTES]), doc_id, first, end - first))
        columns = zip(*rows) if rows else ((), (), (), ())
        types = (pa.binary(), pa.int64(), pa.int32(), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], names=["passage", "doc_id", "first", "lines"]
        )


def remove_copies(text: str, copies: list[dict]) -> tuple[str, int]:
    """``text`` without the given passages, and how many lines went.

    Each copy has the number of its first line, of its lines and the digest
    ``passage``; where the text holds something else, it stays.
    """
    raw = text.split("\n")
    at = [(i, line) for i, line in enumerate(line.encode() for line in raw) if line.split(None, 1)]
    joined = b"".join(_digest(line) for _, line in at)
    gone: set[int] = set()
    for copy in copies:
        first, end = copy["first"], copy["first"] + copy["lines"]
        if _digest(joined[first * DIGEST_BYTES : end * DIGEST_BYTES]) == copy["passage"]:
            gone.update(i for i, _ in at[first:end])
    if gone and len(gone) == len(at):
        return "", len(gone)
    return "\n".join(line for i, line in enumerate(raw) if i not in gone), len(gone)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Documents (doc_id, text, ...) without passages held by an earlier document or place.

    The place with the smallest (doc_id, line) keeps a passage.  Adds
    removed_lines, 0 for untouched rows; an existing column of that name is
    replaced.  Passages are single lines and runs of lines with PASSAGE_WORDS
    words and more; blank lines neither count nor go.  A text that loses all
    its other lines becomes empty; null texts and rows without doc_id are
    returned as they are.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.filter("doc_id is not null and text is not null")
    passages = texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(_passages, PASSAGES).checkpoint()
    kept = passages.groupBy("passage").agg(F.min(F.struct("doc_id", "first")).alias("kept"), F.count("*").alias("n")).filter("n > 1")
    # A passage that overlaps its own first place is part of it.
    elsewhere = (F.col("doc_id") != F.col("kept.doc_id")) | (F.col("first") >= F.col("kept.first") + F.col("lines"))
    copies = (
        passages.join(kept, "passage").filter(elsewhere).groupBy(F.col("doc_id").alias("_copy_of"))
        .agg(F.collect_set(F.struct("first", "lines", "passage")).alias("_copies"))
    )

    @F.arrow_udf("text string, lines int")
    def cleaned(text: pa.Array, copies: pa.Array) -> pa.Array:
        done = [(t, 0) if t is None or not c else remove_copies(t, c) for t, c in zip(text.to_pylist(), copies.to_pylist())]
        return pa.StructArray.from_arrays(
            [pa.array([t for t, _ in done], pa.string()), pa.array([n for _, n in done], pa.int32())], names=["text", "lines"]
        )

    rest = [c for c in documents.columns if c != "removed_lines"]
    # The given columns travel in one struct, so no name of theirs can clash.
    given = documents.select(F.struct(*rest).alias("given"))
    marked = given.join(copies, F.col("given.doc_id").cast("bigint") == F.col("_copy_of"), "left")
    marked = marked.withColumn("_clean", cleaned(F.col("given.text").cast("string"), "_copies"))
    return marked.select(
        *[F.col("_clean.text").alias("text") if c == "text" else F.col("given")[c].alias(c) for c in rest],
        F.col("_clean.lines").alias("removed_lines"),
    )
