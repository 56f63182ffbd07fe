"""Near-duplicate documents by SuperMinHash sketches, banding and verified links.

Each document's word shingles get a SuperMinHash signature: step j of every
shingle writes a value from [j, j + 1) into the j-th slot of the shingle's own
permutation of the slots.  Slots so draw without replacement, which lowers the
variance, and a document is finished after the first step that leaves all
slots below j + 1; long documents need two or three steps, not one per slot.

Documents with equal shingle sets are one class from then on.  Classes that
share a band of slots are candidates, and the exact similarity of their whole
texts decides.  Every class is first compared with a few members that speak for
its buckets; only pairs of a bucket that are not yet in one component are
compared after that, so a group of thousands of copies costs a few comparisons
each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from galette.llm.components import connected_components, find_root
from galette.llm.words import BASE, mix, shingle_hashes, text_slices, words_of
from galette.session import scratch_dir

SLOTS = 128
BANDS = 25
BAND_SLOTS = 5
# Documents at the least similarity differ in SLOTS * (1 - similarity) / 2 signature bits on average;
# a pair this many standard deviations further apart is not compared.
DEVIATIONS = 5.0
# Before pairs are compared one by one, each class meets so many of the nearest speakers of its buckets.
SPEAKERS = 4
# Buckets of more members are compared in blocks, two of which one task holds at a time.  A block has about
# so many shingles and documents at most, as memory grows with the square of the documents.
CROWDED = 64
BLOCK_SHINGLES = 400_000
BLOCK_DOCUMENTS = 1_500

SKETCHES = "id bigint, n_shingles bigint, digest binary, bands array<bigint>, bits_0 bigint, bits_1 bigint"


def super_minhash(elements: np.ndarray, owner: np.ndarray, n_sets: int) -> np.ndarray:
    """Signatures (n_sets x SLOTS) of sets given as element hashes with the set each belongs to."""
    signature = np.full((n_sets, SLOTS), np.iinfo(np.uint64).max, np.uint64)
    flat = signature.reshape(-1)
    first, stride = elements & np.uint64(SLOTS - 1), (elements >> np.uint64(7)) | np.uint64(1)
    for j in range(SLOTS):
        step, seed = np.uint64(j), np.uint64((j + 1) * int(BASE) % (1 << 64))
        slot = (first + step * stride) & np.uint64(SLOTS - 1)
        value = (step << np.uint64(32)) | (mix(elements + seed) >> np.uint64(32))
        np.minimum.at(flat, owner * SLOTS + slot.astype(np.int64), value)
        open_sets = signature.max(axis=1) >= (step + np.uint64(1)) << np.uint64(32)
        going = open_sets[owner]
        if not going.any():
            break
        if not going.all():
            elements, owner, first, stride = elements[going], owner[going], first[going], stride[going]
    return signature


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = words_of(column)
    return [np.unique(shingle_hashes(words.hashes[a:b], size)) for a, b in zip(words.first[:-1], words.first[1:])]


def _sketch(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, 1)):
        sets = shingle_sets(batch.column(1), size)
        counts = np.array([len(s) for s in sets], np.int64)
        signature = super_minhash(np.concatenate(sets), np.repeat(np.arange(len(sets)), counts), len(sets))
        bands = np.empty((len(sets), BANDS), np.uint64)
        for band in range(BANDS):
            key = np.full(len(sets), band, np.uint64)
            for slot in range(band * BAND_SLOTS, (band + 1) * BAND_SLOTS):
                key = mix(key * BASE + signature[:, slot])
            bands[:, band] = key
        bits = np.packbits((signature & np.uint64(1)).astype(bool), axis=1).view(np.int64)
        offsets = np.arange(0, len(sets) * BANDS + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(counts),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.reshape(-1).view(np.int64))),
                pa.array(np.ascontiguousarray(bits[:, 0])),
                pa.array(np.ascontiguousarray(bits[:, 1])),
            ],
            names=["id", "n_shingles", "digest", "bands", "bits_0", "bits_1"],
        )


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The (a, b) of rows whose two texts are similar enough on their full shingle sets."""
    for batch in (part for whole in batches for part in text_slices(whole, 2, 3)):
        left, right = shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size)
        keep = []
        for a, b in zip(left, right):
            shared = len(a) + len(b) - len(np.union1d(a, b))
            keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
        kept = batch.filter(pa.array(keep, pa.bool_()))
        yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1)], names=["a", "b"])


def documents_near_others(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The sets that share one of their rarest shingles with another set.

    Similar sets differ in few shingles, so they have one of so many of their
    rarest in common; a set without a partner there has no similar one.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.lexsort((code, uses[code], owner))
    place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    order = order[place <= sizes[owner] + (-percent * sizes[owner] // 100)]
    shared = np.bincount(code[order], minlength=len(uses)) > 1
    return np.unique(owner[order][shared[code[order]]])


def _linked_in_block(block: pa.Table, size: int, percent: int) -> pa.Table:
    """Links that join the components of a block of documents, from the sizes of all intersections."""
    block = block.combine_chunks()
    ids, component = block["id"].to_numpy(), block["component"].to_numpy()
    sets = [s for batch in block.select(["text"]).to_batches() for part in text_slices(batch, 0)
            for s in shingle_sets(part.column(0), size)]
    # Most short texts share no rare shingle with another one and need no comparison.
    near = documents_near_others(sets, percent)
    ids, component, sets = ids[near], component[near], [sets[i] for i in near]
    if not sets:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    lengths = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), lengths)
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, code = owner[uses[code] > 1], code[uses[code] > 1]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], np.unique(code[order], return_inverse=True)[1]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(code[-1]) + 1 if len(code) else 0, 4096):
        a, b = np.searchsorted(code, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], code[a:b] - low] = 1
        shared += has @ has.T
    joined = lengths[:, None] + lengths[None, :] - shared
    linked = (100 * shared >= percent * joined) & (component[:, None] < component[None, :])
    parent: dict[int, int] = {}
    out = []
    for i, j in zip(*np.nonzero(linked)):
        a, b = find_root(parent, int(component[i])), find_root(parent, int(component[j]))
        if a != b:
            parent[max(a, b)] = min(a, b)
            out.append((int(ids[i]), int(ids[j])))
    a, b = np.array(out, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _distance(percent: int):
    """Differing signature bits of two sketches (aliases x and y), and whether their sets can be similar."""
    differing = (1 - percent / 100) / 2
    most = SLOTS * differing + DEVIATIONS * (SLOTS * differing * (1 - differing)) ** 0.5
    distance = sum(F.bit_count(F.col(f"x.bits_{i}").bitwiseXOR(F.col(f"y.bits_{i}"))) for i in range(2))
    sizes = [F.col("x.n_shingles"), F.col("y.n_shingles")]
    return distance, (distance <= int(most)) & (100 * F.least(*sizes) >= percent * F.greatest(*sizes))


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets share at least ``percent`` % of their union.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and kept (doc_id = component_id) per input row.  A text of fewer
    than ``shingle_words`` words is one shingle.  Texts that are null or have
    no words have no shingles and link with nothing.  Rows without doc_id
    stay apart, with a null component_id and kept true.  Rows that repeat a
    doc_id share its component.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("id"), F.col("text").cast("string").alias("text"))
    path = scratch_dir(spark, "sketches")
    texts.mapInArrow(partial(_sketch, size=shingle_words), SKETCHES).write.parquet(path)
    sketches = spark.read.parquet(path)

    filled = sketches.filter("n_shingles > 0 and id is not null")
    classes = filled.groupBy("digest").agg(F.min("id").alias("class_id"))
    members = filled.select("id", "digest").join(classes, "digest").select("id", "class_id").distinct()
    narrow = ["id", "n_shingles", "bits_0", "bits_1"]
    leaders = filled.join(classes, [filled["digest"] == classes["digest"], F.col("id") == F.col("class_id")], "left_semi")
    keys = leaders.select(*narrow, F.explode("bands").alias("bucket"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    placed = keys.join(shared, "bucket").withColumn("component", F.col("id")).checkpoint()

    text_path = scratch_dir(spark, "candidate-texts")
    texts.join(placed.select("id").distinct(), "id", "left_semi").write.parquet(text_path)
    candidate_texts = spark.read.parquet(text_path)
    compare = partial(_similar, size=shingle_words, percent=percent)

    def verified(pairs: DataFrame) -> DataFrame:
        a, b = candidate_texts.toDF("a", "text_a"), candidate_texts.toDF("b", "text_b")
        return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")

    distance, plausible = _distance(percent)
    apart = (F.col("x.component") != F.col("y.component")) & plausible
    pair = [F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")]
    # One member speaks for each bucket; everyone is compared with the nearest speakers of its buckets.
    draw = F.xxhash64("id", "bucket")
    speakers = placed.groupBy("bucket").agg(F.min_by(F.struct("component", *narrow), draw).alias("y")).select("bucket", "y.*")
    nearest = Window.partitionBy("x.id").orderBy("distance", "y.id")
    compared = (
        placed.alias("x").join(speakers.alias("y"), "bucket").filter(apart)
        .select("x.id", "y.id", distance.alias("distance")).distinct()
        .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= SPEAKERS)
        .select(*pair).distinct().checkpoint()
    )
    links = verified(compared).checkpoint()
    component = connected_components(links).toDF("id", "joined")
    placed = placed.join(component, "id", "left").withColumn("component", F.coalesce("joined", "id")).drop("joined")
    mixed = placed.groupBy("bucket").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"), F.count("*").alias("members"),
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"),
    ).filter("lo < hi")
    placed = placed.join(mixed.drop("lo", "hi"), "bucket").checkpoint()
    # Whatever a bucket still holds in different components is compared exhaustively:
    # pair by pair in small buckets, block by block in crowded ones.
    small, crowded = placed.filter(F.col("members") <= CROWDED), placed.filter(F.col("members") > CROWDED)
    rest = (
        small.alias("x").join(small.alias("y"), "bucket").filter((F.col("x.id") < F.col("y.id")) & apart)
        .select(*pair).distinct().join(compared, ["a", "b"], "left_anti")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    blocks = crowded.select("bucket", "id", "component", F.explode(meetings).alias("meeting")).join(candidate_texts, "id")
    links = links.union(
        blocks.groupBy("bucket", "meeting").applyInArrow(
            lambda block: _linked_in_block(block, shingle_words, percent), "a bigint, b bigint")
    )
    links = links.union(verified(rest)).union(members.select("class_id", "id").filter("class_id < id"))
    component = connected_components(links).withColumnRenamed("node", "id")
    found = F.coalesce("component", "id")
    return sketches.join(component, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", found.alias("component_id"),
        F.coalesce(found == F.col("id"), F.lit(True)).alias("kept"),
    )
