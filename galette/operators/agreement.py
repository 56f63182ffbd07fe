"""Trust between taggers, renewed in many rounds without sending the votes again.

Users are dealt into blocks that keep their votes as arrays.  In a round every
block adds up the trust behind each of its tags and images, and only these sums
travel: to the place that adds them up over all blocks, and back.  An image with
very many taggers is therefore spread over all blocks and costs one number in each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A block holds about this many votes, and there are at least as many blocks as cores.
BLOCK_VOTES = 4_000_000

BLOCK = "block int, users binary, voter binary, tag_at binary, image_at binary, first binary, keys binary, bounds binary"
BLOCK_ARROW = pa.schema([("block", pa.int32()), *[(f.split()[0], pa.binary()) for f in BLOCK.split(", ")[1:]]])
BLOCK_TYPES = {"users": np.int64, "voter": np.int32, "tag_at": np.int32, "image_at": np.int32, "first": np.int32, "keys": np.int64, "bounds": np.int64}


def _own_place(block: int) -> int:
    return block


def _held_together(items: Iterable) -> Iterator[tuple[int, dict]]:
    """Per block of a partition, its values by kind; values of a kind are in the order of their senders."""
    held = defaultdict(lambda: defaultdict(dict))
    for block, (kind, sender, value) in items:
        held[block][kind][sender] = value
    for block, kinds in held.items():
        yield block, {kind: dict(sorted(values.items())) for kind, values in kinds.items()}


def _vote_blocks(votes: DataFrame, n_blocks: int) -> RDD:
    """The votes (user_id, tag_key, image_key) of each block of users as arrays."""

    def pack(key, table):
        users, voter = np.unique(table["user_id"].to_numpy(), return_inverse=True)
        both = np.concatenate([table["tag_key"].to_numpy(), table["image_key"].to_numpy()])
        keys, at = np.unique(both, return_inverse=True)
        # Keys that are added up at one place stand together.
        place = keys // 2 % n_blocks
        order = np.argsort(place, kind="stable")
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.arange(len(keys))
        tag_at, image_at = np.split(rank[at], 2)
        # One vote of each user and image stands for the user's presence.
        first = np.unique(voter * len(keys) + image_at, return_index=True)[1]
        bounds = np.searchsorted(place[order], np.arange(n_blocks + 1))
        found = {"users": users, "voter": voter, "tag_at": tag_at, "image_at": image_at, "first": first, "keys": keys[order], "bounds": bounds}
        packed = {name: found[name].astype(kind).tobytes() for name, kind in BLOCK_TYPES.items()}
        return pa.Table.from_pylist([{"block": key[0].as_py(), **packed}], BLOCK_ARROW)

    def unpack(row):
        return row.block, ("votes", 0, {name: np.frombuffer(bytes(row[name]), kind) for name, kind in BLOCK_TYPES.items()})

    dealt = votes.withColumn("block", F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).cast("int"))
    return dealt.groupBy("block").applyInArrow(pack, BLOCK).rdd.map(unpack).partitionBy(n_blocks, _own_place)


def _slices(block: int, kind: str, held: dict, values: np.ndarray) -> Iterator:
    """The values of a block's keys, sent to the places where the keys are added up."""
    bounds = held["bounds"]
    for place in np.flatnonzero(np.diff(bounds)).tolist():
        yield place, (kind, block, values[bounds[place]:bounds[place + 1]])


def _send_keys(items):
    for block, held in _held_together(items):
        votes = held["votes"][0]
        yield from _slices(block, "keys", votes, votes["keys"])


def _index_keys(items):
    """Per place: all its keys, and where those of each block stand among them."""
    for place, held in _held_together(items):
        keys, at = np.unique(np.concatenate(list(held["keys"].values())), return_inverse=True)
        ends = np.cumsum([len(k) for k in held["keys"].values()])[:-1]
        yield place, ("index", 0, (keys, dict(zip(held["keys"], np.split(at.astype(np.int32), ends)))))


def _send_sums(items):
    """The trust of a block's users behind each of its tags and images."""
    for block, held in _held_together(items):
        votes, trust = held["votes"][0], held["trust"][0]
        n_keys, behind = len(votes["keys"]), trust[votes["voter"]]
        sums = np.bincount(votes["tag_at"], behind, n_keys)
        sums += np.bincount(votes["image_at"][votes["first"]], behind[votes["first"]], n_keys)
        yield from _slices(block, "sums", votes, sums)


def _totals(held: dict) -> tuple[np.ndarray, dict, np.ndarray]:
    keys, at = held["index"][0]
    totals = np.zeros(len(keys))
    for block, sums in held["sums"].items():
        totals[at[block]] += sums
    return keys, at, totals


def _return_totals(items):
    for place, held in _held_together(items):
        _, at, totals = _totals(held)
        for block, where in at.items():
            yield block, ("totals", place, totals[where])


def _renew_trust(items):
    """Trust by the share of the other taggers' trust that stands behind each of a user's tags."""
    for block, held in _held_together(items):
        votes, trust = held["votes"][0], held["trust"][0]
        totals, own = np.concatenate(list(held["totals"].values())), trust[votes["voter"]]
        others = totals[votes["image_at"]] - own
        # A single tagger's total is exactly the own trust.
        judged = others > 0
        shares = np.divide(totals[votes["tag_at"]] - own, others, out=np.zeros(len(own)), where=judged)
        n_users = len(trust)
        yield block, ("trust", 0, (1 + np.bincount(votes["voter"], shares, n_users)) / (2 + np.bincount(votes["voter"], judged, n_users)))


def _as_rows(votes: DataFrame, arrays: RDD, key: str, value: str) -> DataFrame:
    """Rows of a long and a double from pairs of arrays."""
    packed = arrays.map(lambda pair: (pair[0].tobytes(), pair[1].tobytes()))
    schema = pa.schema([(key, pa.int64()), (value, pa.float64())])

    def rows(batches):
        for batch in batches:
            for keys, values in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([np.frombuffer(keys.as_py(), np.int64), np.frombuffer(values.as_py())], schema=schema)

    return votes.sparkSession.createDataFrame(packed, "k binary, v binary").mapInArrow(rows, f"{key} bigint, {value} double")


def summed_trust(votes: DataFrame, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Trust after ``rounds`` rounds: (key, total) behind every tag and image, and (user_id, trust).

    ``votes`` are distinct rows of user_id, tag_key and image_key; the keys are
    longs, those of tags even and those of images odd.
    """
    n_blocks = max(votes.sparkSession.sparkContext.defaultParallelism, -(-votes.count() // BLOCK_VOTES))
    blocks = _vote_blocks(votes, n_blocks).persist(StorageLevel.MEMORY_AND_DISK)

    def deal(sent: RDD) -> RDD:
        return sent.partitionBy(n_blocks, _own_place)

    index = deal(blocks.mapPartitions(_send_keys)).mapPartitions(_index_keys, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    trust = blocks.mapValues(lambda held: ("trust", 0, np.ones(len(held[2]["users"]))))
    for _ in range(rounds):
        sums = deal(blocks.union(trust).mapPartitions(_send_sums))
        totals = deal(index.union(sums).mapPartitions(_return_totals))
        renewed = blocks.union(trust).union(totals).mapPartitions(_renew_trust, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
        # Trust is small; once it is saved, Spark can drop what the round has sent.
        renewed.checkpoint()
        renewed.count()
        trust.unpersist()
        trust = renewed
    sums = deal(blocks.union(trust).mapPartitions(_send_sums))
    behind = index.union(sums).mapPartitions(lambda items: (_totals(held)[::2] for _, held in _held_together(items)))
    users = blocks.union(trust).mapPartitions(lambda items: ((held["votes"][0]["users"], held["trust"][0]) for _, held in _held_together(items)))
    found = _as_rows(votes, behind, "key", "total").checkpoint(), _as_rows(votes, users, "user_id", "trust").checkpoint()
    for kept in (blocks, index, trust):
        kept.unpersist()
    return found
