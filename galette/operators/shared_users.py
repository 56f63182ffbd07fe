"""Find the images that the same people favour, without a row for every two favourites of a user.

Images are dealt into blocks.  A block gets the favourites of every user who has
one of its images, as one list, and compares its images with all others there.
A user with very many favourites so costs a list in each block, not a row for
each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A list goes to at most so many blocks; fewer favourites than this are not dealt further.
BLOCKS = 256
BLOCK_FAVORITES = 2_000
# Entries of lists that are compared at once, unless a single image has more.
ROOM = 1 << 21


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _by_image(images: np.ndarray, work: np.ndarray) -> Iterator[slice]:
    """Slices of sorted ``images`` that hold all entries of an image and little more than ROOM of ``work``."""
    first = np.flatnonzero(np.diff(images, prepend=-1))
    part = (np.cumsum(work) - work)[first] // ROOM
    cuts = [*first[np.flatnonzero(np.diff(part, prepend=-1))], len(images)]
    yield from map(slice, cuts, cuts[1:])


def _first_new(images: np.ndarray, users: np.ndarray, starts: np.ndarray, lengths: np.ndarray, own: np.ndarray, owner: np.ndarray, k: int) -> pd.DataFrame:
    """For each favourite the ``k`` most similar images that its owner does not favour.

    ``images`` are the lists of all owners with the numbers of ``users`` of each
    image, ``own`` the places of the favourites in them.
    """
    favorite = np.repeat(np.arange(len(own)), lengths[owner])
    at = _ranges(starts[owner], lengths[owner])
    because = np.unique(images[own], return_inverse=True)[1]
    pairs, first, pair, common = np.unique((because[favorite] << 32) | images[at], return_index=True, return_inverse=True, return_counts=True)
    ours, theirs = own[favorite[first]], at[first]
    near = np.flatnonzero((common >= 2) & (images[ours] != images[theirs]))
    score = common[near] / (users[ours] + users[theirs] - common)[near]

    # One list for each image, best first; among equals the lesser image stays first.
    order = np.lexsort((-score, pairs[near] >> 32))
    near, score = near[order], score[order]
    length = np.bincount(pairs[near] >> 32, minlength=because.max() + 1)
    start = np.cumsum(length) - length
    place = np.full(len(pairs), -1)
    place[near] = np.arange(len(near)) - np.repeat(start, length)

    # The places that an owner has already; before the j-th of them there are place - j new images.
    known = np.flatnonzero(place[pair] >= 0)
    known = np.sort((favorite[known] << 32) | place[pair[known]])
    holder = known >> 32
    held = np.bincount(holder, minlength=len(own))
    new_before = (known & 0xFFFFFFFF) - np.arange(len(known)) + np.repeat(np.cumsum(held) - held, held)
    early = new_before < k
    skipped = np.bincount(holder[early] * k + new_before[early], minlength=len(own) * k).reshape(-1, k).cumsum(axis=1)
    wanted = np.arange(k) + skipped
    favorite, nth = np.nonzero(wanted < length[because][:, None])
    chosen = start[because[favorite]] + wanted[favorite, nth]
    return pd.DataFrame({
        "owner": owner[favorite], "image": images[theirs[near[chosen]]], "score": score[chosen], "because": images[own[favorite]],
    })


def _best(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best images of each owner, each with its best reason."""
    found = found.sort_values(["owner", "score", "image", "because"], ascending=[True, False, True, True])
    return found.drop_duplicates(["owner", "image"]).groupby("owner").head(k)


def dealt_lists(favorites: DataFrame, n_blocks: int) -> DataFrame:
    """Each user's list (images, users), once for every block that has one of its images."""
    lists = favorites.groupBy("user_id").agg(F.collect_list(F.struct("image", "users")).alias("held"))
    lists = lists.select("user_id", F.col("held.image").alias("images"), F.col("held.users").alias("users"))
    blocks = F.array_distinct(F.transform("images", lambda image: image % n_blocks))
    return lists.select("*", F.explode(blocks).alias("block"))


def best_by_shared_users(favorites: DataFrame, k: int) -> DataFrame:
    """New images most similar to one of a user's favourites: user_id, image, score, because.

    ``favorites`` are distinct rows of user_id, image (a number) and users (how
    many favour it).  Similar images share at least two users; the score is the
    Jaccard similarity of their users.  Equal scores are ordered by the numbers.
    The ``k`` best images of a user are among the rows, maybe with other reasons.
    """
    n_blocks = min(BLOCKS, favorites.count() // BLOCK_FAVORITES + 1)
    kind = favorites.schema["user_id"].dataType.simpleString()

    def compare(key, table):
        lists, users = (table[name].combine_chunks() for name in ("images", "users"))
        lengths = lists.value_lengths().to_numpy().astype(np.int64)
        images, users = (held.flatten().to_numpy().astype(np.int64) for held in (lists, users))
        own = np.flatnonzero(images % n_blocks == key[0].as_py())
        own = own[np.argsort(images[own], kind="stable")]
        owner = np.repeat(np.arange(len(lengths)), lengths)[own]
        starts = np.cumsum(lengths) - lengths
        found = [_best(_first_new(images, users, starts, lengths, own[part], owner[part], k), k)
                 for part in _by_image(images[own], lengths[owner])]
        best = _best(pd.concat(found), k)
        return pa.table({
            "user_id": table["user_id"].combine_chunks().take(pa.array(best["owner"].to_numpy())),
            "image": pa.array(best["image"].to_numpy(), pa.int32()), "score": best["score"].to_numpy(),
            "because": pa.array(best["because"].to_numpy(), pa.int32()),
        })

    dealt = dealt_lists(favorites, n_blocks).repartition(n_blocks, "block")
    return dealt.groupBy("block").applyInArrow(compare, f"user_id {kind}, image int, score double, because int")
