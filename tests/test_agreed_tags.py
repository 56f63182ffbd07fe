"""Agreed tags against a plain loop over all votes, and sittings of a busy user over several days."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from galette import schemas
from galette.operators import agreement
from galette.operators import tag_history as th


def plainly(votes: set[tuple[int, str, str]], rounds: int):
    given, present = defaultdict(set), defaultdict(set)
    for user, image, tag in votes:
        given[image, tag].add(user)
        present[image].add(user)
    trust = {user: 1.0 for user, _, _ in votes}
    for _ in range(rounds):
        shares = defaultdict(list)
        for user, image, tag in votes:
            others = present[image] - {user}
            if others:
                shares[user].append(sum(trust[u] for u in given[image, tag] - {user}) / sum(trust[u] for u in others))
        trust = {user: (1 + sum(shares[user])) / (2 + len(shares[user])) for user in trust}
    support = {key: (len(users), sum(trust[u] for u in users) / sum(trust[u] for u in present[key[0]])) for key, users in given.items()}
    return support, trust


def test_support_and_trust_match_a_plain_loop(spark):
    rng = random.Random(3)
    votes = {(rng.randint(1, 12), rng.choice("abcdefg"), rng.choice(["cake", "pie", "", "tart"])) for _ in range(150)} | {(99, "alone", "bun")}
    support, trust = th.agree_tags(spark.createDataFrame(sorted(votes), "user_id bigint, image_id string, tag string"), rounds=6)
    want, trusted = plainly(votes, 6)
    assert {r.user_id: r.trust for r in trust.collect()} == pytest.approx(trusted)
    rows = support.collect()
    assert len(rows) == len(want) and {(r.image_id, r.tag): r.n_users for r in rows} == {key: n for key, (n, _) in want.items()}
    assert {(r.image_id, r.tag): r.support for r in rows} == pytest.approx({key: s for key, (_, s) in want.items()})


def test_a_round_sends_one_number_for_each_tag_and_image(spark):
    votes = spark.range(3000).selectExpr("id AS user_id", "id % 2 * 2 AS tag_key", "1L AS image_key")
    blocks = agreement._vote_blocks(votes, 2).collect()
    trust = [(block, ("trust", 0, np.ones(len(held["users"])))) for block, (_, _, held) in blocks]
    sent = [sums for _, (_, _, sums) in agreement._send_sums(blocks + trust)]
    # Two blocks, each with two tags of one image, whatever the number of users.
    assert sum(map(len, sent)) == 6 and sum(map(sum, sent)) == 6000


def test_sittings_cross_midnight_and_whole_days(spark):
    start = dt.datetime(2024, 3, 1, 22, 0)
    minutes = [*range(0, 3000, 30), 3001, 3032]  # two days without a pause of more than 30 minutes, then one of 31
    rows = [(i, 7, f"i{i % 3}", "t", start + dt.timedelta(minutes=m), start) for i, m in enumerate(minutes)]
    found = th.tagging_sessions(spark.createDataFrame(rows + rows[:9], schemas.TAG_EVENTS)).orderBy("started_at").collect()
    at = lambda m: start + dt.timedelta(minutes=m)
    assert [(r.started_at, r.ended_at, r.n_events, r.n_images, r.n_tags) for r in found] == [
        (at(0), at(2970), 100, 3, 1), (at(3001), at(3001), 1, 1, 1), (at(3032), at(3032), 1, 1, 1)]
