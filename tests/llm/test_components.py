"""Components of links that one task holds, and of links spread over many."""

from __future__ import annotations

import random

import pytest

from galette.llm.components import connected_components


@pytest.mark.parametrize("task_links", [40, 250_000])
def test_components_do_not_depend_on_the_number_of_tasks(spark, task_links):
    rng = random.Random(6)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(130)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(5, 5), (None, 3), (7, None)] + links[:9]
    table = spark.createDataFrame(links, "a bigint, b bigint").repartition(5)
    least = {x: x for a, b in links if a != b and None not in (a, b) for x in (a, b)}
    for _ in least:
        for a, b in links:
            if a in least and b in least and a != b:
                least[a] = least[b] = min(least[a], least[b])
    rows = connected_components(table, task_links).collect()
    assert {r.node: r.component for r in rows} == least and len(rows) == len(least)


def test_no_links_have_no_components(spark):
    assert connected_components(spark.createDataFrame([(1, 1)], "a bigint, b bigint")).count() == 0
