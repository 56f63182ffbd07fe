"""The corpus pipeline by stages, columns with clashing names, repeated ids and crowded buckets."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from galette.llm.embedding_neighbors import near_duplicate_vectors
from galette.llm.line_passages import remove_repeated_passages
from galette.llm.mixing import mix_sources
from galette.llm.near_duplicates import _linked_in_block
from galette.llm.web_archives import read_archives, write_archives

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "i", "o", "ura", "éli")]
CLASHING = ["blocks", "passes", "_tokens", "_copies", "_own", "row", "given", "key", "weight_of"]


def text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def corpus(spark, tmp_path):
    """A made-up corpus with junk, a shared passage, copies and a text that repeats a test item."""
    rng = random.Random(3)
    item, passage = text(rng, 30), "\n".join(text(rng, 12) for _ in range(6))
    good = [text(rng, rng.randint(60, 200)) for _ in range(120)]
    docs = [(i, t) for i, t in enumerate(good)]
    docs += [(200 + i, " ".join(["win $$$ now"] * 20 + [text(rng, 5)])) for i in range(40)]
    docs += [(300, good[0]), (300, good[0]), (301, good[1] + " ba"), (302, f"{good[2][:80]} {item}"), (303, f"{text(rng, 90)}\n{passage}"),
             (304, f"{text(rng, 90)}\n{passage}"), (305, item), (305, text(rng, 70)), (None, text(rng, 50)), (306, None), (307, "")]
    rows = [(i, t, "en", f"s{k % 3}", None if t is None else len(t), *["own"] * len(CLASHING)) for k, (i, t) in enumerate(docs)]
    columns = ["doc_id bigint", "text string", "lang string", "source string", "n_chars bigint", *[f"{c} string" for c in CLASHING]]
    spark.createDataFrame(rows, ", ".join(columns)).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 200), 0) for i in [*range(0, 120, 2), *range(200, 240, 2)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), passage


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda df: sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        done = stage(spark, docs, folder)
        assert done.columns[: len(docs.columns)] == docs.columns or name == "mixture"
        assert {tuple(r) for r in done.select(*CLASHING).distinct().collect()} == {("own",) * len(CLASHING)}
        left[name] = done
    assert set(range(120)) <= set(ids(left["quality"])) and not set(range(200, 240)) & set(ids(left["quality"]))
    held = [r.doc_id for r in left["repeated passages"].filter(F.col("text").contains(passage)).collect()]
    assert held == [303]
    near = ids(left["near duplicates"])
    assert 0 in near and 1 in near and 300 not in near and 301 not in near and near.count(305) == 2
    clean = ids(left["decontamination"])
    assert 302 not in clean and clean.count(305) == 1 and set(range(120)) <= set(clean)
    assert set(ids(left["mixture"])) <= {r.doc_id for r in docs.collect() if r.text}


def test_the_whole_pipeline(spark, corpus):
    folder, passage = corpus
    found = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in found}
    assert not ids & {*range(200, 240), 300, 301, 302, 306, 307}
    assert len({r.doc_id for r in found if passage in r.text}) <= 1 and {"epoch", "block", "weight", "place"} <= set(found[0].asDict())


def test_columns_with_clashing_names_pass_through(spark):
    rng = random.Random(1)
    shared = text(rng, 60)
    table = spark.createDataFrame([(i, f"{text(rng, 9)}\n{shared}", "s", *CLASHING) for i in range(3)],
                                  "doc_id bigint, text string, source string, " + ", ".join(f"{c} string" for c in CLASHING))
    for done in (mix_sources(table), remove_repeated_passages(table)):
        assert {tuple(r) for r in done.select(*CLASHING).collect()} == {tuple(CLASHING)}


def test_a_repeated_page_id_keeps_both_contents(spark, tmp_path):
    pages = [(1, "u", "one"), (2, "u", "one"), (2, "u", "two"), (3, "u", "two"), (3, "u", "two")]
    write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    got = sorted(((r.page_id, r.record_type, r.refers_to, bytes(r.payload or b"")) for r in read_archives(spark, str(tmp_path / "a")).collect()), key=str)
    assert got == [(1, "response", None, b"one"), (2, "response", None, b"two"), (2, "revisit", 1, b""), (3, "revisit", 2, b""), (3, "revisit", 2, b"")]


def test_vectors_of_every_length_link(spark):
    rows = [(i, [1.0, 2.0, 3.0, float(i)], 0) for i in range(5)] + [(10, [1.0, 2.0], 0), (11, [2.0, 4.0], 0), (12, [2.0, -4.0], 0), (13, [3.0], 0), (14, [5.0], 0)]
    got = {r.vec_id: r.component_id for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert [got[i] for i in (10, 11, 12, 13, 14)] == [10, 10, 12, 13, 13]


def similar(a: str, b: str, size: int, percent: int) -> bool:
    runs = lambda t: {tuple(w[k : k + size]) for w in [t.split()] for k in range(max(1, len(w) - size + 1))}
    return 100 * len(runs(a) & runs(b)) >= percent * len(runs(a) | runs(b))


def test_blocks_of_a_crowded_bucket_link_like_all_pairs():
    rng = random.Random(4)
    for size, percent in ((1, 80), (3, 85), (2, 90)) * 5:
        base = [rng.choice("abcdefgh") for _ in range(rng.randint(3, 40))]
        texts = sorted({" ".join(c if rng.random() > 0.05 else rng.choice("abcdefgh") for c in base) for _ in range(50)})
        n = len(texts)
        found = _linked_in_block(pa.table({"id": np.arange(n), "component": np.arange(n), "text": texts}), size, percent)
        group = lambda links: [min(reach(i, links, n)) for i in range(n)]
        want = [(i, j) for i in range(n) for j in range(i) if similar(texts[i], texts[j], size, percent)]
        assert group(list(zip(found["a"].to_pylist(), found["b"].to_pylist()))) == group(want)


def reach(start: int, links: list[tuple[int, int]], n: int) -> set[int]:
    near = [set() for _ in range(n)]
    for a, b in links:
        near[a].add(b), near[b].add(a)
    seen, todo = {start}, [start]
    while todo:
        new = near[todo.pop()] - seen
        seen |= new
        todo += new
    return seen


def test_many_short_template_texts_need_little_memory():
    n = 40_000
    block = pa.table({"id": np.arange(n), "component": np.arange(n), "text": [f"thank you very much item {i}" for i in range(n)]})
    import tracemalloc

    tracemalloc.start()
    assert _linked_in_block(block, 3, 85).num_rows == 0
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
