"""The rearranged texts against a plain version with regular expressions, and their exact round trip."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from galette.llm.fill_in_middle import descend, fenwick_tree, fill_in_middle, original_text, sums_before


def plainly(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return text, len(units), "plain", None, None
    if h[3] % 100 < 20:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", len(units), "spm", len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", len(units), "psm", len(prefix), len(middle)


def test_texts_are_cut_as_by_scanning_and_come_back(spark):
    rng = random.Random(5)
    texts = ["", None, "é", "abc", "a <P> b", "<", "x" * 3000, "éx" * 2000, "😀\r\n\x00"]
    texts += ["".join(rng.choice(["a", "Bc", "é", " ", "1", "<M", ">", "😀"]) for _ in range(rng.choice([1, 7, 600, 1500]))) for _ in range(250)]
    rows = [(i, t, "kept", "old") for i, t in enumerate(texts)] + [(None, "a b c", None, None), (7, texts[7], "kept", "old")]
    table = spark.createDataFrame(rows, "doc_id int, text string, given string, form string")
    made = fill_in_middle(table)
    assert made.columns == ["doc_id", "text", "given", "n_units", "form", "prefix_chars", "middle_chars"]
    found = sorted(made.withColumn("before", original_text()).collect(), key=str)
    want = sorted(((i, *plainly(i, t), t or "") for i, t, *_ in rows), key=str)
    assert sorted(((r.doc_id, r.text, r.n_units, r.form, r.prefix_chars, r.middle_chars, r.before) for r in found), key=str) == want
    assert {r.given for r in found} == {"kept", None}
    assert {r.form for r in found} == {"plain", "spm", "psm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).filter(F.lit(True)).collect() == []


def test_tree_sums_and_descents():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 7, 64, 129):
        counts = rng.integers(0, 4, (n, 2))
        tree, before = fenwick_tree(counts), np.concatenate([np.zeros((1, 2), int), np.cumsum(counts, axis=0)])
        assert (sums_before(tree, np.arange(n + 1)) == before).all()
        block, sums = descend(tree, np.arange(before[-1, 0]))
        assert (block == np.repeat(np.arange(n), counts[:, 0])).all() and (sums == before[block]).all()
