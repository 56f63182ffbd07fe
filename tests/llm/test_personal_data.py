"""Certain spans against plain regular expressions, and held-out accuracy of the others.

All personal data here is made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np

from galette.llm.personal_data import KINDS, certain_spans, find_personal_data, vote_probabilities

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def plainly(text: str) -> list[tuple[str, int, int]]:
    checks = {
        "email": lambda m: True, "ip": lambda m: all(int(part) <= 255 for part in m.split(".")),
        "card": lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and luhn(d),
        "phone": lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15,
    }
    return [(kind, *m.span()) for kind in KINDS for m in re.finditer(RULES[kind], text) if checks[kind](m[0])]


def test_certain_spans_match_plain_rules():
    rng = random.Random(2)
    parts = ["0", "1", "25", "a", "@", "@", ".", ".", "-", " ", "+", "_", "é", "(", ")", "%", "1234", "4111111111111111", "\n"]
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert list(certain_spans(text)) == plainly(text), text


def planted(rng: random.Random) -> tuple[str, list[tuple[int, int]], int]:
    """A text with personal data that no full rule matches, its places, and how many other numbers it holds."""
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    hidden = [lambda: f"call 0{digits(3)} {digits(3)} {digits(4)}", lambda: f"phone ({digits(3)}) {digits(3)}-{digits(4)}",
              lambda: f"mail anna.{digits(2)} at example dot org"]
    harmless = [lambda: f"order {digits(4)} {digits(4)} {digits(3)}", lambda: f"price {digits(3)}.{digits(2)}",
                lambda: f"on {rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}", lambda: f"invoice {digits(14)}"]
    known = [lambda: f"phone +1 ({digits(3)}) 555-{digits(4)}", lambda: f"mail bo{digits(2)}@example.com", lambda: f"call +49 30 {digits(7)}"]
    text, places, others = "", [], 0
    for _ in range(rng.randint(2, 8)):
        text += " ".join(rng.choices(["tree", "river", "walks", "quiet", "blue"], k=rng.randint(2, 6))) + " "
        kind = rng.choice([hidden, harmless, harmless, known])
        cue, span = rng.choice(kind)().split(" ", 1)
        if kind is hidden:
            places.append((len(text) + len(cue) + 1, len(text) + len(cue) + 1 + len(span)))
        others += kind is harmless
        text += f"{cue} {span} "
    return text, places, others


def test_spans_without_a_full_rule_are_found_and_other_numbers_left(spark):
    rng = random.Random(6)
    made = [planted(rng) for _ in range(800)]
    table = spark.createDataFrame([(i, text, "x") for i, (text, *_) in enumerate(made)], "doc_id bigint, text string, findings string")
    hits = wrong = 0
    for row in find_personal_data(table).collect():
        text, places, _ = made[row.doc_id]
        assert [(f.kind, f.start, f.end) for f in row.findings if f.certain] == plainly(text)
        extra = [(f.start, f.end) for f in row.findings if not f.certain]
        hits += len(set(extra) & set(places))
        wrong += len(set(extra) - set(places))
    assert hits >= 0.9 * sum(len(places) for _, places, _ in made)
    assert wrong <= 0.02 * sum(others for *_, others in made)


def test_odd_rows_and_no_documents(spark):
    rows = [(1, None), (2, ""), (None, "a@b.de"), (3, "é a@b.de"), (3, "é a@b.de"), (4, "1" * 100_000)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    places = sorted((str(r.doc_id), [(f.kind, f.start, f.end) for f in r.findings]) for r in found)
    assert places == [("1", []), ("2", []), ("3", [("email", 2, 8)]), ("3", [("email", 2, 8)]), ("4", []), ("None", [("email", 0, 6)])]
    assert find_personal_data(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_votes_reveal_which_labelers_to_trust():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.9, 0.8, 0.55])
    said = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]) * 2
    patterns, which, counts = np.unique(said, axis=0, return_inverse=True, return_counts=True)
    share = vote_probabilities(patterns, np.zeros(len(patterns), bool), counts.astype(float))
    assert ((share[which.reshape(-1)] > 0.5) == truth).mean() > 0.96
