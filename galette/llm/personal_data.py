"""Find personal data in texts without labelled examples.

Full rules find what is certainly an e-mail address, IP address, card or phone
number.  Looser patterns find what may be one: national phone numbers, addresses
written with "at" and "dot", short card numbers, IPv6.  Labelers (patterns,
gazetteers and context words) vote on every candidate.  Expectation-maximisation
over the counts of all vote patterns estimates how reliable each labeler is and
how likely each pattern means personal data; a span classifier trained on these
probabilities then judges each candidate in its context.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galette.llm.words import text_slices
from galette.session import scratch_dir

KINDS = ("email", "ip", "card", "phone")
FEATURES = 1 << 14
# Candidates that the span classifier is trained on, at most.
SAMPLE = 20_000

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match begins with the first digit of a run; saying so after that digit lets the search skip to digits.
FIRST_DIGIT = r"[0-9](?<![0-9][0-9])"
IP = re.compile(FIRST_DIGIT + r"[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(FIRST_DIGIT + r"(?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

LOOSE = {
    "email": re.compile(r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+\x20?(?:[(\[{]\x20?at\x20?[)\]}]|\x20at\x20)\x20?[a-z0-9-]{1,63}"
                        r"(?:\x20?(?:[(\[{]\x20?dot\x20?[)\]}]|\x20dot\x20)\x20?[a-z0-9-]{1,63}){1,4}"),
    "ip": re.compile(r"(?i)(?<![0-9a-z:.])(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}(?![0-9a-z:.])"),
    "card": re.compile(FIRST_DIGIT + r"(?:[0-9]{12,18}+|[0-9]{3}(?:[\x20.-][0-9]{4}){3}|[0-9]{3}[\x20.-][0-9]{6}[\x20.-][0-9]{5})(?![0-9])"),
    "phone": re.compile(r"[(0-9](?<![0-9(+][0-9(])[0-9]{1,4}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,5}(?![0-9])"),
}

# What a text holds, in lower case, wherever one of these patterns matches.
NEEDED = {"email": "dot", "ip": ":", "card": "", "phone": ""}

# Words that announce each kind in English, French, German and Spanish, and words that announce other numbers.
CUES = {
    "email": "email e-mail mail courriel correo contact kontakt contacto write écrire schreiben",
    "ip": "ip address adresse dirección host server client login",
    "card": "card carte karte tarjeta visa mastercard amex credit kreditkarte",
    "phone": "phone telephone téléphone telefon teléfono tel call mobile mobil móvil fax appelez anruf llame",
}
CUES = {kind: frozenset(words.split()) for kind, words in CUES.items()}
OTHER_CUES = frozenset(
    "order invoice version isbn issn doi page article total price serial ref date year commande facture prix "
    "bestellung rechnung seite preis datum pedido factura página precio fecha".split())
TOP_LEVEL_DOMAINS = frozenset("com org net edu gov mil int info biz name pro app dev shop site online".split())
# First digits of payment cards.
CARD_ISSUERS = ("30", "34", "35", "36", "37", "38", "4", "51", "52", "53", "54", "55", "6", "22", "23", "24", "25", "26", "27")
# Calling codes of one and two digits; three-digit codes begin with one of the pairs after them.
CALLING_CODES = tuple("1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 "
                      "81 82 84 86 90 91 92 93 94 95 98 21 22 23 24 25 26 29 35 37 38 42 50 59 67 68 69 80 85 87 88 96 97 99".split())


def passes_luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses by their @, so that long words without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            free = domain.end()
            yield start, free
        at = text.find("@", free)


def certain_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of everything the full rules match, in the order of KINDS."""
    yield from (("email", *span) for span in _emails(text))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        digits = _digits(m[0]) if m.end() - m.start() < 40 else ""
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def possible_spans(text: str, certain: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Matches of the looser patterns that touch no certain span and no earlier possible one."""
    taken = sorted((start, end) for _, start, end in certain)
    lower = text.lower()
    patterns = [(kind, pattern) for kind, pattern in LOOSE.items() if NEEDED[kind] in lower]
    found = sorted((m.start(), -m.end(), kind) for kind, pattern in patterns for m in pattern.finditer(text))
    at, free = 0, 0
    for start, end, kind in found:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start >= free and (at == len(taken) or taken[at][0] >= -end):
            free = -end
            yield kind, start, -end


def _form(kind: str, span: str, before: str, after: str) -> int:
    """Against spans that are part of something longer, for those set off by spaces or marks."""
    joined = before[-1:].isalnum() or before[-1:] in list("/=#_$€£") or after[:1].isalnum() or after[:1] in list("/=_%$€£")
    return -1 if joined else 1


def _check(kind: str, span: str, before: str, after: str) -> int:
    """Checksums and counts of digits."""
    digits = _digits(span)
    if kind == "card":
        return 1 if passes_luhn(digits) else -1
    if kind == "phone":
        return 1 if 9 <= len(digits) <= 15 and span[0] in "+(0" else -1 if len(digits) < 7 or len(digits) > 15 else 0
    return 0


def _gazetteer(kind: str, span: str, before: str, after: str) -> int:
    """Known domains, issuers and calling codes."""
    if kind == "email":
        last = re.split("[^a-z0-9]+", span.lower().rstrip(")]} "))[-1]
        return 1 if len(last) == 2 or last in TOP_LEVEL_DOMAINS else -1
    if kind == "ip":
        return -1 if span.startswith(("0.", "127.", "255.", "0:")) else 1
    if kind == "card":
        return 1 if span.startswith(CARD_ISSUERS) else -1
    international = span.removeprefix("+") if span[0] == "+" else span.removeprefix("00") if span.startswith("00") else None
    return 0 if international is None else 1 if international.startswith(CALLING_CODES) else -1


def _context(kind: str, span: str, before: str, after: str) -> int:
    """Words that announce this kind, or something else."""
    words = set(re.findall(r"[^\W\d_]+(?:-[^\W\d_]+)*", before.lower())[-4:])
    return 1 if words & CUES[kind] else -1 if words & OTHER_CUES else 0


LABELERS = (_form, _check, _gazetteer, _context)

SPANS = ("array<struct<kind:string,start:bigint,end:bigint,certain:boolean,votes:int,features:array<int>>>")
SPAN_TYPE = pa.list_(pa.struct([
    ("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_()), ("votes", pa.int32()),
    ("features", pa.list_(pa.int32()))]))


def judge(text: str, kind: str, start: int, end: int, certain: bool) -> dict:
    """A candidate with its votes (digits to the base 3: against, none, for) and hashed features."""
    before, after, span = text[max(0, start - 40) : start], text[end : end + 20], text[start:end]
    votes = [label(kind, span[:200], before, after) + 1 for label in LABELERS]
    shape = re.sub("[a-z]+", "a", re.sub("[0-9]", "9", span[:40].lower()))
    names = [kind, f"shape {shape}", f"before {before[-12:].lower().split(' ')[-2:]}", f"after {after[:12].lower().split(' ')[:2]}"]
    names += [f"vote {label} {vote}" for label, vote in enumerate(votes)]
    features = sorted({zlib.crc32(f"{kind} {name}".encode()) % FEATURES for name in names})
    return {"kind": kind, "start": start, "end": end, "certain": certain, "votes": sum(v * 3**k for k, v in enumerate(votes)), "features": features}


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in text_slices(whole, 1)):
        rows = []
        for text in batch.column(1).to_pylist():
            certain = list(certain_spans(text or ""))
            spans = [judge(text, *span, True) for span in certain]
            rows.append(spans + [judge(text, *span, False) for span in possible_spans(text or "", certain)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, SPAN_TYPE)], names=["doc_id", "spans"])


def vote_probabilities(votes: np.ndarray, certain: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each vote pattern (rows of 0 against, 1 none, 2 for) means personal data.

    Expectation-maximisation over two classes; in each, labelers vote
    independently with frequencies of their own.  Certain patterns are known.
    Labelers that have hardly spoken are taken to be right nine times in ten.
    """
    assumed = np.array([[9.0, 5.0, 1.0], [1.0, 5.0, 9.0]])
    share = np.where(certain, 1.0, 1 / (1 + np.exp(1.0 * (votes.shape[1] - votes.sum(axis=1)))))
    for _ in range(rounds):
        weights = np.stack([counts * (1 - share), counts * share])
        chance = np.log((weights.sum(axis=1) + 1) / (weights.sum() + 2))
        logs = np.repeat(chance[:, None], len(votes), axis=1)
        for labeler in votes.T:
            said = np.stack([np.bincount(labeler, w, 3) for w in weights]) + assumed
            logs += np.log(said / said.sum(axis=1, keepdims=True))[:, labeler]
        share = np.where(certain, 1.0, 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500))))
    return share


def fit_classifier(features: list[np.ndarray], share: np.ndarray, steps: int = 300) -> np.ndarray:
    """Logistic regression of probabilities on hashed features, by gradient descent with momentum and a small penalty."""
    weights, move = np.zeros(FEATURES), np.zeros(FEATURES)
    if not features:
        return weights
    flat, row = np.concatenate(features), np.repeat(np.arange(len(features)), [len(f) for f in features])
    rate = 4 / (flat.size / len(features))  # below the curvature of the loss
    for _ in range(steps):
        wrong = 1 / (1 + np.exp(-np.bincount(row, weights[flat], len(features)))) - share
        move = 0.9 * move - rate * (np.bincount(flat, wrong[row], FEATURES) / len(features) + 1e-5 * weights)
        weights += move
    return weights


@dataclass
class SpanModel:
    """Weights of the hashed features."""

    weights: np.ndarray

    def probabilities(self, spans: pa.Array) -> pa.Array:
        """One probability per candidate in each list."""
        features = spans.flatten().field("features")
        values, sizes = features.flatten().to_numpy(), features.value_lengths().to_numpy()
        scores = np.bincount(np.repeat(np.arange(len(features)), sizes), self.weights[values], len(features))
        first = np.concatenate([[0], np.cumsum(spans.value_lengths().to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(first), pa.array(1 / (1 + np.exp(-scores))))


def _fit(candidates: DataFrame, sample: int) -> SpanModel:
    """Weigh the labelers over all candidates, then train on the sampled ones."""
    spans = candidates.select("doc_id", F.explode("spans").alias("span")).select("doc_id", "span.*")
    counts = spans.groupBy("kind", "certain", "votes").count().toPandas()  # two per kind and vote pattern at most
    share: dict[tuple[str, bool, int], float] = {}
    for kind, group in counts.groupby("kind"):
        votes = np.stack([group["votes"] // 3**k % 3 for k in range(len(LABELERS))], axis=1).astype(int)
        certain = group["certain"].to_numpy(bool)
        found = vote_probabilities(votes, certain, group["count"].to_numpy(float))
        share |= {(kind, bool(c), int(v)): p for c, v, p in zip(certain, group["votes"], found)}
    chosen = spans.orderBy(F.xxhash64("doc_id", "start", "kind"), "doc_id", "start", "kind").limit(sample)
    rows = chosen.select("kind", "certain", "votes", "features").toPandas()
    known = np.array([share[key] for key in zip(rows["kind"], rows["certain"].astype(bool), rows["votes"])])
    return SpanModel(fit_classifier([np.array(f) for f in rows["features"]], known))


def find_personal_data(documents: DataFrame, threshold: float = 0.9, sample: int = SAMPLE) -> DataFrame:
    """Personal data in documents (doc_id, text).

    Returns doc_id and findings per input row: an array of (kind, start, end,
    certain, probability), sorted by the order of KINDS and then by start.
    Places count code points, end exclusive.  Whatever a full rule matches is
    certain and always kept; other spans need a probability of ``threshold``.
    The labelers are weighed on all documents, the span classifier is trained
    on ``sample`` candidates at most.  Null and empty texts have no findings;
    repeated rows have equal ones.  Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    path = scratch_dir(spark, "personal-data-candidates")
    texts.mapInArrow(_candidates, f"doc_id bigint, spans {SPANS}").write.parquet(path)
    candidates = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(_fit(candidates, sample))

    @F.arrow_udf("array<double>")
    def probabilities(spans: pa.Array) -> pa.Array:
        return shared.value.probabilities(spans)

    judged = candidates.withColumn("probabilities", probabilities("spans"))
    order = F.create_map(*[F.lit(x) for pair in zip(KINDS, range(len(KINDS))) for x in pair])
    findings = F.transform("spans", lambda s, i: F.struct(
        order[s["kind"]].alias("order"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
        s["certain"].alias("certain"), F.get("probabilities", i).alias("probability")))
    kept = F.array_sort(F.filter(findings, lambda s: s["certain"] | (s["probability"] >= threshold)))
    return judged.select("doc_id", F.transform(kept, lambda s: F.struct(*[s[c].alias(c) for c in ("kind", "start", "end", "certain", "probability")])).alias("findings"))
