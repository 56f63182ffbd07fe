"""Allow and block lists for URLs, matched in a trie of reversed host labels and path pieces."""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The trie in a task holds this many rules; longer lists take several passes over the URLs.
RULES_PER_PASS = 200_000


@dataclass
class Node:
    """A host label or path piece; ``rule`` is (length, rule, verdict) of the entry that ends here."""

    hosts: dict[str, Node] = field(default_factory=dict)
    pieces: dict[str, Node] = field(default_factory=dict)
    unfinished: dict[str, tuple[int, str, str]] = field(default_factory=dict)  # pieces that may go on
    rule: tuple[int, str, str] | None = None


def path_pieces(path: str) -> list[str]:
    """``/en/a`` as ``/``, ``en/``, ``a``."""
    return path.replace("/", "/\n").rstrip("\n").split("\n") if path else []


def build_trie(rules: list[tuple[str, str, str]]) -> Node:
    """A trie of (host, path, verdict) rules; of equal rules a block wins."""
    root = Node()
    for host, path, verdict in sorted(rules, key=lambda rule: rule[2] == "block"):
        node = root
        for label in reversed(host.split(".")):
            node = node.hosts.setdefault(label, Node())
        entry, pieces = (len(host) + len(path), host + path, verdict), path_pieces(path)
        open_end = pieces.pop() if pieces and not pieces[-1].endswith("/") else None
        for piece in pieces:
            node = node.pieces.setdefault(piece, Node())
        if open_end is None:
            node.rule = entry
        else:
            node.unfinished[open_end] = entry
    return root


def longest_rule(root: Node, host: str, path: str) -> tuple[int, str, str] | None:
    """The longest rule for the host or a parent domain whose path begins the URL's path."""
    best, pieces, node = None, path_pieces(path), root
    for label in reversed(host.split(".")):
        node = node.hosts.get(label)
        if node is None:
            break
        at = node
        for piece in [*pieces, None]:
            begun = [at.unfinished[piece[:k]] for k in range(1, len(piece) + 1) if piece[:k] in at.unfinished] if piece and at.unfinished else []
            best = max((r for r in (best, at.rule, *begun) if r), default=None)
            at = at.pieces.get(piece)
            if at is None:
                break
    return best


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge the url column of ``pages`` by rules (host, path, verdict 'allow' or 'block').

    Adds host (between the first ``://`` and the next ``/``, ``?`` or ``#``,
    A-Z lower-cased), path (from there to ``?`` or ``#``), rule (host and path
    of the longest rule that fits, else null) and verdict (the rule's, else
    ``default``).  A rule fits its host and all subdomains when the URL's path
    begins with the rule's.  A null url, or one without ``://``, has an empty
    host and path.  Rules with a null are ignored.  Existing columns of the
    added names are replaced.
    """
    spark, added = pages.sparkSession, ["host", "path", "rule", "verdict"]
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    judged = pages.select(
        *[pages[c] for c in pages.columns if c not in added],
        F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase).alias("host"),
        F.regexp_extract(url, parts, 2).alias("path"),
        F.lit(None).cast("struct<length:int,rule:string,verdict:string>").alias("rule"),
    )
    rules = rules.select("host", "path", "verdict").dropna()
    passes = -(-rules.count() // RULES_PER_PASS)
    for number in range(passes):
        part = rules.filter(F.pmod(F.xxhash64("host", "path"), F.lit(passes)) == number)
        trie = spark.sparkContext.broadcast([tuple(r) for r in part.toLocalIterator()])
        judged = judged.withColumn("rule", F.greatest("rule", _fitting(trie)("host", "path")))
    kept = [c for c in judged.columns if c != "rule"]
    return judged.select(*kept, F.col("rule.rule").alias("rule"), F.coalesce("rule.verdict", F.lit(default)).alias("verdict"))


def _fitting(rules):
    """A column function giving the longest of the broadcast rules for a host and path."""

    @F.arrow_udf("length int, rule string, verdict string")
    def fitting(host: pa.Array, path: pa.Array) -> pa.Array:
        root = _trie_of(rules)
        found = [longest_rule(root, h, p) for h, p in zip(host.to_pylist(), path.to_pylist())]
        rows = [r and {"length": r[0], "rule": r[1], "verdict": r[2]} for r in found]
        return pa.array(rows, pa.struct([("length", pa.int32()), ("rule", pa.string()), ("verdict", pa.string())]))

    return fitting


_tries: dict[int, tuple] = {}


def _trie_of(rules) -> Node:
    """The trie of a broadcast rule list, built once per worker process while the list is in use."""
    if id(rules) not in _tries:
        while len(_tries) >= 4:
            _tries.pop(next(iter(_tries)))
        _tries[id(rules)] = (rules, build_trie(rules.value))
    return _tries[id(rules)][1]
