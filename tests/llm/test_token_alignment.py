"""Token links and groups against a plain comparison of all token spans of a text."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from galette.llm.token_alignment import align_tokens, load_tokenizers

pytestmark = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")


def plainly(rows):
    """The expected rows, from the libraries' own offsets and one comparison per pair of tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    size_a = lambda i: len(first.id_to_token(i))  # one character per byte
    size_b = lambda i: 1 if second.is_byte(i) else len(second.id_to_piece(i).replace("▁", " ").encode())
    spans = lambda ids, size: [(sum(map(size, ids[:k])), sum(map(size, ids[: k + 1]))) for k in range(len(ids))]
    made, uses = [], Counter()
    for doc_id, text in rows:
        known = bool(text) and "▁" not in text
        a = first.encode(f" {text}", add_special_tokens=False).ids if known else []
        b = second.encode(text) if known else []
        at_a, at_b = spans(a, size_a), spans(b, size_b)
        links = [(x, y) for x, (s, e) in zip(a, at_a) for y, (u, v) in zip(b, at_b) if s < v and u < e]
        groups, last = [], 0
        for end in sorted({e for _, e in at_a} & {e for _, e in at_b}):
            groups.append([[i for i, (s, e) in zip(ids, at) if last <= s and e <= end] for ids, at in ((a, at_a), (b, at_b))])
            last = end
        uses.update(set(links))
        made.append((doc_id, a, b, links, groups))
    best = {x: max(n for (y, _), n in uses.items() if y == x) for x in {x for x, _ in uses}}
    for doc_id, a, b, links, groups in made:
        yield (doc_id, len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
               sum(uses[x, y] == best[x] for x, y in links), sum(uses[pair] for pair in links),
               ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups))


@pytest.mark.parametrize("table_pairs", [2_000_000, 40])
def test_links_match_all_token_spans(spark, table_pairs):
    rng = random.Random(8)
    pieces = ["the", " ", "  ", "Straße", "naïve", "1234", "\n", "漢字", "😀", "<s>", "<|endoftext|>", "'ll", "x" * 9, "\x00", "unbelievably", "."]
    texts = ["", None, " ", "▁", "a ▁ b", "hello world", "hello world"] + ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(60)]
    rows = [*enumerate(texts), (None, "hello"), (5, "hello world")]
    found = align_tokens(spark.createDataFrame(rows, "doc_id int, text string"), load_tokenizers(), table_pairs)
    assert Counter(tuple(r) for r in found.collect()) == Counter(plainly(rows))


def test_long_white_space_and_no_documents(spark):
    tokenizers = load_tokenizers()
    # More white space than the faster library takes.
    long = tokenizers.encode_a(" " * 1_500_000 + "a")
    assert b"".join(tokenizers.vocabulary_a[i] for i in long) == b" " * 1_500_000 + b"a"
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), tokenizers).collect() == []
