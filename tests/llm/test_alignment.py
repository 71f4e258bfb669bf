"""Token alignment against a plain comparison of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fitlake.llm import alignment

TEXTS = ["", None, "One two.", "One two.", "  spaces\n\n and\ttabs ", "é漢字 ß 🙂 done", "<|endoftext|> </s> <0x0A>", "x" * 3000, "a b a b a b", "▁odd", " "]


@pytest.fixture(scope="module")
def files():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return alignment.tokenizer_files()


def _ranges(ids, side):
    at, found = 0, []
    for i in ids.tolist():
        found.append((i, at, at + len(side.tokens[i])))
        at = found[-1][2]
    return found


def test_alignment_equals_a_comparison_of_ranges(spark, files, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_CHARS", 20)
    both = alignment.Tokenizers(*files)
    texts = {i: t for i, t in enumerate(TEXTS)}
    tokens, links = {}, {}
    for i, (a, b) in enumerate(zip(*both.encode(TEXTS))):
        tokens[i] = a, b = _ranges(a, both.a), _ranges(b, both.b)
        links[i] = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
    counts = Counter(pair for found in links.values() for pair in found)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)

    expected = {}
    for i, (a, b) in tokens.items():
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = [";".join("|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *ends], ends))]
        digest = hashlib.sha256(groups[0].encode()).hexdigest() if a else ""
        n_best = sum(counts[p] == best[p[1]] for p in links[i])
        expected[i] = (len(a), len(b), len(ends), len(links[i]), n_best, sum(counts[p] for p in links[i]), digest)
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()] + [(None, "One", "x")], "doc_id bigint, text string, id string")
    known = df.where("doc_id IS NOT NULL")
    assert {r[0]: tuple(r)[1:] for r in alignment.align_tokenizers(known, "doc_id", "text", files).collect()} == expected
    assert sum(n[0] > 0 for n in expected.values()) >= 8
    assert alignment.align_tokenizers(df, "doc_id", "text", files).where("doc_id IS NULL").first().n_a == 1
    assert alignment.align_tokenizers(df.where(F.lit(False)), "doc_id", "text", files).count() == 0


def test_words_are_encoded_once_and_as_within_their_texts(files, monkeypatch):
    monkeypatch.setattr(alignment, "KNOWN_CHARS", 3000)
    both, pick = alignment.Tokenizers(*files), random.Random(3)
    parts = [" ", "  ", "\n", "\t ", "\x1c", "\x85", "\u00a0", "\u3000", "it's", "'ll", "word", "Word", "é", "漢字", "12", "½", "...", "<|endoftext|>", "🙂", "\u0308"]
    texts = ["".join(pick.choices(parts, k=pick.randrange(1, 30))) for _ in range(2000)]  # made up for the test
    whole = [e.ids for e in both.first.encode_batch([" " + t for t in texts], add_special_tokens=False)]
    assert [ids.tolist() for start in range(0, 2000, 100) for ids in both._byte_level([" " + t for t in texts[start : start + 100]])] == whole

    class Counted:
        words: list[str] = []

        def encode_batch_fast(self, words, **options):
            self.words += words
            return first.encode_batch_fast(words, **options)

    first, both.first, both.known = both.first, Counted(), {}
    both.encode(["one two one two", "one two"])
    both.encode(["two one"])
    assert sorted(Counted.words) == [" one", " two"]
