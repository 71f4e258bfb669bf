"""MinHash groups against all pairs of sets. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

from fitlake.llm import minhash


def _family(pick, words, copies, edits):
    """Texts made from one by changing words, so that many are near it but not near each other."""
    base = [f"w{pick.randrange(10_000)}" for _ in range(words)]
    for _ in range(copies):
        text = list(base)
        for _ in range(pick.randrange(edits)):
            text[pick.randrange(words)] = f"x{pick.randrange(10_000)}"
        yield " ".join(text)


def _groups(texts):
    sets = [{tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set() for w in ((t or "").lower().split() for t in texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


@pytest.mark.parametrize("block", [1024, 7])
def test_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    pick = random.Random(2)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d", "A b\tC d", "é 漢 ß x"]
    for words, copies, edits in ((60, 40, 9), (200, 30, 20), (12, 10, 2), (4000, 3, 40)):
        texts += _family(pick, words, copies, edits)
    pick.shuffle(texts)
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again"), (None, "a b c d", None)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, id string"), "doc_id", "text").collect()
    sizes, groups = _groups(texts)
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert (r.n_shingles, r.component_id, r.kept) == (1, None, None)
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (sizes[r.doc_id], groups[r.doc_id], groups[r.doc_id] == r.doc_id)


def test_empty_table(spark):
    assert minhash.near_duplicates(spark.createDataFrame([], "doc_id bigint, text string"), "doc_id", "text").count() == 0


def test_few_matches_end_a_comparison():
    assert minhash.least_matches(32) < minhash.least_matches(64) < 0.8 * 64
