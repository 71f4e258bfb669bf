"""Benchmark items leaked into training texts: BM25 retrieval with block-max WAND, then overlap.

The index holds the benchmark's items, in ranges, with each word's largest score in each range. Every passage of every training text is a query; all
items that score above a threshold are retrieved, and an item counts as leaked if both its
question and its answer are found in the passage. Scores are BM25 divided by the item's score
for its own text, so that one threshold fits long and short items.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import saved

#: Bytes that separate words: all ASCII characters but letters and digits.
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
SHINGLE = 5  # words
OVERLAP = 0.8  # share of an item's shingles, and of its question's and answer's words, to be found
THRESHOLD = 0.7  # of the item's own score; an item with the overlap above scores higher
K1, B = 1.2, 0.75
BLOCKS = 64  # ranges of items; each word has an upper bound for each range
SLICE = 50_000  # words of a long text looked at together
INDEX_ITEMS = 50_000  # items held by one index; a larger benchmark takes one pass for each index


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in lower case, as UTF-8, without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split()


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(SHINGLE)))) if len(words) > SHINGLE else {tuple(words)}


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words before and after the line or sentence end closest to the item's middle."""
    text = text.strip()
    ends = [m.end() for m in re.finditer(r"\n|[.?!:](?=\s)", text)]
    cut = min(ends, key=lambda at: abs(2 * at - len(text)), default=len(text))
    return words_of(text[:cut]), words_of(text[cut:])


class ItemIndex:
    """An inverted index of benchmark items with the largest score of every block of postings."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(i, text) for i, text in items if words_of(text)]
        self.ids = [i for i, _ in items]
        self.words = [words_of(text) for _, text in items]
        self.parts = [tuple(set(p) for p in question_and_answer(text)) for _, text in items]
        self.shingles = [shingles(w) for w in self.words]
        self.longest = max(map(len, self.words), default=0)
        mean = sum(map(len, self.words)) / max(len(items), 1)
        held = Counter(w for words in self.words for w in set(words))
        self.width = -(-len(items) // BLOCKS) or 1  # items in a range
        self.row = {w: n for n, w in enumerate(held)}
        self.bounds = np.zeros((len(self.row), BLOCKS), dtype=np.float32)
        self.postings: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for n, words in enumerate(self.words):
            norm = K1 * (1 - B + B * len(words) / mean)
            score = {
                w: log(1 + (len(items) - held[w] + 0.5) / (held[w] + 0.5)) * tf * (K1 + 1) / (tf + norm)
                for w, tf in Counter(words).items()
            }
            total, block = sum(score.values()), n // self.width
            for w, s in score.items():
                row = self.row[w]
                self.postings[row, block].append((n, s / total))
                self.bounds[row, block] = max(self.bounds[row, block], s / total)

    def retrieve(self, query: list[int], block: int) -> list[tuple[int, float]]:
        """All items of a range, by position, that score at least THRESHOLD for the query's words.

        The words' postings are walked together. Words are taken in the order of their next item
        until their bounds reach the threshold; no item before the last one's can score
        enough, so all move on to that item, and only it is scored.
        """
        lists = [(self.postings[w, block], float(self.bounds[w, block])) for w in query if (w, block) in self.postings]
        walks = [[0, items, bound] for items, bound in lists]
        found = []
        while walks:
            walks.sort(key=lambda walk: walk[1][walk[0]][0])
            reach, pivot = 0.0, None
            for at, items, bound in walks:
                reach += bound
                if reach >= THRESHOLD - 1e-5:
                    pivot = items[at][0]
                    break
            if pivot is None:
                break
            score = 0.0
            for walk in walks:
                at, items, _ = walk
                while at < len(items) and items[at][0] < pivot:
                    at += 1
                if at < len(items) and items[at][0] == pivot:
                    score += items[at][1]
                    at += 1
                walk[0] = at
            walks = [walk for walk in walks if walk[0] < len(walk[1])]
            if score >= THRESHOLD:
                found.append((pivot, score))
        return found

    def _live(self, rows: np.ndarray) -> Iterator[tuple[int, list[int], list[int]]]:
        """Passages with their words and the ranges of items whose upper bound reaches the threshold."""
        known = np.flatnonzero(rows >= 0)
        if not len(known):
            return
        part, starts = np.unique(known // self.longest, return_index=True)
        sums = np.zeros((part[-1] + 2, BLOCKS), dtype=np.float32)
        sums[part] = np.add.reduceat(self.bounds[rows[known]], starts, axis=0)
        for n in np.flatnonzero((sums[:-1] + sums[1:]).max(axis=1) >= THRESHOLD - 1e-3).tolist():
            query = np.unique(rows[n * self.longest : (n + 2) * self.longest])  # repeated words count once
            query = query[query >= 0]
            blocks = np.flatnonzero(self.bounds[query].sum(axis=0) >= THRESHOLD - 1e-3)
            if len(blocks):
                yield n * self.longest, query.tolist(), blocks.tolist()

    def leaks(self, text: str | None) -> list[dict]:
        """item_id, score and overlap of every leaked item; the passage with most overlap counts.

        Passages are twice as long as the longest item and begin at every multiple of its length,
        so that each item lies whole in one. A range of items is passed over for a passage if the
        upper bounds of the passage's words together stay below the threshold.
        """
        words, best = words_of(text), {}
        if not words or not self.longest:
            return []
        rows = np.fromiter(map(self.row.get, words, repeat(-1)), dtype=np.int64, count=len(words))
        step = max(1, SLICE // self.longest) * self.longest
        for start in range(0, len(words), step):
            for begin, query, blocks in self._live(rows[start : start + step + self.longest]):
                passage = words[start + begin : start + begin + 2 * self.longest]
                for item, score in chain.from_iterable(self.retrieve(query, block) for block in blocks):
                    overlap = self._overlap(item, passage)
                    if overlap >= OVERLAP and overlap > best.get(item, (0, 0))[0]:
                        best[item] = (overlap, score)
        return [{"item_id": self.ids[i], "score": s, "overlap": o} for i, (o, s) in sorted(best.items())]

    def _overlap(self, item: int, passage: list[bytes]) -> float:
        """The share of the item's shingles in the passage; 0 if its question or answer is missing."""
        held = set(passage)
        if any(len(part & held) < OVERLAP * len(part) for part in self.parts[item]):
            return 0.0
        if len(self.words[item]) <= SHINGLE:
            return float(b" %b " % b" ".join(self.words[item]) in b" %b " % b" ".join(passage))
        return len(self.shingles[item] & shingles(passage)) / len(self.shingles[item])


def item_groups(benchmark: DataFrame, id_col: str, text_col: str) -> list[DataFrame]:
    """The benchmark's distinct items in groups of about INDEX_ITEMS, one for each index.

    Null ids, and null texts or those without words, can't be found and are left out.
    """
    items = benchmark.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).na.drop()
    items = items.groupBy("id", "text").count()
    groups = -(-items.count() // INDEX_ITEMS)
    group = F.pmod(F.xxhash64("id", "text"), F.lit(max(groups, 1)))
    return [items.filter(group == g) for g in range(groups)]


def index_of(items: DataFrame) -> ItemIndex:
    """The index of one group of items, built by the Spark driver."""
    return ItemIndex([(r["id"], r["text"]) for r in items.collect()])


def leaks(text: Column, index: ItemIndex) -> Column:
    """An array of item_id, score and overlap for each whole text; empty if nothing leaked."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([index.leaks(t) for t in texts], dtype=object)

    return F.pandas_udf(of_texts, "array<struct<item_id: bigint, score: double, overlap: double>>")(text)


def leaked_items(docs: DataFrame, id_col: str, text_col: str, benchmark: DataFrame, item_col: str, item_text: str) -> DataFrame:
    """The id of every text with each benchmark item it holds: item_id, score, overlap.

    Clean, null and empty texts have no row; repeated texts have theirs each. What one index finds is
    stored before the next one is built, so only one is in memory at a time.
    """
    found, groups = None, item_groups(benchmark, item_col, item_text)
    for nth, items in enumerate(groups, 1):
        leak = F.explode(leaks(F.col(text_col), index_of(items))).alias("leak")
        part = docs.select(F.col(id_col), leak).select(id_col, "leak.*")
        part = part if nth == len(groups) else saved(part)
        found = part if found is None else found.union(part)
    if found is None:
        nothing = F.lit(None).cast("double")
        found = docs.limit(0).select(
            F.col(id_col), F.lit(None).cast("bigint").alias("item_id"), nothing.alias("score"), nothing.alias("overlap")
        )
    return found


def without_leaks(docs: DataFrame, text_col: str, benchmark: DataFrame, item_col: str, item_text: str) -> DataFrame:
    """The rows of `docs`, all columns as they are, whose text holds no benchmark item.

    The rows that one index leaves are stored before the next one is built.
    """
    groups = item_groups(benchmark, item_col, item_text)
    for nth, items in enumerate(groups, 1):
        docs = docs.filter(F.size(leaks(F.col(text_col), index_of(items))) == 0)
        docs = docs if nth == len(groups) else saved(docs)
    return docs
