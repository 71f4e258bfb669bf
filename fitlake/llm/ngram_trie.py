"""Log probabilities of texts under an n-gram model kept in Elias-Fano tries.

The model's words and word pairs are counted over the whole corpus, so it grows with it. No
machine holds all of it: it is dealt out by context word over shards, each a trie of two levels,
words and their successors. The corpus passes by in chunks. Each chunk asks every shard once
for its distinct pairs and then scores its texts from the answers.

A pair's probability is interpolated: (count + PRIOR * P(word)) / (context's count + PRIOR).
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from math import log2

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitlake.llm.common import ascii_lower, saved

END = b" "  # the token after each text's last word; no word holds a space
ADDED = 0.1  # to each word's count
PRIOR = 4.0  # weight of a word's own probability against the pairs seen
CHUNK_WORDS = 2_000_000  # words of texts scored together; a longer text is its own chunk
SHARD_CHARS = 8_000_000  # characters of corpus for each shard: four million pairs at most, about 250 MB to build
KEY_BITS = 40  # of a successor's hash, relative to its context
CODES = 6000.0  # quantised steps for each power of ten of a probability


class Successors:
    """One level of a trie: for each context the successors seen, with quantised probabilities.

    A successor's hash under its context's number is one ascending sequence over the whole level.
    Its high bits are monotone pointers in unary code: one zero closes each slice of a context's
    successors, one set bit stands for each entry. The low bits and the codes lie in
    a memory-mapped file. A search goes to the slice that its context and the successor's high
    bits point to and halves it until the entry is found.
    """

    def __init__(self, keys: np.ndarray, codes: np.ndarray):
        high = (keys >> np.uint64(32)).astype(np.int64)
        self.slices = int(high[-1]) + 1 if len(keys) else 0
        bits = np.zeros(len(keys) + self.slices, dtype=np.uint8)
        bits[high + np.arange(len(keys))] = 1
        self.pointers = np.packbits(bits)
        self.low = self._mapped(keys.astype(np.uint32))
        self.codes = self._mapped(codes)

    @staticmethod
    def _mapped(values: np.ndarray) -> np.ndarray:
        if not len(values):
            return values
        with tempfile.TemporaryFile() as file:  # has no name and ends with the mapping
            file.write(memoryview(values))
            file.flush()
            return np.memmap(file, dtype=values.dtype, mode="r")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The code of each key, 0 for those never seen. The pointers are decoded once for all keys."""
        found = np.zeros(len(keys), dtype=np.uint16)
        closing = np.flatnonzero(np.unpackbits(self.pointers, count=len(self.low) + self.slices) == 0)
        starts = np.append(0, closing - np.arange(self.slices))  # entries before each slice
        slices = (keys >> np.uint64(32)).astype(np.int64)
        asked = np.flatnonzero(slices < self.slices)
        for part in np.array_split(asked, len(asked) // 500_000 + 1):
            at, end, low = starts[slices[part]], starts[slices[part] + 1], keys[part].astype(np.uint32)
            while len(part):  # halve every open range; a frequent context's slices hold many entries
                open_ = at < end
                part, at, end, low = part[open_], at[open_], end[open_], low[open_]
                middle = (at + end) // 2
                here = self.low[middle]
                hit = here == low
                found[part[hit]] = self.codes[middle[hit]]
                at, end = np.where(here < low, middle + 1, at), np.where(here < low, end, middle)
                part, at, end, low = part[~hit], at[~hit], end[~hit], low[~hit]
        return found


class Chunk:
    """Texts as numbers: the distinct word pairs, where each token's pair is, and the shards to ask."""

    def __init__(self, texts: list[str | None], learned: np.ndarray, shards: int, splits: dict[int, int]):
        known = {END: 0}
        split = [(t or "").encode("utf-8", "replace").lower().split() + [END] for t in texts]
        tokens = np.fromiter((known.setdefault(w, len(known)) for words in split for w in words), dtype=np.int64)
        self.sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        before = np.roll(tokens, 1)
        before[np.cumsum(self.sizes) - self.sizes] = 0
        pairs, place = np.unique(before * len(known) + tokens, return_inverse=True)
        counts = np.bincount(place, np.repeat(learned, self.sizes), len(pairs)).astype(np.uint32)
        context, word = np.divmod(pairs, len(known))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, known), dtype=np.uint64, count=len(known))

        # A context that would overload a shard has its successors dealt out over several.
        ways = np.ones(len(known), dtype=np.uint64)
        if splits:
            number = {h: n for n, h in enumerate(hashes.tolist())}
            for heavy, n in splits.items():
                if heavy in number:
                    ways[number[heavy]] = n
        home = hashes % np.uint64(shards)
        shard = (home[context] + (hashes[word] >> np.uint64(20)) % ways[context]) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        self.place = np.empty(len(order), dtype=np.uint32)
        self.place[order] = np.arange(len(order), dtype=np.uint32)
        self.place = self.place[place]  # of each token's pair in the order of the shards' answers
        self.bounds = np.searchsorted(shard[order], np.arange(shards + 1, dtype=np.uint64))
        self.hashes, self.context, self.word, self.counts = hashes, context[order], word[order], counts[order]
        self.totals = np.bincount(context, counts, len(known)).astype(np.uint64)
        every = np.repeat(np.arange(len(known)), ways.astype(np.int64))
        nth = np.arange(len(every)) - np.repeat(np.cumsum(ways) - ways, ways.astype(np.int64)).astype(np.int64)
        at = (home[every] + nth.astype(np.uint64)) % np.uint64(shards)
        by_shard = np.lexsort((every, at))
        self.asked, self.asked_bounds = every[by_shard], np.searchsorted(at[by_shard], np.arange(shards + 1, dtype=np.uint64))

    def questions(self) -> Iterator[dict]:
        """For each shard the chunk's context words and counts, and their successors with theirs."""
        for shard in range(len(self.bounds) - 1):
            pairs = slice(self.bounds[shard], self.bounds[shard + 1])
            contexts = self.asked[self.asked_bounds[shard] : self.asked_bounds[shard + 1]]
            if len(contexts):
                successors = self.hashes[self.word[pairs]] >> np.uint64(64 - KEY_BITS)
                held = np.bincount(np.searchsorted(contexts, self.context[pairs]), minlength=len(contexts))
                yield {
                    "shard": shard, "contexts": self.hashes[contexts].tobytes(), "totals": self.totals[contexts].tobytes(),
                    "held": held.astype(np.uint32).tobytes(), "heads": (successors >> np.uint64(8)).astype(np.uint32).tobytes(),
                    "tails": successors.astype(np.uint8).tobytes(), "counts": self.counts[pairs].tobytes(),
                }


QUESTION = "chunk string, shard int, contexts binary, totals binary, held binary, heads binary, tails binary, counts binary"
ANSWER = "chunk string, shard int, totals binary, held binary, codes binary, tokens bigint, words bigint"


def _joined(parts: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype=dtype)


def answer(questions: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Build a shard's trie from all chunks' counts and look up every chunk's pairs in it."""
    shard = int(questions["shard"].iloc[0])
    contexts, held = _joined(questions["contexts"], np.uint64), _joined(questions["held"], np.uint32)
    words, number = np.unique(contexts, return_inverse=True)
    totals = np.bincount(number, _joined(questions["totals"], np.uint64), len(words))
    owner = np.repeat(number, held)
    counts = _joined(questions["counts"], np.uint32)
    successors = _joined(questions["heads"], np.uint32).astype(np.uint64) << np.uint64(8)
    successors |= _joined(questions["tails"], np.uint8)
    # As many bits of a successor as leave about one entry to each slice.
    bits = min(KEY_BITS, max(32, 32 + int(log2(max(len(owner), 1))) - int(log2(len(words)))))
    keys = owner.astype(np.uint64) << np.uint64(bits) | successors >> np.uint64(KEY_BITS - bits)
    del successors
    seen, at = np.unique(keys[counts > 0], return_inverse=True)
    found = np.bincount(at, counts[counts > 0], len(seen))
    share = found / (totals[(seen >> np.uint64(bits)).astype(np.int64)] + PRIOR)
    trie = Successors(seen, np.maximum(65535 + np.rint(np.log10(share) * CODES), 1).astype(np.uint16))
    codes = trie.find(keys)

    sizes = questions["contexts"].map(len).to_numpy() // 8
    ends, pair_ends = np.cumsum(sizes), np.cumsum(questions["heads"].map(len).to_numpy() // 4)
    own = (words % np.uint64(shards) == shard) & (totals > 0)  # a divided context counts in its first shard
    replies = totals.astype(np.uint64)[number]
    out = pd.DataFrame({"chunk": questions["chunk"], "shard": shard})
    out["totals"] = [part.tobytes() for part in np.split(replies, ends[:-1])]
    out["held"] = questions["held"]
    out["codes"] = [part.tobytes() for part in np.split(codes, pair_ends[:-1])]
    out["tokens"], out["words"] = 0, 0
    out.iloc[0, -2:] = int(totals[own].sum()), int(own.sum())
    return out


def score_chunk(texts: pd.DataFrame, answers: pd.DataFrame, tokens: int, words: int) -> pd.DataFrame:
    """Scores of a chunk's texts from the answers of all shards."""
    answers = answers.sort_values("shard")
    counts = np.repeat(_joined(answers["totals"], np.uint64), _joined(answers["held"], np.uint32)).astype(np.float64)
    codes = _joined(answers["codes"], np.uint16).astype(np.float64)
    seen = np.where(codes > 0, 10 ** ((codes - 65535) / CODES), 0)
    place, sizes = np.frombuffer(texts["place"].iloc[0], dtype=np.uint32), np.array(texts["sizes"].iloc[0])
    if len(codes) != texts["pairs"].iloc[0]:
        raise ValueError("the texts came in another order the second time; read them from a stored table")
    starts = np.cumsum(sizes) - sizes
    context = counts[place]
    word = np.roll(context, -1)  # a token is the context of the next one; the last one, of the first
    word[starts + sizes - 1] = context[starts]
    alone = (word + ADDED) / (tokens + ADDED * (words + 1))
    model = seen[place] + PRIOR / (context + PRIOR) * alone
    return pd.DataFrame({
        "id": texts["ids"].iloc[0], "n_tokens": sizes, "n_known": np.add.reduceat((word > 0).astype(np.int64), starts),
        "base_score": np.add.reduceat(np.log10(alone), starts), "score": np.add.reduceat(np.log10(model), starts),
    })


def _heavy(docs: DataFrame, shards: int) -> dict[int, int]:
    """Hashes of words that would overload a shard as contexts, with the shards each gets.

    Estimated from one text in fifty: it decides where pairs are kept, never what is counted.
    There are fewer such words than shards.
    """
    split = F.split(ascii_lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+")
    tokens = F.array_append(split, F.lit(END.decode()))  # the end token is the context of each first word
    words = docs.filter(F.rand(1) < 0.02).select(F.explode(tokens).alias("word"))
    counted = saved(words.groupBy("word").count())
    total = counted.agg(F.sum("count")).first()[0] or 0
    found = counted.filter((F.col("count") > total / shards) & (F.col("word") != "")).collect()
    return {xxhash.xxh64_intdigest(r["word"].encode()): min(shards, -(-4 * shards * r["count"] // total)) for r in found}


def score_texts(docs: DataFrame, id_col: str, text_col: str, learned: Column) -> DataFrame:
    """The id of every row with n_tokens, n_known, train_tokens, base_score and score.

    Scores are log10 probabilities of the whole text and its end token: `base_score` from single
    words, `score` from the model. The model learns from the rows where `learned` is true. Words
    are separated by ASCII white space, A-Z count as a-z. Null texts count as empty: just the
    end token. `docs` must be a stored table, since it is read twice and has to come in the same
    order.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learned, F.lit(False)).alias("learned")
    )
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = -(-chars // SHARD_CHARS) or 1
    splits = _heavy(rows, shards)

    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[str, pd.DataFrame, Chunk]]:
        nth = 0
        for frame in frames:
            sizes = frame["text"].map(lambda t: len(t or "") // 6 + 1, na_action=None).to_numpy().cumsum()
            cuts = np.unique(np.searchsorted(sizes, np.arange(CHUNK_WORDS, sizes[-1] if len(sizes) else 0, CHUNK_WORDS)))
            for start, end in zip([0, *cuts], [*cuts, len(frame)]):
                if end > start:
                    part = frame.iloc[start:end]
                    yield (
                        f"{TaskContext.get().partitionId()}-{nth}", part,
                        Chunk(part["text"].tolist(), part["learned"].to_numpy(), shards, splits),
                    )
                    nth += 1

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, _, chunk in chunks(frames):
            for question in chunk.questions():
                yield pd.DataFrame([{"chunk": name} | question])

    def keep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for name, part, chunk in chunks(frames):
            yield pd.DataFrame([{
                "chunk": name, "ids": part["id"].tolist(), "sizes": chunk.sizes, "place": chunk.place.tobytes(),
                "pairs": len(chunk.word),
            }])

    answers = saved(
        rows.mapInPandas(ask, QUESTION).groupBy("shard").applyInPandas(lambda q: answer(q, shards), ANSWER)
    )
    tokens, words = answers.agg(F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    kind = rows.schema["id"].dataType.simpleString()
    texts = rows.mapInPandas(keep, f"chunk string, ids array<{kind}>, sizes array<bigint>, place binary, pairs bigint")
    scored = texts.groupBy("chunk").cogroup(answers.drop("tokens", "words").groupBy("chunk")).applyInPandas(
        lambda t, a: score_chunk(t, a, tokens, words),
        f"id {kind}, n_tokens bigint, n_known bigint, base_score double, score double",
    )
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
