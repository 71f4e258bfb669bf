"""Byte-pair encoding and decoding of whole texts, with forced-boundary splitting.

A pair of neighbouring characters that never occurs inside any token of the vocabulary can't
be spanned by a merge, so a word is cut there for certain. The fragments are encoded
independently and concatenated. White space and word borders cut in the same way, and frequent
words come from a bounded cache.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHE = 300_000  # chunks whose tokens one task remembers
BATCH_CHARS = 8_000_000  # characters of text encoded together; a longer text is its own batch
WIDE = 64  # symbols of a fragment up to which fragments are merged together, in columns
END = "</w>"
#: Control characters that Python takes for white space and the tokenizer doesn't.
NOT_SPACE = re.compile("[\x1c-\x1f]")


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The path of a tokenizer file; the folder defaults to the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others, in order, for those from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordBpe:
    """A vocabulary of byte-level tokens with word ends, read from a tokenizer's JSON text."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        vocab: dict[str, int] = parts["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        pattern = next(p for p in parts["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")["pattern"]["Regex"]
        self.find_words = regex.compile(pattern).findall
        tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, i in (vocab | self.special).items():
            tokens[i] = token
        self.tokens = pa.array(tokens)

        chars = byte_characters()
        self.inner = np.array([vocab[chars[b]] for b in range(256)], dtype=np.int32)
        self.last = np.array([vocab[chars[b] + END] for b in range(256)], dtype=np.int32)
        #: joined[a, b]: the single-character tokens a and b are neighbours inside some token.
        single = 1 + max(self.inner.max(), self.last.max())
        self.joined = np.zeros((single, single), dtype=bool)
        for token in vocab:
            ids = [vocab[s] for s in self.symbols(token)]
            self.joined[ids[:-1], ids[1:]] = True

        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.ranks = np.append(keys[by_key], np.iinfo(np.int64).max), np.append(by_key, 0)
        self.merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
        self.rank_of = dict(zip(keys.tolist(), range(len(keys))))
        self.known: dict[str, bytes] = {}

    @staticmethod
    def symbols(token: str) -> list[str]:
        """A token's characters; the last carries the word end, if it has one."""
        if token.endswith(END) and len(token) > len(END):
            return [*token[: -len(END) - 1], token[-len(END) - 1 :]]
        return [*token]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each has."""
        coded = [w.encode("utf-8", "replace") for w in words]
        lengths = np.fromiter(map(len, coded), dtype=np.int64, count=len(coded))
        text = np.frombuffer(b"".join(coded), dtype=np.uint8)
        ends = np.cumsum(lengths)
        symbols = self.inner[text]
        symbols[ends - 1] = self.last[text[ends - 1]]

        cut = np.append(True, ~self.joined[symbols[:-1], symbols[1:]])  # certain cuts
        cut[ends[:-1]] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(symbols)))
        kept = np.ones(len(symbols), dtype=bool)  # places that hold a token after the merges
        for size in np.unique(sizes):
            at = starts[sizes == size]
            if 1 < size <= WIDE:
                for part in np.array_split(at, len(at) * size // 1_000_000 + 1):
                    places = part[:, None] + np.arange(size)
                    symbols[places] = found = self.merge_rows(symbols[places])
                    kept[places] = found >= 0
            elif size > WIDE:
                for start in at:
                    found = self.merge_long(symbols[start : start + size].tolist())
                    symbols[start : start + len(found)] = found
                    kept[start + len(found) : start + size] = False
        counts = np.add.reduceat(kept, ends - lengths, dtype=np.int64)
        return symbols[kept], counts

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Fragments of equal length, one in each row, merged; -1 fills the places left over.

        Each step joins the pair of the lowest rank in every row, the leftmost first.
        """
        out, live, never = rows, np.arange(len(rows)), len(self.merged)
        rows = np.column_stack([rows, np.full(len(rows), -1, dtype=np.int32)])
        columns = np.arange(rows.shape[1] - 1)
        while len(live):
            pairs = rows[:, :-1].astype(np.int64) << 32 | rows[:, 1:]
            at = np.searchsorted(self.keys, pairs)
            ranks = np.where(self.keys[at] == pairs, self.ranks[at], never)
            least = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), least]
            done = rank == never
            out[live[done]] = rows[done, :-1]
            live, rows, least, rank = live[~done], rows[~done], least[~done], rank[~done]
            rows[np.arange(len(rows)), least] = self.merged[rank]
            rows[:, :-1] = np.take_along_axis(rows, columns + (columns > least[:, None]), axis=1)
        return out

    def merge_long(self, symbols: list[int]) -> list[int]:
        """One long fragment merged by a queue of pairs, in the same order as merge_rows."""
        after = [*range(1, len(symbols)), -1]
        before = [*range(-1, len(symbols) - 1)]
        queue: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] >= 0:
                pair = symbols[at] << 32 | symbols[after[at]]
                if pair in self.rank_of:
                    heapq.heappush(queue, (self.rank_of[pair], at, pair))

        for at in range(len(symbols)):
            offer(at)
        while queue:
            rank, at, pair = heapq.heappop(queue)
            right = after[at]
            if symbols[at] < 0 or right < 0 or symbols[at] << 32 | symbols[right] != pair:
                continue
            symbols[at], symbols[right] = int(self.merged[rank]), -1
            after[at] = after[right]
            if after[at] >= 0:
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [s for s in symbols if s >= 0]

    def learn(self, chunks: list[str]) -> None:
        """Encode pieces of text without white space and remember their ids."""
        words, counts = [], []
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                words.append(chunk.lower())
                counts.append(1)
            else:  # composed and in lower case, character by character
                found = self.find_words(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())
                words += found
                counts.append(len(found))
        if not words:
            self.known.update((c, b"") for c in chunks)
            return
        ids, sizes = self.encode_words(words)
        ends = np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))] * ids.itemsize
        data = ids.tobytes()
        self.known.update((c, data[a:b]) for c, a, b in zip(chunks, ends.tolist(), ends[1:].tolist()))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's token ids as 32-bit numbers; none for a null or empty text."""
        split = [self.chunks(t or "") for t in texts]
        new = set().union(*split).difference(self.known)
        if len(self.known) + len(new) > CACHE:
            self.known = {s: np.int32(i).tobytes() for s, i in self.special.items()}
            new = set().union(*split).difference(self.known)
        self.known.update((s, np.int32(self.special[s]).tobytes()) for s in new.intersection(self.special))
        self.learn(list(new.difference(self.special)))
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]

    def chunks(self, text: str) -> list[str]:
        """The text cut at white space and around special tokens; no token spans such a cut."""
        if self.split_special and self.split_special.search(text):
            pieces = self.split_special.split(text)
            return [c for p in pieces for c in ([p] if p in self.special else self.chunks(p))]
        if NOT_SPACE.search(text):
            return regex.split(r"\s+", text)
        return text.split()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The texts of lists of token ids: their tokens with a space between them."""
        tokens = pa.LargeListArray.from_arrays(ids.offsets.cast(pa.int64()), self.tokens.take(ids.values))
        return pc.binary_join(tokens, " ")


def _spans(lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Neighbouring rows of up to about BATCH_CHARS characters together."""
    start = size = 0
    for at, length in enumerate(lengths):
        if at > start and size + length > BATCH_CHARS:
            yield start, at
            start, size = at, 0
        size += length
    if start < len(lengths):
        yield start, len(lengths)


def encode_and_decode(docs: DataFrame, id_col: str, text_col: str, path: str) -> DataFrame:
    """The id of every row with `tokens` (array of ids) and `decoded`, the text those ids decode to.

    `path` is a tokenizer's JSON file; its text travels to the tasks with the code. Null
    texts count as empty and have no tokens. Special tokens written out in a text are
    encoded as such.
    """
    with open(path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())  # the vocabulary, of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(definition.value)
        for batch in batches:
            texts = batch.column(1)
            lengths = [0 if n is None else n for n in pc.utf8_length(texts).to_pylist()]
            for start, end in _spans(lengths):
                encoded = bpe.encode(texts.slice(start, end - start).to_pylist())
                offsets = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), ids, bpe.decode(ids)], ["id", "tokens", "decoded"]
                )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, tokens array<int>, decoded string").withColumnRenamed("id", id_col)
