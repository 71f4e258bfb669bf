"""Alignment of two tokenizers' tokens over the same texts, and how often their tokens meet.

Both tokenizers cover the same bytes. Texts are handled many at a time: their bytes follow one another,
so that one offset stands for text and place. Each token's start finds the token of the other side
that covers it by an as-of merge. Both directions together give all overlaps, and places
where both sides end a token cut the texts into groups.

How often two tokens meet is counted over the whole corpus. Chunks of texts hand on their distinct pairs
only, and get the totals of those back.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitlake.llm.bpe import byte_characters, vocabulary_file
from fitlake.llm.common import saved

CHUNK_CHARS = 6_000_000  # characters of texts that share their pairs; a longer text is its own chunk
ENCODED_CHARS = 400_000  # characters of texts whose tokens are held as objects at a time
KNOWN_CHARS = 3_000_000  # characters of words whose tokens a task remembers
#: Where a space follows a visible ASCII character. No byte-level token spans such a place.
WORD_START = re.compile("(?<=[!-~])(?= )")

CHUNK = (
    "chunk string, ids array<string>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, groups_sha256 array<string>, "
    "pairs binary, held binary, place binary"
)
ALIGNED = (
    "id string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)


def tokenizer_files(folder: str | None = None) -> tuple[bytes, bytes]:
    """The definitions of the byte-level and of the piece tokenizer."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(vocabulary_file(folder, name), "rb") as file:
            files.append(file.read())
    return files[0], files[1]


class Side:
    """A tokenizer's token bytes, and the texts of its ids with what may follow them in a written group."""

    def __init__(self, tokens: list[bytes], closing: str):
        self.tokens = np.array(tokens, dtype=object)
        self.sizes = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens))
        self.written = np.array([f"{i}{mark}" for mark in (",", closing) for i in range(len(tokens))], dtype=object)


class Tokenizers:
    """Both tokenizers, ready to encode."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_str(byte_level.decode())
        self.first.encode_special_tokens = True  # their names within a text are plain text
        self.known: dict[str, bytes] = {}
        self.known_chars = 0
        self.second = SentencePieceProcessor(model_proto=pieces)
        known = {c: b for b, c in byte_characters().items()}
        names = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.a = Side([bytes(known[c] for c in t) if all(c in known for c in t) else t.encode() for t in names], "|")
        self.b = Side([self._piece(i) for i in range(self.second.get_piece_size())], ";")

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def _byte_level(self, texts: list[str]) -> list[np.ndarray]:
        """The byte-level ids of each text. Each word is encoded once and then remembered."""
        split = [WORD_START.split(t) for t in texts]
        if self.known_chars > KNOWN_CHARS:
            self.known, self.known_chars = {}, 0
        new = list(set().union(*split).difference(self.known))
        encoded = self.first.encode_batch_fast(new, add_special_tokens=False)
        self.known.update((word, array("q", e.ids).tobytes()) for word, e in zip(new, encoded))
        self.known_chars += sum(map(len, new))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int64) for words in split]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids of each text; none where a side does not give back a space and the text."""
        a, b = [], []
        known = [t for t in texts if t]
        firsts = iter(self._byte_level([" " + t for t in known]))
        seconds = iter(self.second.encode(known, num_threads=1) if known else [])
        for text in texts:
            ids = [next(firsts), np.array(next(seconds), dtype=np.int64)] if text else None
            whole = b" " + text.encode("utf-8", "surrogatepass") if text else b""
            fits = text and all(b"".join(side.tokens[i]) == whole for side, i in zip((self.a, self.b), ids))
            a.append(ids[0] if fits else np.empty(0, dtype=np.int64))
            b.append(ids[1] if fits else np.empty(0, dtype=np.int64))
        return a, b


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For tokens of the given bytes: the b token that each a token begins in, the a token that each b token
    begins in, and on both sides which tokens begin where one of the other side does."""
    a_starts, b_starts = np.cumsum(a_sizes) - a_sizes, np.cumsum(b_sizes) - b_sizes
    a = pd.DataFrame({"at": a_starts, "a": np.arange(len(a_starts))})
    b = pd.DataFrame({"at": b_starts, "b": np.arange(len(b_starts))})
    in_b, in_a = pd.merge_asof(a, b, on="at")["b"].to_numpy(), pd.merge_asof(b, a, on="at")["a"].to_numpy()
    return in_b, in_a, b_starts[in_b] == a_starts, a_starts[in_a] == b_starts


def _written_groups(a: np.ndarray, b: np.ndarray, a_opens: np.ndarray, b_opens: np.ndarray, first: Side, second: Side) -> np.ndarray:
    """The texts of all ids in the order in which groups are written, a's before b's in each."""
    a_closes, b_closes = np.append(a_opens[1:], True), np.append(b_opens[1:], True)
    a_ends, b_ends = np.flatnonzero(a_closes) + 1, np.flatnonzero(b_closes) + 1
    out = np.empty(len(a) + len(b), dtype=object)
    out[np.arange(len(a)) + np.append(0, b_ends)[np.cumsum(a_opens) - 1]] = first.written[a + a_closes * len(first.tokens)]
    out[np.arange(len(b)) + a_ends[np.cumsum(b_opens) - 1]] = second.written[b + b_closes * len(second.tokens)]
    return out


def _runs(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Spans of items whose sizes sum up to at most `most`, or of a single larger one."""
    start, total = 0, 0
    for at, size in enumerate(sizes):
        if at > start and total + size > most:
            yield start, at
            start, total = at, 0
        total += size
    if sizes:
        yield start, len(sizes)


def align_chunk(texts: list[str | None], both: Tokenizers) -> dict:
    """Each text's counts and written groups, the distinct pairs of the chunk, and each link's place among them."""
    a, b = [], []
    for start, end in _runs([len(t or "") for t in texts], ENCODED_CHARS):
        for side, ids in zip((a, b), both.encode(texts[start:end])):
            side.extend(ids)
    n_a, n_b = (np.fromiter(map(len, side), dtype=np.int64, count=len(side)) for side in (a, b))
    a, b = np.concatenate(a), np.concatenate(b)
    if len(a):
        in_b, in_a, a_opens, b_opens = align(both.a.sizes[a], both.b.sizes[b])
        written = _written_groups(a, b, a_opens, b_opens, both.a, both.b)
        inner = np.flatnonzero(~b_opens)  # the others' links are those of the a tokens that begin with them
        links = np.concatenate([a * len(both.b.tokens) + b[in_b], a[in_a[inner]] * len(both.b.tokens) + b[inner]])
    else:
        a_opens = b_opens = np.empty(0, dtype=bool)
        written, links = np.empty(0, dtype=object), np.empty(0, dtype=np.int64)
    pairs, place, held = np.unique(links, return_inverse=True, return_counts=True)
    groups = np.diff(np.append(0, np.cumsum(a_opens))[np.append(0, np.cumsum(n_a))])
    ends = np.cumsum(n_a + n_b)
    hashes = [
        hashlib.sha256("".join(written[end - n : end])[:-1].encode()).hexdigest() if n else "" for n, end in zip(n_a + n_b, ends)
    ]
    return {
        "n_a": n_a, "n_b": n_b, "n_groups": groups, "groups_sha256": hashes, "pairs": pairs.astype(np.int64).tobytes(),
        "held": held.astype(np.int64).tobytes(), "place": zstandard.compress(place.astype(np.uint32).tobytes(), 1),
    }


def _finished(chunk: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """The chunk's texts with the corpus-wide counts of their links."""
    row, totals = chunk.iloc[0], totals.sort_values("pair")
    place = np.frombuffer(zstandard.decompress(row["place"]), dtype=np.uint32)
    n_a, n_b, n_groups = (np.array(row[c], dtype=np.int64) for c in ("n_a", "n_b", "n_groups"))

    def of_text(values: np.ndarray) -> np.ndarray:
        """Sums over each text's links: those of a's tokens come first, then those of b's inner ones."""
        sums = np.append(0, np.cumsum(values[place]))
        a_ends, b_ends = np.append(0, np.cumsum(n_a)), n_a.sum() + np.append(0, np.cumsum(n_b - n_groups))
        return np.diff(sums[a_ends]) + np.diff(sums[b_ends])

    return pd.DataFrame({
        "id": row["ids"], "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_a + n_b - n_groups,
        "n_best": of_text(totals["best"].to_numpy(dtype=np.int64)), "count_sum": of_text(totals["total"].to_numpy(dtype=np.int64)),
        "groups_sha256": row["groups_sha256"],
    })


def align_tokenizers(docs: DataFrame, id_col: str, text_col: str, files: tuple[bytes, bytes]) -> DataFrame:
    """For every row the tokens, groups and links of two tokenizers, `a` and `b`, over its whole text.

    Columns: id, n_a, n_b, n_groups, n_links, n_best (links whose pair of ids no other pair with that b
    id exceeds over the corpus), count_sum (the pairs' corpus-wide counts, over the links) and
    groups_sha256. Null and empty texts, and those that a tokenizer does not give back byte for byte,
    have no tokens. Repeated rows each count. `files` comes from `tokenizer_files`.
    """
    rows = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))

    def chunks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both, nth = Tokenizers(*files), 0
        for frame in frames:
            for start, end in _runs(frame["text"].map(lambda t: len(t or ""), na_action=None).tolist(), CHUNK_CHARS):
                part = frame.iloc[start:end]
                name = f"{TaskContext.get().partitionId()}-{nth}"
                yield pd.DataFrame([{"chunk": name, "ids": part["id"].tolist()} | align_chunk(part["text"].tolist(), both)])
                nth += 1

    def held_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for name, pairs, held in zip(frame["chunk"], frame["pairs"], frame["held"]):
                yield pd.DataFrame({"chunk": name, "pair": np.frombuffer(pairs, np.int64), "n": np.frombuffer(held, np.int64)})

    aligned = saved(rows.mapInPandas(chunks, CHUNK))
    asked = aligned.select("chunk", "pairs", "held").mapInPandas(held_pairs, "chunk string, pair bigint, n bigint")
    counted = saved(asked.groupBy("pair").agg(F.sum("n").alias("total")))
    b_id = F.col("pair") % Tokenizers(*files).second.get_piece_size()
    most = counted.groupBy(b_id.alias("b_id")).agg(F.max("total").alias("most"))  # at most a row for each token of b
    totals = counted.withColumn("b_id", b_id).join(most, "b_id").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    answers = asked.select("chunk", "pair").join(totals, "pair")
    found = aligned.drop("pairs", "held").groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(_finished, ALIGNED)
    return found.select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), *found.columns[1:])
