"""Toxicity of whole texts: a bidirectional gated recurrent network with attention, in numpy.

A word enters as the embedding of its own hash beside the mean embedding of its character
sequences, so that unseen forms of an insult resemble those seen. A
forward and a backward recurrent layer read windows of words, attention pools each window, and
a text is as toxic as its worst window. Windows overlap and cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fitlake.llm.common import saved

WINDOW, STRIDE = 32, 24  # words of a window, and from one window's start to the next
ROWS = 1 << 15  # rows of each hashed embedding table, of words and of character sequences
GRAM = 5  # bytes of a character sequence
TELLING = 15.0  # log-likelihood ratio (G) from which a word or sequence sets toxic texts apart and has an embedding
WIDTH = 8  # numbers in a word's or a character sequence's embedding, and of each direction's state
TRAINING_TEXTS = 4000  # labelled texts to learn from, drawn by a hash of their id
TRAINING_CHARS = 25_000_000  # characters of them all: texts are taken in the order drawn until so many are reached
BATCH_WINDOWS = 2400  # windows of a training step on average; of long texts a step takes fewer
TEXT_WINDOWS = 1000  # of one text in one step; a longer text shows other windows each time
DECAY = 0.01  # share of the parameters that each training step of rate 1 takes off
BATCH_WORDS = 400_000  # words scored together
SEPARATORS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, dtype=np.uint64))


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case, without ASCII punctuation; a text without any is one empty word."""
    return (text or "").lower().encode("utf-8", "replace").translate(SEPARATORS).split() or [b" "]


def word_features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' rows in the word table, all their character sequences' rows, and where each word's begin.

    A sequence is GRAM bytes long; those at a word's start are filled up with spaces.
    """
    text = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    starts = np.cumsum(sizes) - sizes
    place = np.arange(len(text)) - np.repeat(starts, sizes)
    codes = text.astype(np.uint64) + np.uint64(1)
    whole = np.add.reduceat(codes * POWERS[place & 63], starts)
    grams = codes * POWERS[0]
    for back in range(1, GRAM):
        grams += np.where(place >= back, np.roll(codes, back), np.uint64(33)) * POWERS[back]
    return (whole >> np.uint64(49)).astype(np.int64), (grams >> np.uint64(49)).astype(np.int64), starts


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def summed_rows(values: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """A table of `count` rows, each the sum of the values that belong to it."""
    return np.column_stack([np.bincount(rows, column, count) for column in values.T]).astype(np.float32)


class ToxicityNet:
    """The network's parameters, its forward pass, and its training by Adam."""

    def __init__(self, seed: int = 3):
        pick = np.random.default_rng(seed)
        h, drawn = WIDTH, lambda *shape, scale=0.3: (pick.standard_normal(shape) * scale).astype(np.float32)
        self.p = {
            "word": drawn(ROWS, h, scale=0.1), "gram": drawn(ROWS, h, scale=0.1),
            "in": drawn(2, 2 * h, 3 * h), "bias": np.zeros((2, 1, 3 * h), dtype=np.float32), "state": drawn(2, h, 3 * h),
            "known": np.zeros((2, ROWS, 1), dtype=np.float32),  # not trained: which rows are in use
            "look": drawn(2 * h, h), "key": drawn(h), "out": drawn(2 * h), "base": np.full(1, -2, dtype=np.float32),
        }

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        rows, grams, starts = word_features(words)
        sizes = np.diff(np.append(starts, len(grams)))[:, None]
        by_gram = self.p["gram"] * self.p["known"][1]
        mean = np.add.reduceat(by_gram[grams], starts, axis=0) / sizes
        return np.column_stack([self.p["word"][rows] * self.p["known"][0, rows], mean]), (rows, grams, sizes)

    def read(self, gates: np.ndarray, at: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple:
        """Log odds of each window. `gates`: the words' gate inputs for both directions; `at`: a
        row of word numbers for each window; `there`: which of them are words, not padding."""
        p, h, steps = self.p, WIDTH, at.shape[1]
        states = np.zeros((2, steps, len(at), h), dtype=np.float32)
        trace = []
        for d in range(2):
            state = np.zeros((len(at), h), dtype=np.float32)
            for t in range(steps) if d == 0 else range(steps - 1, -1, -1):
                x, u = gates[d][at[:, t]], state @ p["state"][d]
                zr = sigmoid(x[:, : 2 * h] + u[:, : 2 * h])
                z, r = zr[:, :h] * there[:, t, None], zr[:, h:]  # padding leaves the state as it is
                new = np.tanh(x[:, 2 * h :] + r * u[:, 2 * h :])
                if keep:
                    trace.append((d, t, state, z, r, new, u[:, 2 * h :], zr[:, :h]))
                state = state + z * (new - state)
                states[d, t] = state
        both = np.concatenate([states[0], states[1]], axis=2)  # steps, windows, both directions
        seen = np.tanh(both @ p["look"])
        weight = np.where(there.T, np.exp(seen @ p["key"]), 0)
        weight /= weight.sum(axis=0)
        pooled = (weight[:, :, None] * both).sum(axis=0)
        return pooled @ p["out"] + p["base"], (both, seen, weight, pooled, trace)

    def learn(self, words: list[bytes], at: np.ndarray, there: np.ndarray, text: np.ndarray, labels: np.ndarray) -> dict:
        """Gradients of the mean log loss of texts, each as toxic as its worst windows.

        `text` has each window's text; a text's log odds are the mean of its windows' weighted by
        their own softmax, so that learning moves from all windows to the telling ones.
        """
        p, h = self.p, WIDTH
        x, (rows, grams, sizes) = self.inputs(words)
        gates = [x @ p["in"][d] + p["bias"][d] for d in range(2)]
        odds, (both, seen, weight, pooled, trace) = self.read(gates, at, there, keep=True)
        share = np.exp(2 * (odds - odds.max()))
        share /= np.bincount(text, share)[text]
        of_text = sigmoid(np.bincount(text, share * odds))
        d_odds = ((of_text - labels) / len(labels))[text] * share
        d_odds = d_odds.astype(np.float32)

        g = {"out": pooled.T @ d_odds, "base": d_odds.sum(keepdims=True)}
        d_pooled = d_odds[:, None] * p["out"]
        d_both = weight[:, :, None] * d_pooled
        d_weight = (both * d_pooled).sum(axis=2)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["key"] = np.tensordot(d_score, seen, 2)
        d_seen = d_score[:, :, None] * p["key"] * (1 - seen**2)
        g["look"] = np.tensordot(both, d_seen, ([0, 1], [0, 1]))
        d_both = d_both + d_seen @ p["look"].T

        g["state"], by_place = np.zeros_like(p["state"]), np.zeros((2, *at.shape, 3 * h), dtype=np.float32)
        carried = [np.zeros((len(at), h), dtype=np.float32) for _ in range(2)]
        for d, t, state, z, r, new, u, open_z in reversed(trace):
            d_state = carried[d] + d_both[t, :, d * h : (d + 1) * h]
            d_new = d_state * z * (1 - new**2)
            d_z = d_state * (new - state) * there[:, t, None] * open_z * (1 - open_z)
            d_r = d_new * u * r * (1 - r)
            d_x = np.concatenate([d_z, d_r, d_new], axis=1)
            d_u = np.concatenate([d_z, d_r, d_new * r], axis=1)
            g["state"][d] += state.T @ d_u
            carried[d] = d_state * (1 - z) + d_u @ p["state"][d].T
            by_place[d, :, t] = d_x
        d_gates = np.stack([summed_rows(part.reshape(-1, 3 * h), at.ravel(), len(x)) for part in by_place])
        g["bias"] = d_gates.sum(axis=1, keepdims=True)
        g["in"] = np.stack([x.T @ d_gates[d] for d in range(2)])
        d_x = sum(d_gates[d] @ p["in"][d].T for d in range(2))
        g["word"] = summed_rows(d_x[:, :h], rows, ROWS) * p["known"][0]
        g["gram"] = summed_rows(np.repeat(d_x[:, h:] / sizes, sizes[:, 0], axis=0), grams, ROWS) * p["known"][1]
        return g

    def _open_tables(self, texts: list[str], labels: np.ndarray) -> None:
        """Use the rows that tell toxic from clean texts; each begins with its log odds among toxic texts.

        With few labelled texts most differences are chance, and a network that sees them learns
        the texts by heart.
        """
        held = np.zeros((2, ROWS, 2))
        for text, label in zip(texts, labels):
            for table, rows in enumerate(word_features(words_of(text))[:2]):
                held[table, np.unique(rows), label] += 1
        of_kind = np.bincount(labels, minlength=2)
        share = (held + 1) / (of_kind + 2)
        table = np.stack([held, of_kind - held], axis=-1)  # texts of each kind with and without the row
        expected = table.sum(axis=2, keepdims=True) * table.sum(axis=3, keepdims=True) / len(texts)
        ratio = 2 * (table * np.log(np.where(table > 0, table, 1) / np.maximum(expected, 1e-9))).sum(axis=(2, 3))
        self.p["known"] = (ratio >= TELLING).astype(np.float32)[:, :, None]
        for table, name in enumerate(("word", "gram")):
            self.p[name][:, 0] = np.log(share[table, :, 1] / share[table, :, 0])

    def fit(self, texts: list[str], labels: list[int], steps: int = 300, size: int = 48, rate: float = 0.01) -> ToxicityNet:
        """Train on batches of `size` texts, as many toxic as clean ones; the number of steps is fixed."""
        pick = np.random.default_rng(11)
        kinds = [np.flatnonzero(np.array(labels) == k) for k in (0, 1)]
        if not all(map(len, kinds)):
            return self  # nothing to tell apart: every score stays low
        self._open_tables(texts, np.array(labels))
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        lengths = np.array([1 + t.count(" ") / STRIDE for t in texts])
        half = int(np.clip(BATCH_WINDOWS / sum(lengths[kind].mean() for kind in kinds), 1, size // 2))
        for step in range(1, steps + 1):
            drawn = np.concatenate([pick.choice(kind, half) for kind in kinds])
            words, numbers, at, there, text = windows([texts[i] for i in drawn])
            if len(at) > TEXT_WINDOWS:
                order = np.lexsort((pick.random(len(text)), text))
                nth = np.arange(len(text)) - np.searchsorted(text, text)  # the order is by text, as `text` itself is
                shown = np.sort(order[nth < TEXT_WINDOWS])
                at, there, text = at[shown], there[shown], text[shown]
            grown = self.learn(words, numbers[at], there, text, np.repeat([0, 1], half))
            for k, g in grown.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step_size = rate * min(1, 2 - 2 * step / steps) / (1 - 0.9**step)
                self.p[k] -= step_size * (mean[k] / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6) + DECAY * self.p[k])
        # Batches hold toxic and clean texts alike; the odds of the labels as they occur are lower.
        self.p["base"] += np.float32(np.log(len(kinds[1]) / len(kinds[0])))
        return self

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability of each whole text being toxic: that of its worst window."""
        words, numbers, at, there, text = windows(texts)
        x, _ = self.inputs(words)
        gates = [x @ self.p["in"][d] + self.p["bias"][d] for d in range(2)]
        odds = np.concatenate(
            [self.read(gates, numbers[a], t)[0] for a, t in zip(*(np.array_split(v, len(at) // 4096 + 1) for v in (at, there)))]
        )
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, text, odds)
        return sigmoid(worst)


def windows(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words, the number of each word of all texts, and each window's places among them,
    which of those hold words, and the window's text."""
    known: dict[bytes, int] = {}
    split = [words_of(t) for t in texts]
    numbers = np.fromiter((known.setdefault(w, len(known)) for words in split for w in words), dtype=np.int32)
    sizes = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    counts = np.maximum(1, -(-(sizes - WINDOW + STRIDE) // STRIDE))
    text = np.repeat(np.arange(len(texts)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    start, end = (np.cumsum(sizes) - sizes)[text], np.cumsum(sizes)[text]
    at = (start + nth * STRIDE)[:, None] + np.arange(WINDOW)
    there = at < end[:, None]
    return list(known), numbers, np.where(there, at, start[:, None]), there, text


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> ToxicityNet:
    """A network fitted to at most TRAINING_TEXTS labelled texts, whatever their length.

    The sample is repeatable: the labelled texts with the smallest hashes of their id. It is drawn
    before any text is read, and only its texts are fetched. Rows with a null id, text or label aren't
    learned from.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).na.drop()
    turn = F.xxhash64("id", F.lit(1))
    drawn = known.join(docs.select(F.col(id_col).alias("id")), "id").orderBy(turn, "id").limit(TRAINING_TEXTS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fetched = saved(texts.join(F.broadcast(saved(drawn).distinct()), "id").na.drop().withColumn("chars", F.length("text")))
    so_far = F.sum("chars").over(Window.orderBy(turn, "id").rowsBetween(Window.unboundedPreceding, -1))  # of the sample only
    taken = fetched.where(F.col("chars") <= TRAINING_CHARS).withColumn("before", F.coalesce(so_far, F.lit(0)))
    rows = taken.where(F.col("before") < TRAINING_CHARS).select("text", "label").collect()
    return ToxicityNet().fit([r["text"] for r in rows], [r["label"] for r in rows])


def toxicity(text: Column, net: ToxicityNet) -> Column:
    """The toxicity of each whole text, from 0 to 1; null and empty texts get that of no words."""

    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sizes = texts.map(lambda t: len(t or "") // 6, na_action=None).to_numpy().cumsum()
            parts = np.split(texts.to_numpy(), np.searchsorted(sizes, np.arange(BATCH_WORDS, sizes[-1], BATCH_WORDS)))
            yield pd.Series(np.concatenate([net.score(list(p)) for p in parts if len(p)]))

    return F.pandas_udf(of_texts, "double")(text)
