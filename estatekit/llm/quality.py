"""Text quality as judged by a small byte-level convolutional network.

A document is cut into overlapping chunks of CHUNK bytes that start every
HALF bytes and cover all of it. Learned filters slide over the bytes, each
chunk keeps every filter's largest response, a hidden layer reads those, and
the largest hidden values over all chunks give one probability. The network
is plain numpy and learns from the whole texts of a bounded sample of
labelled documents; it scores every document where it is read, without a
shuffle.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.llm.labelled import fold, labelled_sample
from estatekit.llm.textbytes import with_columns

HALF, CHUNK = 256, 512
WIDTH, DEPTH, FILTERS, HIDDEN = 5, 8, 24, 16

# Most labelled documents that the network learns from, and its training steps.
SAMPLE_ROWS, STEPS = 4000, 500

SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def halves(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces of HALF bytes: their bytes and what follows them, their sizes, and each text's first piece.

    An empty text has one empty piece.
    """
    sizes = np.diff(offsets)
    many = np.maximum(-(-sizes // HALF), 1)
    first = np.concatenate([[0], np.cumsum(many)])
    nth = np.arange(first[-1]) - np.repeat(first[:-1], many)
    left = np.repeat(sizes, many) - nth * HALF
    at = np.repeat(offsets[:-1], many) + nth * HALF
    spread = np.arange(HALF + WIDTH - 1)
    source = np.append(text, np.uint8(0))
    piece = source[np.minimum(at[:, None] + spread, len(text))]
    piece[spread >= left[:, None]] = 0
    return piece, np.clip(left, 0, HALF), first


class ByteNetwork:
    """The network's weights, its scores, and how it learns."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.weights = {
            "bytes": rng.normal(0, 1, (256, DEPTH)).astype(np.float32),
            "filters": draw(WIDTH * DEPTH, FILTERS), "filter_bias": np.zeros(FILTERS, np.float32),
            "hidden": draw(FILTERS + 1, HIDDEN), "hidden_bias": np.full(HIDDEN, 0.1, np.float32),
            "out": draw(HIDDEN), "out_bias": np.zeros(1, np.float32),
        }
        self.weights["bytes"][0] = 0

    def windows(self, piece: np.ndarray) -> np.ndarray:
        """The embedded bytes under the filters at every position of every piece."""
        deep = self.weights["bytes"][piece].reshape(len(piece), -1)
        view = np.lib.stride_tricks.sliding_window_view(deep, WIDTH * DEPTH, axis=1)[:, ::DEPTH]
        return view.reshape(-1, WIDTH * DEPTH)

    def responses(self, piece: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Every filter's response at every position; positions past a piece's end never win."""
        found = (self.windows(piece) @ self.weights["filters"]).reshape(len(piece), -1, FILTERS)
        for i in np.flatnonzero(size < found.shape[1]):
            found[i, size[i]:] = -np.inf
        return found

    def pooled(self, best: np.ndarray, size: np.ndarray, whole: int) -> np.ndarray:
        """Input of the hidden layer: squashed best responses and the share of the chunk that is filled."""
        seen = np.where(np.isfinite(best), np.tanh(best + self.weights["filter_bias"]), 0)
        return np.concatenate([seen, (size / whole)[:, None]], axis=1).astype(np.float32)

    def chunks(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The hidden values of every chunk of every text, the byte it starts at, and each text's first chunk."""
        piece, size, first = halves(text, offsets)
        best = np.concatenate([self.responses(piece[i:i + 64], size[i:i + 64]).max(axis=1)
                               for i in range(0, len(piece), 64)]) if len(piece) else np.zeros((0, FILTERS))
        # A chunk is a piece and the next one of its text; the last piece joins the chunk before it.
        alone = np.diff(first) == 1
        opens = np.ones(len(piece), bool)
        opens[first[1:][~alone] - 1] = False
        at = np.flatnonzero(opens)
        paired = np.ones(len(piece), bool)
        paired[first[1:] - 1] = False
        after = np.where(paired[at], at + 1, at)
        chunk = self.pooled(np.maximum(best[at], best[after]), size[at] + np.where(paired[at], size[after], 0), CHUNK)
        hidden = np.maximum(chunk @ self.weights["hidden"] + self.weights["hidden_bias"], 0)
        starts = np.searchsorted(at, first)
        nth = at - np.repeat(first[:-1], np.diff(starts))
        return hidden, np.repeat(offsets[:-1], np.diff(starts)) + nth * HALF, starts

    def score(self, text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability that each text is of good quality."""
        hidden, _, first = self.chunks(text, offsets)
        top = np.maximum.reduceat(hidden, first[:-1], axis=0) if len(first) > 1 else np.zeros((0, HIDDEN))
        return 1 / (1 + np.exp(-np.clip(top @ self.weights["out"] + self.weights["out_bias"][0], -30, 30).astype(float)))

    def gradients(self, piece: np.ndarray, size: np.ndarray, doc: np.ndarray, label: np.ndarray) -> dict:
        """Gradients of the log loss for chunks ``piece`` of documents ``doc`` (ascending from 0)."""
        w = self.weights
        found = self.responses(piece, size)
        where = found.argmax(axis=1)
        best = np.take_along_axis(found, where[:, None], axis=1)[:, 0]
        chunk = self.pooled(best, size, CHUNK)
        raw = chunk @ w["hidden"] + w["hidden_bias"]
        hidden = np.maximum(raw, 0)
        starts = np.searchsorted(doc, np.arange(len(label)))
        top = np.maximum.reduceat(hidden, starts, axis=0)
        error = (1 / (1 + np.exp(-(top @ w["out"] + w["out_bias"][0]))) - label).astype(np.float32) / len(label)
        wins = (hidden == top[doc]) & (raw > 0)
        d_raw = wins * error[doc][:, None] * w["out"]
        d_best = (d_raw @ w["hidden"].T)[:, :FILTERS] * (1 - chunk[:, :FILTERS] ** 2) * np.isfinite(best)
        rows = (np.arange(len(piece))[:, None] * found.shape[1] + where)
        inputs = self.windows(piece)[rows]
        d_deep = (d_best[:, :, None] * w["filters"].T).reshape(-1, WIDTH, DEPTH)
        under = piece[np.arange(len(piece))[:, None, None], where[:, :, None] + np.arange(WIDTH)].reshape(-1, WIDTH)
        d_bytes = np.zeros_like(w["bytes"])
        np.add.at(d_bytes, under, d_deep)
        d_bytes[0] = 0
        return {"bytes": d_bytes, "filters": np.einsum("cf,cfk->kf", d_best, inputs), "filter_bias": d_best.sum(0),
                "hidden": chunk.T @ d_raw, "hidden_bias": d_raw.sum(0), "out": top.T @ error,
                "out_bias": error.sum(keepdims=True)}

    def telling(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The chunks that decide each text's score: their bytes, sizes and texts.

        Only these pass a gradient on, so learning from them is learning from the whole texts.
        """
        offsets = np.cumsum([0, *map(len, texts)])
        text = np.frombuffer(b"".join(texts), np.uint8)
        hidden, begin, first = self.chunks(text, offsets)
        best = [np.unique(hidden[a:b].argmax(axis=0)) + a for a, b in zip(first[:-1], first[1:])]
        doc = np.repeat(np.arange(len(texts)), [len(own) for own in best])
        begin = begin[np.concatenate(best)]
        left = offsets[doc + 1] - begin
        spread = np.arange(CHUNK + WIDTH - 1)
        piece = np.append(text, np.uint8(0))[np.minimum(begin[:, None] + spread, len(text))]
        piece[spread >= left[:, None]] = 0
        return piece, np.minimum(left, CHUNK), doc

    def learn(self, texts: list[tuple[int, bytes]], steps: int = STEPS, batch: int = 32, rate: float = 4e-3) -> None:
        """Fit the weights to (label, text) of each document with Adam, in a fixed random order."""
        rng = np.random.default_rng(3)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        while texts and step < steps:
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                docs = [texts[j] for j in order[i:i + batch]]
                step += 1
                pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
                grown = self.gradients(*self.telling([t for _, t in docs]), np.array([y for y, _ in docs], np.float32))
                for k, g in grown.items():
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g * g - second[k])
                    self.weights[k] -= (pace * (first[k] / (1 - 0.9 ** step))
                                        / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
                if step == steps:
                    break


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """Learn from the whole texts of at most ``rows`` labelled documents (label 1: good, 0: bad).

    Without any labelled document the network keeps its initial weights.
    """
    found = labelled_sample(docs, labels, label, rows).collect()
    network = ByteNetwork()
    network.learn([(r.label, (r.text or "").encode()) for r in sorted(found, key=lambda r: (r.doc_id, r.label))])
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, *, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score``, the probability that the whole text is of good quality.

    Null and empty texts get the score of an empty chunk; equal texts get
    equal scores; an input column called ``score`` is replaced.
    """
    return with_columns(docs, text, SCORE, lambda data, offsets: [network.score(data, offsets)], keep_text)


# Documents at or above this probability count as good.
GOOD = 0.3


def keep_good(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """The documents (with a ``text`` column) that score at least GOOD, with their own columns."""
    others = F.struct(F.lit(1).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    scored = score_quality(docs.select(others.alias("row"), "text"), network)
    return scored.where(F.col("score") >= GOOD).select(*["text" if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Score every document for quality with a network that has not seen the held-out fifth of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 5) != 0)
    scored = score_quality(docs, train(docs, labels), keep_text=False)
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD).cast("int").alias("predicted"))
