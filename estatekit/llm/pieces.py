"""Encode text into the pieces of a SentencePiece vocabulary, and back.

Each text is cut before its spaces, which no piece crosses, so that the best
segmentations of the whole text are made of those of its words. A forward
Viterbi pass over the piece lattice of a word gives the best score up to
every place. Those scores are exact, so a backward A* search from the word's
end takes out its segmentations in order, best first, without detours.
Characters that the vocabulary lacks become byte pieces, which makes decoding
exact.
"""

from __future__ import annotations

import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estatekit.llm.textbytes import span_hashes, with_columns

# Segmentations found for a text: its best and the two next ones, which each change one word.
BEST = 3

# Distinct words whose best segmentations a task keeps at hand.
REMEMBERED = 1_000_000

SPACE = "▁"

FIELDS = T.StructType([
    T.StructField("ids", T.ArrayType(T.IntegerType())),
    T.StructField("log_prob", T.DoubleType()),
    T.StructField("others", T.ArrayType(T.StructType([
        T.StructField("log_prob", T.DoubleType()), T.StructField("from", T.IntegerType()),
        T.StructField("until", T.IntegerType()), T.StructField("ids", T.ArrayType(T.IntegerType()))]))),
])


class Pieces:
    """A vocabulary: the bytes and the score of every piece."""

    def __init__(self, pieces: list[tuple[str, float]]):
        """``pieces`` lists (piece, log-probability) by id, with byte pieces written as ``<0x41>``."""
        self.bytes: list[bytes] = []
        self.known: dict[bytes, tuple[int, float]] = {}
        self.single = [(-1, 0.0)] * 256
        lowest = min(score for _, score in pieces)
        for number, (piece, score) in enumerate(pieces):
            if len(piece) == 6 and piece.startswith("<0x"):
                value = int(piece[3:5], 16)
                self.bytes.append(bytes([value]))
                self.single[value] = (number, lowest - 10)
                continue
            special = piece.startswith("<") and piece.endswith(">") and len(piece) > 2
            text = b"" if special else piece.replace(SPACE, " ").encode()
            if " " in piece.replace(SPACE, " ").lstrip(" "):
                raise ValueError(f"piece {piece!r} crosses a word boundary")
            self.bytes.append(text)
            if text:
                self.known[text] = (number, score)
        self.longest = max(map(len, self.known), default=1)
        self.table: tuple[np.ndarray, ...] | None = None
        self.forget()

    def forget(self) -> None:
        """Drop remembered words: their sorted hashes, number and place of pieces, score and loss, and all pieces."""
        self.words = np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0), np.zeros(0)
        self.pool = np.zeros(0, np.int32)

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read a SentencePiece model file.

        A model of merges scores a piece by its rank, from 0 down. Such ranks
        are taken as Zipf's law has them: the n-th piece is n times rarer than the first.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        listed = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]
        if min(s for _, s in listed) < -1000:
            total = np.log(np.log(len(listed)) + 0.5772)
            listed = [(p, -float(np.log(1 - s) + total)) for p, s in listed]
        return cls(listed)

    def edges(self, word: bytes) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For every place in a word: the pieces that end there, as (start, score, ids)."""
        into: list[list] = [[] for _ in range(len(word) + 1)]
        known, longest, n = self.known, self.longest, len(word)
        start = 0
        while start < n:
            width = 1
            while start + width < n and word[start + width] & 0xC0 == 0x80:
                width += 1
            for stop in range(start + width, min(start + longest, n) + 1):
                found = known.get(word[start:stop])
                if found:
                    into[stop].append((start, found[1], (found[0],)))
            if word[start:start + width] not in known:
                singles = [self.single[b] for b in word[start:start + width]]
                into[start + width].append((start, sum(s for _, s in singles), tuple(i for i, _ in singles)))
            start += width
        return into

    def segmentations(self, word: bytes, best: int = BEST) -> list[tuple[float, tuple[int, ...]]]:
        """The ``best`` segmentations (log-probability, ids) of a word, best first; ties in order of their ids."""
        into = self.edges(word)
        forward = [0.0] + [-np.inf] * len(word)
        for stop in range(1, len(word) + 1):
            for start, score, _ in into[stop]:
                if forward[start] + score > forward[stop]:
                    forward[stop] = forward[start] + score
        queue: list[tuple[float, tuple[int, ...], int, float]] = [(-forward[-1], (), len(word), 0.0)]
        found = []
        while queue and len(found) < best:
            total, ids, place, behind = heapq.heappop(queue)
            if place == 0:
                found.append((-total, ids))
                continue
            for start, score, own in into[place]:
                if forward[start] > -np.inf:
                    heapq.heappush(queue, (-(forward[start] + score + behind), own + ids, start, score + behind))
        return found

    def lattice(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces inside many words at once, as edges: word, first and last node, piece id and score.

        A word of n bytes has n + 1 nodes; its first is at its offset plus its number.
        """
        if self.table is None:
            listed = [(text, *self.known[text]) for text in self.known]
            joined = np.frombuffer(b"".join(t for t, _, _ in listed), np.uint8)
            ends = np.cumsum([len(t) for t, _, _ in listed])
            hashes = span_hashes(joined, np.append(0, ends[:-1]), ends)
            order = np.argsort(hashes)
            sieve = np.zeros(1 << 20, bool)
            sieve[hashes & np.uint64(0xFFFFF)] = True
            self.table = (sieve, hashes[order], np.array([i for _, i, _ in listed])[order],
                          np.array([s for _, _, s in listed])[order])
        sieve, hashes, numbers, scores = self.table
        word = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        at = np.arange(len(text))
        head = np.append((text & 0xC0) != 0x80, True)
        room = np.where(head[:-1], np.minimum(offsets[word + 1] - at, self.longest), 0)
        start = np.repeat(at, room)
        stop = start + np.arange(len(start)) - np.repeat(np.cumsum(room) - room, room) + 1
        start, stop = start[head[stop]], stop[head[stop]]
        wanted = span_hashes(text, start, stop)
        maybe = sieve[wanted & np.uint64(0xFFFFF)]
        start, stop, wanted = start[maybe], stop[maybe], wanted[maybe]
        near = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        hit = hashes[near] == wanted
        start, stop, near = start[hit], stop[hit], near[hit]
        # Characters that no piece spells go byte by byte.
        heads = np.flatnonzero(head)
        spelled = np.zeros(len(text) + 1, bool)
        spelled[start[stop == heads[np.minimum(np.searchsorted(heads, start) + 1, len(heads) - 1)]]] = True
        alone = np.flatnonzero(~np.repeat(spelled[heads[:-1]], np.diff(heads)))
        single_id, single_score = (np.array(c) for c in zip(*self.single))
        start, stop = np.append(start, alone), np.append(stop, alone + 1)
        shift = word[start]
        return (shift, start + shift, stop + shift, np.append(numbers[near], single_id[text[alone]]),
                np.append(scores[near], single_score[text[alone]]))

    def best_paths(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For many words at once: number of pieces, all piece ids in a row, best score, and what the second best loses."""
        n = len(offsets) - 1
        first, last = offsets[:-1] + np.arange(n), offsets[1:] + np.arange(n)
        word, left, right, number, score = self.lattice(text, offsets)

        def spread(come: np.ndarray, go: np.ndarray, depth: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Best score of a way from ``begin`` to every node, and the edge by which it comes."""
            reach, by = np.full(last[-1] + 1, -np.inf), np.full(last[-1] + 1, -1)
            reach[begin] = 0
            order = np.lexsort((go, depth))
            fresh = np.flatnonzero(np.append(True, np.diff(go[order]) != 0))
            cuts = np.searchsorted(depth[order], np.unique(depth))
            for a, b in zip(cuts, np.append(cuts[1:], len(order))):
                edge = order[a:b]
                ways = reach[come[edge]] + score[edge]
                heads = fresh[np.searchsorted(fresh, a):np.searchsorted(fresh, b)] - a
                reach[go[edge[heads]]] = np.maximum.reduceat(ways, heads)
                won = edge[ways == reach[go[edge]]]
                by[go[won]] = won
            return reach, by

        forward, by = spread(left, right, right - first[word], first)
        backward, _ = spread(right, left, last[word] - left, last)
        # Follow all best paths from the end; whatever leaves them costs the least loss of its word.
        here, owner, steps = last.copy(), np.arange(n), []
        while len(here):
            edge = by[here]
            steps.append((owner, edge))
            here = left[edge]
            more = here > first[owner]
            here, owner = here[more], owner[more]
        path = np.concatenate([e for _, e in steps])
        owner = np.concatenate([o for o, _ in steps])
        ids = number[path[np.lexsort((left[path], owner))]]
        off = np.ones(len(left), bool)
        off[path] = False
        second = np.full(n, -np.inf)
        np.maximum.at(second, word[off], (forward[left] + score + backward[right])[off])
        return np.bincount(owner, minlength=n), ids.astype(np.int32), forward[last], forward[last] - second

    def remember(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Segment new words, given with their sorted hashes, and keep the results."""
        row = np.frombuffer(b"".join(words), np.uint8)
        many, flat, score, loss = self.best_paths(row, np.concatenate([[0], np.cumsum([len(w) for w in words])]))
        new = hashes, many, len(self.pool) + np.cumsum(many) - many, score, loss
        at = np.searchsorted(self.words[0], hashes)
        self.words = tuple(np.insert(old, at, own) for old, own in zip(self.words, new))
        self.pool = np.append(self.pool, flat)

    def encode(self, text: np.ndarray, offsets: np.ndarray) -> list:
        """FIELDS for a run of texts. Each text is read as if a space stood before it."""
        n = len(offsets) - 1
        # The text with that space, unless the text is empty.
        full = np.flatnonzero(np.diff(offsets))
        text = np.insert(text, offsets[full], 32)
        size = np.diff(offsets) + (np.diff(offsets) > 0)
        offsets = np.concatenate([[0], np.cumsum(size)])
        space = text == 32
        opens = space & ~np.append(False, space[:-1])
        opens[offsets[:-1][size > 0]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(text))[:len(starts)]
        first = np.searchsorted(starts, offsets)
        distinct, sample, which = np.unique(span_hashes(text, starts, ends), return_index=True, return_inverse=True)
        body = text.tobytes()
        if n == 0 or len(starts) == 0:
            return [pa.array([[]] * n, pa.list_(pa.int32())), np.zeros(n), [[]] * n]
        near = np.minimum(np.searchsorted(self.words[0], distinct), max(len(self.words[0]) - 1, 0))
        new = self.words[0][near] != distinct if len(self.words[0]) else np.ones(len(distinct), bool)
        if len(self.words[0]) + new.sum() > REMEMBERED:
            self.forget()
            new[:] = True
        if new.any():
            self.remember(distinct[new], [body[starts[i]:ends[i]] for i in sample[new]])
        # Each text gathers the pieces of its words.
        _, many, base, score, loss = (c[np.searchsorted(self.words[0], distinct)] for c in self.words)
        flat = self.pool
        count = many[which]
        until = np.concatenate([[0], np.cumsum(count)])
        ids = flat[np.repeat(base[which] - until[:-1], count) + np.arange(until[-1])]
        total = np.concatenate([[0], np.cumsum(score[which])])
        others = []
        for a, b in zip(first[:-1], first[1:]):
            own = loss[which[a:b]]
            near = np.argpartition(own, BEST - 2)[:BEST - 1] if b - a >= BEST else np.arange(b - a)
            changes = []
            for w in near[np.isfinite(own[near])].tolist():
                i = which[a + w]
                best = tuple(flat[base[i]:base[i] + many[i]].tolist())
                changes += [(score[i] - s, w, ids_) for s, ids_ in self.segmentations(body[starts[a + w]:ends[a + w]]) if ids_ != best]
            changes = sorted(changes)[:BEST - 1]
            whole = total[b] - total[a]
            others.append([{"log_prob": whole - less, "from": until[a + w] - until[a], "until": until[a + w + 1] - until[a], "ids": i}
                           for less, w, i in changes])
        cuts = pa.array(until[first], pa.int32())
        return [pa.ListArray.from_arrays(cuts, pa.array(ids, pa.int32())), total[first[1:]] - total[first[:-1]], others]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a row of piece ids, without the space that encoding put before it."""
        return b"".join([self.bytes[i] for i in ids])[1:]


def encode_documents(docs: DataFrame, pieces: Pieces, *, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add the piece ids of every text and its next best segmentations.

    ``ids`` is the best segmentation with its ``log_prob``. ``others`` are the
    next two; each puts its ``ids`` in place of those ``from`` one position
    ``until`` another. Null and empty texts have no pieces and no others.
    Input columns with the names of new ones are replaced.
    """
    return with_columns(docs, text, FIELDS, pieces.encode, keep_text)


def decode_documents(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Turn ``ids`` back into ``text``, byte for byte what was encoded; null ids give a null text."""
    kept = [f for f in encoded.schema if f.name not in ("ids", "text")]
    schema = T.StructType(kept + [T.StructField("text", T.StringType())])

    def run(batches):
        for batch in batches:
            texts = [None if not row.is_valid else pieces.decode(row.values.to_numpy()).decode() for row in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([batch.column(f.name) for f in kept] + [pa.array(texts, pa.string())], names=schema.names)

    return encoded.select(*[f"`{f.name}`" for f in kept], "ids").mapInArrow(run, schema)


def model_path() -> str:
    """The vocabulary that is used unless another one is named."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark, data_dir: str) -> DataFrame:
    """The piece ids of every document, with the two next best segmentations."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, Pieces.load(model_path()))
