"""Exact token counts at every prefix of a text, from one pass over it.

Cutting a text to a token budget usually means encoding it again and again, as
the last word of a cut text may need more tokens than the whole word did.
Here every text comes with the number of tokens of each of its prefixes, so
budgets and cuts are look-ups.

A byte-pair encoding is the one sequence of tokens in which every two
neighbours would also be encoded as those two on their own. The encoding of a
prefix is therefore that of a shorter prefix and one token more: the token
that ends there and gets on with the last one of the shorter prefix. Going
through a word once, letter by letter, finds them all.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

LATER = 1 << 60
# Texts of about this many characters in all travel back to Spark together.
SLICE_CHARS = 1 << 20
# What a worker remembers, to save time only: short words, their pieces, and the beginnings of pieces up to a length.
WORDS_KEPT, PIECES_KEPT, BEGINNINGS_KEPT, SHORT = 1 << 19, 1 << 19, 1 << 20, 32
# Up to here, Unicode no longer changes what is a letter or a digit.
SETTLED = "\u024f"
# Up to there, Python lowers letters and finds white space as the tokenizers do, but for four control characters.
UNUSUAL = regex.compile(r"[\x1c-\x1f\u0250-\U0010ffff]")


class Remembered(dict):
    """Results of ``work`` by text. Long texts are worked out each time; when full, it starts anew."""

    def __init__(self, work: Callable[[str], bytes], size: int):
        super().__init__()
        self.work, self.size = work, size

    def __missing__(self, text: str) -> bytes:
        result = self.work(text)
        if len(text) <= SHORT:
            if len(self) >= self.size:
                self.clear()
            self[text] = result
        return result


class PrefixCounter:
    """Counts tokens as a word-level byte-pair tokenizer file of the ``tokenizers`` library does.

    The file's words are those of one split pattern, with bytes written as characters."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.usual = [n["type"] for n in model["normalizer"]["normalizers"]] == ["NFC", "Replace", "Lowercase"]
        end = model["model"]["end_of_word_suffix"]
        vocabulary = set(model["model"]["vocab"])
        # For each text of a token: the token inside a word and the one at its end, where they exist.
        self.tokens = {text: tuple(t if t in vocabulary else None for t in (text, text + end))
                       for text in {t.removesuffix(end) for t in vocabulary}}
        # For each beginning of a token: the tokens that it ends with, longest first, each with its length.
        self.endings: dict[str, tuple] = {"": ()}
        for text in sorted({t[:end] for t in self.tokens for end in range(1, len(t) + 1)}, key=len):
            whole = ((len(text), *self.tokens[text]),) if text in self.tokens else ()
            self.endings[text] = whole + self.endings[self._token_begun(text[1:])]
        self.specials = [t["content"] for t in model["added_tokens"]]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["model"]["merges"]]
        self.rank = {pair: i for i, pair in enumerate(merges)}
        self.halves = {a + b: (a, b) for a, b in merges}
        self.beginnings: dict[str, tuple] = {}
        self.edge = lru_cache(maxsize=1 << 17)(self._edge)
        self.follows = lru_cache(maxsize=1 << 20)(self._follows)
        self.piece_steps = Remembered(self._piece_steps, PIECES_KEPT)
        self.word_steps = Remembered(self._word_steps, WORDS_KEPT)
        self.bytes_of = lru_cache(maxsize=1 << 16)(self._bytes_of)

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at one side of ``token`` while it is put together, each with the merge that ends it."""
        edge, until = [], LATER
        while True:
            edge.append((token, until))
            if token not in self.halves:
                return edge
            until = self.rank[self.halves[token]]
            token = self.halves[token][side]

    def _follows(self, first: str, second: str) -> bool:
        """Whether the two tokens stay apart: no merge joins their edges before both are whole.

        Of equal merges the left one comes first."""
        return not any(merge < until and merge <= end for a, until in self.edge(first, 1) for b, end in self.edge(second, 0)
                       if (merge := self.rank.get((a, b))) is not None)

    def _token_begun(self, text: str) -> str:
        """The longest end of ``text`` that a token begins with."""
        while text not in self.endings:
            text = text[1:]
        return text

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of every prefix of a piece (one character a byte), each ended as a word."""
        if len(self.beginnings) > BEGINNINGS_KEPT:
            self.beginnings.clear()
        states = [("", 0, 0, "")]
        for end, letter in enumerate(piece, 1):
            if end > SHORT:
                states.append(self._extended(letter, states))
                continue
            beginning = piece[:end]
            state = self.beginnings.get(beginning)
            if state is None:
                state = self.beginnings[beginning] = self._extended(letter, states)
            states.append(state)
        return [state[2] for state in states[1:]]

    def _extended(self, letter: str, states: list[tuple]) -> tuple[str, int, int, str]:
        """For the prefix that is one letter longer than the last of ``states``: its last token and their number if the
        word goes on, their number if not, and the longest end of it that a token begins with."""
        last, inside, ended = None, 0, 0
        begun = self._token_begun(states[-1][3] + letter)
        for length, within, final in self.endings[begun]:
            before, count = states[-length][:2]
            if last is None and within and (not before or self.follows(before, within)):
                last, inside = within, count + 1
            if not ended and final and (not before or self.follows(before, final)):
                ended = count + 1
            if ended and last is not None:
                break
        return last, inside, ended, begun

    def _bytes_of(self, char: str) -> str:
        """The bytes of a character, as the tokenizer writes them."""
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(char))

    def _split(self, word: str) -> list[str]:
        """The pieces of a word that are encoded on their own."""
        if max(word) <= SETTLED:
            return self.pieces(word)
        return [word[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(word)]

    def _piece_steps(self, piece: str) -> bytes:
        """By how much the token count changes with each character of ``piece`` (32-bit numbers)."""
        if piece.isascii() and piece.isprintable():
            counts = self.piece_counts(piece)
        else:
            chars = [self.bytes_of(c) for c in piece]
            of_bytes = self.piece_counts("".join(chars))
            counts = [of_bytes[end - 1] for end in accumulate(map(len, chars))]
        if len(piece) == 3 and piece[0] == "'" and piece[1:].isalpha():
            # Cut after its first letter, a short form such as 're is an apostrophe and a letter.
            counts = [counts[0], counts[0] + self.piece_counts(piece[1])[0], counts[2]]
        return array("i", map(sub, counts, [0, *counts])).tobytes()

    def _word_steps(self, word: str) -> bytes:
        """The same for ``word``, which holds no white space."""
        return b"".join([self.piece_steps[piece] for piece in self._split(word)]) if word else b""

    def normalized(self, text: str) -> str:
        """``text`` as the tokenizer's normalizer writes it, which takes long itself."""
        if not self.usual or UNUSUAL.search(text):
            return self.tokenizer.normalizer.normalize_str(text)
        return " ".join(f"x{text}x".split())[1:-1].lower()

    def read(self, text: str) -> tuple[str, np.ndarray]:
        """``text`` as the tokenizer reads it, and the number of tokens of its first 1, 2, ... characters."""
        read, steps, last = [], [], ""
        for part in self._parts(text):
            if part in self.specials:
                # Until it is whole, a special token is plain text that goes on from the word before it.
                plain = list(accumulate(array("i", self._word_steps(last + part[:-1])), initial=0))
                counts = [n - plain[len(last)] for n in plain[len(last):]] + [1]
                steps.append(array("i", map(sub, counts[1:], counts)).tobytes())
                last = ""
            else:
                part = self.normalized(part)
                words = part.split(" ")
                steps.append(SPACE.join(map(self.word_steps.__getitem__, words)))
                last = words[-1]
            read.append(part)
        return "".join(read), np.cumsum(np.frombuffer(b"".join(steps), np.int32), dtype=np.int32)

    def _parts(self, text: str) -> Iterator[str]:
        """The text cut at special tokens, which come as parts of their own."""
        while found := [(at, s) for s in self.specials if (at := text.find(s)) >= 0]:
            at, special = min(found)
            if at:
                yield text[:at]
            yield special
            text = text[at + len(special):]
        yield text


SPACE = bytes(4)  # white space adds no token


@lru_cache(maxsize=2)
def _counter(path: str) -> PrefixCounter:
    """One counter for each worker, so that tasks share what it remembers."""
    return PrefixCounter(path)


def add_token_counts(docs: DataFrame, path: str) -> DataFrame:
    """Add ``read_text`` and ``token_counts`` to documents with a ``text``.

    ``read_text`` is the text as the tokenizer at ``path`` reads it (for
    instance in lower case, with single spaces); element i of ``token_counts``
    is the number of tokens of its first i characters, counted from 1, without
    tokens for begin or end. Special tokens inside a text count as one. A NULL
    text is empty, and an empty text has no counts. Columns of these two names
    are replaced, all others stay as they are.
    """
    added = [T.StructField("read_text", T.StringType()), T.StructField("token_counts", T.ArrayType(T.IntegerType()))]
    kept = [f for f in docs.schema if f.name not in ("read_text", "token_counts")]
    at = [f.name for f in kept].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            start, chars, texts, counts = 0, 0, [], []
            for i, text in enumerate(batch.column(at)):
                read, of_prefixes = counter.read(text.as_py() or "")
                texts.append(read)
                counts.append(of_prefixes)
                chars += len(read)
                if chars >= SLICE_CHARS or i == batch.num_rows - 1:
                    offsets = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(counts)))
                    yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns, pa.array(texts, pa.string()), lists],
                                                     names=[f.name for f in kept + added])
                    start, chars, texts, counts = i + 1, 0, [], []

    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, T.StructType(kept + added))


def token_count() -> Column:
    """The tokens of the whole text."""
    return F.coalesce(F.get("token_counts", F.size("token_counts") - 1), F.lit(0))


def cut_to(tokens: int) -> Column:
    """The longest prefix of the text that has at most ``tokens`` tokens."""
    fits = F.transform("token_counts", lambda n, i: F.when(n <= tokens, i + 1).otherwise(0))
    return F.substring("read_text", F.lit(1), F.coalesce(F.array_max(fits), F.lit(0)))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document of a folder, and whether it has more than ``limit`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    counted = add_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                          token_count().cast("bigint").alias("n_tokens"), (token_count() > limit).alias("over_limit"))
