"""Toxic passages of any length, found by maximum-scoring segments.

Each word carries the log-odds of occurring in toxic rather than clean text,
estimated with a Dirichlet prior from labelled documents. The runs of GRAM
bytes inside the words are scored in the same way, and a word takes the best
score among itself and its runs, so inflected insults are recognised. In the
row of word scores of a document, every maximal segment is found in linear
time. A segment counts when clean text of the same length would hardly hold
one as good; those chances follow an extreme-value law that is fitted to
clean documents. All segments that count add up to the document's score.
Documents are scored where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatekit.llm.labelled import fold, labelled_sample
from estatekit.llm.textbytes import LOWER, byte_class, rolling_hashes, slices, span_hashes, utf8, with_columns, words

LETTERS = byte_class((0x61, 0x7A), (0x80, 0xFF))
GRAM = 5

# Most labelled documents that the word scores are learned from.
SAMPLE_ROWS = 20_000

# Parts of the labelled documents. Each part is measured with word scores that the others taught.
PARTS = 4

# Weight of the prior in words and its least value for a word.
PRIOR_WORDS, LEAST_PRIOR = 1000.0, 0.5

# Log-odds a telling word must exceed even when they are STAND_OUT standard
# errors lower, so that small shifts in common words never add up; and the score
# of every other word, which ends a passage after a harmless stretch.
TELLING, STAND_OUT, DRIFT = 1.0, 2.0, -0.2

# Segments count when clean text of the same length holds fewer than this many as good.
EXPECTED = 0.05

FIELDS = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("passages", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()), T.StructField("score", T.DoubleType())]))),
])


def features(text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and of the runs of GRAM bytes in them, with the word each belongs to.

    Also returns the start and end byte of each word and the first word of each text.
    """
    text = LOWER[text]
    starts, ends, first = words(text, offsets, LETTERS)
    runs = np.maximum(ends - starts - GRAM + 1, 0)
    word = np.repeat(np.arange(len(starts)), runs)
    at = np.arange(len(word)) - np.repeat(np.cumsum(runs) - runs, runs) + starts[word]
    hashes = np.concatenate([span_hashes(text, starts, ends), rolling_hashes(text, GRAM)[at] if len(at) else np.zeros(0, np.uint64)])
    return hashes, np.concatenate([np.arange(len(starts)), word]), starts, ends, first


def repeats(doc: np.ndarray, word: np.ndarray) -> np.ndarray:
    """For each word, how often its text has had it so far, itself included.

    The n-th time, a word tells only an n-th as much, or one phrase repeated
    all over a page would outweigh everything else.
    """
    order = np.lexsort((word, doc))
    fresh = np.append(True, (np.diff(doc[order]) != 0) | (word[order][1:] != word[order][:-1]))[:len(order)]
    at = np.arange(len(order))
    nth = np.empty(len(order))
    nth[order] = at - np.maximum.accumulate(np.where(fresh, at, 0)) + 1
    return nth


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, stop, score) of a row of scores, in linear time.

    Candidates are kept with the running total before and after them; a new
    positive score joins the latest candidates that it makes larger.
    """
    found: list[tuple[int, int, float, float, int]] = []
    at = np.flatnonzero(scores > 0)
    before = np.concatenate([[0.0], np.cumsum(scores)])
    for i in at:
        start, left, right = i, before[i], before[i + 1]
        while found:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
        else:
            j = -1
        found.append((start, i + 1, left, right, j))
    return [(int(a), int(b), float(r - l)) for a, b, l, r, _ in found]


@dataclass
class ToxicityModel:
    """Scores of telling words and runs, the law of clean documents' best segments, and the middle of the probability."""

    feature: np.ndarray
    weight: np.ndarray
    rate: float = 1.0
    size: float = 1.0
    middle: float = 3.0

    def word_scores(self, hashes: np.ndarray, word: np.ndarray, n_words: int) -> np.ndarray:
        out = np.full(n_words, DRIFT)
        if len(self.feature):
            at = np.minimum(np.searchsorted(self.feature, hashes), len(self.feature) - 1)
            same = self.feature[at] == hashes
            np.maximum.at(out, word[same], self.weight[at[same]])
        return out

    def segments(self, text: np.ndarray, offsets: np.ndarray) -> tuple[list, np.ndarray]:
        """The maximal segments of each text as byte spans with their scores, and the texts' numbers of words."""
        hashes, word, starts, ends, first = features(text, offsets)
        scores = self.word_scores(hashes, word, len(starts))
        found = [[] for _ in range(len(offsets) - 1)]
        told = np.flatnonzero(scores > 0)
        doc = np.searchsorted(first, told, side="right") - 1
        scores[told] /= repeats(doc, hashes[told])
        for d in np.unique(doc):
            found[d] = [(int(starts[first[d] + a] - offsets[d]), int(ends[first[d] + b - 1] - offsets[d]), s)
                        for a, b, s in segments(scores[first[d]:first[d + 1]])]
        return found, np.diff(first)

    def surprise(self, score: np.ndarray, n_words: int) -> np.ndarray:
        """Minus the log of the number of segments at least this good in clean text of this length."""
        return self.rate * np.asarray(score, float) - np.log(self.size * max(n_words, 1))

    def evidence(self, scores: list[float], n_words: int) -> float:
        """How surprising a text's segments are together: minus the log of the chance of its r best ones in clean text.

        That chance is taken for the r that makes it least, among the segments
        that count; each further segment costs a factor of two for the choice.
        """
        if not len(scores):
            return -np.inf
        each = np.sort(self.surprise(scores, n_words))[::-1]
        total = np.cumsum(each[each > -np.log(EXPECTED)])
        if len(total) < 2:
            return float(each[0])
        further = np.arange(len(total))
        ways = np.concatenate([[0.0], np.cumsum(np.log(further[1:] * (further[1:] + 1)))])
        return float(np.max(total - further * np.log(2 * np.maximum(total, 1)) + ways))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return np.where(np.isfinite(evidence), 1 / (1 + np.exp(-np.clip(evidence - self.middle, -30, 30))), 0.0)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of each part hold each word or run, summed per slice."""
    for whole in batches:
        for rows in slices(whole, "text"):
            hashes, word, _, _, first = features(*utf8(rows.column("text")))
            doc = np.searchsorted(first, word, side="right") - 1
            kind = rows.column("part").to_numpy()[doc] * 2 + (rows.column("label").to_numpy()[doc] == 1)
            held = np.unique(np.rec.fromarrays([hashes, kind, doc], names="feature,kind,doc"))
            found, many = np.unique(held[["feature", "kind"]], return_counts=True)
            toxic = found["kind"] % 2 == 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.ascontiguousarray(found["feature"]).view(np.int64)), pa.array((found["kind"] // 2).astype(np.int32)),
                 pa.array(np.where(toxic, many, 0)), pa.array(np.where(toxic, 0, many))],
                names=["feature", "part", "toxic", "clean"])


def log_odds(counts: DataFrame) -> DataFrame:
    """Log-odds of every feature between toxic and clean text under a Dirichlet prior shaped like all text, with its standard error.

    ``counts`` (without, feature, toxic, clean) holds one set of counts for each ``without``.
    """
    total = counts.groupBy("without").agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    share = (F.col("toxic") + F.col("clean")) / (F.col("all_toxic") + F.col("all_clean"))
    prior = LEAST_PRIOR + PRIOR_WORDS * share
    side = lambda own, every: F.log((F.col(own) + F.col("prior")) / (F.col(every) + PRIOR_WORDS - F.col(own) - F.col("prior")))
    return (counts.join(F.broadcast(total), "without").withColumn("prior", prior)
            .withColumn("odds", side("toxic", "all_toxic") - side("clean", "all_clean"))
            .withColumn("error", F.sqrt(1 / (F.col("toxic") + F.col("prior")) + 1 / (F.col("clean") + F.col("prior"))))
            .select("without", "feature", "odds", "error"))


def _fit_law(model: ToxicityModel, best: np.ndarray, n_words: np.ndarray) -> ToxicityModel:
    """Fit the extreme-value law to the best segments of clean documents."""
    if len(best) < 30:
        return model
    # Gumbel by moments; the mean grows with the log of the number of words.
    rate = np.pi / (max(best.std(), 0.25) * np.sqrt(6))
    return replace(model, rate=rate, size=float(np.exp(np.mean(rate * best - np.log(np.maximum(n_words, 1))) - 0.5772)))


def _fit_middle(model: ToxicityModel, evidence: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put an even chance where the fewest labelled documents fall on the wrong side."""
    seen = np.isfinite(evidence)
    if not seen.any() or toxic.all() or not toxic.any():
        return model
    cuts = np.unique(np.quantile(evidence[seen], np.linspace(0, 1, 400)))
    wrong = np.array([np.sum((evidence[seen] >= c) != toxic[seen]) for c in cuts])
    least = np.flatnonzero(wrong == wrong.min())
    return replace(model, middle=float(cuts[least[len(least) // 2]]))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn word scores from at most ``rows`` labelled documents (label 1: toxic, 0: clean).

    The law and the probability are fitted to the same documents, each scored
    by words that the other parts taught. Without labelled documents no word
    stands out and every score is 0.
    """
    sample = labelled_sample(docs, labels, label, rows).select(
        "text", "label", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int").alias("part"))
    by_part = (sample.mapInArrow(_count_features, "feature long, part int, toxic long, clean long")
               .groupBy("feature", "part").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    # One set of counts without each part, and one (number PARTS) with all of them.
    sets = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(PARTS)), F.col("part"))).alias("without")
    counts = (by_part.select("feature", "toxic", "clean", sets).groupBy("without", "feature")
              .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    telling = log_odds(counts).withColumn("weight", F.col("odds") - STAND_OUT * F.col("error")).where(F.col("weight") > TELLING)
    found: dict[int, list] = {i: [] for i in range(PARTS + 1)}
    for r in telling.collect():
        found[r.without].append((r.feature & 0xFFFFFFFFFFFFFFFF, r.weight))
    models = [ToxicityModel(np.array([f for f, _ in sorted(own)], np.uint64), np.array([w for _, w in sorted(own)]))
              for own in found.values()]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in range(PARTS):
                for own in slices(whole.filter(pa.compute.equal(whole.column("part"), part)), "text"):
                    segs, n_words = models[part].segments(*utf8(own.column("text")))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([[s for _, _, s in one] for one in segs], pa.list_(pa.float64())), pa.array(n_words), own.column("label")],
                        names=["scores", "n_words", "label"])

    seen = sample.mapInArrow(measure, "scores array<double>, n_words long, label int").collect()
    clean = [r for r in seen if r.label != 1]
    model = _fit_law(models[PARTS], np.array([max(r.scores, default=0.0) for r in clean]), np.array([r.n_words for r in clean]))
    return _fit_middle(model, np.array([model.evidence(r.scores, r.n_words) for r in seen]), np.array([r.label == 1 for r in seen]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text: str = "text", keep_text: bool = True) -> DataFrame:
    """Add ``score`` (probability of toxicity) and ``passages`` (UTF-8 byte spans of the segments that count).

    Null and empty texts, and texts without a telling word, score 0 and have
    no passages. Equal texts get equal scores. Input columns called ``score``
    or ``passages`` are replaced.
    """

    def work(data: np.ndarray, offsets: np.ndarray) -> list:
        found, n_words = model.segments(data, offsets)
        evidence = np.array([model.evidence([s for _, _, s in own], n) for own, n in zip(found, n_words)])
        told = [[{"start": a, "stop": b, "score": s} for a, b, s in own if model.surprise(s, n) > -np.log(EXPECTED)]
                for own, n in zip(found, n_words)]
        return [model.probability(evidence), told]

    return with_columns(docs, text, FIELDS, work, keep_text)


# Documents at or above this probability count as toxic.
TOXIC = 0.7


def toxicity_scores(spark, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model that has not seen the held-out third of the labels."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    scored = score_toxicity(docs, train(docs, labels), keep_text=False)
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
