"""The two classifiers on labelled rows that they have not seen, against plain loops, and on odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F

from estatekit.llm import quality, toxicity


def held_out_accuracy(spark, data_dir, scores, label):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", label)
    seen = scores.where("held_out").join(labels, "doc_id")
    return seen.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0]


def test_quality_of_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    assert held_out_accuracy(spark, data_dir, quality.quality_scores(spark, data_dir), "quality") > 0.95


def test_toxicity_of_held_out_documents(spark, data_root):
    for folder, least in [("sf0.01", 0.95), ("sf0.1", 0.97)]:
        data_dir = f"{data_root}/{folder}"
        assert held_out_accuracy(spark, data_dir, toxicity.toxicity_scores(spark, data_dir), "toxic") > least


def _plain_score(network, text):
    """The network's score with one loop over chunks and one over positions."""
    w, top = network.weights, np.zeros(quality.HIDDEN)
    starts = range(0, max(len(text) - quality.HALF, 1), quality.HALF)
    for start in starts:
        size = min(len(text) - start, quality.CHUNK)
        padded = np.frombuffer(text[start:start + quality.CHUNK + quality.WIDTH] + b"\0" * quality.WIDTH, np.uint8)
        found = [w["bytes"][padded[i:i + quality.WIDTH]].ravel() @ w["filters"] for i in range(size)]
        best = np.tanh(np.max(found, axis=0) + w["filter_bias"]) if found else np.zeros(quality.FILTERS)
        top = np.maximum(top, np.append(best, size / quality.CHUNK) @ w["hidden"] + w["hidden_bias"])
    return 1 / (1 + np.exp(-(top @ w["out"] + w["out_bias"][0])))


def test_network_reads_whole_texts():
    rng = random.Random(2)
    texts = [bytes(rng.randrange(32, 127) for _ in range(n)) for n in (0, 1, 4, 255, 256, 257, 512, 513, 768, 1500, 5000)]
    network = quality.ByteNetwork()
    scores = network.score(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(scores, [_plain_score(network, t) for t in texts], atol=1e-5)
    # The chunks that training learns from give the same score as the whole text.
    piece, size, doc = network.telling(texts)
    assert set(doc) == set(range(len(texts)))
    for d, text in enumerate(texts):
        own = [piece[i, :size[i]].tobytes() for i in np.flatnonzero(doc == d)]
        assert all(c in text for c in own)
        assert np.isclose(max(_plain_score(network, text), 0), scores[d], atol=1e-5)


def _texts(spark):
    # Made-up rows: null, empty, repeated and very long texts, and columns that clash with new ones.
    rows = [(1, None, 7.0), (2, "", 7.0), (3, "a word", 7.0), (3, "a word", 7.0), (4, "long " * 400_000, 7.0), (None, "a word", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double")


def test_odd_rows_get_a_quality(spark):
    docs = _texts(spark)
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (9, 1), (4, None)], "doc_id long, quality int")
    network = quality.train(docs, labels)
    found = quality.score_quality(docs, network)
    assert sorted(found.columns) == ["doc_id", "score", "text"]
    rows = found.collect()
    assert len(rows) == 6 and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.text == "a word"}) == 1 and len({r.score for r in rows if not r.text}) == 1
    assert quality.keep_good(docs, network).columns == docs.columns
    assert quality.score_quality(docs.where("false"), quality.train(docs.where("false"), labels)).count() == 0


def test_insults_are_found_in_other_forms(spark):
    rng = random.Random(4)
    words = ["".join(rng.choice("abdefghklmnoprst") for _ in range(rng.randint(2, 9))) for _ in range(300)]
    # Made-up texts; every third one holds a made-up insult.
    rows = []
    for i in range(300):
        text = rng.choices(words, k=60)
        if i % 3 == 0:
            text[20:22] = ["zquirx", "zquirx" + rng.choice(["", "es", "ing"])]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"))
    clean = " ".join(words[:40])
    tests = [(1, f"{clean} Zquirxed unzquirx {clean}"), (2, clean), (3, None), (4, ""), (5, f"{clean} " * 2000 + "zquirx zquirxy zquirxing"),
             (1, f"{clean} Zquirxed unzquirx {clean}")]
    found = toxicity.score_toxicity(spark.createDataFrame(tests, "doc_id long, text string").withColumn("passages", F.lit(1)), model).collect()
    score = {r.doc_id: r.score for r in found}
    assert len(found) == 6 and score[1] > toxicity.TOXIC and score[2] < 0.3 and score[3] == score[4] == 0
    spans = {r.text.encode()[p.start:p.stop].decode() for r in found if r.doc_id == 1 for p in r.passages}
    assert spans == {"Zquirxed unzquirx"}
    assert score[5] > score[2]
    nothing = toxicity.train(docs.where("false"), docs.select("doc_id", "toxic"))
    assert {r.score for r in toxicity.score_toxicity(docs, nothing).collect()} == {0.0}


def test_repeated_words_tell_less():
    doc, word = np.array([0, 0, 0, 1, 1, 1]), np.array([5, 5, 6, 5, 6, 5])
    assert toxicity.repeats(doc, word).tolist() == [1, 2, 1, 1, 1, 2]
    assert toxicity.repeats(doc[:0], word[:0]).tolist() == []
