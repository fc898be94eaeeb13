"""Corpus operators against brute force on small invented texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatekit.llm import decontamination, embedding_dedup, ngram_join, pieces, pseudonyms, secrets, sharding, substring_dedup, toxicity
from estatekit.llm.census import text_blocks

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


@pytest.fixture(scope="module")
def texts():
    """Invented texts with exact copies, near copies, shared passages, and odd rows."""
    rng = random.Random(5)
    made = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(20, 120))) for _ in range(30)]
    made += made[:5]
    for text in made[:10]:
        words = text.split()
        words[rng.randrange(len(words))] = "changed"
        made.append(" ".join(words))
    made += [None, "", "one", "one", "Ünïcode " + made[3][:90], made[7].upper(), "x" * 3000]
    return list(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "id long, text string").repartition(3)


def component(pairs, ids):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("length, percent", [(4, 85), (5, 80), (2, 50)])
def test_near_duplicate_groups_equal_all_pairs(docs, texts, length, percent):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[a:a + length]) for a in range(max(1, len(words) - length + 1))} if words else set()
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a]
              and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0]
    want = component(linked, sets)
    got = {r.id: (r.size, r.component) for r in ngram_join.near_duplicate_groups(docs, length=length, percent=percent).collect()}
    assert got == {i: (len(s), want[i]) for i, s in sets.items()}


def test_word_order_tells_ngrams_apart(spark):
    docs = spark.createDataFrame([(1, "a b b a"), (2, "b a a b"), (3, "a b b a b a a b"), (4, "B a a b")], "id long, text string")
    got = {r.id: (r.size, r.component) for r in ngram_join.near_duplicate_groups(docs, length=4, percent=85).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (5, 3), 4: (1, 2)}


@pytest.mark.parametrize("common", [substring_dedup.COMMON, 3])
def test_repeated_passages_equal_all_windows(docs, texts, common, monkeypatch):
    monkeypatch.setattr(substring_dedup, "COMMON", common)
    first = {}
    for i, text in texts:
        body = (text or "").encode()
        for a in range(len(body) - 49):
            first.setdefault(body[a:a + 50], i)
    got = {r.id: r for r in substring_dedup.remove_repeated_passages(docs).collect()}
    for i, text in texts:
        body = (text or "").encode()
        gone = np.zeros(len(body), bool)
        for a in range(len(body) - 49):
            if first[body[a:a + 50]] < i:
                gone[a:a + 50] = True
        assert bytes(got[i].kept) == bytes(b for b, g in zip(body, gone) if not g)
        assert sum(r.stop - r.start for r in got[i].removed) == gone.sum()


def test_line_of_very_many_documents_is_dealt_out(spark):
    line = "This line stands in every document, between texts of its own."
    context = lambda seed: F.sha2(F.concat(F.lit(seed), F.col("id").cast("string")), 256)
    docs = spark.range(20000).select("id", F.concat(context("a"), F.lit(line), context("b")).alias("text"))
    passages = substring_dedup._shared_passages(text_blocks(docs)).where("part >= 0")
    dealt = [r.n for r in passages.groupBy("part").agg(F.sum(F.size("owners")).alias("n")).collect()]
    assert max(dealt) < 0.1 * sum(dealt)
    got = substring_dedup.remove_repeated_passages(docs).select("id", F.expr("aggregate(removed, 0L, (n, r) -> n + r.stop - r.start)").alias("n"))
    # A few letters around the line can agree with an earlier document's by chance.
    assert got.where("id = 0 and n = 0").count() == 1
    assert got.where(F.col("n").between(len(line), len(line) + 12)).count() == 19999


def test_benchmark_passages(spark):
    passage = " ".join(WORDS[:12])
    items = spark.createDataFrame([("a", passage), ("b", "Tau rho"), ("c", None), ("d", "")], "item_id string, text string")
    rows = [(1, f"pi {passage.upper()}! pi", "x"), (2, " ".join(WORDS[:9]), "x"), (3, "so, tau-RHO", "x"), (4, None, "x"), (5, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_hit string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.longest_match) for r in decontamination.item_matches(docs, items).collect()}
    assert got[1] == (14, 12, ["a"], 12)
    assert got[2][:3] == (9, 0, []) and got[3][:3] == (3, 2, ["b"])
    assert got[4] == got[5] == (0, 0, [], 0)
    kept = decontamination.decontaminate(docs, items)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4, 5}


def test_secret_ledger_scans_only_new_blobs(spark, workdir):
    # The credentials are made up for the test.
    old = spark.createDataFrame([("a", 'password="abcdefabcdef0123"'), ("b", None), ("c", "token: short; AKIA" + "Q" * 16)], "path string, text string")
    ledger = f"{workdir}/ledger"
    first = {r.path: [(f.kind, f.start, f.stop) for f in r.findings] for r in secrets.secret_findings(old, ledger).collect()}
    assert first == {"a": [("assign", 0, 26), ("hex", 10, 26)], "b": [], "c": [("access", 14, 34)]}
    scanned = secrets.read_ledger(spark, ledger).count()
    again = old.union(spark.createDataFrame([("d", 'password="abcdefabcdef0123"')], "path string, text string"))
    second = {r.path: len(r.findings) for r in secrets.secret_findings(again, ledger).collect()}
    assert second == {"a": 2, "b": 0, "c": 1, "d": 2}
    assert secrets.read_ledger(spark, ledger).count() == scanned


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, bytes([i % 150]) if i % 3 else None) for i in range(1000)] + [(5000 + i, b"hot") for i in range(500)]
    placed = sharding.shard_documents(spark.createDataFrame(rows, "id long, link binary"), 8).collect()
    slots, homes = {}, {}
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
        homes.setdefault(r.link and bytes(r.link), set()).add(r.shard)
    assert len(placed) == 1500 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    small = [s for link, s in homes.items() if link not in (None, b"hot")]
    assert sum(len(s) == 1 for s in small) >= 0.9 * len(small)


def test_pseudonyms_keep_format_and_links(spark):
    # All personal data is made up for the test.
    text = "pay 4111111111111111 or 4111111111111112, call +1 (555) 123-4567, 2001-02-28 not 2001-02-30, 10.0.0.1 a.b@c.org"
    docs = spark.createDataFrame([(1, text, 0), (2, "again 4111111111111111", 0), (3, None, 0), (4, "", 0)], "doc_id long, text string, found int")
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise(docs, "key").collect()}
    form = lambda whole: re.sub("[0-9]", "9", whole[:text.index("10.0.0.1")])
    assert form(got[1]) == form(text)
    assert "4111111111111112" in got[1] and "2001-02-30" in got[1] and got[1].endswith("@c.org")
    assert "4111111111111111" not in got[1] and "123-4567" not in got[1] and "10.0.0.1 " not in got[1]
    card = got[1].split()[1]
    assert got[2] == f"again {card}" and got[3] is None and got[4] == ""
    digits = [int(c) for c in reversed(card)]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def test_every_notation_of_a_number_has_one_pseudonym(spark):
    # All personal data is made up for the test.
    same = [["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
            ["+1 (415) 555-1234", "+14155551234", "415-555-1234", "415 555 1234", "(415) 555-1234", "1 415 555 1234"],
            ["+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958"], ["+1 (415) 555-1235"], ["5500 0000 0000 0004"]]
    rows = [(i, f"on {number} x") for i, numbers in enumerate(same) for number in numbers]
    docs = spark.createDataFrame(rows, "id long, text string")
    bare = lambda text: re.sub("[^0-9]", "", text)
    for key in ("key", None):
        new = {}
        for (i, old), r in zip(rows, pseudonyms.pseudonymise(docs, key).collect()):
            assert re.sub("[0-9]", "9", r.text) == re.sub("[0-9]", "9", old) and r.text != old
            new.setdefault(i, set()).add(bare(r.text)[-9:])
            assert i in (0, 4) or bare(r.text)[:-7] == bare(old)[:-7]
        assert all(len(found) == 1 for found in new.values()) and len(set.union(*new.values())) == len(same)


def test_items_that_share_an_id_count_once(spark):
    words = " ".join(WORDS[:12])
    docs = spark.createDataFrame([(1, words)], "doc_id long, text string")
    items = spark.createDataFrame([("a", words), ("a", words), ("b", " ".join(WORDS[:11])), (None, None)], "item_id string, text string")
    assert decontamination.item_matches(docs, items).first().item_ids == ["a", "b"]


def test_texts_without_a_path_are_scanned(spark, workdir):
    # The credentials are made up for the test.
    rows = [(None, "token = abcdefghijkl1"), (None, "password: mnopqrstuvwx2"), (None, "plain"), (1, "plain")]
    found = secrets.secret_findings(spark.createDataFrame(rows, "path long, text string"), f"{workdir}/ledger")
    assert sorted(len(r.findings) > 0 for r in found.collect()) == [False, False, True, True]


def test_pseudonyms_of_phone_forms_and_month_first_dates(spark):
    # All personal data is made up for the test.
    phones = ["555 123 4567", "+14155551234", "+44 20 7946 0958", "+33 1 23 45 67 89", "+44 (0)20 7946 0958", "020 7946 0958", "+1 415 555 1234"]
    dates = [f"{m:02}/{d}/1999" for m in range(1, 13) for d in range(13, 29)]
    plain = ["13/31/1999", "123 456 789", "12 34 56", "+12345", "+1234567890123456", "2024 2025 2026"]
    docs = spark.createDataFrame(list(enumerate(phones + dates + plain)), "id long, body string").selectExpr("id", "concat('on ', body, ' 12x') as text")
    got = [r for r in pseudonyms.pseudonymise(docs, "key", kinds="kinds").orderBy("id").collect()]
    new = [r.text[3:-4] for r in got]
    assert [r.kinds for r in got] == [["phone"]] * len(phones) + [["date"]] * len(dates) + [[]] * len(plain)
    assert all(a != b and re.sub("[0-9]", "9", a) == re.sub("[0-9]", "9", b) for a, b in zip(phones, new))
    moved = new[len(phones):-len(plain)]
    assert len(set(moved)) == len(dates) and all(int(d[:2]) <= 12 < int(d[3:5]) for d in moved)
    assert new[-len(plain):] == plain


def test_links_of_embeddings(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 16))
    near = base[:12] + 0.05 * rng.normal(size=(12, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(base)] + [(100 + i, [float(x) for x in v], i % 2) for i, v in enumerate(near)]
    rows += [(200, None, 0), (201, [0.0] * 16, 0), (202, [float("nan")] * 16, 0), (203, rows[0][1], None), (204, [None] + [1.0] * 15, 1)]
    got = {r.id: (r.n_links, r.component) for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == got[100 + i] == (1, i) for i in range(12))
    assert all(got[i] == (0, i) for i in [*range(12, 40), *range(200, 205)])


def test_best_segmentations_and_round_trip():
    letters = {"a": -3.0, "b": -3.0, "ab": -4.0, "aba": -4.5, "▁": -2.0, "▁a": -4.0, "▁ab": -5.5}
    own = pieces.Pieces([(f"<0x{i:02X}>", -20.0) for i in range(256)] + list(letters.items()))

    def every(word):
        if not word:
            yield 0.0, ()
        for j in range(1, len(word) + 1):
            if word[:j] in own.known:
                number, score = own.known[word[:j]]
                for rest, ids in every(word[j:]):
                    yield score + rest, (number, *ids)

    want = sorted(every(b" ababa"), key=lambda s: (-s[0], s[1]))[:3]
    assert [s for s, _ in own.segmentations(b" ababa")] == pytest.approx([s for s, _ in want])
    texts = ["ababa ab", "", None, "  é▁ a", "b" * 500, "ababa"]
    offsets = np.cumsum([0] + [len((t or "").encode()) for t in texts])
    ids, best, others = own.encode(np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8), offsets)
    assert [own.decode(row.values.to_numpy()).decode() for row in ids] == [t or "" for t in texts]
    assert best[5] == pytest.approx(want[0][0]) and others[5][0]["log_prob"] == pytest.approx(want[1][0])


def test_segments_hold_every_positive_score():
    found = toxicity.segments(np.array([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5.0]))
    assert found == [(0, 1, 4.0), (2, 3, 3.0), (4, 11, 7.0)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "id long, text string")
    assert ngram_join.near_duplicate_groups(none).count() == 0
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert sharding.shard_documents(none.select("id", none.text.cast("binary").alias("link")), 4).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "id long, embedding array<float>, label int")).count() == 0
