"""The filter audit against walking through every order of the filters."""

import itertools
import re
from collections import Counter

import numpy as np
import pytest

from compare import diff, rows_of_spark
from estatekit.llm import filter_audit

DOCS = "doc_id bigint, text string, source string, part string"
LABELS = "doc_id bigint, quality int, toxic int"
WORDS = " ".join(f"w{i}" for i in range(200))


def _fails(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    checks = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
              "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text))}
    return {name for name, failed in checks.items() if failed}


def _expected(docs, labels):
    good, toxic = ({r[0] for r in labels if r[i] == 1} for i in (1, 2))
    found = []
    for part in {r[2] or "" for r in docs}:
        rows = []
        for doc_id, text, source, _ in docs:
            copy = any(d is not None and doc_id is not None and d < doc_id and (t or "") == (text or "") for d, t, _, _ in docs)
            if (source or "") == part:
                rows.append((_fails(text or "") | ({"E"} if copy else set()), doc_id in good, doc_id in toxic))
        removed_by, steps = Counter(), []
        for order in itertools.permutations("ABCDE"):
            left = rows
            for i, name in enumerate(order):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                removed_by[name] += len(gone)
                steps.append((name, part, "".join(order), i + 1, len(left), len(gone), sum(name in r[0] for r in rows) - len(gone),
                              sum(r[0] == {name} for r in rows), sum(r[1] for r in gone), sum(r[2] for r in gone)))
        found += [(*step, removed_by[name]) for name, *step in steps]
    return found


# Texts made up for the test: nulls, copies across parts, repeated rows, capitals in accented text.
CASES = [
    (1, WORDS, "a", "x"), (2, WORDS, "b", "x"), (2, WORDS, "b", "x"), (3, WORDS, "a", None), (None, WORDS, "a", None),
    (4, None, None, None), (5, "", "a", None), (6, "É" * 49 + "A", "b", None), (7, "É" * 48 + "AB", "b", None),
    (8, "same " * 250, "a", None), (9, WORDS + " $", "", None), (10, WORDS + "\x0b\x1c ", "b", None)]
MARKS = [(1, 1, 0), (2, 1, 1), (4, None, 1), (8, 0, 1), (8, 1, None), (99, 1, 1)]


@pytest.mark.parametrize("rows", [CASES, CASES[:1], []])
def test_report_equals_every_order_walked(spark, rows):
    report = filter_audit.order_report(filter_audit.subset_survivors(
        spark.createDataFrame(rows, DOCS), spark.createDataFrame(MARKS, LABELS)))
    assert diff(rows_of_spark(report, report.columns), _expected(rows, MARKS)) is None


def test_positional_counts_equal_plain_sums():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 100, 1001):
        words, copies = rng.integers(0, 1 << 32, n, dtype=np.uint32), rng.integers(1, 1 << 40, n)
        bits = (words[:, None] >> np.arange(32, dtype=np.uint32)) & 1
        assert filter_audit.positional_counts(words, copies).tolist() == (bits.astype(np.int64) * copies[:, None]).sum(0).tolist()


def test_registered_form_on_bundled_tables(spark, data_root):
    docs = [(*r, None) for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", "source")
            .where("doc_id % 5 = 0").collect()]
    labels = [tuple(r) for r in spark.read.parquet(f"{data_root}/odd/labels.parquet").select("doc_id", "quality", "toxic").collect()]
    report = filter_audit.order_report(filter_audit.subset_survivors(
        spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)))
    assert diff(rows_of_spark(report, report.columns), _expected(docs, labels)) is None
    whole = filter_audit.document_filter_audit(spark, f"{data_root}/odd")
    assert whole.columns == report.columns and whole.count() % 600 == 0
