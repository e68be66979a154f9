"""Counts per order of filters against documents filtered one order at a time."""

from __future__ import annotations

import glob
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from starmart.llm import filter_audit

WORDS = [f"word{n}" for n in range(300)]


@pytest.fixture(scope="module")
def documents():
    """Made-up documents: copies within and across sources, odd white space, missing texts and sources."""
    pick = random.Random(4)
    texts = [" ".join(pick.choices(WORDS[: pick.choice([20, 300])], k=pick.randint(30, 90))) for _ in range(25)]
    texts += ["", None, "A" * 3 + " b" * 60, "# " + " ".join(WORDS[:60]), "\x0b".join(WORDS[:60]), "é " * 49 + "x y"]
    rows = [(n, pick.choice(texts), pick.choice(["web", "books", None])) for n in range(200)]
    labels = [(n, pick.choice([0, 1, None]), pick.choice([0, 1])) for n in range(0, 250, 2)]
    return rows, labels


def expected(rows, labels):
    marks = {n: (quality == 1, toxic == 1) for n, quality, toxic in labels}
    seen, judged = set(), []
    for n, text, source in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in seen,
        }
        seen.add(text)
        judged.append((source or "", {f for f, failed in fails.items() if failed}, *marks.get(n, (False, False))))
    out, shapley = {}, Counter()
    for part in {j[0] for j in judged}:
        for order in permutations("ABCDE"):
            left = [j for j in judged if j[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [j for j in left if letter in j[1]]
                failing = [j for j in judged if j[0] == part and letter in j[1]]
                left = [j for j in left if letter not in j[1]]
                alone = sum(j[1] == {letter} for j in failing)
                shapley[part, letter] += len(gone)
                out[part, "".join(order), step] = (
                    len(left), len(gone), len(failing) - len(gone), alone, sum(j[2] for j in gone), sum(j[3] for j in gone)
                )
    return {(*k, *v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_report_matches_filtering_in_every_order(spark, documents, tmp_path, monkeypatch):
    rows, labels = documents
    monkeypatch.setattr(filter_audit, "LEAST_BATCH_BYTES", 1)
    folder = str(tmp_path / "documents")
    # Late files hold smaller ids, so earlier verdicts have to be taken back.
    for start in (150, 100, 50, 0):
        frame = spark.createDataFrame(rows[start : start + 50], "doc_id long, text string, source string")
        frame.selectExpr("*", "'x' as flags", "1 as n").coalesce(1).write.mode("append").parquet(folder)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.order_report(filter_audit.count_failures(spark, folder, marks)).collect()
    assert len(got) == 3 * 600
    assert {tuple(r) for r in got} == expected(rows, labels)


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    rows = [(None, "t", "a"), (5, "t", "a"), (5, "t", "a"), (4, "u", "a")]
    folder = str(tmp_path / "documents")
    spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1).write.parquet(folder)
    folder = glob.glob(f"{folder}/part-*")[0]  # a single file will do
    labels = spark.createDataFrame([(5, 1, 1), (5, 0, 0)], "doc_id long, quality int, toxic int")
    counts = filter_audit.count_failures(spark, folder, labels)
    a, e, marked = filter_audit.FILTERS["A"], filter_audit.COPY, filter_audit.GOOD + filter_audit.TOXIC
    assert {(r.flags, r.n) for r in counts.collect()} == {(a + e, 1), (a + marked, 1), (a + e + marked, 1), (a, 1)}


def test_no_documents_give_no_rows(spark, tmp_path):
    folder = str(tmp_path / "documents")
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(folder)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.order_report(filter_audit.count_failures(spark, folder, labels)).count() == 0
