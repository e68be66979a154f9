"""Near copies against all pairs compared one by one."""

from __future__ import annotations

import random
import re

from starmart.llm import near_copies

WORDS = [f"w{n}" for n in range(400)]


def shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    if len(words) < 5:
        return frozenset([tuple(words)]) if words else frozenset()
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def expected(rows):
    """(class, number of linked texts) of each doc_id, by comparing every pair of sets."""
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    linked = {
        a: [b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])] for a in sets
    }
    found = {}
    for start in sorted(sets):
        if start in found:
            continue
        reached, todo = {start}, [start]
        while todo:
            new = set(linked[todo.pop()]) - reached
            reached |= new
            todo += new
        found |= {doc_id: start for doc_id in reached}
    return {a: (found[a], len({sets[b] for b in linked[a]} - {sets[a]})) for a in sets}


def made_up_docs():
    """Made-up texts: a large group of near copies, exact copies, a shared passage, short and missing texts."""
    draw = random.Random(5)
    base = draw.choices(WORDS, k=120)
    rows = []
    for n in range(60):
        copy = list(base)
        copy[draw.randrange(120)] = f"changed{n}"
        rows.append((n, " ".join(copy)))
    passage = " ".join(draw.choices(WORDS, k=30))
    rows += [(100 + n, passage + " " + " ".join(draw.choices(WORDS, k=100))) for n in range(20)]
    rows += [(200, rows[70][1]), (201, rows[70][1].upper()), (202, "two words"), (203, "Two words!"), (204, "other")]
    return rows + [(300, None), (301, ""), (302, "\n .")]


def test_classes_and_links_match_all_pairs(spark):
    rows = made_up_docs()
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == expected(rows)


def test_split_nodes_and_blocks_keep_classes_and_reach_the_target_recall(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BUCKET_SETS", 4)
    monkeypatch.setattr(near_copies, "BLOCK_SETS", 7)
    rows = made_up_docs()
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    truth = expected(rows)
    assert {r.doc_id: r.class_id for r in found} == {doc_id: class_id for doc_id, (class_id, _) in truth.items()}
    assert all(r.n_links <= truth[r.doc_id][1] for r in found)
    assert sum(r.n_links for r in found) >= near_copies.TARGET_RECALL * sum(links for _, links in truth.values())


def test_one_document_of_each_class_stays_with_its_columns(spark):
    rows = [(1, "a b c d e f", 5), (1, "a b c d e f", 5), (2, "a b c d e f", 6), (3, None, 7), (None, "a b c d e f", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, links long")
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)
    assert near_copies.drop_near_copies(docs.limit(0)).count() == 0
