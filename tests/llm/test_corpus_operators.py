"""Operators on documents against plain versions, with missing, empty, repeated and very long texts."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from starmart.llm import (
    contamination,
    jobs,
    language,
    length_packing,
    licences,
    personal_data,
    quality,
    repeats,
    secret_scan,
    segment_model,
    token_blocks,
    tokens,
)
from starmart.llm.spans import find_spans
from starmart.sources.tables import Warehouse, read_table, scratch

WORDS = ["the", "house", "stands", "near", "a", "river", "and", "old", "trees", "where", "birds", "sing", "été", "日本"]


def prose(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents, with extra columns whose names the operators use themselves."""
    rows = [(n, prose(n, 30 + 7 * n), n, "x") for n in range(30)]
    rows += [(30, prose(3, 51), 0, "x"), (31, None, 0, "x"), (32, "", 0, None), (33, prose(33, 20_000), 0, "x")]
    rows += [(34, "\n\n a\tb \x85   <|endoftext|> 😀 's 12\r\n", 0, "x"), (5, prose(5, 65), 5, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, length long, verdict string")


def test_token_ids_equal_those_of_the_reference_tokenizer(sf01, spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    draw = random.Random(2)
    odd = ["".join(draw.choices("a B9'\n\t\r\x1c\x85  é日😀<|>", k=40)) for _ in range(500)]
    odd += [f"{a[:9]}<|endoftext|>{b[:9]}<|endoftext|>" for a, b in zip(odd, odd[1:])]
    texts = odd + [r.text for r in read_table(spark, sf01, "documents").select("text").limit(200).collect()]
    expected = [e.ids + [tokens.END_ID] for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in tokens.encoded(pa.array(texts))] == expected


def test_planned_places_have_no_gaps_and_lose_nothing(docs):
    pieces = length_packing.document_pieces(docs).toPandas()
    placed = length_packing.pack(length_packing.document_pieces(docs)).toPandas()
    assert sorted(map(zlib.crc32, placed.ids)) == sorted(map(zlib.crc32, pieces.ids))
    for _, sequence in placed.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= tokens.SEQUENCE_TOKENS
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // tokens.SEQUENCE_TOKENS) + 1
    assert length_packing.pack(length_packing.document_pieces(docs.limit(0))).count() == 0


def test_blocks_give_back_every_text(docs):
    texts: dict = {}
    for block in token_blocks.token_blocks(docs, window=50).collect():
        ids, positions = (np.frombuffer(b, "<u4") for b in (block.input_ids, block.position_ids))
        ends = np.frombuffer(block.segment_ends, "<u4")
        for doc_id, start, a, b in zip(block.doc_ids, block.starts, ends[:-1], ends[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            texts.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    encode = tokens.encoder().encode
    for row in docs.collect():
        whole = sum((texts[row.doc_id][s] for s in sorted(texts[row.doc_id])), [])
        assert whole == encode(row.text or "", allowed_special="all") + [tokens.END_ID]


def test_repeated_strings_go_from_later_documents(docs):
    first: dict = {}
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    for doc_id, text in rows:
        for i in range(len(text) - 49):
            first[text[i : i + 50]] = min(doc_id, first.get(text[i : i + 50], doc_id))
    expected = []
    for doc_id, text in rows:
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < doc_id:
                gone[i : i + 50] = b"\1" * 50
        expected.append((doc_id, len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g)))
    found = repeats.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "kept").collect()
    assert sorted((*r[:3], bytes(r.kept)) for r in found) == sorted(expected)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_items_are_found_inside_long_texts_only_where_they_are(spark, docs):
    item = "seven green boats left the quiet harbour before anyone had noticed the change of wind"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (1, item)], "item_id long, text string")
    held = spark.createDataFrame([(90, prose(1, 9000) + " " + item.upper() + ", " + prose(2, 9000))], "doc_id long, text string")
    found = contamination.add_matches(held.unionByName(docs.select("doc_id", "text")), items, "m")
    assert [(r.doc_id, [m.item_id for m in r.m]) for r in found.where("size(m) > 0").collect()] == [(90, [1, 1])]
    assert contamination.drop_contaminated(docs, items).columns == docs.columns
    assert contamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()


def test_unseen_contents_alone_are_scanned_and_reach_all_paths(spark):
    # Made-up credentials.
    rows = [(1, 'é password = "abcdefgh12"'), (2, 'é password = "abcdefgh12"'), (3, None), (4, "ſecret: abcdefgh12"), (5, "a" * 40)]
    files = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = scratch(spark, "ledger")
    for expected_rows in (4, 4):
        found = {r.doc_id: [tuple(s)[:3] for s in r.s] for r in secret_scan.add_secrets(files, ledger, "s").collect()}
        assert found == {1: [("assign", 2, 24)], 2: [("assign", 2, 24)], 3: [], 4: [], 5: [("hex", 0, 40)]}
        assert ledger.load("findings").count() == expected_rows
    secret_scan.add_secrets(files, ledger, "s", rule_version="next")
    assert ledger.load("findings").groupBy("rule_version").count().count() == 2
    assert ledger.load("findings").count() == 8


def test_key_blocks_cover_the_key():
    # Made-up keys.
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    body = "\n".join(["MIIEabcd+/" * 6, "0123456789abcdef" * 3, "Qx9="])
    header = "\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n"
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{body}", f"{begin}{header}\n{body}", f"{begin}{header}\n{body}\n{end}"]
    for key in keys:
        for before in ("a ", "secret: "):
            text = f"{before}{key}\nand more words"
            found = [text[s.start : s.end] for s in secret_scan.find_secrets(text) if s.kind == "key_block"]
            assert found == [key]


def test_segment_model_cuts_held_out_runs():
    draw, weights = random.Random(77), segment_model.trained()
    runs = [segment_model.made_up_run(draw) for _ in range(300)]
    right = [
        segment_model.best_cut(run, weights) == [(a, b, segment_model.KINDS[k]) for a, b, k in truth if k]
        for run, truth in runs
    ]
    assert np.mean(right) > 0.97


def test_personal_data_is_masked_and_other_columns_stay(spark):
    # Made-up numbers and addresses.
    rows = [(1, "é mail a.b@c.example.org or (724) 555-7058 now", 0), (2, None, 3), (3, "Version 2.0 of 2021", 0), (4, "", 9)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert sorted(map(tuple, masked.collect())) == [
        (1, "é mail <email> or <phone> now", 29), (2, None, None), (3, "Version 2.0 of 2021", 19), (4, "", 0)
    ]


def test_numbers_grouped_by_any_white_space_are_masked(spark):
    # Made-up card numbers and strings.
    gaps = ["\u00a0", "\t", "\n", "\u2009", "  ", "\x1c"]
    rows = [(n, f"card {gap.join(['4539', '1488', '0343', '6467'])} end") for n, gap in enumerate(gaps)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.text for r in masked.collect()} == {"card <card> end"}
    draw, weights = random.Random(4), segment_model.trained()
    texts = ["".join(draw.choices("0123456789" * 3 + "a-/.(é\u00a0\t\n\u3000\x85 ", k=24)) for _ in range(1000)]
    found = [[s._asdict() for s in personal_data.find_personal_data(text, weights)] for text in texts]
    assert any(found) and find_spans(lambda t: personal_data.find_personal_data(t, weights), personal_data._HINT, pa.array(texts)).to_pylist() == found


def test_every_number_of_a_long_table_is_found():
    # A made-up table of phone numbers.
    rows = [f"{1000 + n} (724) 555-{7000 + n}" for n in range(300)]
    text = "\n".join(rows)
    found = personal_data.find_personal_data(text, segment_model.trained())
    assert [text[s.start : s.end] for s in found if s.kind == "phone"] == [row[5:] for row in rows]


def test_quality_measures_match_a_plain_count_and_junk_goes(spark, sf01, docs):
    texts = [r.text for r in docs.collect()] + ["a b\na b\n\n \n \na b", "x $# \x0b y\x1fz"]
    found = quality.measures(pa.array(texts, pa.string()))
    for n, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert found["n_words"][n] == len(words)
        assert found["word_chars"][n] == sum(map(len, words))
        assert found["n_dup_lines"][n] == len(lines) - len(set(lines))
    documents, labels = read_table(spark, sf01, "documents"), read_table(spark, sf01, "labels")
    judged = quality.add_verdicts(documents, labels, "v").join(labels, "doc_id").select("quality", "v.kept").toPandas()
    assert (judged.kept == (judged.quality == 1)).mean() > 0.9
    assert quality.drop_rejected(docs, labels.limit(0)).columns == docs.columns


def test_notices_are_confirmed_and_prose_is_not(spark, docs):
    rows = [(50, "first\n\nReleased under the MIT License."), (51, "he lost his driving licence and had to pay a fee")]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = licences.licence_notices(texts).where("confirmed").collect()
    assert [(r.doc_id, r.paragraph, r.family) for r in found] == [(50, 2, "mit")]


def test_wrapped_notices_are_confirmed(spark, docs):
    lines = [
        "This program is free software: you can redistribute it and/or modify",
        "it under the terms of the GNU General Public License as published by",
        "the Free Software Foundation, either version 3 of the License, or",
    ]
    narrow = "Permission is hereby\ngranted, free of\ncharge, to any person\nobtaining a copy of\nthis software"
    rows = [(50, "first\n\n" + "\n".join(lines)), (51, "/*\n * " + "\n * ".join(lines) + "\n */"), (52, narrow)]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    found = licences.licence_notices(texts).where("confirmed").collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(50, 2, "gpl"), (51, 1, "gpl"), (52, 0, "mit")]


def test_a_second_run_of_the_secrets_job_scans_nothing(spark, sf001):
    first = jobs.secret_findings(spark, sf001).collect()
    ledger = Warehouse.for_source(spark, sf001).child("secret_scans")
    scanned = ledger.load("findings").count()
    assert sorted(jobs.secret_findings(spark, sf001).collect()) == sorted(first)
    assert ledger.load("findings").count() == scanned > 0


def test_a_host_with_one_page_adds_nothing_to_its_own_evidence(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    french = documents.where("lang = 'fr'").select("text").first().text
    rows = [(1, "https://a.example/", f"<html lang='fil'>{french}</html>"), (2, "https://b.example/", "<html lang=fr-CA>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in language.page_languages(pages, documents).collect()}
    assert (found[1].declared_lang, found[1].lang) == ("fil", "fr")
    assert (found[2].declared_lang, found[2].lang) == ("fr", "fr")
    alone = language.page_languages(pages.where("page_id = 2"), documents).first()
    assert alone.probability == pytest.approx(language.DECLARED_RIGHT)


def test_page_languages_on_held_out_pages(spark, sf01):
    pages, documents = read_table(spark, sf01, "pages"), read_table(spark, sf01, "documents")
    found = language.page_languages(pages.selectExpr("page_id", "url", "regexp_replace(html, ' lang=', ' x=') AS html"), documents)
    declared = language.page_languages(pages, documents).select("page_id", "declared_lang")
    both = found.drop("declared_lang").join(declared, "page_id").toPandas()
    assert (both.lang == both.declared_lang).mean() > 0.97
    empty = spark.createDataFrame([(1, None, None)], "page_id long, url string, html string")
    assert language.page_languages(empty, documents).count() == 1
    assert language.page_languages(pages, documents.limit(0)).where("lang IS NOT NULL").count() == 0
