"""Licence families: notices with other words around or inside them, and notices of licences without examples."""

from __future__ import annotations

from starmart.llm import licences
from starmart.sources.tables import read_table

KNOWN = {
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache",
    "This project is released under the MIT License": "mit",
    "Published under the MIT license, see LICENSE": "mit",
    "distributed under the terms of the GNU General Public License version 2": "gpl",
    "you can redistribute it and/or modify\nit under the terms of the GNU Lesser General Public\nLicense as published": "lgpl",
    "under the terms of the GNU Affero General Public License as published by": "agpl",
    "This file is licensed under the BSD 2-Clause License": "bsd",
    "The package is licensed under the Artistic License, Version 2.0": "artistic",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0": "eclipse",
    "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": "boost",
}
#: Notices of licences that the library has no examples of.
OTHERS = [
    "Licensed under the Zope Public License, Version 2.1",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1",
    "Released under the Microsoft Public License",
    "Licensed under the EUPL, Version 1.2",
    "Licensed under the Academic Free License version 3.0",
    "Licensed under the Python Software Foundation License Version 2",
]


def test_families_are_told_apart_and_other_licences_stay_unknown(spark, sf001):
    texts = [*KNOWN, *OTHERS]
    notices = spark.createDataFrame([(-1 - n, text) for n, text in enumerate(texts)], "doc_id long, text string")
    docs = read_table(spark, sf001, "documents").select("doc_id", "text").union(notices)
    rows = licences.licence_notices(docs).where("doc_id < 0").collect()
    confirmed = {texts[-1 - row.doc_id]: row.family for row in rows if row.confirmed}
    assert confirmed == KNOWN
    assert {texts[-1 - row.doc_id] for row in rows if row.family == "unknown"} == set(OTHERS)


def test_long_texts_serve_as_examples_too(spark):
    long = "\n".join(f"plain line {n} about boats and rivers" for n in range(2000))
    docs = spark.createDataFrame([(1, long), (2, "Released under the MIT License"), (3, None), (4, "")], "doc_id long, text string")
    found = licences.licence_notices(docs).collect()
    assert [(row.doc_id, row.family, row.confirmed) for row in found] == [(2, "mit", True)]
    assert licences.licence_notices(docs.limit(0)).count() == 0
