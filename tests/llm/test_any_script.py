"""Benchmark items and near copies in any script, with signs around them, and items of a few words."""

from __future__ import annotations

import pytest

from starmart.llm import contamination, near_copies

ITEMS = {
    1: "水の沸点は摂氏何度ですか",
    2: "世界上最长的河流是哪一条河",
    3: "Blue whale",
    4: "Which metal melts at the lowest temperature of all?",
    5: "ธาตุใดเบาที่สุด",
    6: "—…—",
}


@pytest.mark.parametrize(
    "text, found",
    [
        ("今日の問題：水の沸点は摂氏何度ですか？答えは百度です。", [1]),
        ("地理课上老师问，世界上最长的河流是哪一条河？没有人知道。", [2]),
        ("They saw a “blue whale”—twice.", [3]),
        ("A blueish whale is not what was meant, nor is a whale blue.", []),
        ("He asked—“which metal melts at the lowest temperature of all”—and left.", [4]),
        ("คำถาม ธาตุใดเบาที่สุด ตอบ", [5]),
        ("世界上有很多河流，最长的一条在哪里没有人知道。", []),
    ],
)
def test_items_are_found_in_any_script(spark, text, found):
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame(list(ITEMS.items()), "item_id long, text string")
    rows = contamination.add_matches(docs, items, "m").orderBy("doc_id").collect()
    assert [[m.item_id for m in r.m] for r in rows] == [found, []]


def test_near_copies_without_blanks_are_linked(spark):
    first = "春天来了公园里的花都开了孩子们在草地上奔跑老人们坐在长椅上聊天远处传来鸟儿的歌声微风吹过湖面泛起层层波纹"
    other = "昨天晚上我们一起去看了一部新的电影故事讲的是一位医生在山村里工作的经历大家都很感动回家的路上一直在讨论"
    rows = [(1, first + "很美"), (2, first + "真好"), (3, other)]
    found = near_copies.near_copy_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    classes = {r.doc_id: r.class_id for r in found}
    assert classes[1] == classes[2] != classes[3]
