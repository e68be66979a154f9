"""Personal data in odd, long and random texts.  All numbers, addresses and accounts here are made up."""

from __future__ import annotations

import random
import re
import time

import pytest

from starmart.llm import personal_data, segment_model

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind: str, found: str) -> bool:
    """Whether a match of a kind's pattern is one of that kind."""
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d // 10 + d % 10 for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find(text: str) -> list[tuple[str, str]]:
    found = personal_data.find_personal_data(text, segment_model.trained())
    return [(span.kind, text[span.start : span.end]) for span in found]


@pytest.mark.parametrize("letters", ["ab.@-+%é ", "0129..  -", "0123456789-  ", "+01234567 ().-", "a@1.+ -("])
def test_plain_spans_are_the_matches_of_their_patterns(letters):
    draw = random.Random(letters)
    for _ in range(4000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 45)))
        expected = [
            (kind, *match.span())
            for kind, pattern in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if counts(kind, match[0])
        ]
        assert [span[:3] for span in personal_data.plain_spans(text)] == expected


def test_years_and_wrong_check_digits_stay():
    years = " ".join(map(str, range(1900, 2026)))
    for text in ("between 1914 1918 1939 1945 wars", years, "part 4539 1488 0343 6468 of the list"):
        assert find(text) == []
    assert find("4539/1488/0343/6467") == [("card", "4539/1488/0343/6467")]


def test_accounts_are_found_whole():
    assert find("pay DE89 3704 0044 0532 0130 00 NOW") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert find("GB82WEST12345698765432.") == [("account", "GB82WEST12345698765432")]
    assert "account" not in dict(find("DE88 3704 0044 0532 0130 00"))


@pytest.mark.parametrize("text", ["7" * 10**6, "a" * 10**6 + " x@y.example", "a@" * 500_000, "@" * 10**6, "1." * 500_000])
def test_a_million_characters_take_about_a_second(text):
    weights = segment_model.trained()
    start = time.process_time()
    personal_data.find_personal_data(text, weights)
    assert time.process_time() - start < 3
