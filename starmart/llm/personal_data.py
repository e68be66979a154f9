"""Personal data in texts: addresses, cards and phone numbers.

Plain patterns find the common forms.  A trained segment model reads what is
left of the runs of numbers around them and adds numbers in other forms.  Bank
account numbers are known by their check digits and found whole.  The time for
a text grows with its length alone, whatever it holds.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.segment_model import MAX_DIGITS, MIN_DIGITS, Weights, best_cut, luhn, stretches, trained
from starmart.llm.spans import SPANS_TYPE, Span, covered, find_spans, touches

KINDS = ("email", "ip", "card", "phone")
#: Kinds that only the method adds.
ADDED_KINDS = ("account",)

_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_MAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_TOKEN = re.compile(r"\S+")
#: White space as in ``_TOKEN``, for patterns that know only its ASCII part.
_SPACE = r"\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
#: An at sign, seven characters of a number as every plain form has, the start of an account, or
#: the digits of a segment: in one token or in neighbouring ones, whatever else these hold.
_HINT = (
    r"@|[0-9][-+ ().0-9/]{6}|[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"
    rf"|[0-9](?:[^0-9{_SPACE}]*[{_SPACE}]*[^0-9{_SPACE}]*[0-9]){{{MIN_DIGITS - 1}}}"
)


def _digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_octet(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def _emails(text: str) -> Iterator[Span]:
    """Addresses, searched outwards from each at sign: a mailbox reaches back to the last address at most."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        mailbox = len(before) - len(before.rstrip(_MAILBOX))
        host = _MAIL_HOST.match(text, at) if mailbox else None
        free = host.end() if host else at + 1
        if host:
            yield Span("email", at - mailbox, free)
        at = text.find("@", free)


def _accounts(text: str) -> Iterator[Span]:
    """International bank account numbers, in one piece or in groups of four, whose check digits are right."""
    for m in _ACCOUNT.finditer(text):
        end = m.end()
        while end > m.start():  # words in capitals behind the number go until it is right
            number = text[m.start() : end].replace(" ", "")
            if 15 <= len(number) <= 34 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1:
                yield Span("account", m.start(), end, True)
                break
            end = text.rfind(" ", m.start(), end)


def plain_spans(text: str) -> list[Span]:
    """Spans of the common forms, by kind and start; each kind is searched on its own."""
    found = list(_emails(text))
    found += [Span("ip", *m.span()) for m in _IP.finditer(text) if all(map(_is_octet, m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", *m.span()))
    return found + [Span("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


def _runs(text: str, taken: bytearray) -> Iterator[list[tuple[int, int]]]:
    """Places of neighbouring free tokens with digits, without the punctuation behind them.

    Tokens with more digits than any personal number end a run.
    """
    run: list[tuple[int, int]] = []
    for token in _TOKEN.finditer(text):
        word = token[0].rstrip(".,;:!?")
        place = token.start(), token.start() + len(word)
        if 0 < len(_digits(word)) <= MAX_DIGITS and not touches(taken, *place):
            run.append(place)
        if run and (run[-1][0] != token.start() or len(word) < len(token[0])):
            yield run
            run = []
    if run:
        yield run


def find_personal_data(text: str, weights: Weights) -> list[Span]:
    """All spans by kind as in ``KINDS`` and ``ADDED_KINDS``, then start.

    The model's spans never touch the others.  An account can hold digits that
    a plain form found too.
    """
    spans = plain_spans(text) + list(_accounts(text))
    taken = covered(len(text), spans)
    added: list[Span] = []
    for run in _runs(text, taken):
        tokens = [text[a:b] for a, b in run]
        for first, stop in stretches(tokens):
            for a, b, kind in best_cut(tokens[first:stop], weights):
                start, end = run[first + a][0], run[first + b - 1][1]
                if len(_digits(text[start:end])) >= MIN_DIGITS:
                    added.append(Span(kind, start, end, True))
    order = (*KINDS, *ADDED_KINDS)
    return sorted(spans + added, key=lambda s: (order.index(s.kind), s.start))


def personal_data_in(text: str) -> Column:
    """The spans of personal data of a text column; a null text has none."""
    weights = trained()

    @F.arrow_udf(SPANS_TYPE)
    def find(column: pa.Array) -> pa.Array:
        return find_spans(lambda t: find_personal_data(t, weights), _HINT, column)

    return find.asNondeterministic()(F.col(text))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets, and ``n_chars`` to match.

    Spans that overlap are replaced together under the kind of the first.
    """
    weights = trained()

    def masked(text: str) -> str:
        parts, at = [], 0
        for kind, start, end, _ in sorted(find_personal_data(text, weights), key=lambda s: (s.start, -s.end)):
            if start >= at:
                parts += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        return "".join(parts) + text[at:]

    @F.arrow_udf("string")
    def mask(column: pa.Array) -> pa.Array:
        likely = pc.match_substring_regex(column, _HINT).to_pylist()
        return pa.array([masked(t.as_py()) if wanted else t.as_py() for t, wanted in zip(column, likely)], pa.string())

    changed = docs.withColumn("text", mask.asNondeterministic()(F.col("text")))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed
