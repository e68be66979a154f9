"""A semi-Markov conditional random field over runs of tokens with digits.

A run is cut into segments, each a personal number of some kind or none.  The
score of a cut adds what whole segments look like and which kinds follow each
other, and dynamic programming finds the best cut with its kinds at once.
Segments have at most ``MAX_TOKENS`` tokens.  The model is trained on made-up
numbers in the forms that people write.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np

KINDS = ("none", "phone", "card", "ip")
MAX_TOKENS = 5
#: Digits of the personal numbers that are looked for.
MIN_DIGITS, MAX_DIGITS = 9, 19
EXAMPLES = 600
EPOCHS = 8

Weights = dict[str, np.ndarray]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def features(segment: str, tokens: int) -> list[str]:
    """What a whole segment looks like: groups of digits, separators, and the checks that its number passes."""
    groups = re.findall(r"[0-9]+", segment)
    digits = "".join(groups)
    marks = "".join(sorted(set(re.sub(r"[0-9A-Za-z]", "", segment))))
    found = [
        "any",
        f"tokens={tokens}",
        f"groups={'-'.join(str(len(g)) for g in groups[:8])}",
        f"marks={marks}",
        f"digits={len(digits)}",
    ]
    if re.search("[A-Za-z]", segment):
        found.append("letters")
    if 13 <= len(digits) <= 19:
        found.append(f"luhn={luhn(digits)}")
    if groups and all(len(g) == 4 and "1000" <= g < "2100" for g in groups):
        found.append("years")
    if len(groups) == 4 and marks == ".":
        found.append(f"octets={all(int(g) < 256 for g in groups)}")
    return found


def _segments(tokens: list[str]) -> dict[tuple[int, int], list[str]]:
    """Features of every segment by its first token and the one after its last."""
    return {
        (a, b): features(" ".join(tokens[a:b]), b - a)
        for a in range(len(tokens))
        for b in range(a + 1, min(len(tokens), a + MAX_TOKENS) + 1)
    }


def _score(names: list[str], tokens: int, weights: Weights) -> np.ndarray:
    """Scores of one segment for each kind: cards have a right check digit, and years are of no kind."""
    score = np.sum([weights[n] for n in names if n in weights] or [np.zeros(len(KINDS))], axis=0)
    if tokens > 1:
        score[0] = -np.inf  # tokens of no kind stand alone
    if "luhn=True" not in names:
        score[KINDS.index("card")] = -np.inf
    if "years" in names:
        score[1:] = -np.inf
    return score


def _scores(segments: dict[tuple[int, int], list[str]], weights: Weights) -> dict[tuple[int, int], np.ndarray]:
    return {(a, b): _score(names, b - a, weights) for (a, b), names in segments.items()}


def _follow(weights: Weights) -> np.ndarray:
    """Scores of each kind (column) after each kind (row)."""
    return np.array([weights.get(f"after={kind}", np.zeros(len(KINDS))) for kind in KINDS])


def _digits_before(tokens: list[str]) -> np.ndarray:
    """How many digits stand before each token, and in all."""
    return np.cumsum([0, *(len(re.sub("[^0-9]+", "", token)) for token in tokens)])


def stretches(tokens: list[str]) -> list[tuple[int, int]]:
    """The parts of a run that segments with enough digits can cover; tokens between them are of no kind."""
    digits = _digits_before(tokens)
    change = np.zeros(len(tokens) + 1, np.int64)
    for size in range(1, min(MAX_TOKENS, len(tokens)) + 1):
        count = digits[size:] - digits[:-size]
        first = np.flatnonzero((count >= MIN_DIGITS) & (count <= MAX_DIGITS))
        change[first] += 1
        change[first + size] -= 1
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(change) > 0))))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def best_cut(tokens: list[str], weights: Weights) -> list[tuple[int, int, str]]:
    """The best segments of a run as (first token, token after the last, kind), without those of no kind.

    Segments of several tokens have as many digits as a personal number.
    """
    follow, digits = _follow(weights), _digits_before(tokens).tolist()
    best = np.full((len(tokens) + 1, len(KINDS)), -np.inf)
    best[0, 0] = 0
    back = np.zeros((len(tokens) + 1, len(KINDS), 2), np.int64)  # first token of the last segment, and the kind before it
    for b in range(1, len(tokens) + 1):
        for a in range(max(0, b - MAX_TOKENS), b):
            if b - a > 1 and not MIN_DIGITS <= digits[b] - digits[a] <= MAX_DIGITS:
                continue
            reach = best[a][:, None] + follow
            total = reach.max(axis=0) + _score(features(" ".join(tokens[a:b]), b - a), b - a, weights)
            for kind in np.flatnonzero(total > best[b]):
                best[b, kind] = total[kind]
                back[b, kind] = a, reach[:, kind].argmax()
    found, at, kind = [], len(tokens), int(best[-1].argmax())
    while at:
        a, before = back[at, kind].tolist()
        if kind:
            found.append((a, at, KINDS[kind]))
        at, kind = a, before
    return found[::-1]


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = np.maximum(values.max(axis=axis, keepdims=True), -1e300)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis) + 1e-300)


def _gradient(tokens: list[str], truth: list[tuple[int, int, int]], weights: Weights) -> Weights:
    """Features of the true cut minus those expected under the model, for one run."""
    n, segments = len(tokens), _segments(tokens)
    scores, follow = _scores(segments, weights), _follow(weights)
    ahead, behind = np.full((n + 1, len(KINDS)), -np.inf), np.full((n + 1, len(KINDS)), -np.inf)
    ahead[0, 0], behind[n] = 0, 0
    for b in range(1, n + 1):
        parts = [_log_sum(ahead[a][:, None] + follow, 0) + scores[a, b] for a in range(max(0, b - MAX_TOKENS), b)]
        ahead[b] = _log_sum(np.array(parts), 0)
    for a in range(n - 1, -1, -1):
        parts = [follow + (scores[a, b] + behind[b])[None, :] for b in range(a + 1, min(n, a + MAX_TOKENS) + 1)]
        behind[a] = _log_sum(np.concatenate(parts, axis=1), 1)
    whole = _log_sum(ahead[n], 0)
    change: Weights = defaultdict(lambda: np.zeros(len(KINDS)))
    for (a, b), names in segments.items():
        share = np.exp(ahead[a][:, None] + follow + (scores[a, b] + behind[b])[None, :] - whole)
        for name in names:
            change[name] -= share.sum(axis=0)
        for kind, row in zip(KINDS, share):
            change[f"after={kind}"] -= row
    before = 0
    for a, b, kind in truth:
        for name in segments[a, b]:
            change[name][kind] += 1
        change[f"after={KINDS[before]}"][kind] += 1
        before = kind
    return change


def made_up_run(draw: random.Random) -> tuple[list[str], list[tuple[int, int, int]]]:
    """A made-up run of one to three numbers and its true segments."""

    def some(count: int) -> str:
        return "".join(draw.choice("0123456789") for _ in range(count))

    def card() -> str:
        body = draw.choice("3456") + some(14)
        return next(body + d for d in "0123456789" if luhn(body + d))

    def phone() -> str:
        a, b, c = str(draw.randint(200, 999)), some(3), some(4)
        plain = draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a}.{b}.{c}", f"({a}) {b} {c}"])
        return draw.choice(["", "", "1 ", "+1 ", "+44 ", "001 "]) + plain

    def grouped() -> str:
        number, mark = card(), draw.choice(["", " ", "-", ".", "/"])
        return mark.join(number[i : i + 4] for i in range(0, 16, 4))

    others = [
        lambda: str(draw.randint(0, 2100)),
        lambda: f"{draw.randint(1, 31)}.{draw.randint(1, 12)}.{draw.randint(1900, 2050)}",
        lambda: f"{draw.randint(1900, 2050)}-{draw.randint(10, 12)}-{draw.randint(10, 31)}",
        lambda: f"{draw.randint(0, 20)}.{draw.randint(0, 20)}",
        lambda: f"{draw.randint(0, 20)}.{draw.randint(0, 20)}.{draw.randint(0, 20)}",
        lambda: f"{draw.randint(1, 999)},{some(3)}.{some(2)}",
        lambda: f"{draw.randint(10, 23)}:{draw.randint(10, 59)}",
        lambda: some(draw.randint(5, 19)),
        lambda: f"978-{some(1)}-{some(4)}-{some(4)}-{some(1)}",
        lambda: draw.choice("ABCXYZ") + some(draw.randint(2, 9)),
        lambda: f"{some(2)}-{some(2)}",
    ]
    tokens: list[str] = []
    truth = []
    for _ in range(draw.randint(1, 3)):
        kind = draw.choice([0, 0, 1, 2, 3])
        number = [
            draw.choice(others),
            phone,
            grouped,
            lambda: ".".join(str(draw.randint(0, 255)) for _ in range(4)),
        ][kind]().split()
        truth.append((len(tokens), len(tokens) + len(number), kind))
        tokens += number
    return tokens, truth


@lru_cache(maxsize=1)
def trained(seed: int = 1) -> Weights:
    """Weights after gradient steps whose size shrinks with each feature's past changes; the same for a seed."""
    draw = random.Random(seed)
    examples = [made_up_run(draw) for _ in range(EXAMPLES)]
    weights: Weights = {}
    past: Weights = {}
    for _ in range(EPOCHS):
        for tokens, truth in examples:
            for name, change in _gradient(tokens, truth, weights).items():
                past[name] = past.get(name, 1e-6) + change**2
                weights[name] = 0.999 * weights.get(name, np.zeros(len(KINDS))) + 0.3 * change / np.sqrt(past[name])
    return weights
