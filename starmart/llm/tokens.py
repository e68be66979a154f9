"""Texts as token ids: whole texts with an end mark, cut into pieces that fit a sequence."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
#: A mark with an id of its own, the first after the ranks, also where a text spells it out.
END_OF_TEXT = "<|endoftext|>"

PIECES_TYPE = "array<struct<piece int, start long, length long, ids binary>>"
_PIECES_ARROW = pa.list_(
    pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
)

#: How the vocabulary's authors split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def encoder(vocabulary: str | None = None) -> tiktoken.Encoding:
    """The byte-pair encoder of a rank file; by default the one in the folder that TOKENIZER_DIR names."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    marks = {END_OF_TEXT: len(ranks)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=marks)


def encoded(column: pa.Array, vocabulary: str | None = None) -> Iterator[np.ndarray]:
    """The ids of each text and ``END_ID`` as little-endian 32-bit numbers; a null text is empty."""
    encode = encoder(vocabulary).encode
    for text in column:
        ids = encode(text.as_py() or "", allowed_special="all")
        ids.append(END_ID)
        yield np.array(ids, "<u4")


def cuts(length: int, capacity: int) -> list[tuple[int, int]]:
    """Start and end of the pieces of a text: all full but the first, which takes the remainder."""
    first = length % capacity or min(length, capacity)
    edges = [0, *range(first, length + 1, capacity)]
    return list(zip(edges[:-1], edges[1:]))


def pieces(text: str, capacity: int = SEQUENCE_TOKENS, vocabulary: str | None = None) -> Column:
    """Each text's pieces of at most ``capacity`` tokens, their ids as little-endian 32-bit numbers."""

    @F.arrow_udf(PIECES_TYPE)
    def cut(column: pa.Array) -> pa.Array:
        return pa.array(
            [
                [
                    {"piece": n, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                    for n, (a, b) in enumerate(cuts(len(ids), capacity))
                ]
                for ids in encoded(column, vocabulary)
            ],
            _PIECES_ARROW,
        )

    return cut.asNondeterministic()(F.col(text))
