"""Secret scans over every version of every file, each distinct content read once.

Contents are addressed by their SHA-256.  A ledger table keeps one row per
content and rule version with its findings; only pairs that the ledger lacks
are scanned, and findings reach all paths by a join on the address.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.spans import SPANS_TYPE, Span, covered, find_spans, touches
from starmart.llm.text import free_name
from starmart.sources.tables import Warehouse

RULE_VERSION = "3"
BASE_KINDS = ("assign", "access", "hex")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
#: A private key up to its end line, or without one over its header and the lines of base64 that follow.
_KEY_BLOCK = re.compile(
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----"
    r"|(?:[ \t\r]*\n[ \t]*(?:Proc-Type|DEK-Info):[^\n]*)*(?:[ \t\r]*\n(?=[ \t\r]*\n))?"
    r"(?:[ \t\r]*\n[ \t]*[A-Za-z0-9+/=]+(?=[ \t\r]*(?:\n|\Z)))*)"
)
#: Credentials with a form of their own: key blocks, prefixed tokens, signed tokens, logins inside addresses.
_FORMS = {
    "key_block": _KEY_BLOCK,
    "prefixed": re.compile(r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,})"),
    "signed": re.compile(r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    "login": re.compile(r"://[^\s/:@]+:[^\s/:@]+@"),
}
_ORDER = {kind: n for n, kind in enumerate((*BASE_KINDS, *_FORMS))}
_HINT = (
    r"(?i:passw(?:or)?d|secret|token|api_?key)[\"']? *[:=]|AKIA|[0-9a-f]{32}"
    r"|PRIVATE KEY|gh[opsur]_|xox[abprs]-|sk_live_|eyJ|://[^\s/]+@"
)


def find_secrets(text: str) -> list[Span]:
    """Secrets of one text by start, then kind; a form that meets a plain finding is not reported again.

    A key block is left out only where plain findings cover all of it.
    """
    spans = [Span("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    spans += [Span("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [Span("hex", *m.span()) for m in _HEX.finditer(text)]
    taken = covered(len(text), spans)
    formed = [Span(kind, *m.span(), True) for kind, form in _FORMS.items() for m in form.finditer(text)]
    spans += [
        span
        for span in formed
        if not touches(taken, span.start, span.end)
        or span.kind == "key_block" and taken.find(0, span.start, span.end) >= 0
    ]
    return sorted(spans, key=lambda s: (s.start, _ORDER[s.kind]))


def secrets_in(text: str) -> Column:
    """The secret spans of a text column."""

    @F.arrow_udf(SPANS_TYPE)
    def scan(column: pa.Array) -> pa.Array:
        return find_spans(find_secrets, _HINT, column)

    return scan(F.col(text))


def add_secrets(
    files: DataFrame, ledger: Warehouse, secrets: str, *, text: str = "text", rule_version: str = RULE_VERSION
) -> DataFrame:
    """``files`` without their text, with an array of secret spans in column ``secrets``.

    Contents that ``ledger`` lacks under ``rule_version`` are scanned and added
    to it first.  Rows with the same content share its findings; a null text
    counts as empty.
    """
    blob = free_name(files, "blob")
    address = F.sha2(F.coalesce(F.col(text).cast("binary"), F.lit(b"")), 256)
    contents = files.select(address.alias("blob"), F.col(text).alias("text"))
    if ledger.exists("findings"):
        seen = ledger.load("findings").where(F.col("rule_version") == rule_version)
        contents = contents.join(seen, "blob", "left_anti")
    scanned = contents.dropDuplicates(["blob"]).select(
        "blob", F.lit(rule_version).alias("rule_version"), secrets_in("text").alias("spans")
    )
    ledger.append(scanned, "findings")
    found = (
        ledger.load("findings")
        .where((F.col("rule_version") == rule_version) & (F.size("spans") > 0))
        .dropDuplicates(["blob"])
        .select(F.col("blob").alias(blob), F.col("spans").alias(secrets))
    )
    return (
        files.withColumn(blob, address)
        .drop(text)
        .join(found, blob, "left")
        .withColumn(secrets, F.coalesce(secrets, F.array().cast(SPANS_TYPE)))
        .drop(blob)
    )
