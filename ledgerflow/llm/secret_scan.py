"""Secrets in texts: pattern matches, and spans confirmed by their structure."""

from __future__ import annotations

import base64
import binascii
import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, share_code

ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
# Runs of hex digits shorter than this are no finding, so they need not match at all.
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED, MIN_ACCESS_KEY = 6, 20

TOKEN = re.compile(r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
ARMOURED = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----((?:[^-]++|-(?!----))++)-----END \1-----")
# Header lines may stand before the base64 of an armoured key; a line that starts with a space goes on.
HEADERS = re.compile(r"\s*((?:[A-Za-z][A-Za-z0-9-]*:[^\n]*\n(?:[ \t]+[^\s][^\n]*\n)*)+)")
CIPHER = re.compile(r"^DEK-Info:\s*([A-Za-z0-9-]+),\s*((?:[0-9A-Fa-f]{2})+)\s*$", re.M)
OPENSSH = b"openssh-key-v1\0"
# DER starts with the byte 0x30, so its base64 starts with M and its hex with 30.
ENCODED = (
    re.compile(r"M(?<![A-Za-z0-9+/]M)[A-P][A-Za-z0-9+/]{38,}={0,2}"),
    re.compile(r"30(?<![0-9A-Fa-f]30)[0-9A-Fa-f]{62,}"),
)
# An assignment needs one of these; most texts have none and are not searched further.
NAMES = ("passw", "secret", "token", "api")
KINDS = ("assign", "access", "hex", "signed_token", "private_key", "encoded_key")


def decoded(candidate: str) -> bytes | None:
    """The bytes of a hex, base64 or base64url string, or None if it is neither."""
    try:
        if re.fullmatch(r"(?:[0-9A-Fa-f]{2})+", candidate):
            return bytes.fromhex(candidate)
        plain = candidate.rstrip("=").replace("-", "+").replace("_", "/")
        return base64.b64decode(plain + "=" * (-len(plain) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def elements(der: bytes) -> list[tuple[int, bytes]] | None:
    """The tags and contents of consecutive DER elements that fill ``der`` exactly, else None."""
    found, at = [], 0
    while at < len(der):
        if at + 2 > len(der):
            return None
        tag, length, at = der[at], der[at + 1], at + 2
        if length & 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(der):
                return None
            length, at = int.from_bytes(der[at : at + size], "big"), at + size
        if at + length > len(der):
            return None
        found.append((tag, der[at : at + length]))
        at += length
    return found


def is_key(der: bytes | None) -> bool:
    """Whether ``der`` is one sequence whose nested lengths all fit and that starts with an
    integer or another sequence, as encoded private and public keys do."""
    outer = elements(der) if der else None
    if not outer or len(outer) != 1 or outer[0][0] != 0x30:
        return False
    inner = elements(outer[0][1])
    return bool(inner) and len(inner) >= 2 and inner[0][0] in (0x02, 0x30)


def is_openssh_key(data: bytes) -> bool:
    """Whether ``data`` is an openssh-key-v1 file: all nested lengths fit, and each public key names its type."""
    at = len(OPENSSH)

    def field() -> bytes:
        nonlocal at
        size = int.from_bytes(data[at : at + 4], "big")
        start, at = at + 4, at + 4 + size
        if at > len(data):
            raise ValueError("a field ends after the data")
        return data[start:at]

    try:
        cipher, _, _ = field(), field(), field()
        n_keys, at = int.from_bytes(data[at : at + 4], "big"), at + 4
        if not data.startswith(OPENSSH) or not cipher or not 1 <= n_keys <= len(data):
            return False
        for _ in range(n_keys):
            public = field()
            if not 0 < int.from_bytes(public[:4], "big") <= len(public) - 4:
                return False
        private = field()
    except ValueError:
        return False
    # Some ciphers add a tag of 16 bytes; an open key starts with the same number twice.
    return len(data) - at in (0, 16) and len(private) >= 8 and (cipher != b"none" or private[:4] == private[4:8])


def is_armoured_key(body: str) -> bool:
    """Whether the text between the BEGIN and END lines is a key; line ends may be written as ``\\n``."""
    body = body.replace("\\r", "").replace("\\n", "\n").replace("\r\n", "\n")
    headers = HEADERS.match(body)
    data = decoded(re.sub(r"\s+", "", body[headers.end() :] if headers else body))
    if not data:
        return False
    cipher = CIPHER.search(headers[1]) if headers else None
    if cipher:
        # Encrypted bytes have no structure but their length: whole blocks, each as long as the start value.
        block = len(cipher[2]) // 2 if cipher[1].endswith("CBC") else 1
        return len(data) >= 16 and len(data) % block == 0
    return is_key(data) or is_openssh_key(data)


def is_signed_token(candidate: str) -> bool:
    """Whether the first part decodes to a JSON header naming an algorithm and the second to an object."""
    try:
        header, claims = (json.loads(decoded(part) or b"") for part in candidate.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header and isinstance(claims, dict)


def pattern_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of every match long enough to report."""
    lowered = text.lower()
    for match in ASSIGNMENT.finditer(text) if any(name in lowered for name in NAMES) else ():
        if match.end(2) - match.start(2) >= MIN_ASSIGNED:
            yield match.start(), 0, match.end()
    for match in ACCESS_KEY.finditer(text):
        if match.end() - match.start() >= MIN_ACCESS_KEY:
            yield match.start(), 1, match.end()
    for match in HEX.finditer(text):
        yield match.start(), 2, match.end()


def confirmed_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of the candidates whose decoded structure confirms them."""
    if "eyJ" in text:
        for match in TOKEN.finditer(text):
            if is_signed_token(match[0]):
                yield match.start(), 3, match.end()
    if "-----BEGIN " in text:
        for match in ARMOURED.finditer(text):
            if is_armoured_key(match[2]):
                yield match.start(), 4, match.end()
    for pattern in ENCODED:
        for match in pattern.finditer(text):
            if is_key(decoded(match[0])):
                yield match.start(), 5, match.end()


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every whole text, one row per document.

    Spans are ``kind:start:end`` in code points, end exclusive, by start and
    then kind.  Assigned values, access keys and long hex strings are reported
    by pattern; signed tokens, armoured private keys and bare encoded keys only
    if they decode and parse.  NULL and empty texts have no spans.

    Returns ``doc_id``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the pattern spans), ``spans`` and ``n_confirmed``.
    """

    share_code(docs.sparkSession)
    @F.pandas_udf(
        "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_confirmed long"
    )
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            base = list(pattern_spans(text or ""))
            more = list(confirmed_spans(text or ""))
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            rows.append(
                (*counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(base + more), len(more))
            )
        return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_confirmed"])

    return docs.select("doc_id", scan("text").alias("_s")).select("doc_id", "_s.*")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text of ``documents``."""
    return find_secrets(read_table(spark, folder, "documents"))
