r"""Finding credentials in text and confirming them by their structure.

Patterns alone report assignments (``password = ...``), access key ids and
long hex runs. On top of these, every run that could be base64 or hex is
decoded, and reported only if the bytes parse as what they claim to be:

- ``der``: an ASN.1 sequence whose nested lengths add up exactly and which
  opens like a private key (a small version number, then key material or an
  algorithm name), also inside a PEM block;
- ``openssh``: the OpenSSH private key container with its length-prefixed fields,
  like ``der`` also in lines that are indented or parted by written ``\n`` escapes;
- ``jwt``: a signed token: a JSON header naming an algorithm, a JSON payload
  and a signature of the length that the algorithm gives.

Spans are code point offsets, end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.batches import map_texts

# kinds in the order in which spans that start together are listed
KINDS = ("assign", "access", "hex", "der", "openssh", "jwt")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

# base64 that opens like an ASN.1 sequence or an OpenSSH key, at the start of a run or after a written escape such as \n
KEY_START = re.compile(r"(?:M[A-P]|b3)(?:(?<![A-Za-z0-9+/_-]..)|(?<=\\[nrt]..))[A-Za-z0-9+/_-]{38,}")
# the next line of a key: line breaks may be indented or written as escapes
KEY_LINE = re.compile(r"(?:[\x20\t\r\n]|\\+[nrt])*([A-Za-z0-9+/_-]+)")
ENCODED_HEX = re.compile(r"(?:[0-9a-f]{2}){20,}|(?:[0-9A-F]{2}){20,}")
TOKEN = re.compile(r"(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
OPENSSH_MAGIC = b"openssh-key-v1\x00"
# signature bytes of the fixed-length token algorithms; RSA signatures have the length of their key
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
RSA_ALGORITHMS = {"RS256", "RS384", "RS512", "PS256", "PS384", "PS512"}

Span = tuple[str, int, int]


def _decode_base64(text: str) -> bytes | None:
    body = re.sub(r"\s", "", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return None


def _decode_from(text: str, start: int, size: int) -> tuple[bytes, int]:
    """Up to ``size`` bytes of the base64 lines that begin at ``start``, and where they end, padding included."""
    lines, left, end = [], -(-size * 4 // 3), start
    while left and (line := KEY_LINE.match(text, end)):
        lines.append(line[1][:left])
        left -= len(lines[-1])
        end = line.start(1) + len(lines[-1])
    for _ in range(2):
        end += text[end : end + 1] == "="
    body = "".join(lines)
    # a last character on its own is too few for a byte
    return (_decode_base64(body[:-1] if len(body) % 4 == 1 else body) or b"")[:size], end


def _key_at(text: str, start: int) -> Span | None:
    """The private key whose base64 begins at ``start``: its lengths say where it ends, whatever text follows."""
    opening, _ = _decode_from(text, start, len(OPENSSH_MAGIC))
    if size := der_size(opening):
        if size > len(text) - start:
            return None
        data, end = _decode_from(text, start, size)
        return ("der", start, end) if is_der_private_key(data) else None
    if opening != OPENSSH_MAGIC:
        return None
    # its size is known only once the fields are read
    reach = 4096
    while not (size := openssh_key_size(_decode_from(text, start, reach)[0])) and reach < len(text) - start:
        reach *= 2
    return ("openssh", start, _decode_from(text, start, size)[1]) if size else None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) elements that fill ``data`` exactly, or None."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length = data[at], data[at + 1]
        at += 2
        if length >= 0x80:
            size = length & 0x7F
            if not 1 <= size <= 4 or at + size > len(data):
                return None
            length = int.from_bytes(data[at : at + size], "big")
            at += size
        if at + length > len(data):
            return None
        found.append((tag, data[at : at + length]))
        at += length
    return found


def der_size(data: bytes) -> int:
    """The bytes that an ASN.1 sequence at the start of ``data`` claims, itself included; 0 if there is none."""
    if len(data) < 2 or data[0] != 0x30:
        return 0
    more = data[1] & 0x7F if data[1] >= 0x80 else 0
    return 2 + more + (int.from_bytes(data[2 : 2 + more], "big") if more else data[1])


def is_der_private_key(data: bytes) -> bool:
    """Whether the bytes are one ASN.1 sequence laid out like a private key."""
    if data[:1] != b"\x30" or not (outer := _elements(data)) or len(outer) != 1:
        return False
    inner = _elements(outer[0][1])
    if not inner or len(inner) < 3 or inner[0][0] != 0x02 or len(inner[0][1]) != 1 or inner[0][1][0] > 3:
        return False
    tags = [tag for tag, _ in inner]
    if tags[1] == 0x30 and tags[2] == 0x04:  # algorithm, then the wrapped key
        algorithm = _elements(inner[1][1])
        return bool(algorithm) and algorithm[0][0] == 0x06
    if tags[1] == 0x04:  # elliptic curve key: the secret, then its curve or public point
        return len(inner[1][1]) >= 16 and all(tag in (0xA0, 0xA1) for tag in tags[2:])
    return len(inner) >= 6 and all(tag == 0x02 for tag in tags)  # the numbers of an RSA or DSA key


def openssh_key_size(data: bytes) -> int:
    """The bytes of an OpenSSH private key at the start of ``data``, by its nested lengths; 0 if there is none."""
    if not data.startswith(OPENSSH_MAGIC):
        return 0

    def number(at: int) -> int:
        return int.from_bytes(data[at : at + 4], "big")

    at = len(OPENSSH_MAGIC)
    for _ in range(3):  # cipher, key derivation, its options
        at += 4 + number(at)
    keys = number(at)
    if not 1 <= keys <= 16:
        return 0
    at += 4
    for _ in range(keys + 1):  # the public keys, then all private ones as one field
        at += 4 + number(at)
    return at if at <= len(data) else 0


def is_signed_token(header: str, payload: str, signature: str) -> bool:
    """Whether three base64 parts are a signed token."""
    parts = [_decode_base64(part) for part in (header, payload, signature)]
    if None in parts:
        return False
    try:
        head, body = json.loads(parts[0]), json.loads(parts[1])
    except (ValueError, RecursionError):
        return False
    if not isinstance(head, dict) or not isinstance(body, dict) or not isinstance(head.get("alg"), str):
        return False
    if head["alg"] in RSA_ALGORITHMS:
        return len(parts[2]) >= 128
    return SIGNATURE_BYTES.get(head["alg"]) == len(parts[2])


def pattern_spans(text: str) -> list[Span]:
    """Assignments of eight or more characters, access key ids and hex runs."""
    spans = [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    spans += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return spans


def confirmed_spans(text: str) -> list[Span]:
    """Encoded runs whose decoded bytes have the structure of a key or a signed token."""
    spans: list[Span] = []
    at = 0
    while m := KEY_START.search(text, at):
        key = _key_at(text, m.start())
        spans += [key] if key else []
        at = key[2] if key else m.end()
    for m in ENCODED_HEX.finditer(text):
        if is_der_private_key(bytes.fromhex(m[0])):
            spans.append(("der", m.start(), m.end()))
    spans += [("jwt", m.start(), m.end()) for m in TOKEN.finditer(text) if is_signed_token(*m.groups())]
    return spans


def secret_spans(text: str | None) -> list[Span]:
    """All spans of a text by start, then in the order of ``KINDS``."""
    if not text:
        return []
    return sorted(pattern_spans(text) + confirmed_spans(text), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str | None, spans: list[Span], mark: str = "[SECRET]") -> str | None:
    """The text with each secret replaced by ``mark``; overlapping spans become one."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with the secrets found in its whole text.

    Returns ``doc_id`` and ``spans``, an array of (kind, start, end) by start.
    Null and empty texts have no spans; repeated rows give repeated results.
    """

    def scan(texts: list[str | None]) -> list[list]:
        return [[[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(text)] for text in texts]]

    return map_texts(docs, scan, "spans array<struct<kind:string,start:bigint,end:bigint>>", id_column, text_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", length_column: str = "n_chars") -> DataFrame:
    """``docs`` with every secret in the text replaced by a mark, and the length column kept true.

    Rows, columns and texts without secrets stay as they are, nulls included.
    """

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: redact(text, secret_spans(text)))

    cleaned = docs.withColumn(text_column, clean(F.col(text_column)))
    if length_column not in docs.columns:
        return cleaned
    kind = docs.schema[length_column].dataType
    return cleaned.withColumn(
        length_column,
        F.when(F.col(length_column).isNotNull(), F.length(text_column).cast(kind)),
    )
