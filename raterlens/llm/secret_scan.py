"""Secret scans with structural confirmation.

Simple patterns find assignments, access keys and long hex strings.  Further
candidates are reported only if they decode to something that is a key or a
signed token: the scan decodes base64 or hex, walks the nested lengths of a
DER key, checks the magic of an OpenSSH key, and reads a token's header.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "token", "key")

ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]*")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{62,}")
#: Base64 of a DER sequence starts with M, that of an OpenSSH key with b3; an escaped line break may stand before it.
BASE64_KEY = re.compile(r"(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))(?:M[A-Za-z0-9+/]|b3)[A-Za-z0-9+/]{38,}")
#: A further line of base64; in source code and JSON line breaks are escaped.
BASE64_LINE = re.compile(r"(?:\r?\n|(?:\\+r)?\\+n)?([A-Za-z0-9+/]+)")
OPENSSH = b"openssh-key-v1\0"
INTEGER, BIT_STRING, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x03, 0x04, 0x06, 0x30


def _fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tag and content of each DER element, or None unless the lengths fill ``data`` exactly."""
    found, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size = data[at], data[at + 1]
        at += 2
        if size >= 0x80:
            more = size & 0x7F
            if not 1 <= more <= 4 or at + more > len(data):
                return None
            size = int.from_bytes(data[at:at + more], "big")
            at += more
        if at + size > len(data):
            return None
        found.append((tag, data[at:at + size]))
        at += size
    return found


def is_private_key(data: bytes) -> bool:
    """Whether the bytes are an RSA, EC or PKCS#8 private key, or an OpenSSH key file."""
    if data.startswith(OPENSSH):
        return True
    outer = _fields(data)
    if not outer or len(outer) != 1 or outer[0][0] != SEQUENCE:
        return False
    parts = _fields(outer[0][1])
    if not parts or parts[0][0] != INTEGER or len(parts[0][1]) != 1:
        return False
    tags = [tag for tag, _ in parts]
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags[1:2] == [OCTETS]:
        return parts[0][1] == b"\x01"
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = _fields(parts[1][1])
        return bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return False


def _decoded(text: str, url_safe: bool = False) -> bytes:
    text = re.sub(r"\s", "", text).rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), b"-_" if url_safe else None, validate=True)
    except binascii.Error:
        return b""


def _read_base64(text: str, at: int, wanted: int) -> tuple[str, int]:
    """Up to ``wanted`` characters of folded base64 from ``at`` on, and where they end."""
    parts = []
    while wanted and (line := BASE64_LINE.match(text, at)):
        parts.append(line[1][:wanted])
        wanted -= len(parts[-1])
        at = line.start(1) + len(parts[-1])
    return "".join(parts), at


def _der_key_size(head: bytes) -> int | None:
    """Size of the DER sequence that starts with these bytes, if its first field is a version number."""
    more = head[1] & 0x7F if head[1] >= 0x80 else 0
    if head[0] != SEQUENCE or more > 4 or head[2 + more:4 + more] != bytes([INTEGER, 1]):
        return None
    return 2 + more + (int.from_bytes(head[2:2 + more], "big") if more else head[1])


def _openssh_size(data: bytes) -> int:
    """Size of an OpenSSH key file: three strings, the number of keys, each public key and the private part."""
    at, strings = len(OPENSSH), 3
    while strings and at < len(data):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        strings -= 1
    strings = int.from_bytes(data[at:at + 4], "big") + 1
    at += 4
    while strings and at < len(data):
        at += 4 + int.from_bytes(data[at:at + 4], "big")
        strings -= 1
    return min(at, len(data))


def _base64_keys(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each private key in base64; the lengths inside the key decide where it ends."""
    at = 0
    while found := BASE64_KEY.search(text, at):
        start, at = found.start(), found.end()
        head = _decoded(text[start:start + 16])
        if OPENSSH.startswith(head):
            run = _read_base64(text, start, len(text))[0]
            size = _openssh_size(_decoded(run[:len(run) - (len(run) % 4 == 1)]))
        else:
            size = _der_key_size(head)
        if size is None:
            continue
        wanted = -(-size * 4 // 3)
        key, end = _read_base64(text, start, wanted)
        if len(key) == wanted and is_private_key(_decoded(key)):
            padding = -wanted % 4
            at = end + padding if text.startswith("=" * padding, end) else end
            yield start, at


def is_token_header(part: str) -> bool:
    """Whether the first part of a dotted token is a JSON header that names an algorithm."""
    try:
        header = json.loads(_decoded(part, url_safe=True))
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of each secret in code points, by start, then kind as in ``KINDS``."""
    found = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if "eyJ" in text:
        found += [(*m.span(), "token") for m in TOKEN.finditer(text) if is_token_header(m[1])]
    found += [(*span, "key") for span in _base64_keys(text)]
    found += [(*m.span(), "key") for m in HEX_KEY.finditer(text)
              if len(m[0]) % 2 == 0 and is_private_key(bytes.fromhex(m[0]))]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask_secrets(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for start, end, kind in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))


def scan_secrets(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``spans`` and ``masked`` for each document, then the ``keep`` columns.

    ``spans`` is an array of (start, end, kind) over the whole text, in code
    points, end exclusive; ``masked`` is the text with its secrets replaced.
    A null text has no spans and stays null.  Repeated rows are scanned each
    for itself.
    """
    kinds = dict(documents.dtypes)
    schema = ", ".join([f"doc_id {kinds['doc_id']}, spans array<struct<start: long, end: long, kind: string>>, masked string",
                        *[f"`{c}` {kinds[c]}" for c in keep]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, masked = [], []
            for text in batch.column(1).to_pylist():
                found = find_secrets(text or "")
                spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in found])
                masked.append(mask_secrets(text, found) if found else text)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(spans, SPANS), pa.array(masked, pa.string()), *batch.columns[2:]],
                ["doc_id", "spans", "masked", *keep])

    return documents.select("doc_id", "text", *keep).mapInArrow(scan, schema)
