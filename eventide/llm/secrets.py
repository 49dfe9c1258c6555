"""Find credentials in texts: patterns first, then proof that a candidate has a secret's structure."""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.common import table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_KEY = re.compile(r"30[0-9A-Fa-f]{22,}")
#: How every private key begins in base64: a sequence with its length, or the magic string of an OpenSSH key file.
OPENING = re.compile(r"M[A-I][A-Za-z0-9+/]{6}|b3BlbnNz")
#: A line of base64 text after any line breaks, which may be escaped.
LINE = re.compile(r"(?:\s|\\+[nrt])*([A-Za-z0-9+/]+)")
#: These two give nothing back once taken, and a token begins where its letters do: so time grows with the length of a text only.
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{4,}+\.[A-Za-z0-9_-]*+")
ARMOURED = re.compile(r"""-----BEGIN ([A-Z0-9 ]*PRIVATE KEY)-----((?:[A-Za-z0-9+/=\s:,\\"']|-(?!----(?:BEGIN|END)))*+)-----END \1-----""")
#: What string literals add to an armoured block: escaped characters, line breaks among them, and quotes.
ESCAPED = re.compile(r"""\\+u([0-9A-Fa-f]{4})|\\+([nrt])|[\\"']""")
OPENSSH = b"openssh-key-v1\0"
#: What a text must hold for the assignment pattern to match, in lower case.
WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "signed", "key")


def der_length(data: bytes, at: int) -> tuple[int, int] | None:
    """The length field of an encoded value at ``at``: (where its content starts, where it ends)."""
    if at >= len(data):
        return None
    first = data[at]
    if first < 0x80:
        return at + 1, at + 1 + first
    n = first & 0x7F
    if not 1 <= n <= 4 or at + 1 + n > len(data):
        return None
    return at + 1 + n, at + 1 + n + int.from_bytes(data[at + 1: at + 1 + n], "big")


def is_key(data: bytes) -> bool:
    """Whether the bytes are an encoded private key.

    Either a sequence that fills the data exactly, opens with a version number of 0 to 3 and goes on with
    values whose nested lengths fit inside it; or the magic string of an OpenSSH key file.
    """
    if data.startswith(OPENSSH):
        return True
    outer = der_length(data, 1) if data[:1] == b"\x30" else None
    if not outer or outer[1] != len(data) or data[outer[0]: outer[0] + 2] != b"\x02\x01" or data[outer[0] + 2: outer[0] + 3] > b"\x03":
        return False
    at, parts = outer[0] + 3, 0
    while at < len(data):
        inner = der_length(data, at + 1)
        if data[at] not in (0x02, 0x04, 0x30, 0xA0, 0xA1) or not inner or inner[1] > len(data):
            return False
        at, parts = inner[1], parts + 1
    return parts > 0


def decoded(text: str, url: bool = False) -> bytes | None:
    """Base64 text as bytes, or None; missing padding is added."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), altchars=b"-_" if url else None, validate=True)
    except (binascii.Error, ValueError):
        return None


def key_size(data: bytes) -> int | None:
    """How many bytes the key at the beginning of ``data`` takes by its own length fields."""
    if data[:1] == b"\x30":
        outer = der_length(data, 1)
        return outer and outer[1]
    if not data.startswith(OPENSSH):
        return None

    def after(at: int) -> int:
        return at + 4 + int.from_bytes(data[at: at + 4], "big")

    at = after(after(after(len(OPENSSH))))  # cipher, key derivation and its options
    public, at = int.from_bytes(data[at: at + 4], "big"), at + 4
    while public and at < len(data):
        public, at = public - 1, after(at)
    return after(at) if after(at) <= len(data) else None


def encoded_key_end(text: str, start: int) -> int | None:
    """Where the private key ends whose base64 text begins at ``start``, or None if there is none.

    The text may be wrapped into lines of one width, the last one shorter; the key's own length tells which is the last.
    """
    head = decoded(text[start: start + 8]) or b""
    outer = der_length(head, 1) if head[:1] == b"\x30" else None
    if not (outer and b"\x02\x01".startswith(head[outer[0]: outer[0] + 2]) or OPENSSH.startswith(head)):
        return None
    lines, ends, have, end = [], {}, 0, start
    while (m := LINE.match(text, end)) and (not lines or len(lines[-1]) == len(lines[0]) >= len(m[1])):
        lines.append(m[1])
        have, end = have + len(m[1]), m.end()
        ends[have] = end
    data = decoded("".join(lines) + "A" * (-have % 4)) or b""
    size, width = key_size(data), len(lines[0])
    letters = -(-4 * size // 3) if size else width
    if letters not in ends and data.startswith(OPENSSH):
        letters = width
    if letters < 40 or letters not in ends or not is_key(data[:size]):
        return None
    if letters > width and re.search(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{%d}\s+$" % width, text[max(0, start - width - 9): start]):
        return None  # part of longer wrapped data
    end = ends[letters]
    return end + len(text[end: end + 2]) - len(text[end: end + 2].lstrip("="))


def is_signed_token(text: str) -> bool:
    """Whether the first part of a dotted token decodes to a header that names a signature algorithm."""
    try:
        header = json.loads(decoded(text.split(".")[0], url=True) or b"")
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str)


def find(text: str) -> list[tuple[int, int, str]]:
    """All secrets of a text as ``(start, end, kind)`` in code points, by start and then kind.

    ``assign``, ``access`` and ``hex`` spans are what their patterns match. ``signed`` (a token whose header
    names its algorithm) and ``key`` (a private key in base64, hex or an armoured block, also with
    escaped line breaks) are reported only after the candidate has been decoded and its structure checked.
    """
    raw = text.encode("utf-8", "surrogatepass")
    low = raw.lower()
    found = []
    if any(w in low for w in WORDS):
        found += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    runs = [m.span() for m in HEX.finditer(text)]
    found += [(a, b, "hex") for a, b in runs]
    runs += [m.span() for m in HEX_KEY.finditer(text) if text[max(0, m.start() - 1): m.start()] not in tuple("0123456789abcdefABCDEF")]
    found += [(a, b, "key") for a, b in set(runs) if text.startswith("30", a) and (b - a) % 2 == 0 and is_key(bytes.fromhex(text[a:b]))]
    if b"eyJ" in raw or b"ey" in raw and b"." in raw:
        found += [(m.start(), m.end(), "signed") for m in SIGNED.finditer(text) if m[0].startswith("e") and is_signed_token(m[0])]
    blocks = []
    if b"PRIVATE KEY-----" in raw:
        for m in ARMOURED.finditer(text):
            plain = ESCAPED.sub(lambda e: chr(int(e[1], 16)) if e[1] else "\n" if e[2] else "", m[2])
            body = "".join(x for x in plain.split("\n") if ":" not in x)
            data = decoded("".join(body.split()))
            if data and (is_key(data) or "Proc-Type" in m[2] or m[1].startswith("ENCRYPTED") and data[:1] == b"\x30"):
                blocks.append((m.start(), m.end(), "key"))
    for m in OPENING.finditer(text):
        a = m.start()
        inside = a and (text[a - 1].isascii() and text[a - 1].isalnum() or text[a - 1] in "+/") and text[max(0, a - 2): a] not in ("\\n", "\\r", "\\t")
        if not inside and not any(x <= a < y for x, y, _ in blocks) and (end := encoded_key_end(text, a)):
            blocks.append((a, end, "key"))
    found += blocks
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of every text: ``doc_id`` and ``spans``, an array of (start, end, kind) in code points.

    Keeps one row per input row, ids as they are; null and empty texts have no spans.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            spans = [[{"start": a, "end": b, "kind": k} for a, b, k in find(t.as_py() or "")] for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    rows = docs.select(docs[doc_id].alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, spans array<struct<start:long,end:long,kind:string>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many secrets of each basic kind it holds, where they are, and all confirmed spans."""
    found = scan(table(spark, data_dir, "documents"))
    base = "filter(spans, s -> s.kind in ('assign', 'access', 'hex'))"
    joined = "concat_ws(',', transform({}, s -> concat_ws(':', s.kind, s.start, s.end)))"
    count = "cast(size(filter(spans, s -> s.kind = '{0}')) as long) n_{0}"
    return found.selectExpr("doc_id", *(count.format(k) for k in KINDS[:3]),
                            f"sha2({joined.format(base)}, 256) base_sha256", f"{joined.format('spans')} spans")
