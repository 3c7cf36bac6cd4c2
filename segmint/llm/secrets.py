"""Secret scanning through layers of encoding.

A text is scanned as it is; then everything in it that can be decoded (percent escapes, character
escapes, base64, compressed data) becomes a further layer on a worklist, is scanned the same way and
unwrapped again until nothing new appears. Every character of a layer knows which stretch of the
original text it came from, so all findings are spans of the original.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import urllib.parse
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from segmint.llm.common import documents, extended, slices, utf8

ASSIGN, ACCESS, HEX = KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_NAMES = (b"passw", b"secret", b"token", b"api")
_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_CHARACTER = re.compile(r"\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}|\\x([0-9A-Fa-f]{2})|&#x([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
_ASCII_ESCAPE = re.compile(
    r"&#([0-9]{1,7});|&#x([0-9A-Fa-f]{1,6});|%([0-9A-Fa-f]{2})|\\x([0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\u\{([0-9A-Fa-f]{1,6})\}"
)
LONGEST_ESCAPE = 10
#: A run of digits, with the lines before and after it that hold its other parts if it is wrapped.
_BASE64 = re.compile(
    r"""(?:(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{1,15}+\r?\n[ \t]*)?[A-Za-z0-9+/_-]{16,}+"""
    r"""(?:\r?\n[ \t]*[A-Za-z0-9+/_-]++(?=[="'`)\],;<]|[ \t]*\r?$))*+={0,2}""",
    re.M,
)
_DIGIT = np.array([chr(b).isalnum() and b < 128 or chr(b) in "+/_-" for b in range(256)])
#: Stretches of UTF-8 without control characters that are long enough for the shortest secret, such as ``token=abcdef``.
_READABLE = re.compile(
    rb"(?:[\x09-\x0d\x20-\x7e]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2}){12,}+"
)
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
#: Unpacked data is scanned in parts of so many bytes, each with the end of the part before it.
PART, OVERLAP = 8 << 20, 1 << 12
#: One letter for each class of byte, to look for long runs before any pattern runs.
_HEX_RUN = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
_BASE64_RUN = bytes(98 if b < 128 and (chr(b).isalnum() or chr(b) in "+/_-") else 32 for b in range(256))

Span = tuple[int, int, int]  # start, place in KINDS, end


@dataclass
class Layer:
    """A decoded text; ``begins`` and ``ends`` place each character in the original (None: the original itself).
    What lies below the escapes of a ``peeled`` layer is in another layer already."""

    text: str
    begins: np.ndarray | None = None
    ends: np.ndarray | None = None
    peeled: bool = False

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.begins is None else (int(self.begins[start]), int(self.ends[end - 1]))


def scan(text: str) -> list[Span]:
    """Secrets written plainly: leftmost matches that don't overlap others of their kind."""
    raw = text.encode("utf-8", "replace")
    found: list[Span] = []
    if any(name in raw.lower() for name in _NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if b"AKIA" in raw:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if b"h" * 24 in raw.translate(_HEX_RUN):
        found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _replaced(layer: Layer, pattern: re.Pattern, decode: Callable[[re.Match], str]) -> Iterator[Layer]:
    """The layer with all matches decoded in place; nothing if that changes nothing."""
    text, begins, ends, at = [], [], [], 0
    own = np.arange(len(layer.text))
    first, last = (own, own + 1) if layer.begins is None else (layer.begins, layer.ends)
    for m in pattern.finditer(layer.text):
        if (new := decode(m)) == m[0]:
            continue
        text += [layer.text[at : m.start()], new]
        begins += [first[at : m.start()], np.full(len(new), first[m.start()])]
        ends += [last[at : m.start()], np.full(len(new), last[m.end() - 1])]
        at = m.end()
    if at:
        yield Layer("".join([*text, layer.text[at:]]), np.concatenate([*begins, first[at:]]), np.concatenate([*ends, last[at:]]))


def _character(m: re.Match) -> str:
    code = int(m[5]) if m[5] else int(m[1] or m[2] or m[3] or m[4], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else m[0]


def _fully_unescaped(layer: Layer) -> Layer:
    """The layer with all escapes of ASCII characters decoded, also those that only decoding makes, such as
    ``%252541``. The text is read once: whenever its last characters form an escape, their character takes
    their place, so chains of any depth take time and memory in proportion to their length."""
    text, first, last, openings = [], [], [], []
    own = range(len(layer.text) + 1)
    begins, ends = (own, own[1:]) if layer.begins is None else (layer.begins.tolist(), layer.ends.tolist())
    for c, begin, end in zip(layer.text, begins, ends, strict=False):
        while True:
            text.append(c)
            first.append(begin)
            last.append(end)
            if c in "%\\&":
                openings.append(len(text) - 1)
            if not openings or len(text) - openings[-1] > LONGEST_ESCAPE or not (m := _ASCII_ESCAPE.fullmatch("".join(text[openings[-1] :]))):
                break
            code = int(m[1]) if m[1] else int(next(filter(None, m.groups())), 16)
            if code > 127:
                break
            at = openings.pop()
            c, begin = chr(code), first[at]
            del text[at:], first[at:], last[at:]
    return Layer("".join(text), np.array(first, np.int64), np.array(last, np.int64))


def _unpacked(data: bytes | memoryview) -> Iterator[bytes]:
    """The content of gzip, zlib, bzip2 or xz data in parts, so that memory stays bounded however much it holds."""
    opener = (
        (lambda: zlib.decompressobj(47)) if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and int.from_bytes(data[:2]) % 31 == 0
        else bz2.BZ2Decompressor if data[:3] == b"BZh"
        else lzma.LZMADecompressor if data[:6] == b"\xfd7zXZ\x00"
        else None
    )
    if opener is None:
        return
    unpacker, kept = opener(), b""
    try:
        while not unpacker.eof:
            part = unpacker.decompress(data, PART)
            data = getattr(unpacker, "unconsumed_tail", b"")
            if not part:
                return
            yield kept + part
            kept = part[-OVERLAP:]
    except (zlib.error, OSError, EOFError, lzma.LZMAError):
        return


def _from_base64(layer: Layer) -> Iterator[Layer]:
    """What the runs of base64 hold. Other characters of the alphabet may stand before or after the encoded
    part, so each run is decoded from its first four digits on, and whatever is readable or packed counts."""
    for m in _BASE64.finditer(layer.text):
        run = np.frombuffer(m[0].encode(), np.uint8)
        places = np.flatnonzero(_DIGIT[run])
        digits = run[places].tobytes().translate(bytes.maketrans(b"-_", b"+/"))
        places += m.start()
        for skipped in range(4):
            part = digits[skipped : len(digits) - ((len(digits) - skipped) % 4 == 1)]
            data = binascii.a2b_base64(part + b"=" * (-len(part) % 4))
            for r in _READABLE.finditer(data):
                text = r[0].decode()
                # Byte i comes from the digits that hold its first and last bit.
                byte = r.start() + (np.arange(len(text) + 1) if text.isascii() else np.cumsum([0, *(len(c.encode()) for c in text)]))
                first, last = places[byte[:-1] * 8 // 6 + skipped], places[(byte[1:] * 8 - 1) // 6 + skipped]
                yield Layer(text, *((first, last + 1) if layer.begins is None else (layer.begins[first], layer.ends[last])))
            for packed in _PACKED.finditer(data):
                begin, end = layer.origin(int(places[packed.start() * 8 // 6 + skipped]), m.end())
                for unpacked in _unpacked(memoryview(data)[packed.start() :]):
                    text = unpacked.decode("utf-8", "replace")
                    yield Layer(text, np.full(len(text), begin), np.full(len(text), end))


def unwrap(layer: Layer) -> Iterator[Layer]:
    """Everything that one step of decoding makes of a layer."""
    if not layer.peeled:
        again = False
        for pattern, decode in ((_PERCENT, lambda m: urllib.parse.unquote(m[0])), (_CHARACTER, _character)):
            for below in _replaced(layer, pattern, decode):
                below.peeled = True
                again = again or bool(_PERCENT.search(below.text) or _CHARACTER.search(below.text))
                yield below
        if again:
            yield _fully_unescaped(layer)
    if b"b" * 16 in layer.text.encode("utf-8", "replace").translate(_BASE64_RUN):
        yield from _from_base64(layer)


def scan_layers(text: str) -> tuple[list[Span], list[Span]]:
    """Plain findings, and those that only decoding shows, each as sorted spans of ``text``."""
    plain = scan(text)
    found, seen = set(), {hash((text, 0, len(text)))}
    waiting = [unwrap(Layer(text))]
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
        elif (key := hash((layer.text, *layer.origin(0, len(layer.text))))) not in seen:  # the same text from the same place holds nothing new
            seen.add(key)
            for start, kind, end in scan(layer.text):
                begin, stop = layer.origin(start, end)
                found.add((begin, kind, stop))
            waiting.append(unwrap(layer))
    return plain, sorted(found - set(plain))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``decoded`` (found only below an encoding), by start, then kind. A null or empty text has none. A
    column already named so is replaced."""
    docs = docs.drop("secrets")
    fields = {"kind": (pa.string(), StringType()), "start": (pa.int64(), LongType()), "end": (pa.int64(), LongType()), "decoded": (pa.bool_(), BooleanType())}
    kind = pa.list_(pa.struct({name: k for name, (k, _) in fields.items()}))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for text in utf8(batch):
                plain, below = scan_layers(text.decode())
                spans = sorted([(*s, False) for s in plain] + [(*s, True) for s in below])
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "decoded": d} for a, k, b, d in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, kind)], names=[*batch.schema.names, "secrets"])

    item = StructType([StructField(name, k) for name, (_, k) in fields.items()])
    return docs.mapInArrow(find, extended(docs, secrets=ArrayType(item)))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: plain ones by kind and digest, and all spans."""
    found = find_secrets(documents(spark, data_dir, "doc_id", "text"))
    plain = F.filter("secrets", lambda s: ~s["decoded"])
    of_kind = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"),
        joined("secrets").alias("spans"),
    )
