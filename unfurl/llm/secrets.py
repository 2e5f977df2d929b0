"""Secret scan that also looks inside encoded text.

Each text starts a worklist of layers. A layer is scanned, then decoded: URL escapes and Unicode
escapes in place, base64 tokens each on their own, compressed data unpacked. What comes out is a new
layer, until nothing new comes out; a layer seen before is not handled again. Every layer knows where
its characters come from, so a find is reported at its place in the original text.

Escapes of escapes (``%252541``) are undone in one step. Compressed data of any size is unpacked and
scanned in overlapping pieces, each a layer of its own; compressed data inside a piece is read up to its end.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")

_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_URL_BYTE = re.compile(r"%(?:25)*([0-9A-Fa-f]{2})")
_URL = re.compile(r"(?:%(?:25)*[0-9A-Fa-f]{2})+")
_UNICODE_UNIT = re.compile(r"\\u(?:005[Cc]u)*([0-9A-Fa-f]{4})")
_UNICODE = re.compile(r"(?:\\u(?:005[Cc]u)*[0-9A-Fa-f]{4})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++)+={0,2}(?=[\x20\t\"']*(?:\r?\n|\Z))")
_LINE = re.compile(r"\S+")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")

PIECE_BYTES = 4 << 20  # of unpacked data scanned together
OVERLAP = 1 << 16  # bytes that a piece shares with the one before

Span = tuple[str, int, int]


def scan(text: str) -> list[Span]:
    """Kind, start and end of every plain secret, leftmost and without overlaps within a kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in _KEYWORDS):
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


@dataclass
class Layer:
    """A text and where it comes from: piece i begins at ``begins[i]`` and stands for ``origins[i]``.

    An origin is a range of the original text and whether its characters are the piece's own.
    """

    text: str
    begins: list[int]
    origins: list[tuple[int, int, bool]]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The range of the original text that a range of this layer comes from."""
        first, last = bisect_right(self.begins, start) - 1, bisect_right(self.begins, end - 1) - 1
        low, high = self.origins[first], self.origins[last]
        return (low[0] + start - self.begins[first] if low[2] else low[0],
                high[0] + end - self.begins[last] if high[2] else high[1])


def _unpacked(data: bytes) -> Iterator[bytes]:
    """What gzip or zlib data in these bytes holds, in overlapping pieces; damaged data up to the damage."""
    for match in _PACKED.finditer(data):
        unpack, packed, piece = zlib.decompressobj(47), data[match.start():], b""
        try:
            while new := unpack.decompress(packed, PIECE_BYTES):
                piece = piece[-OVERLAP:] + new
                yield piece
                packed = unpack.unconsumed_tail
        except zlib.error:
            continue


def _readings(data: bytes) -> list[str]:
    """Bytes as text: UTF-8 or else Latin-1, which keeps all plain letters, and also UTF-16 if they hold NULs."""
    try:
        texts = [data.decode("utf-8")]
    except UnicodeDecodeError:
        texts = [data.decode("latin-1")]
    if b"\0" in data:
        texts += [data.decode(x, "replace") for x in ("utf-16-le", "utf-16-be")]
    return texts


def _url_bytes(run: str) -> bytes:
    return bytes.fromhex("".join(_URL_BYTE.findall(run)))


def _url_text(run: str) -> str:
    return _readings(_url_bytes(run))[0]


def _unicode_text(run: str) -> str:
    return bytes.fromhex("".join(_UNICODE_UNIT.findall(run))).decode("utf-16-be", "replace")


def _in_place(layer: Layer, pattern: re.Pattern, decode) -> Layer:
    """The layer with every escape replaced by what it stands for."""
    parts, begins, origins, at, length = [], [], [], 0, 0

    def add(text: str, origin: tuple[int, int, bool]) -> None:
        nonlocal length
        if text:
            parts.append(text)
            begins.append(length)
            origins.append(origin)
            length += len(text)

    def copy(start: int, end: int) -> None:
        """Keep a range as it is, piece by piece."""
        piece = bisect_right(layer.begins, start) - 1
        while start < end:
            stop = min(end, layer.begins[piece + 1] if piece + 1 < len(layer.begins) else end)
            add(layer.text[start:stop], (*layer.origin(start, stop), layer.origins[piece][2]))
            start, piece = stop, piece + 1

    for match in pattern.finditer(layer.text):
        copy(at, match.start())
        add(decode(match[0]), (*layer.origin(*match.span()), False))
        at = match.end()
    copy(at, len(layer.text))
    return Layer("".join(parts), begins, origins)


def _base64_layers(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """What a base64 token says, which may be wrapped over lines.

    Letters, a path or other tokens can touch its front, so it is read from each of the four places in
    step with which it can begin. Finds in plain text are placed at their lines.
    """
    token = "".join(layer.text[start:end] for start, end in lines).rstrip("=").replace("-", "+").replace("_", "/")
    origins = [(*layer.origin(*line), False) for line in lines]
    whole = [(origins[0][0], origins[-1][1], False)]
    before = [0, *accumulate(end - start for start, end in lines[:-1])]
    for shift in range(4):
        part = token[shift:]
        part = part[:len(part) - (len(part) % 4 == 1)]  # a single letter at the end holds no byte
        data = base64.b64decode(part + "=" * (-len(part) % 4))
        for text in _readings(data):
            if len(text) == len(data):
                yield Layer(text, [max(0, 3 * (x - shift) // 4) for x in before], origins)
            elif text:
                yield Layer(text, [0], whole)
        for text in (text for unpacked in _unpacked(data) for text in _readings(unpacked)):
            yield Layer(text, [0], whole)


def _decoded(layer: Layer) -> Iterator[Layer]:
    if "%" in layer.text and _URL.search(layer.text):
        yield _in_place(layer, _URL, _url_text)
        for match in _URL.finditer(layer.text):
            for text in (text for unpacked in _unpacked(_url_bytes(match[0])) for text in _readings(unpacked)):
                yield Layer(text, [0], [(*layer.origin(*match.span()), False)])
    if "\\u" in layer.text and _UNICODE.search(layer.text):
        yield _in_place(layer, _UNICODE, _unicode_text)
    for match in _BASE64.finditer(layer.text):
        yield from _base64_layers(layer, [match.span()])
    for match in _WRAPPED.finditer(layer.text) if "\n" in layer.text else ():
        lines, longest = [], 0
        for line in _LINE.finditer(layer.text, *match.span()):
            lines.append(line.span())
            if len(line[0]) < longest or line.end() == match.end():  # a shorter line is a token's last one
                if len(lines) > 1:
                    yield from _base64_layers(layer, lines)
                lines, longest = [], 0
            else:
                longest = len(line[0])


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """The plain secrets of a text, and those together with the ones found in decoded layers."""
    def order(span: Span) -> tuple[int, int, int]:
        return span[1], KINDS.index(span[0]), span[2]

    plain = scan(text)
    def place(layer: Layer) -> tuple[bytes, int]:
        """The same token elsewhere is a find of its own; the same layer at the same place is a cycle."""
        digest = hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
        return digest, layer.origins[0][0]

    whole = Layer(text, [0], [(0, len(text), True)])
    spans, seen = set(plain), {place(whole)}
    todo = [_decoded(whole)]  # layers are made one by one, so that few are held at a time
    while todo:
        layer = next(todo[-1], None)
        if layer is None:
            todo.pop()
        elif layer.text and (key := place(layer)) not in seen:
            seen.add(key)
            spans.update((kind, *layer.origin(start, end)) for kind, start, end in scan(layer.text))
            todo.append(_decoded(layer))
    return sorted(plain, key=order), sorted(spans, key=order)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document the plain secrets (``base``) and all secrets (``spans``), in text order.

    Both are arrays of kind, start and end (code points, end exclusive). Takes ``doc_id`` and ``text``;
    other columns are ignored. Null and empty texts hold no secret.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def rows(spans: list[Span]) -> list[dict]:
        return [{"kind": x, "start": start, "end": end} for x, start, end in spans]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([rows(x[i]) for x in found], kind) for i in (0, 1))],
                ["doc_id", "base", "spans"])

    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id long, base {span}, spans {span}")


def joined(spans: str) -> Column:
    """Spans as one text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per text of ``documents``: counts by kind, a checksum of the plain spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    counts = [F.expr(f"cast(size(filter(base, x -> x.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
