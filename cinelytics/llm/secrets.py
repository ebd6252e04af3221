"""Finds credentials in texts, also where they are encoded.

Every text starts a worklist of layers. A layer is scanned, and then unwrapped: URL and Unicode escapes
in place, base64 runs and the compressed data in them as layers of their own. What comes out is scanned and
unwrapped again until nothing new appears; a layer that occurs at several places is read once. A place found in a
layer is mapped back to the characters of the text that it came from, for every place where the layer occurs.
"""

from __future__ import annotations

import binascii
import bz2
import lzma
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which places with equal starts are listed.
KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_ESCAPES = (re.compile("(?:%[0-9A-Fa-f]{2})+"), re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+"))
# A run goes on over line ends, as long as nothing else is on the next line.
_BASE64 = re.compile(r"""[A-Za-z0-9+/_-]{16,}+(?:[\x20\t]*+\r?\n[\x20\t]*+[A-Za-z0-9+/_-]++(?=[\x20\t]*+(?:[\r\n]|\Z)|[="'`<]))*+={0,2}""")
_SPACES = re.compile(r"\s+")
_TEXT = re.compile(r"[\t\n\r\x20-\x7e\x80-\U0010ffff]+")
# No credential is shorter than this, open or encoded, and all are ASCII.
_READABLE = re.compile(rb"[\t\n\r\x20-\x7e]{12,}")
_PACKED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00")
# A text's compressed data is unpacked up to this many bytes in all. Runs beyond it are counted as unread.
MAX_UNPACKED = 64 << 20
# Compressed bytes that are read at once, so that what only looks compressed costs little.
PACKED_STEP = 1 << 14

Place = Callable[[int, int], tuple[int, int]]


def scan(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of the credentials that lie open in a text."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in _HEX.finditer(text)]


def _unescape(run: str) -> str:
    if run[0] == "%":
        return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")
    units = b"".join(int(code, 16).to_bytes(2, "little") for code in re.findall(r"\\[ux]([0-9A-Fa-f]+)", run))
    return units.decode("utf-16-le", "replace")


def _resolve_escapes(text: str, escapes: re.Pattern) -> tuple[str, Place] | None:
    """The text with its escapes resolved, and the way back to the places of the original."""
    parts, starts, sources, at, size = [], [], [], 0, 0
    for m in escapes.finditer(text):
        for part, begin, end, plain in ((text[at:m.start()], at, m.start(), True), (_unescape(m[0]), m.start(), m.end(), False)):
            if part:
                parts.append(part)
                starts.append(size)
                sources.append((begin, end, plain))
                size += len(part)
        at = m.end()
    if not parts:
        return None
    parts.append(text[at:])
    starts.append(size)
    sources.append((at, len(text), True))

    def back(a: int, b: int) -> tuple[int, int]:
        first, last = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
        (begin, _, plain), (begin2, end2, plain2) = sources[first], sources[last]
        return begin + (a - starts[first]) * plain, begin2 + b - starts[last] if plain2 else end2

    return "".join(parts), back


class Budget:
    """The bytes that a text's compressed data may still unpack to, and how many runs were left unread."""

    def __init__(self) -> None:
        self.left, self.unread = MAX_UNPACKED, 0


def _unpack(data: memoryview, budget: Budget) -> tuple[bytes, int]:
    """What `data` begins with, unpacked, and the number of bytes it was packed in. Nothing, if it isn't compressed or unpacks to too much."""
    for magic, open_ in ((b"\x1f\x8b", lambda: zlib.decompressobj(31)), (b"\x78", zlib.decompressobj), (b"BZh", bz2.BZ2Decompressor),
                         (b"\xfd7zXZ", lzma.LZMADecompressor)):
        if data[:len(magic)] != magic:
            continue
        unpacker, parts, at = open_(), [], 0
        try:
            while at < len(data) and not unpacker.eof:
                step = data[at:at + PACKED_STEP]
                parts.append(unpacker.decompress(step, budget.left + 1))
                at += len(step)
                if len(parts[-1]) > budget.left:
                    budget.unread += 1
                    return b"", at
                budget.left -= len(parts[-1])
        except (zlib.error, OSError, EOFError, lzma.LZMAError, ValueError):
            continue
        return b"".join(parts), at - len(unpacker.unused_data)
    return b"", 0


def _decode_run(run: str, budget: Budget) -> list[tuple[str, int, int]]:
    """Texts in a base64 run with their starts and ends in it.

    What is encoded may begin and end anywhere in the run, as in a path or behind a prefix. Four
    characters hold three bytes, so reading from each of the first four finds it wherever it begins.
    """
    core = _SPACES.sub("", run).rstrip("=").translate({45: 43, 95: 47})
    places = range(len(run)) if len(core) == len(run.rstrip("=")) else [i for i, c in enumerate(run) if not c.isspace()]
    found = []
    for skip in range(4):
        part = core[skip:len(core) - ((len(core) - skip) % 4 == 1)]
        data = binascii.a2b_base64(part + "=" * (-len(part) % 4))

        def add(text: str, a: int, b: int) -> None:
            """Add the text in the bytes from a to b."""
            last = places[skip + (b * 4 + 2) // 3 - 1] + 1
            found.append((text, places[skip + a * 4 // 3], len(run) if b == len(data) else last))

        # Compressed data can hold more of it, at any depth: each piece that was unpacked is searched in its turn.
        pieces: list[tuple[bytes, tuple[int, int] | None]] = [(data, None)]
        known: set[bytes] = set()
        while pieces:
            piece, place = pieces.pop()
            at = 0
            while m := _PACKED.search(piece, at):
                out, size = _unpack(memoryview(piece)[m.start():], budget)
                at = m.start() + max(size, 1)
                if out and out not in known:
                    known.add(out)
                    pieces.append((out, place or (m.start(), at)))
            if place and _READABLE.search(piece):
                add(piece.decode("utf-8", "replace"), *place)
        try:
            text = data.decode()
        except UnicodeDecodeError:
            text = ""
        if _TEXT.fullmatch(text):
            add(text, 0, len(data))
        else:
            for m in _READABLE.finditer(data):
                add(m[0].decode(), *m.span())
    return found


def _unwrap(layer: str, budget: Budget) -> list[tuple[str, Place]]:
    """The layers right below one, with the ways back to its places."""
    inner = []
    for mark, escapes in zip("%\\", _ESCAPES):
        if mark in layer and (resolved := _resolve_escapes(layer, escapes)):
            inner.append(resolved)
    for m in _BASE64.finditer(layer):
        inner += [(new, lambda a, b, whole=(m.start() + start, m.start() + end): whole) for new, start, end in _decode_run(m[0], budget)]
    return inner


def find(text: str) -> tuple[list[tuple[int, int, str, int]], int]:
    """Start, rank of the kind, end and layer of all credentials, and the number of runs too long to unpack.

    Layer 0 is the text itself; places found again in deeper layers are listed once.
    """
    above: dict[str, list[tuple[str, Place]]] = {text: []}
    todo, budget = [text], Budget()
    while todo:
        layer = todo.pop()
        for new, back in _unwrap(layer, budget):
            if new not in above:
                above[new] = []
                todo.append(new)
            above[new].append((layer, back))
    # All places rise by one layer at a time, to every place that their layer came from.
    found: dict[str, dict[tuple[int, int, int], int]] = {layer: {} for layer in above}
    rising, depth = [(layer, (a, KINDS.index(kind), b)) for layer in above for kind, a, b in scan(layer)], 0
    while rising:
        higher = []
        for layer, key in rising:
            if key not in found[layer]:
                found[layer][key] = depth
                for upper, back in above[layer]:
                    start, end = back(key[0], key[2])
                    higher.append((upper, (start, key[1], end)))
        rising, depth = higher, depth + 1
    return [(*key, depth) for key, depth in sorted(found[text].items())], budget.unread


def find_secrets(docs: DataFrame) -> DataFrame:
    """Places of credentials in each text of `docs` (doc_id, text), open or encoded.

    Returns one row per document: doc_id, secrets (an array of kind, start, end and layer, in the order of
    starts; starts and ends count characters, and layer is 0 for what lies open) and n_unread, the
    number of compressed runs left unread after `MAX_UNPACKED` unpacked bytes. A null text counts as empty.
    An empty table gives no rows.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("layer", pa.int32())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [find(t.as_py() or "") for t in batch.column(1)]
            places = [[{"kind": KINDS[k], "start": a, "end": b, "layer": d} for a, k, b, d in found] for found, _ in results]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.list_(item)), pa.array([n for _, n in results], pa.int64())],
                                             ["doc_id", "secrets", "n_unread"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        read, "doc_id long, secrets array<struct<kind:string,start:long,end:long,layer:int>>, n_unread long")
