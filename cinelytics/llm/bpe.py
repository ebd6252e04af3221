"""Byte-level BPE: texts to token ids and back, with the files of the `tokenizers` library.

Encoding is a transducer that reads a word's bytes from left to right. A merge across the end of what was read can
free or take the token left of it, which can change the one before, and so on, but each such step needs a later
merge rule than the step before it. So a change travels a bounded number of bytes, which follows from the merge
list: its lookahead. A token leaves as soon as it ends that far behind the last byte read, and only the bytes after
it are kept. Decoding is a state machine too: it keeps the bytes of a character that has not ended yet.
"""

from __future__ import annotations

import codecs
import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import pre_tokenizers

# Where a text is cut into words that are merged on their own: short endings, letters, digits, other signs, white space.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# No word goes on from another character to white space.
WORD_END = regex.compile(r"\S(?=\s)")
# The `regex` module may know letters that the `tokenizers` library does not. All of them lie above these characters.
NEWER_LETTERS_AFTER = regex.compile("[^\x00-՗]")
# Characters of a text that are cut into words, tokens that are decoded, and bytes that the transducer reads at once.
BLOCK = 1 << 16
STEP = 4096
# Words whose tokens are remembered, and the longest of them.
REMEMBERED = 300_000
REMEMBERED_CHARS = 64
# A batch of results is passed on once it has this many bytes.
BATCH_BYTES = 4 << 20


def byte_signs() -> list[str]:
    """The character that stands for each byte in tokenizer files: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Tokenizer:
    """A byte-level BPE tokenizer, from the text of its file."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        model, before = read["model"], read["pre_tokenizer"]
        if read["normalizer"] or before["type"] != "ByteLevel" or before["add_prefix_space"] or not before["use_regex"] or model["ignore_merges"]:
            raise ValueError("only byte-level tokenizers that keep texts as they are can be used")
        signs = byte_signs()
        byte_of = {sign: byte for byte, sign in enumerate(signs)}
        ids = model["vocab"]
        self.byte_ids = [ids[sign] for sign in signs]
        self.pieces = defaultdict(bytes, {i: bytes(byte_of[c] for c in token) for token, i in ids.items()})
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[ids[left], ids[right]] = (rank, ids[left + right])
        self.lookahead = self._lookahead()
        self.special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.pieces.update({i: token.encode() for token, i in self.special.items()})
        self._special = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self._tokens: dict[str, bytes] = {}

    def _lookahead(self) -> int:
        """Bytes before the end of what was read from which on later bytes can change tokens.

        Merges happen in the order of their rules. If the merge of u and v crosses the place up to which two texts
        have the same tokens, that place moves left by the length of u. The next merge across it has a later rule, and
        its right part begins with u. The longest chain of such rules, found from the last rule to the first, is the bound.
        """
        first_part, reach, longest = {}, defaultdict(int), 0
        for (left, right), (_, merged) in self.merges.items():
            if merged in first_part or any(len(self.pieces[t]) > 1 and t not in first_part for t in (left, right)):
                raise ValueError("the merge list is not in the order in which its tokens arise")
            first_part[merged] = left
        for left, right in reversed(self.merges):
            bytes_ = len(self.pieces[left]) + reach[left]
            longest = max(longest, bytes_)
            while right is not None:
                reach[right] = max(reach[right], bytes_)
                right = first_part.get(right)
        return longest

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a word: the earliest rule first, and of its places the leftmost."""
        tokens: list[int | None] = [self.byte_ids[b] for b in word]
        size = len(tokens)
        before, after = list(range(-1, size)), list(range(1, size + 1))
        rule = lambda i: self.merges.get((tokens[i], tokens[after[i]])) if after[i] < size else None
        waiting = [(found[0], i) for i in range(size) if (found := rule(i))]
        heapify(waiting)
        while waiting:
            rank, i = heappop(waiting)
            found = tokens[i] is not None and rule(i)
            if not found or found[0] != rank:
                continue
            gone = after[i]
            tokens[i], tokens[gone], after[i] = found[1], None, after[gone]
            before[after[i]] = i
            for at in (before[i], i):
                if at >= 0 and (found := rule(at)):
                    heappush(waiting, (found[0], at))
        return [t for t in tokens if t is not None]

    def stream(self, pieces: Iterable[bytes]) -> Iterator[int]:
        """The tokens of one word that arrives in pieces, each as soon as no later byte can change it."""
        rest = b""
        for piece in pieces:
            rest += piece
            final = len(rest) - self.lookahead
            if final <= 0:
                continue
            done = 0
            for token in self.merge(rest):
                if done + len(self.pieces[token]) > final:
                    break
                done += len(self.pieces[token])
                yield token
            rest = rest[done:]
        yield from self.merge(rest)

    def _word(self, word: str) -> bytes:
        """The tokens of a word as bytes."""
        tokens = self._tokens.get(word)
        if tokens is None:
            data, step = word.encode(), max(STEP, self.lookahead)
            short = len(data) <= step
            tokens = np.fromiter(self.merge(data) if short else self.stream(data[a:a + step] for a in range(0, len(data), step)), "<u4").tobytes()
            if len(word) <= REMEMBERED_CHARS:
                if len(self._tokens) >= REMEMBERED:
                    self._tokens.clear()
                self._tokens[word] = tokens
        return tokens

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of a text as little-endian unsigned 32-bit integers, a block at a time."""
        at = 0
        for mark in self._special.finditer(text):
            yield from self._ordinary(text, at, mark.start())
            yield self.special[mark[0]].to_bytes(4, "little")
            at = mark.end()
        yield from self._ordinary(text, at, len(text))

    def _ordinary(self, text: str, at: int, end: int) -> Iterator[bytes]:
        while at < end:
            cut = WORD_END.search(text, at + BLOCK, end) if at + BLOCK < end else None
            stop = cut.end() if cut else end
            yield b"".join(map(self._word, words(text, at, stop)))
            at = stop

    def decode(self, tokens: bytes) -> Iterator[str]:
        """The text of token ids, a block at a time. Bytes that are no characters become U+FFFD, ids without a token nothing."""
        ids = np.frombuffer(tokens, "<u4")
        characters = codecs.getincrementaldecoder("utf-8")("replace")
        for a in range(0, len(ids), BLOCK):
            yield characters.decode(b"".join(map(self.pieces.__getitem__, ids[a:a + BLOCK].tolist())))
        yield characters.decode(b"", True)


def words(text: str, at: int, end: int) -> list[str]:
    """The words of a part of a text that begins and ends between words."""
    if NEWER_LETTERS_AFTER.search(text, at, end):
        part = text[at:end]
        return [part[a:b] for _, (a, b) in pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(part)]
    return WORDS.findall(text, at, end)


@lru_cache(maxsize=2)
def tokenizer(definition: str) -> Tokenizer:
    """One tokenizer for all tasks of a worker process."""
    return Tokenizer(definition)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size; the last value of a row is its largest."""
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row[-1])
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*waiting), schema.types)], schema=schema)


def _definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token ids of every text of `docs` (doc_id, text): doc_id, tokens.

    `tokens` holds little-endian unsigned 32-bit integers one after the other, the form of token files. A null or
    empty text has none. Special tokens that a text spells out become these tokens. Each row counts for itself,
    also repeated ones; an empty table gives no rows. The file is read here and sent to the tasks.
    """
    definition = _definition(tokenizer_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition)
        rows = ((i.as_py(), b"".join(bpe.encode(t.as_py() or ""))) for batch in batches for i, t in zip(*batch.columns))
        return _batches(rows, pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary())]))

    return docs.selectExpr("cast(doc_id as long) AS doc_id", "text").mapInArrow(encode, "doc_id long, tokens binary")


def decode_tokens(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The text of every row of `encoded` (doc_id, tokens), beside its tokens: doc_id, tokens, text. Null tokens count as none."""
    definition = _definition(tokenizer_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(definition)
        rows = ((i.as_py(), tokens := t.as_py() or b"", "".join(bpe.decode(tokens))) for batch in batches for i, t in zip(*batch.columns))
        return _batches(rows, pa.schema([("doc_id", pa.int64()), ("tokens", pa.binary()), ("text", pa.string())]))

    return encoded.selectExpr("cast(doc_id as long) AS doc_id", "tokens").mapInArrow(decode, "doc_id long, tokens binary, text string")
