"""Tokenize documents and pack them into training sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of sequences
open, and a piece goes where it leaves the least free space. When another
sequence is needed and all are open, the fullest closes first. The free spaces in
use are the bits of one integer, so the best fit is the lowest set bit at or above
the length of the piece. Pieces arrive in batches, and each batch is placed longest
first: the short ones then fill what the long ones leave.

Documents in training order are packed in short contiguous stretches instead, so that
the sequences keep that order.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .words import words


#: How the tokenizer splits text in lower case, for ASCII.
_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
_PRINTABLE = re.compile(rb"[!-~]+")
_ENDING = re.compile(rb"[!-&(-/:-@\[-`{-~]+$")


def _byte_letters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in own)
    return {b: b for b in own} | {b: 256 + i for i, b in enumerate(others)}


class TokenBytes(dict):
    """The token ids of white-space-separated words, as little-endian 32-bit bytes.

    For a byte-level tokenizer that drops white space and case and splits as
    :data:`_PIECES` does, a text's ids are those of its words' pieces in a row. Most
    pieces repeat, so each is tokenized once, and lower-case ones skip the tokenizer's
    slow clean-up. The table starts anew when it holds ``most`` entries.
    """

    _letters = _byte_letters()

    def __init__(self, path: str, most: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self.model = self.tokenizer.model

    def _ids(self, piece: bytes) -> list[int]:
        text = piece.decode("utf-8", "surrogatepass")
        if b"<|" not in piece:  # else it may be a special token
            if _PRINTABLE.fullmatch(piece):
                return [token.id for token in self.model.tokenize(text)]
            if text.isalpha() and text == text.lower() and unicodedata.is_normalized("NFC", text):
                return [token.id for token in self.model.tokenize(piece.decode("latin-1").translate(self._letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.most:
            self.clear()
        parts = _parts(word)
        out = np.array(self._ids(word), "<u4").tobytes() if parts == [word] else b"".join([self[part] for part in parts])
        self[word] = out
        return out


def _parts(word: bytes) -> list[bytes]:
    """The pieces of a word in lower case; one with other than ASCII letters only loses the marks at its end."""
    if b"<|" in word:  # may be a special token
        return [word]
    low = word.lower()
    if _PRINTABLE.fullmatch(low):
        return _PIECES.findall(low)
    ending = _ENDING.search(low)
    if ending and low[: ending.start()].decode("utf-8", "surrogatepass").lower()[-1:].isalpha():
        return [low[: ending.start()], ending[0]]
    return [low]


@lru_cache(maxsize=1)
def _table(path: str) -> TokenBytes:
    """One table for all tasks of a Python worker."""
    return TokenBytes(path)


def _tokenize(path: str, length: int, end_id: int, keep: tuple[str, ...] = ()):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(path)
        for batch in batches:
            rows, source = [], []
            for i, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True)):
                ids = b"".join([table[w] for w in words(text)]) + end
                for piece, start in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[start : start + 4 * length]
                    rows.append((doc_id, piece, start // 4, len(part) // 4, zlib.crc32(part)))
                    source.append(i)
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kept = [batch[c].take(pa.array(source, pa.int64())) for c in keep]
            yield pa.record_batch([*(pa.array(c, k) for c, k in zip(columns, kinds, strict=True)), *kept], [*names, *keep])

    return run


def best_fit(lengths: Iterable[int], size: int, most: int) -> Iterator[tuple[int, int]]:
    """The (sequence, offset) of each piece; ``most`` sequences are open at a time."""
    spaces, by_space, opened, last = 0, {}, 0, 0
    for length in lengths:
        if fitting := spaces >> length:
            free = length + (fitting & -fitting).bit_length() - 1
        elif length == size:
            last += 1
            yield last - 1, 0
            continue
        else:
            if opened == most:
                fullest = (spaces & -spaces).bit_length() - 1
                by_space[fullest].pop()
                spaces ^= 0 if by_space[fullest] else 1 << fullest
                opened -= 1
            free = size
            by_space.setdefault(size, []).append(last)
            spaces |= 1 << size
            opened += 1
            last += 1
        sequence = by_space[free].pop()
        if not by_space[free]:
            spaces ^= 1 << free
        yield sequence, size - free
        if left := free - length:
            by_space.setdefault(left, []).append(sequence)
            spaces |= 1 << left
        else:
            opened -= 1


def _pack(size: int, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        seen: list[int] = []

        def lengths() -> Iterator[int]:
            while True:
                yield seen.pop()

        placed = best_fit(lengths(), size, most)
        for batch in batches:
            lengths_here = batch["length"].to_numpy()
            sequences, offsets = np.empty((2, len(lengths_here)), np.int64)
            for i in np.argsort(-lengths_here, kind="stable"):
                seen.append(int(lengths_here[i]))
                sequence, offsets[i] = next(placed)
                sequences[i] = first + sequence
            columns = {n: batch[n] for n in batch.schema.names}
            yield pa.record_batch(columns | {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    return run


def _stretches(batches: Iterable[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """Successive rows of one part, up to the row that completes ``tokens`` tokens."""
    rows, part, held = [], None, 0
    for batch in batches:
        start = 0
        for i, (own, length) in enumerate(zip(batch["part"].to_pylist(), batch["length"].to_pylist(), strict=True)):
            if held and (own != part or held >= tokens):
                yield pa.concat_batches([*rows, batch.slice(start, i - start)])
                rows, start, held = [], i, 0
            part, held = own, held + length
        rows.append(batch.slice(start))
    if held:
        yield pa.concat_batches(rows)


def _pack_in_order(size: int, stretch: int):
    """Pack each stretch by itself; its sequences are numbered by the place of their longest piece."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first = None, 0
        for rows in _stretches(batches, stretch * size):
            if (own := rows["part"][0].as_py()) != part:
                part, first = own, own << 40
            lengths = rows["length"].to_numpy()
            longest = np.argsort(-lengths, kind="stable")
            placed = np.array([*best_fit(lengths[longest].tolist(), size, len(lengths))], np.int64)
            opened_by = longest[np.unique(placed[:, 0], return_index=True)[1]]
            number = np.argsort(np.argsort(opened_by))
            sequences, offsets = np.empty((2, len(lengths)), np.int64)
            sequences[longest], offsets[longest] = first + number[placed[:, 0]], placed[:, 1]
            first += len(number)
            columns = {n: rows[n] for n in rows.schema.names if n not in ("part", "place")}
            yield pa.record_batch(columns | {"sequence_id": pa.array(sequences), "offset": pa.array(offsets)})

    return run


def pack_sequences(
    docs: DataFrame, tokenizer: str | None = None, size: int = 2048, end_id: int = 0, most_open: int = 4096, in_order: bool = False, stretch: int = 128
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place every document in a sequence of ``size`` tokens at most.

    ``tokenizer`` is the path of a Hugging Face tokenizer file on every machine
    (default: word_bpe_49k.json in the folder that TOKENIZER_DIR names); see
    :class:`TokenBytes` for the kind it must be. ``end_id`` follows each document, so null
    and empty texts take one token. Only documents longer than a sequence are cut. Returns one
    row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset.
    Repeated rows are packed as often as they occur; other columns are ignored.

    Only the lengths are shuffled. Each partition packs its own sequences and
    leaves a few that are not full, so partitions should hold many documents.

    With ``in_order``, sequence_id follows the order of ``docs`` by the columns part and
    place (see :func:`.stages.with_place`). Documents then only share a sequence within a stretch of
    about ``stretch`` sequences, each of which may leave one that is not full.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    if in_order:
        placed = docs.select("doc_id", "text", "part", "place").mapInArrow(_tokenize(path, size, end_id, ("part", "place")), columns + ", part long, place long")
        ordered = placed.repartition("part").sortWithinPartitions("part", "place", "piece")
        return ordered.mapInArrow(_pack_in_order(size, stretch), columns + ", sequence_id long, offset long")
    pieces = docs.select("doc_id", "text").mapInArrow(_tokenize(path, size, end_id), columns)
    dealt = pieces.repartition("doc_id", "piece").sortWithinPartitions("doc_id", "piece", "ids_crc32")
    return dealt.mapInArrow(_pack(size, most_open), columns + ", sequence_id long, offset long")
