"""Texts in compressed form, for steps that must move them between executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        texts = [None if t is None else press.compress(t.encode("utf-8", "surrogatepass")) for t in batch["text"].to_pylist()]
        yield pa.record_batch({"doc_id": batch["doc_id"], "packed": pa.array(texts, pa.binary())})


def packed_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the compressed UTF-8 of ``text``, about a third of the bytes to shuffle."""
    return docs.select("doc_id", "text").mapInArrow(_pack, "doc_id long, packed binary")


def unpack(packed: bytes | None) -> bytes:
    return zstandard.decompress(packed) if packed else b""
