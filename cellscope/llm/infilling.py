"""Fill-in-the-middle training texts: cut a text into prefix, middle and suffix and reorder them.

Moving the parts is one scatter over the bytes of a whole batch of texts. Each part
moves as a block, so it is enough to note at its first byte by how much its shift
differs from that of the byte before (a difference array). The cumulative sum then gives
every byte its place in the output. Restoring notes the shifts at the markers of an output
and gathers the bytes back from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers before the prefix, the suffix and the middle. Both functions rely on their
#: form: "<", one letter, ">".
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKERS = "<[PSM]>"

_STEP = 1 << 22  # bytes whose places are in memory at once


def _space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def unit_ends(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where units end: a word with the white space before it, or white space at a text's end.

    ``data`` has the UTF-8 bytes of texts one after the other, ``starts`` their first
    bytes and, last, the end of all.
    """
    space = _space(data)
    last = np.zeros(len(data) + 1, bool)
    last[1:-1] = space[1:] & ~space[:-1]
    last[starts] = True
    return np.flatnonzero(last[1:]) + 1


def _moved(data: np.ndarray, at: np.ndarray, shift: np.ndarray, out: np.ndarray, gather: bool = False) -> None:
    """Write each byte i of data to ``out[i + its shift]``, or read it from there.

    ``at`` has the ascending positions from which each ``shift`` holds.
    """
    change = np.diff(shift, prepend=0)
    carried = 0
    for low in range(0, len(data), _STEP):
        high = min(low + _STEP, len(data))
        a, b = np.searchsorted(at, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, at[a:b] - low, change[a:b])  # parts may be empty, so positions may repeat
        steps[0] += carried
        place = np.cumsum(steps)
        carried = int(place[-1])
        place += np.arange(low, high)
        if gather:
            data[low:high] = out[place]
        else:
            out[place] = data[low:high]


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each starts; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2]
    data = np.frombuffer(held, np.uint8)[offsets[0] : offsets[-1]] if held is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


def _points(data: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Code points in each stretch of UTF-8: all bytes but those that continue one."""
    before = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return before[high] - before[low]


def _arranged(texts: pa.Array, first: np.ndarray, second: np.ndarray, form: np.ndarray) -> dict[str, pa.Array]:
    """Cut the texts with a form other than plain after the given units and scatter them."""
    data, starts = _bytes(texts)
    ends = unit_ends(data, starts)
    before = np.searchsorted(ends, starts, side="right")
    n = np.diff(before)
    edges = np.concatenate([np.zeros(1, np.int64), ends])

    def cut(draw: np.ndarray) -> np.ndarray:
        units = draw % (n + 1)
        return np.where(units == 0, starts[:-1], edges[before[:-1] + units])

    cuts = np.sort(np.stack([cut(first), cut(second)]), axis=0)
    low, high, end = cuts[0], cuts[1], starts[1:]
    prefix, middle, suffix = low - starts[:-1], high - low, end - high
    spm, moved = form == "spm", form != "plain"
    places = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.diff(starts) + 9 * moved)])
    own = places[:-1]
    # the first byte of each part in the output: spm has the suffix first, psm the prefix
    to_prefix = own + np.where(moved, 3, 0) + np.where(spm, suffix + 3, 0)
    to_suffix = own + np.where(spm, 3, prefix + 6)
    to_middle = own + prefix + suffix + 9
    at = np.stack([starts[:-1], np.where(moved, low, starts[:-1]), np.where(moved, high, starts[:-1])], axis=1)
    to = np.stack([to_prefix, np.where(moved, to_middle, own), np.where(moved, to_suffix, own)], axis=1)
    out = np.zeros(places[-1], np.uint8)
    for marker, place in ((PREFIX, to_prefix), (SUFFIX, to_suffix), (MIDDLE, to_middle)):
        for k, byte in enumerate(marker):
            out[place[moved] - 3 + k] = byte
    _moved(data, at.ravel(), (to - at).ravel(), out)
    points = [pa.array(_points(data, *part), mask=~moved) for part in ((starts[:-1], low), (low, high))]
    return {"n": pa.array(n), "form": pa.array(form.tolist(), pa.string()), "prefix_chars": points[0], "middle_chars": points[1], "output": _texts(out, places)}


def _restored(outputs: pa.Array, form: np.ndarray) -> pa.Array:
    """The texts behind outputs, told from their markers alone."""
    data, starts = _bytes(outputs)
    moved = form != "plain"
    if not moved.any():
        return _texts(data, starts)
    open_ = np.flatnonzero(data[:-2] == PREFIX[0]) if len(data) > 2 else np.zeros(0, np.int64)
    open_ = open_[data[open_ + 2] == PREFIX[2]]
    row = np.searchsorted(starts, open_, side="right") - 1
    found = []
    for marker in (PREFIX, SUFFIX, MIDDLE):
        hit = (data[open_ + 1] == marker[1]) & moved[row] & (open_ + 3 <= starts[row + 1])
        where = np.zeros(len(moved), np.int64)
        where[row[hit]] = open_[hit] + 3
        found.append(where)
    prefix_at, suffix_at, middle_at = found
    spm, end = form == "spm", starts[1:]
    prefix = np.where(spm, middle_at, suffix_at) - 3 - prefix_at
    suffix = np.where(spm, prefix_at, middle_at) - 3 - suffix_at
    middle = end - middle_at
    places = np.concatenate([np.zeros(1, np.int64), np.cumsum(np.diff(starts) - 9 * moved)])
    own = places[:-1]
    at = np.stack([own, np.where(moved, own + prefix, own), np.where(moved, own + prefix + middle, own)], axis=1)
    from_ = np.stack([np.where(moved, prefix_at, starts[:-1]), np.where(moved, middle_at, starts[:-1]), np.where(moved, suffix_at, starts[:-1])], axis=1)
    text = np.zeros(places[-1], np.uint8)
    _moved(text, at.ravel(), (from_ - at).ravel(), data, gather=True)
    return _texts(text, places)


def _slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Smaller batches of about ``limit`` bytes of text; a longer text is alone."""
    for batch in batches:
        sizes = np.diff(_bytes(batch[column])[1])
        group = np.cumsum(sizes) // limit
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows] if batch.num_rows else []
        for a, b in zip(edges, edges[1:]):
            yield batch.slice(a, b - a)


def _arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "text"):
        first, second = (batch[c].to_numpy(zero_copy_only=False) for c in ("first", "second"))
        done = _arranged(batch["text"], first, second, np.array(batch["form"].to_pylist(), object))
        yield pa.record_batch({"doc_id": batch["doc_id"], **done})


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches, "output"):
        text = _restored(batch["output"], np.array(batch["form"].to_pylist(), object))
        yield pa.record_batch({**{c: batch[c] for c in batch.schema.names}, "restored": text})


def _draw(seed: int, group: int) -> Column:
    """One of the eight 32-bit numbers that SHA-256 gives for the seed and the document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first: int = 80) -> DataFrame:
    """Reorder ``percent`` of the texts for infilling; the others stay plain.

    ``docs`` has doc_id (long) and text. A text is cut at two places drawn from ``seed``
    and doc_id, between units: words with the white space before them, and white space at
    the end. Returns for each row doc_id, n (units), form, prefix_chars and middle_chars
    (code points) and output:

    * ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
    * ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle, for ``suffix_first`` percent of those reordered
    * ``plain``: the text, with null prefix_chars and middle_chars; also every text that
      is null or empty, or that holds a marker itself

    Repeated rows give repeated rows; equal ids are cut by the same draws. Other columns are
    ignored. A text takes about twenty times its own size in memory while it is cut.
    """
    kept = F.coalesce(F.col("text"), F.lit(""))
    plain = (kept == "") | kept.rlike(MARKERS) | (_draw(seed, 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_draw(seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    drawn = docs.select("doc_id", "text", _draw(seed, 0).alias("first"), _draw(seed, 1).alias("second"), form.alias("form"))
    return drawn.mapInArrow(_arrange, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restore_middle(arranged: DataFrame) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form`` alone."""
    schema = arranged.drop("restored").schema.add("restored", "string")
    return arranged.drop("restored").mapInArrow(_restore, schema)
