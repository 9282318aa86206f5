"""Remove passages that already occur in an earlier document, using Rabin-Karp window hashes.

There is one window per word, so windows are shuffled as packed records of about 13 bytes, not rows:

1. Each task hashes its documents' windows and deduplicates them locally. Only the earliest
   document's copies are partitioned by hash, so even a passage in a third of all documents causes
   no bucket skew.
2. Windows are grouped into bounded buckets, where copies outside the earliest document are flagged.
3. Flagged windows are grouped by document and merged into maximal intervals.

A window's key is 80 hash bits plus its bucket, which is derived from additional bits. The key thus
grows with the corpus, and the probability of any collision stays near 1e-5 even for 1e13 windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, octet_length, size

from starwake.llm.arrays import (
    list_column,
    mix64,
    is_run_start,
    concat_ranges,
    run_offsets,
    split_text_batches,
)
from starwake.llm.tables import select_texts_with_ids, select_texts
from starwake.llm.words import rolling_hashes, word_hashes
from starwake.sources.scratch import MAX_BROADCAST_ROWS, materialize

WINDOW_WORDS = 13
# Text per bucket: about a million windows of prose, and never more than three million on average.
BUCKET_BYTES = 6_000_000
_WINDOWS_PER_CHUNK = 1_000_000

_SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.dtype([("doc_id", "<i8"), ("start", "<u4")])
_WINDOW = np.dtype(
    [*_PLACE.descr, ("hash", "<u8"), ("check", "<u2"), ("is_repeat", "?")]
)
_BLOCKS = "bucket long, block binary"


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Strip `removal_intervals` and return ``(doc_id, text, n_words, n_removed, removed)`` per row.

    The remaining words are joined by a single space. Null text is treated as empty. No words are
    removed from rows with a null id, and duplicate rows each get the same result.
    """
    intervals = materialize(removal_intervals(docs, width, bucket_bytes))
    if (intervals.agg(F.sum(size("removed"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        intervals = broadcast(intervals)
    return (
        select_texts(docs)
        .join(intervals, "doc_id", "left")
        .withColumn("removed", coalesce("removed", array()))
        .mapInArrow(
            _remove_spans,
            "doc_id long, text string, n_words long, n_removed long,"
            " removed array<struct<start: long, end: long>>",
        )
    )


def removal_intervals(
    docs: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``(doc_id, removed)`` for documents that share a window with a lower-id document.

    A window is ``width`` consecutive words. ``removed`` lists the maximal ``[start, end)`` ranges
    of word positions covered by such windows. Words must match exactly, and repeats within a single
    document are ignored.
    """
    texts = select_texts_with_ids(docs)
    buckets = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // bucket_bytes + 1

    def mark_repeats(blocks: pa.Table) -> pa.Table:
        windows = _unpack(blocks, _WINDOW)
        unmarked_rows = np.flatnonzero(~windows["is_repeat"])
        columns = (windows[name][unmarked_rows] for name in ("hash", "check", "doc_id"))
        windows["is_repeat"][unmarked_rows] = _occurs_in_earlier_document(*columns)
        locations = windows[windows["is_repeat"]][list(_PLACE.names)].astype(_PLACE)
        return pa.table(
            _pack(locations, mix64(locations["doc_id"].view("u8")) % np.uint64(buckets))
        )

    def merge_windows(blocks: pa.Table) -> pa.Table:
        return _intervals(_unpack(blocks, _PLACE), width)

    return (
        texts.mapInArrow(partial(_partition_windows, width, buckets), _BLOCKS)
        .groupBy("bucket")
        .applyInArrow(mark_repeats, _BLOCKS)
        .groupBy("bucket")
        .applyInArrow(
            merge_windows, "doc_id long, removed array<struct<start: long, end: long>>"
        )
    )


def _partition_windows(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for doc_ids, starts, first, second in _window_chunks(batches, width):
        is_repeat = _occurs_in_earlier_document(first, second, doc_ids)
        # Known repeats need no hash. Partition them by document id to avoid bucket skew.
        first[is_repeat] = 0
        second[is_repeat] = mix64(doc_ids[is_repeat].view("u8")) << np.uint64(16)
        windows = np.rec.fromarrays(
            [doc_ids, starts, first, second, is_repeat], _WINDOW
        )
        yield _pack(windows, (second >> np.uint64(16)) % np.uint64(buckets))


def _window_chunks(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[list[np.ndarray]]:
    """Yield each window's document id, position and two hashes, in chunks of about a million."""
    pending = []
    for batch in split_text_batches(batches):
        words = word_hashes(batch["text"])
        counts = np.maximum(np.diff(words.offsets) - width + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], counts)
        pending.append(
            (
                np.repeat(batch["doc_id"].to_numpy(), counts),
                window_starts - np.repeat(words.offsets[:-1], counts),
                rolling_hashes(words.values, window_starts, width),
                mix64(
                    rolling_hashes(
                        mix64(words.values), window_starts, width, _SECOND_BASE
                    )
                ),
            )
        )
        if sum(len(columns[0]) for columns in pending) >= _WINDOWS_PER_CHUNK:
            chunk, pending = [np.concatenate(column) for column in zip(*pending)], []
            yield chunk
    if pending:
        yield [np.concatenate(column) for column in zip(*pending)]


def _occurs_in_earlier_document(
    first: np.ndarray, second: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the windows whose hash pair also occurs in a lower-id document."""
    order = np.argsort(first)
    run_lengths = np.diff(run_offsets(first[order]))
    candidates = order[np.repeat(run_lengths > 1, run_lengths)]
    candidates = candidates[np.lexsort((second[candidates], first[candidates]))]
    runs = run_offsets(first[candidates], second[candidates])
    min_doc_ids = np.minimum.reduceat(doc_ids[candidates], runs[:-1])
    is_repeat = np.zeros(len(first), bool)
    is_repeat[candidates] = doc_ids[candidates] > np.repeat(min_doc_ids, np.diff(runs))
    return is_repeat


def _pack(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one block per bucket, byte-transposed for better shuffle compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    raw = (
        np.asarray(records)
        .view(np.uint8)
        .reshape(-1, records.itemsize)
        .take(order, axis=0)
    )
    runs = run_offsets(buckets[order])
    blocks = [raw[start:end].T.tobytes() for start, end in zip(runs, runs[1:])]
    return pa.record_batch(
        {
            "bucket": buckets[order[runs[:-1]]].view("i8"),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _unpack(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    byte_planes = [
        np.frombuffer(block, np.uint8).reshape(dtype.itemsize, -1)
        for block in blocks["block"].to_pylist()
    ]
    return np.hstack(byte_planes).T.copy().view(dtype).ravel()


def _intervals(locations: np.ndarray, width: int) -> pa.Table:
    locations = locations[np.lexsort((locations["start"], locations["doc_id"]))]
    doc_ids = locations["doc_id"]
    starts = locations["start"].astype(np.int64)
    is_span_start = is_run_start(doc_ids) | (np.diff(starts, prepend=0) > width)
    ends = starts[np.roll(is_span_start, -1)] + width
    spans = pa.StructArray.from_arrays([starts[is_span_start], ends], ["start", "end"])
    doc_offsets = run_offsets(doc_ids[is_span_start])
    return pa.table(
        {
            "doc_id": doc_ids[is_span_start][doc_offsets[:-1]],
            "removed": list_column(spans, doc_offsets),
        }
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        cleaned_texts, n_words, n_removed = [], [], []
        for text, spans in zip(
            batch["text"].cast("binary").tolist(), batch["removed"].tolist()
        ):
            words = text.split()
            n_words.append(len(words))
            for span in reversed(spans):
                del words[span["start"] : span["end"]]
            n_removed.append(n_words[-1] - len(words))
            cleaned_texts.append(b" ".join(words))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pa.array(cleaned_texts, pa.binary()).view(pa.string()),
                "n_words": n_words,
                "n_removed": n_removed,
                "removed": batch["removed"],
            }
        )
