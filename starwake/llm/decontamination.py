"""Detect benchmark items in training documents with size-partitioned MinHash containment search.

A short item in a long document has a Jaccard similarity near zero, so their signatures would rarely
match. The search is therefore asymmetric. An item's sketch is its ``k`` smallest shingle hashes,
and a document is a candidate if it contains one of them. Items are partitioned by set size, and
each partition's ``k`` is one more than the number of missing shingles allowed for its largest item,
so there are no false negatives. Candidates are verified against the actual shingles.

Sketches are broadcast in blocks of bounded size. Documents are only scanned, once per block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from starwake.llm.arrays import (
    HashIndex,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    split_text_batches,
)
from starwake.llm.tables import text_or_empty, select_texts
from starwake.llm.words import shingle_hashes, shingle_sets, shingles
from starwake.sources.scratch import frees_scratch, materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Target size of each broadcast block of item texts and sketches.
BLOCK_BYTES = 64_000_000
# Maximum ratio between the largest and smallest set sizes in a size partition.
_PARTITION_RATIO = 1.5


@frees_scratch
def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``(doc_id, item_id, shared, item_shingles, containment)`` per document-item match.

    An item ``(item_id, text)`` matches a document that contains at least ``min_percent`` of its
    `words.shingles`. An item shorter than one shingle therefore only matches a document with the
    same words, and text that is null or has no words never matches. Ids are passed through: null
    ids stay null and duplicate rows produce duplicate matches.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    sketches = materialize(
        items.select(col("item_id").cast("long"), text_or_empty()).mapInArrow(
            partial(_sketch_items, shingle_words, min_percent),
            "item_id long, text string, sketch array<long>, min_hits long",
        )
    )
    n_bytes = sketches.agg(
        expr("sum(octet_length(text) + 16 * size(sketch) + 32)")
    ).first()[0]
    n_blocks = (n_bytes or 0) // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block = sketches.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        )
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            block.toArrow().combine_chunks()
        )
        block_matches = materialize(
            select_texts(docs).mapInArrow(
                partial(
                    _find_contamination, broadcast_items, shingle_words, min_percent
                ),
                "doc_id long, item_id long, shared long, item_shingles long",
            )
        )
        broadcast_items.destroy()
        return block_matches

    matches = reduce(DataFrame.union, map(search_block, range(n_blocks)))
    return matches.withColumn("containment", expr("shared / item_shingles"))


def _sketch_items(
    width: int, min_percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add each item's sketch and the minimum number of sketch hits a matching document needs."""

    def get_max_missing(sizes: np.ndarray) -> np.ndarray:
        return sizes * (100 - min_percent) // 100

    for batch in split_text_batches(batches):
        sets = shingle_sets(batch["text"], width)
        sizes = np.diff(sets.offsets)
        partition = np.floor(np.log(np.maximum(sizes, 1)) / np.log(_PARTITION_RATIO))
        max_sizes = np.ceil(_PARTITION_RATIO ** (partition + 1)).astype(np.int64)
        lengths = np.minimum(get_max_missing(max_sizes) + 1, sizes)
        min_hashes = sets.values[concat_ranges(sets.offsets[:-1], lengths)].view(
            np.int64
        )
        batch = batch.append_column(
            "sketch", list_column(min_hashes, lengths_to_offsets(lengths))
        )
        yield batch.append_column(
            "min_hits", pa.array(lengths - get_max_missing(sizes))
        )


def _find_contamination(
    shared: Broadcast, width: int, min_percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    items = shared.value
    sketches = items["sketch"].combine_chunks()
    index = HashIndex(sketches.flatten().to_numpy().view(np.uint64))
    item_indices = sketches.value_parent_indices().to_numpy()
    min_hits = items["min_hits"].to_numpy()

    for batch in split_text_batches(batches):
        hashes = shingle_hashes(batch["text"], width)
        hash_indices, entry_indices = index.find(hashes.values)
        doc_indices = np.searchsorted(hashes.offsets, hash_indices, "right") - 1
        hits = np.unique(np.column_stack([doc_indices, entry_indices]), axis=0)
        hits[:, 1] = item_indices[hits[:, 1]]
        candidates, hit_counts = np.unique(hits, axis=0, return_counts=True)
        candidates = candidates[hit_counts >= min_hits[candidates[:, 1]]]

        matches = []
        for start, end in pairwise(run_offsets(candidates[:, 0])):
            doc_id, text = (
                column[candidates[start, 0]].as_py() for column in batch.columns
            )
            doc_shingles = shingles(text, width)
            for item_index in candidates[start:end, 1]:
                item_shingles = shingles(items["text"][item_index].as_py(), width)
                n_shared = len(item_shingles & doc_shingles)
                if 100 * n_shared >= min_percent * len(item_shingles):
                    matches.append(
                        (
                            doc_id,
                            items["item_id"][item_index].as_py(),
                            n_shared,
                            len(item_shingles),
                        )
                    )
        if matches:
            columns = [pa.array(column, pa.int64()) for column in zip(*matches)]
            yield pa.record_batch(
                columns, ["doc_id", "item_id", "shared", "item_shingles"]
            )
