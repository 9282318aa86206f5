"""Byte-level BPE encoding and decoding from a merge ranks file, with tiktoken-compatible ids.

Merging is a Spark expression: `merge_words` folds the ranked merges over each word's bytes using
higher-order functions and a rank map. It runs once for each of the corpus's most frequent words,
whose token ids are then broadcast. The number of rare words grows with the corpus, so each task
deduplicates them per batch and encodes them with a vectorized version of the same algorithm. Only
word counts are shuffled, never texts or tokens.
"""

from __future__ import annotations

import heapq
import json
import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    floor,
    from_json,
    get,
    lit,
    log2,
    make_valid_utf8,
    shiftleft,
    shiftright,
    size,
    split,
    transform,
    when,
)

from starwake.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    list_column,
    lengths_to_offsets,
    concat_ranges,
    split_text_batches,
)
from starwake.llm.splitting import SPLIT_PATTERN, split_words
from starwake.llm.tables import select_texts
from starwake.session import get_fixed_partition_count
from starwake.sources.scratch import frees_scratch, materialize

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
# Maximum number of words to pre-encode and broadcast. Does not affect the resulting token ids.
MAX_FREQUENT_WORDS = 500_000
# The fold is quadratic in word length, so longer words are merged with a heap instead.
MAX_FOLD_LENGTH = 128

# The fold stores each piece as a packed integer: the rank of its merge with the next piece in the
# high bits, and its own id in the low bits. The minimum packed value is thus the next merge.
_ID_BITS = 20
_NO_PIECE = (1 << _ID_BITS) - 1
_NO_MERGE = _NO_PIECE << _ID_BITS
_SLOT_MASK = (1 << 14) - 1
# Most lookups are for two small ids, which would collide in the first buckets without this shift.
_SLOT_SHIFT = 7
_BYTES_PER_LOOKUP = 5_000_000


@dataclass(frozen=True)
class Vocabulary:
    """BPE pieces ordered by rank (which is also the token id), and the pre-tokenization pattern."""

    pieces: Sequence[bytes]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local ``.tiktoken`` file with one Base64-encoded piece and its rank per line.

        Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
        """
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        by_rank = {int(rank): b64decode(piece) for piece, rank in filter(None, lines)}
        if max(by_rank) >= _NO_PIECE:
            raise ValueError(f"ranks must be below {_NO_PIECE}")
        return cls(
            [by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)], pattern
        )

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from piece to rank."""
        return {piece: rank for rank, piece in enumerate(self.pieces) if piece}

    @cached_property
    def merges(self) -> pd.Series:
        """Mapping from each mergeable id pair to its packed merge rank and left id.

        There is one pair per piece, because its bytes merge in the same order in any context.
        """
        packed_by_pair = {}
        for piece, rank in self.ranks.items():
            match _merge_by_heap(piece, self.ranks, fewest=2):
                case left, right:
                    packed_by_pair[(left << _ID_BITS) | right] = (
                        rank << _ID_BITS
                    ) | left
        return pd.Series(packed_by_pair, dtype=np.int64)

    @property
    def rank_map(self) -> pa.Array:
        """The `merges` table as a single ``array<map<long, long>>`` value.

        Spark map lookups are linear scans, so the entries are hashed into small buckets.
        """
        pairs = self.merges.index.to_numpy()
        packed = self.merges.to_numpy()
        buckets = (
            ((pairs >> _ID_BITS) << _SLOT_SHIFT) ^ (pairs & _NO_PIECE)
        ) & _SLOT_MASK
        order = np.argsort(buckets, kind="stable")
        offsets = pa.array(
            lengths_to_offsets(np.bincount(buckets, minlength=_SLOT_MASK + 1)),
            pa.int32(),
        )
        maps = pa.MapArray.from_arrays(offsets, pairs[order], packed[order])
        return list_column(maps, np.array([0, len(maps)]))


@frees_scratch
def encode(
    docs: DataFrame, vocabulary: Vocabulary, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Tokenize each document into ``(doc_id, token_ids)``, without special tokens.

    Null text yields no tokens, and invalid UTF-8 is encoded as the replacement character.
    """
    texts = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    counts = texts.mapInArrow(
        partial(_count_words, vocabulary.pattern), "word string, n long"
    )
    top_words = _most_frequent(counts, frequent_words).repartition(
        get_fixed_partition_count(docs.sparkSession)
    )
    cache = _merge_frequent(materialize(top_words), vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast(
        (cache, vocabulary.ranks, vocabulary.merges)
    )
    return texts.mapInArrow(
        partial(_encode_texts, shared, vocabulary.pattern),
        "doc_id long, token_ids array<int>",
    )


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, skipping unknown and null ids."""
    return concat_pieces(token_ids, vocabulary.pieces)


def concat_pieces(ids: Column, pieces: Sequence[bytes]) -> Column:
    """Concatenate the pieces indexed by ``ids`` into one binary value."""
    table = pa.array([*pieces, b""], pa.binary())
    unk_id = len(pieces)

    def concat_batch(id_lists: pa.Array) -> pa.Array:
        idx = id_lists.flatten().fill_null(unk_id).to_numpy()
        data, offsets = get_bytes_and_offsets(
            table.take(np.where((idx >= 0) & (idx < unk_id), idx, unk_id))
        )
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.if_else(
            id_lists.is_valid(), binary_column(data, offsets[row_offsets]), None
        )

    return arrow_udf(concat_batch, "binary")(ids.cast("array<int>"))


def merge_words(words: Column, vocabulary: Vocabulary, rank_map: Column) -> Column:
    """Encode each non-empty word by merging its lowest-rank adjacent pair until no merge applies.

    ``rank_map`` is a column holding the vocabulary's rank map. As a literal it would be copied and
    printed with every query plan, and the session would retain those plan strings.
    """
    byte_ids = _literal(
        [vocabulary.ranks[bytes([byte])] for byte in range(256)], "array<long>"
    )
    return transform(words, lambda word: _fold_merges(word, byte_ids, rank_map))


def _merge_frequent(words: DataFrame, vocabulary: Vocabulary) -> pa.Table:
    """Encode a bounded set of words and collect ``(word, ids)``, using one rank map per batch."""
    rank_map = vocabulary.rank_map

    def attach_rank_map(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_list = list_column(batch["word"], np.array([0, len(batch)]))
            yield pa.record_batch({"word": word_list, "rank_map": rank_map})

    batched = words.mapInArrow(
        attach_rank_map, "word array<string>, rank_map array<map<long, long>>"
    )
    ids = merge_words(col("word"), vocabulary, col("rank_map"))
    encoded = batched.select("word", ids.alias("ids")).toArrow()
    return pa.table(
        list(map(pc.list_flatten, encoded.columns)), ["word", "ids"]
    ).combine_chunks()


def _fold_merges(word: Column, byte_ids: Column, rank_map: Column) -> Column:
    def pack(left: Column, right: Column) -> Column:
        pair_hash = shiftleft(left, _SLOT_SHIFT).bitwiseXOR(right)
        bucket = get(rank_map, pair_hash.bitwiseAND(_SLOT_MASK).cast("int"))
        pair = shiftleft(left, _ID_BITS).bitwiseOR(right)
        return coalesce(bucket[pair], left.bitwiseOR(_NO_MERGE))

    def get_id(packed_value: Column) -> Column:
        return packed_value.bitwiseAND(_NO_PIECE)

    def merge_at(packed: Column, i: Column) -> Column:
        new_id = shiftright(packed[i], _ID_BITS)
        updated = array(
            pack(get_id(packed[i - 1]), new_id), pack(new_id, get_id(packed[i + 2]))
        )
        before = F.slice(packed, 1, i - 1)
        after = F.slice(packed, i + 3, size(packed))
        return flatten(array(before, updated, after))

    def merge_best_pair(packed: Column, _: Column) -> Column:
        best = array_min(packed)
        pos = array_position(packed, best).cast("int") - 1
        return when(best >= _NO_MERGE, packed).otherwise(
            _let(pos, lambda i: merge_at(packed, i))
        )

    def apply_merges(ids: Column) -> Column:
        packed = transform(ids, lambda token_id, i: pack(token_id, get(ids, i + 1)))
        packed = aggregate(F.slice(ids, 4, size(ids)), packed, merge_best_pair)
        return array_remove(
            transform(packed, lambda x: get_id(x).cast("int")), _NO_PIECE
        )

    # Pad both ends with a sentinel that never merges, so every merge has two neighbours.
    sentinel = array(lit(_NO_PIECE).cast("long"))
    single_bytes = split(F.decode(word.cast("binary"), "ISO-8859-1"), "")
    ids = transform(single_bytes, lambda byte: byte_ids[F.ascii(byte)])
    return _let(concat(sentinel, ids, sentinel), apply_merges)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _literal(value: list, sql_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), sql_type)


def _most_frequent(batch_counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, using a count cutoff to avoid a sort."""
    counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    )
    # Bucket counts on a log scale: eight buckets per doubling, a few hundred in total.
    bucketed = counts.withColumn("step", floor(8 * log2("n")))
    for bucket, num_words in sorted(
        bucketed.groupBy("step").count().collect(), reverse=True
    ):
        if (limit := limit - num_words) < 0:
            return bucketed.where(col("step") > bucket).select("word")
    return counts.select("word")


def _pretokenize_batches(
    batches: Iterable[pa.RecordBatch], pattern: str
) -> Iterator[pa.RecordBatch]:
    """Yield ``(doc_id, words)``, pre-tokenized in small slices and recombined to reduce lookups."""
    for batch in split_text_batches(batches, _BYTES_PER_LOOKUP):
        words = [
            split_words(chunk["text"], pattern) for chunk in split_text_batches([batch])
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "words": pa.concat_arrays(words)}
        )


def _count_words(
    pattern: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count words that repeat within a batch. Singletons are cheaper to encode than to count."""
    for batch in _pretokenize_batches(batches, pattern):
        counts = pa.record_batch(
            batch["words"].flatten().value_counts().flatten(), ["word", "n"]
        )
        counts = counts.filter(pc.greater(counts["n"], 1))
        yield counts.filter(
            pc.less_equal(pc.binary_length(counts["word"]), MAX_FOLD_LENGTH)
        )


def _encode_texts(
    shared: Broadcast, pattern: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up frequent words in the broadcast cache and encode each other word once per batch."""
    cache, ranks, merges = shared.value
    for batch in _pretokenize_batches(batches, pattern):
        words = batch["words"].flatten().dictionary_encode()
        matches = pc.index_in(cache["word"], words.dictionary).combine_chunks()
        positions = np.full(len(words.dictionary), -1, np.int32)
        positions[matches.drop_null().to_numpy()] = np.arange(
            len(matches) - matches.null_count
        )
        cache_misses = np.flatnonzero(positions < 0)
        positions[cache_misses] = np.arange(
            len(positions) - len(cache_misses), len(positions)
        )

        cached_ids = cache["ids"].filter(matches.is_valid()).chunks
        merged_ids = _merge_vectorized(
            words.dictionary.take(cache_misses), ranks, merges
        )
        ids = pa.concat_arrays(
            [*(chunk.cast(merged_ids.type) for chunk in cached_ids), merged_ids]
        )
        ids = ids.take(positions[words.indices.to_numpy()])
        doc_offsets = lengths_to_offsets(batch["words"].value_lengths().to_numpy())
        token_ids = list_column(ids.values, ids.offsets.to_numpy()[doc_offsets])
        yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})


def _merge_vectorized(
    words: pa.Array, ranks: dict[bytes, int], merges: pd.Series
) -> pa.ListArray:
    """Encode each non-empty word with a NumPy implementation of `_fold_merges`.

    Words with the same number of pieces form the rows of a matrix. Each step merges the best pair
    in every row, reducing the width by one so the next shorter words can be appended.
    """
    data, offsets = get_bytes_and_offsets(words)
    starts, lengths = offsets[:-1], np.diff(offsets)
    ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)[data]
    counts = np.ones(len(words), np.int64)
    # Unknown pairs get index -1, which selects the sentinel appended here.
    pair_ranks = np.append(merges.to_numpy() >> _ID_BITS, _NO_PIECE).astype(np.int32)

    def lookup_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << _ID_BITS) | right
        return pair_ranks[merges.index.get_indexer(pairs.ravel())].reshape(pairs.shape)

    for i in np.flatnonzero(lengths > MAX_FOLD_LENGTH):
        merged_ids = _merge_by_heap(words[i].as_py().encode(), ranks)
        ids[starts[i] : starts[i] + len(merged_ids)], counts[i] = merged_ids, len(
            merged_ids
        )

    max_length = lengths[lengths <= MAX_FOLD_LENGTH].max(initial=0)
    active = np.empty(0, np.int64)
    pieces = merge_ranks = np.empty(0, np.int32)
    for width in range(max_length, 0, -1):
        new_indices = np.flatnonzero(lengths == width)
        # End each row with a sentinel that never merges, so every merge has two neighbours.
        new_rows = np.full((len(new_indices), width + 1), _NO_PIECE, np.int32)
        new_rows[:, :width] = ids[starts[new_indices, None] + np.arange(width)]
        active = np.append(active, new_indices)
        pieces = np.append(pieces, new_rows)
        merge_ranks = np.append(
            merge_ranks, lookup_ranks(new_rows, np.roll(new_rows, -1))
        )

        pos = merge_ranks.reshape(-1, width + 1).argmin(axis=1) + np.arange(
            len(active)
        ) * (width + 1)
        is_done = merge_ranks[pos] == _NO_PIECE
        done = active[is_done]
        active = active[~is_done]
        pos = pos[~is_done]
        ids[starts[done, None] + np.arange(width)] = pieces.reshape(-1, width + 1)[
            is_done, :width
        ]
        counts[done] = width

        pieces[pos] = merged_ids = merge_ranks[pos]
        merge_ranks[pos - 1] = lookup_ranks(pieces[pos - 1], merged_ids)
        merge_ranks[pos] = lookup_ranks(merged_ids, pieces[pos + 2])
        keep_mask = np.repeat(~is_done, width + 1)
        keep_mask[pos + 1] = False
        pieces = pieces[keep_mask]
        merge_ranks = merge_ranks[keep_mask]
    return list_column(ids[concat_ranges(starts, counts)], lengths_to_offsets(counts))


def _merge_by_heap(word: bytes, ranks: dict[bytes, int], fewest: int = 1) -> list[int]:
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap = []

    def push_candidate(boundary: int) -> None:
        if boundary in start_by_end and boundary in end_by_start:
            start = start_by_end[boundary]
            end = end_by_start[boundary]
            if (rank := ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, boundary, end))

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap and len(end_by_start) > fewest:
        _, start, boundary, end = heapq.heappop(heap)
        if end_by_start.get(start) == boundary and end_by_start.get(boundary) == end:
            del end_by_start[boundary], start_by_end[boundary]
            end_by_start[start], start_by_end[end] = end, start
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
