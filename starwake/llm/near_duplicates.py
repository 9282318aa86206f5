"""Group near-duplicate documents using a multi-index Hamming join on MinHash signatures.

Only the groups are needed, so the pairs within a group are never enumerated:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Signatures are bucketed by a `MultiIndex`. Each document is first compared with its *pivots*, the
   lowest-id document in each of its buckets. This links most of any large group of near duplicates
   in linear time.
3. Documents still unconnected within a bucket are compared exhaustively, tile by tile, so every
   pair within the signature radius is either compared or known to be connected.

Candidates are verified against the full shingle sets. Documents that reach the same document after
two hops to the lowest-id pivot within the radius are partitioned into *blocks* of bounded size.
Both documents of a candidate pair are assigned to their *block pair* (the ``meeting`` column),
which receives each text once and returns only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    expr,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from starwake.graph.components import connected_components
from starwake.graph.dense import first_reachable, intersection_sizes
from starwake.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    split_text_batches,
)
from starwake.llm.bloom import apply_bloom_filter
from starwake.llm.minhash import MultiIndex
from starwake.llm.tables import select_texts_with_ids
from starwake.llm.words import Hashes, shingle_sets
from starwake.operators.skew import GroupStat, with_group_stats
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize

# Added to each document's shingle count when sizing blocks, to also bound documents per block.
_DOCUMENT_WEIGHT = 250


@dataclass(frozen=True)
class Settings:
    """Documents are linked if their ``shingle_words``-word shingles are ``min_percent`` similar.

    The default index suits thresholds of 80 percent or more. ``tile_size`` (signatures) and
    ``block_weight`` (shingles) only bound per-task memory and do not affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    index: MultiIndex = MultiIndex()
    tile_size: int = 2_000
    block_weight: int = 600_000


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row with a non-null id.

    ``component_id`` is the lowest id in the connected component, and that document is ``kept``.
    Documents are compared by the Jaccard similarity of `words.shingles`. Texts that are null or
    have no words are never linked. Duplicate rows each get the same result.
    """
    texts = select_texts_with_ids(docs)
    signatures = materialize(
        texts.mapInArrow(
            partial(_compute_signatures, settings),
            "doc_id long, n_shingles long, digest binary, signature binary",
        )
    )
    duplicates = broadcast_if_small(
        materialize(
            _find_duplicate_groups(signatures.filter("n_shingles > 0"), "digest")
        )
    )
    doc_nodes = signatures.join(duplicates, "digest", "left").withColumn(
        "node", coalesce("least_id", "doc_id")
    )
    distinct_sets = materialize(
        doc_nodes.filter("node = doc_id AND n_shingles > 0")
        .select("doc_id", "n_shingles", "signature")
        .distinct()
    )
    groups = with_group_stats(
        connected_components(_spanning_links(distinct_sets, texts, settings)),
        ["component"],
        "node",
        component_id=GroupStat(F.min("node"), F.min),
    )
    return (
        doc_nodes.join(broadcast_if_small(materialize(groups)), "node", "left")
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, node) AS component_id"
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def _find_duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """Return the keys shared by multiple documents, each with its lowest ``doc_id``."""
    groups = df.groupBy(key).agg(
        F.min("doc_id").alias("least_id"), F.max("doc_id").alias("last")
    )
    return groups.filter("least_id < last").drop("last")


def _spanning_links(
    signatures: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``(doc_id, root)`` edges with the same components as the full similarity graph."""
    bucket_keys = signatures.select("doc_id", "signature").mapInArrow(
        partial(_index_keys, settings.index), "doc_id long, keys array<long>"
    )
    bucket_keys = bucket_keys.select(explode("keys").alias("key"), "doc_id")
    buckets = materialize(
        _find_duplicate_groups(bucket_keys, "key").toDF("key", "pivot")
    )
    entries = materialize(
        apply_bloom_filter(bucket_keys, buckets, ["key"]).join(buckets, "key")
    )

    pivot_pairs = materialize(
        entries.filter("doc_id != pivot")
        .select("doc_id", "pivot")
        .distinct()
        .join(signatures, "doc_id")
        .join(
            signatures.selectExpr("doc_id AS pivot", "signature AS pivot_signature"),
            "pivot",
        )
        .mapInArrow(
            partial(_filter_near_pivot, settings.index), "doc_id long, pivot long"
        )
    )
    members = materialize(_with_blocks(signatures, pivot_pairs, settings.block_weight))
    candidates = (
        pivot_pairs.join(members.select("doc_id", "block"), "doc_id")
        .join(members.selectExpr("doc_id AS pivot", "block AS other"), "pivot")
        .selectExpr("explode(array(doc_id, pivot)) AS doc_id", "block", "other")
    )
    initial_edges = materialize(_verify_candidates(candidates, texts, settings))

    tiles = _build_candidate_tiles(
        entries.drop("pivot"), members, initial_edges, settings.tile_size
    )
    candidates = tiles.mapInArrow(
        partial(_assign_candidate_blocks, settings.index),
        "doc_id long, block long, other long",
    )
    return initial_edges.union(_verify_candidates(candidates, texts, settings))


def _with_blocks(
    signatures: DataFrame, pivot_pairs: DataFrame, block_weight: int
) -> DataFrame:
    """Return ``(doc_id, signature, block)``, co-locating similar documents in few blocks."""
    min_pivots = materialize(
        pivot_pairs.groupBy("doc_id").agg(F.min("pivot").alias("pivot"))
    )
    blocking_keys = min_pivots.join(
        min_pivots.toDF("pivot", "onward"), "pivot", "left"
    ).selectExpr("doc_id", "coalesce(onward, pivot) AS home")
    weighted_docs = with_group_stats(
        signatures.join(blocking_keys, "doc_id", "left").withColumn(
            "home", coalesce("home", "doc_id")
        ),
        ["home"],
        "doc_id",
        weight=GroupStat(F.sum(col("n_shingles") + _DOCUMENT_WEIGHT)),
    )
    block = xxhash64("home", _shard_id(ceil(col("weight") / block_weight)))
    return weighted_docs.select("doc_id", "signature", block.alias("block"))


def _shard_id(n_shards: Column) -> Column:
    return pmod(xxhash64("doc_id"), n_shards)


def _build_candidate_tiles(
    entries: DataFrame, members: DataFrame, edges: DataFrame, tile_size: int
) -> DataFrame:
    """Split buckets into bounded tiles that cover every pair not yet known to be connected.

    Documents with the same ``root`` are connected. Those under a bucket's most common root need no
    comparison with each other, so only the rest (``is_stray``) are compared with the whole bucket.
    """
    roots = materialize(edges.groupBy("doc_id").agg(F.min("root").alias("root")))
    entries_with_roots = entries.join(
        broadcast_if_small(roots), "doc_id", "left"
    ).withColumn("root", coalesce("root", "doc_id"))
    unresolved_buckets = materialize(
        entries_with_roots.groupBy("key", "root")
        .count()
        .groupBy("key")
        .agg(
            max_by("root", "count").alias("main_root"),
            ceil((F.sum("count") - F.max("count")) / tile_size).alias("tile_rows"),
            ceil(F.sum("count") / tile_size).alias("tile_columns"),
        )
        .filter("tile_rows > 0")
    )

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("is_stray")
        )

    n_rows = col("tile_rows")
    n_columns = col("tile_columns")
    member_tiles = transform(
        sequence(lit(0), n_rows - 1),
        lambda row: assign_tile(row, _shard_id(n_columns), False),
    )
    probe_tiles = transform(
        sequence(lit(0), n_columns - 1),
        lambda column: assign_tile(_shard_id(n_rows), column, True),
    )
    assignments = when(expr("root = main_root"), member_tiles).otherwise(
        concat(member_tiles, probe_tiles)
    )
    member = struct("doc_id", "root", "block", "signature", "is_stray")
    return (
        entries_with_roots.join(broadcast_if_small(unresolved_buckets), "key")
        .join(members, "doc_id")
        .select("*", inline(assignments))
        .groupBy("key", "row", "column")
        .agg(collect_list(member).alias("members"))
        .select("key", "members")
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Verify ``(doc_id, block, other)`` candidates per block pair; return ``(doc_id, root)``."""
    assignments = materialize(
        candidates.selectExpr(
            "doc_id", "xxhash64(least(block, other), greatest(block, other)) AS meeting"
        ).distinct()
    )
    return (
        texts.join(broadcast_if_small(assignments), "doc_id")
        .groupBy("meeting")
        .agg(collect_set(struct("doc_id", "text")).alias("guests"))
        .mapInArrow(
            partial(_link_similar_documents, settings), "doc_id long, root long"
        )
    )


def _compute_signatures(
    settings: Settings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingles = shingle_sets(batch["text"], settings.shingle_words)
        signatures = settings.index.sign(shingles)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(shingles.offsets),
                "digest": [
                    sha256(shingles.values[a:b]).digest()
                    for a, b in pairwise(shingles.offsets)
                ],
                "signature": binary_column(
                    signatures.ravel(), _row_offsets(signatures)
                ),
            }
        )


def _row_offsets(matrix: np.ndarray) -> np.ndarray:
    return np.arange(len(matrix) + 1) * matrix.shape[1]


def _signatures(index: MultiIndex, column: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(column)[0].view(index.symbol).reshape(-1, index.length)


def _index_keys(
    index: MultiIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = index.keys(_signatures(index, batch["signature"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "keys": list_column(keys.ravel(), _row_offsets(keys)),
            }
        )


def _filter_near_pivot(
    index: MultiIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_sigs, pivot_sigs = (
            _signatures(index, batch[name]) for name in ("signature", "pivot_signature")
        )
        yield batch.select(["doc_id", "pivot"]).filter(
            (doc_sigs != pivot_sigs).sum(axis=1) <= index.radius
        )


def _assign_candidate_blocks(
    index: MultiIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pair each document with every block that has a candidate match not yet connected to it."""
    for tiles in batches:
        members = tiles["members"].flatten()
        signatures = _signatures(index, members.field("signature"))
        doc_ids, roots, blocks, is_probe = (
            np.asarray(members.field(name))
            for name in ("doc_id", "root", "block", "is_stray")
        )
        bounds = pairwise(
            lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
        )
        candidates = set()
        for key, (start, end) in zip(tiles["key"].to_numpy(), bounds):
            probes = start + np.flatnonzero(is_probe[start:end])
            targets = start + np.flatnonzero(~is_probe[start:end])
            is_close = index.close_pairs(key, signatures[probes], signatures[targets])
            is_close &= roots[probes, None] != roots[targets]
            if not is_close.any():
                continue
            for left, right, pairs in (probes, targets, is_close), (
                targets,
                probes,
                is_close.T,
            ):
                for block in set(blocks[right[pairs.any(axis=0)]].tolist()):
                    matched = left[pairs[:, blocks[right] == block].any(axis=1)]
                    ids = zip(doc_ids[matched].tolist(), blocks[matched].tolist())
                    candidates.update(
                        (doc_id, doc_block, block) for doc_id, doc_block in ids
                    )
        if candidates:
            yield pa.record_batch(list(zip(*candidates)), ["doc_id", "block", "other"])


def _link_similar_documents(
    settings: Settings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked_ids, roots = [], []
        for block_pair in batch["guests"]:
            members = block_pair.values.sort(by="doc_id")
            shingles = shingle_sets(members.field("text"), settings.shingle_words)
            root_indices, _ = first_reachable(_links(shingles, settings.min_percent))
            doc_ids = members.field("doc_id").to_numpy()
            is_duplicate = doc_ids != doc_ids[root_indices]
            linked_ids.append(doc_ids[is_duplicate])
            roots.append(doc_ids[root_indices][is_duplicate])
        if linked_ids:
            yield pa.record_batch(
                {"doc_id": np.concatenate(linked_ids), "root": np.concatenate(roots)}
            )


def _links(shingles: Hashes, min_percent: int) -> np.ndarray:
    """Return the adjacency matrix of sets with a Jaccard similarity of at least ``min_percent``."""
    order = np.argsort(shingles.values)
    doc_freqs = np.diff(run_offsets(shingles.values[order]))
    shared_indices = order[np.repeat(doc_freqs > 1, doc_freqs)]
    memberships = (
        offsets_to_row_indices(shingles.offsets)[shared_indices],
        shingles.values[shared_indices],
    )
    sizes = np.diff(shingles.offsets)
    overlaps = intersection_sizes(memberships, memberships, (len(sizes),) * 2).astype(
        np.int64
    )
    np.fill_diagonal(overlaps, sizes)
    return (100 + min_percent) * overlaps >= min_percent * (sizes[:, None] + sizes)
