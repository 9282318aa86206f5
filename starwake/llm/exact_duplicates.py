"""Exact deduplication of incoming batches against immutable snapshots.

A snapshot holds distinct texts, hashed into buckets, and one static binary fuse filter per bucket.
Each batch is first deduplicated by SHA-256, so even a billion copies of a text reduce to one
digest. The filters then rule out nearly all new digests. Only the positives are joined with their
text and compared byte for byte against the entries in their buckets.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    sha2,
    xxhash64,
)

from starwake.llm.fuse_filter import FuseFilter
from starwake.llm.tables import select_texts_with_ids
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize

TEXTS_PER_BUCKET = 50_000

_ENTRIES = "bucket long, key long, doc_id long, text string"
_FILTERS = (
    "bucket long, buckets long, seed long, segment_length long, fingerprints binary"
)


class Snapshot(NamedTuple):
    """Distinct texts as ``(bucket, key, doc_id, text)``, with a key filter for each bucket."""

    entries: DataFrame
    filters: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, texts_per_bucket: int = TEXTS_PER_BUCKET
    ) -> Snapshot:
        """Build a snapshot of the documents in scratch space, without shuffling their text."""
        buckets = docs.count() // texts_per_bucket + 1

        def build_filter(bucket: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(bucket["key"].to_numpy())
            row = {
                "bucket": bucket["bucket"][0].as_py(),
                "buckets": buckets,
                **fuse_filter._asdict(),
            }
            return pa.Table.from_pylist([row])

        keyed_texts = select_texts_with_ids(docs).withColumn(
            "key", _key_of(sha2("text", 256))
        )
        entries = materialize(
            keyed_texts.select(_bucket(buckets), "key", "doc_id", "text")
        )
        keys_by_bucket = entries.select("bucket", "key").distinct().groupBy("bucket")
        return cls(
            entries, materialize(keys_by_bucket.applyInArrow(build_filter, _FILTERS))
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Snapshot:
        """Load a previously saved snapshot."""
        return cls(
            spark.read.schema(_ENTRIES).parquet(f"{folder}/entries"),
            spark.read.schema(_FILTERS).parquet(f"{folder}/filters"),
        )

    def save(self, folder: str) -> None:
        """Write the snapshot as Parquet to a folder that does not already contain one."""
        self.entries.write.parquet(f"{folder}/entries", compression="zstd")
        self.filters.write.parquet(f"{folder}/filters")

    def screen(self, doc_keys: DataFrame) -> DataFrame:
        """Return the rows whose ``key`` may be in the snapshot, with their ``bucket``."""

        def probe_filter(rows: pa.Table, filters: pa.Table) -> pa.Table:
            mask = np.zeros(len(rows), bool)
            for filter_row in filters.select(FuseFilter._fields).to_pylist():
                mask = FuseFilter(**filter_row).may_contain(rows["key"].to_numpy())
            return rows.filter(mask)

        (buckets,) = self.filters.select("buckets").first() or (1,)
        bucketed = doc_keys.select(_bucket(buckets), "*")
        cogrouped = bucketed.groupBy("bucket").cogroup(self.filters.groupBy("bucket"))
        return cogrouped.applyInArrow(probe_filter, bucketed.schema)

    def find(self, doc_keys: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``(doc_id, keep_id)`` for ``(doc_id, key)`` rows whose text is in the snapshot."""
        positives = materialize(self.screen(doc_keys))
        candidate_keys = broadcast_if_small(positives)
        entries = self.entries.withColumnRenamed("doc_id", "keep_id")
        entries = entries.join(candidate_keys, ["bucket", "key"], "semi")
        candidates = texts.join(candidate_keys, "doc_id")
        return candidates.join(entries, ["bucket", "key", "text"]).select(
            "doc_id", "keep_id"
        )


@frees_scratch
def match_batch(batch: DataFrame, snapshots: Sequence[Snapshot] = ()) -> DataFrame:
    """Return ``(doc_id, keep_id, text_sha256)`` for each batch row with a non-null id.

    ``keep_id`` is the id of a byte-identical snapshot document, or else the largest id in the batch
    with the same text. Null text is treated as empty. Rows where ``doc_id`` equals ``keep_id`` form
    the next snapshot.
    """
    texts = select_texts_with_ids(batch)
    digests = materialize(
        texts.select("doc_id", sha2("text", 256).alias("text_sha256"))
    )
    groups = materialize(
        digests.groupBy("text_sha256").agg(
            F.max("doc_id").alias("doc_id"), count("*").alias("n")
        )
    )
    doc_keys = groups.select("doc_id", _key_of(col("text_sha256")).alias("key"))
    matches = reduce(
        DataFrame.union,
        (snapshot.find(doc_keys, texts) for snapshot in snapshots),
        groups.selectExpr("doc_id", "doc_id AS keep_id").limit(0),
    )
    canonical_ids = materialize(
        groups.join(
            matches.groupBy("doc_id").agg(F.max("keep_id").alias("kept")),
            "doc_id",
            "left",
        )
        .filter("n > 1 OR kept IS NOT NULL")
        .selectExpr("text_sha256", "coalesce(kept, doc_id) AS keep_id")
    )
    return digests.join(
        broadcast_if_small(canonical_ids), "text_sha256", "left"
    ).selectExpr("doc_id", "coalesce(keep_id, doc_id) AS keep_id", "text_sha256")


@frees_scratch
def exact_duplicate_groups(
    docs: DataFrame, batches: int = 2, texts_per_bucket: int = TEXTS_PER_BUCKET
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row with a non-null id.

    Among identical texts, the one with the largest id is kept; null text is treated as empty. The
    input is processed as ``batches`` id ranges in descending order, each matched against snapshots
    of the earlier ranges. The result does not depend on the number of batches. Duplicate rows are
    each counted and get the same result.
    """
    texts = select_texts_with_ids(docs)
    quantiles = [i / batches for i in range(1, batches)]
    bounds = quantiles and texts.agg(percentile_approx("doc_id", quantiles)).first()[0]
    snapshots, matches = [], []
    for bound in reversed(bounds or []):
        batch = texts.filter(col("doc_id") > bound)
        texts = texts.filter(col("doc_id") <= bound)
        matches.append(materialize(match_batch(batch, snapshots)))
        duplicates = broadcast_if_small(
            matches[-1].filter("doc_id != keep_id").select("doc_id")
        )
        snapshots.append(
            Snapshot.build(batch.join(duplicates, "doc_id", "anti"), texts_per_bucket)
        )
    all_matches = reduce(
        DataFrame.union, matches, materialize(match_batch(texts, snapshots))
    )

    group_sizes = materialize(
        all_matches.groupBy("keep_id").count().filter("count > 1")
    )
    return all_matches.join(
        broadcast_if_small(group_sizes), "keep_id", "left"
    ).selectExpr(
        "doc_id",
        "keep_id",
        "coalesce(count, 1) AS group_size",
        "doc_id = keep_id AS kept",
        "text_sha256",
    )


def _key_of(digest: Column) -> Column:
    return xxhash64(digest)


def _bucket(buckets: int) -> Column:
    return pmod("key", lit(buckets)).alias("bucket")
