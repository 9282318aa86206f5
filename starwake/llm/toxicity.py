"""A toxicity classifier: sparse logistic regression over hashed word n-grams and skip-grams.

Labelled documents are hash-partitioned into shards of bounded size. Each task trains an
FTRL-proximal model on one shard, and Spark averages the weights. L1 regularization keeps the model
sparse and only non-zero weights are broadcast, so scoring is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, pmod, xxhash64

from starwake.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_text_batches,
)
from starwake.llm.ftrl import Ftrl
from starwake.llm.tables import select_texts
from starwake.llm.words import LOWER_CASE_UNPUNCTUATED, Hashes, distinct, word_hashes
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize

SHARD_BYTES = 8_000_000
MAX_SHARDS = 24
MAX_WEIGHTS = 5_000_000
# With fewer shards than this, each is trained with several row orderings to reduce variance.
_MIN_MODELS = 4
# Minimum document frequency within a shard for a feature to be kept.
_MIN_DOCUMENTS = 3
# Smoothing for each feature's odds ratio: a pseudo-count of documents with average toxicity.
_PRIOR_DOCUMENTS = 16
# Distances of the word pairs used as features: bigrams, and skip-grams that skip one word.
_PAIR_DISTANCES = (1, 2)
_BIAS = 0
_WEIGHTS_SCHEMA = "feature long, weight double"


@frees_scratch
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learner: Ftrl = Ftrl(),
    shard_bytes: int = SHARD_BYTES,
    max_shards: int = MAX_SHARDS,
) -> DataFrame:
    """Train on binary ``(doc_id, toxic)`` labels and return the model as ``(feature, weight)``.

    If the labelled texts exceed ``max_shards * shard_bytes``, training uses a sample of that size,
    selected by id hash. Null labels and ids are ignored; conflicting labels resolve to 1.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    examples = select_texts(docs).join(
        broadcast_if_small(materialize(doc_labels)), "doc_id"
    )
    total_bytes = examples.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    num_shards = total_bytes // shard_bytes + 1
    num_train_shards = min(num_shards, max_shards)
    num_orderings = ceil(_MIN_MODELS / num_train_shards)

    def fit_group(shard: pa.Table) -> pa.Table:
        return _fit_shard(
            replace(learner, seed=learner.seed + shard["order"][0].as_py()), shard
        )

    return materialize(
        examples.withColumn("shard", pmod(xxhash64("doc_id"), lit(num_shards)))
        .filter(col("shard") < num_train_shards)
        .withColumn("order", explode(lit(list(range(num_orderings)))))
        .groupBy("shard", "order")
        .applyInArrow(fit_group, _WEIGHTS_SCHEMA)
        .groupBy("feature")
        .agg((F.sum("weight") / (num_train_shards * num_orderings)).alias("weight"))
    )


def score_toxicity(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` per row: toxicity probability, and 1 if it is >= 0.5.

    Null or wordless texts are scored on the bias alone. A model trained on no labels scores 0.
    """
    if model.count() > MAX_WEIGHTS:
        raise ValueError(
            f"the model has over {MAX_WEIGHTS} weights; train it with a higher l1"
        )
    weights = docs.sparkSession.sparkContext.broadcast(model.toArrow())
    scores = select_texts(docs).mapInArrow(
        partial(_score, weights), "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _features(texts: pa.Array) -> Hashes:
    """Return the bias, word and word-pair feature hashes of each text, including duplicates."""
    words, offsets = word_hashes(texts, LOWER_CASE_UNPUNCTUATED)
    features = np.full((len(words), 1 + len(_PAIR_DISTANCES)), _BIAS, np.uint64)
    features[:, 0] = words
    row_ids = offsets_to_row_indices(offsets)
    for column, dist in enumerate(_PAIR_DISTANCES, 1):
        pairs = mix64(words[:-dist] * GOLDEN_GAMMA + words[dist:] + np.uint64(dist))
        features[:-dist, column] = np.where(
            row_ids[:-dist] == row_ids[dist:], pairs, _BIAS
        )
    offsets = offsets * features.shape[1]
    return Hashes(
        np.insert(features.ravel(), offsets[:-1], _BIAS),
        offsets + np.arange(len(offsets)),
    )


def _fit_shard(learner: Ftrl, shard: pa.Table) -> pa.Table:
    """Fit one shard. Features are scaled by their log odds ratio (Wang and Manning, 2012)."""
    shard = shard.sort_by("doc_id")
    labels = shard["toxic"].to_numpy()
    feature_sets = [
        distinct(_features(batch["text"]))
        for batch in split_text_batches(shard.to_batches())
    ]
    hashes, doc_freq = np.unique(
        np.concatenate([s.values for s in feature_sets]), return_counts=True
    )
    is_frequent = (doc_freq >= _MIN_DOCUMENTS) | (hashes == _BIAS)
    hashes = hashes[is_frequent]
    doc_freq = doc_freq[is_frequent]

    index = HashIndex(hashes)
    feature_ids = []
    lengths = []
    for values, batch_offsets in feature_sets:
        positions, matched_ids = index.find(values)
        feature_ids.append(matched_ids)
        lengths.append(np.diff(np.searchsorted(positions, batch_offsets)))
    features = np.concatenate(feature_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))

    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_freq = np.bincount(features, labels.repeat(np.diff(offsets)))
    odds_ratio = (toxic_freq / base_rate + _PRIOR_DOCUMENTS) / (
        (doc_freq - toxic_freq) / (1 - base_rate) + _PRIOR_DOCUMENTS
    )
    scales = np.where(hashes == _BIAS, 1, np.abs(np.log(odds_ratio)))
    prior = np.log(base_rate / (1 - base_rate))
    weights = learner.fit(features, scales[features], offsets, labels, prior) * scales
    weights[hashes == _BIAS] += prior
    return pa.table({"feature": hashes.view(np.int64), "weight": weights}).filter(
        weights != 0
    )


def _score(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = HashIndex(model.value["feature"].to_numpy().view(np.uint64))
    weights = model.value["weight"].to_numpy()
    for batch in split_text_batches(batches):
        values, offsets = _features(batch["text"])
        positions, matched_ids = index.find(values)
        features = distinct(Hashes(matched_ids, np.searchsorted(positions, offsets)))
        margins = np.bincount(
            offsets_to_row_indices(features.offsets),
            weights[features.values],
            len(batch),
        )
        scores = (
            0.5 + 0.5 * np.tanh(margins / 2) if len(weights) else np.zeros(len(batch))
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})
