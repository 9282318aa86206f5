"""Language identification by word-first backoff (based on Jauhiainen et al., "HeLI", 2016).

A word in any language's vocabulary is scored by its log frequency in each language.
Out-of-vocabulary words back off to progressively shorter character n-grams until some match. Words
are lower-cased runs of Unicode letters, padded with a space on each side for n-grams of two or more
characters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, log

from starwake.llm.arrays import (
    HashIndex,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_text_batches,
)
from starwake.llm.tables import text_or_empty, select_texts
from starwake.llm.words import rolling_hashes
from starwake.sources.scratch import frees_scratch, materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000
MAX_ENTRIES = 5_000_000

# Backoff levels: whole words, then n-grams by decreasing length.
_WHOLE_WORD = 0
_LEVELS = (_WHOLE_WORD, 4, 3, 2, 1)
_SPACE, _NEWLINE = ord(" "), ord("\n")


@frees_scratch
def train_languages(docs: DataFrame, max_entries: int = MAX_ENTRIES) -> DataFrame:
    """Train a ``(lang, feature, gain)`` model on all texts with a non-null ``lang``.

    A feature is kept if its relative frequency within its language and level meets a threshold.
    ``gain`` is the log ratio of that frequency to half the threshold. The threshold is chosen so
    that no corpus can yield more than ``max_entries`` rows.
    """
    word_counts = (
        docs.filter("lang IS NOT NULL")
        .select(col("lang").cast("string"), text_or_empty())
        .mapInArrow(_count_words, "lang string, text string, n long")
        .groupBy("lang", "text")
        .agg(F.sum("n").alias("n"))
    )
    feature_counts = materialize(
        word_counts.mapInArrow(
            _count_features, "lang string, level long, feature long, n long"
        )
        .groupBy("lang", "level", "feature")
        .agg(F.sum("n").alias("n"))
    )
    totals = materialize(
        feature_counts.groupBy("lang", "level").agg(F.sum("n").alias("total"))
    )
    if (n_groups := totals.count()) > MAX_LANGUAGES * len(_LEVELS):
        raise ValueError(f"the column lang has more than {MAX_LANGUAGES} values")
    min_frequency = max(n_groups, 1) / max_entries
    return materialize(
        feature_counts.join(broadcast(totals), ["lang", "level"])
        .filter(expr("n / total") >= min_frequency)
        .select(
            "lang",
            "feature",
            log(expr("n / total") * (2 / min_frequency)).alias("gain"),
        )
    )


def identify_languages(docs: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` per row, where ``score`` is a confidence from 0 to 1.

    Text that is null or has no letters is labelled ``und`` with score 0, as is all text if the
    model is empty. Ties, such as text in an unseen script, resolve to the smallest language code.
    """
    if model.count() > MAX_ENTRIES:
        raise ValueError(
            f"a model of over {MAX_ENTRIES} entries is too large to broadcast"
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model.toArrow())
    return select_texts(docs).mapInArrow(
        partial(_identify, broadcast_model),
        "doc_id long, lang_pred string, score double",
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _words(texts: pa.Array) -> pa.ListArray:
    """Tokenize each text into lower-case words."""
    lines = texts.tolist()
    code_points = _code_points(" ".join(lines))
    char_map = np.full(code_points.max(initial=0) + 1, _SPACE, np.uint32)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        if chr(code_point).isalpha():
            char_map[code_point] = ord(chr(code_point).lower()[0])
    normalized = char_map.take(code_points)
    normalized[lengths_to_offsets([len(line) + 1 for line in lines])[1:-1] - 1] = (
        _NEWLINE
    )
    cleaned = normalized.tobytes().decode("utf-32-le").split("\n")
    return pc.ascii_split_whitespace(
        pa.array([line.strip() or None for line in cleaned], "string")
    )


def _features(words: pa.Array, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature hashes at one backoff level and the word index of each."""
    padding = "" if level == 1 else " "
    code_points = _code_points(padding + (2 * padding).join(words.tolist()) + padding)
    lengths = pc.utf8_length(words).to_numpy() + 2 * len(padding)
    widths = lengths if level == _WHOLE_WORD else np.full(len(words), level)
    counts = np.maximum(lengths - widths + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    hashes = rolling_hashes(
        code_points.astype(np.uint64), starts, np.repeat(widths, counts)
    )
    return mix64(mix64(hashes) + np.uint64(level)).view(
        np.int64
    ), offsets_to_row_indices(lengths_to_offsets(counts))


def _sum_counts(table: pa.Table) -> pa.Table:
    """Sum ``n``, grouping by all other columns."""
    keys = table.column_names[:-1]
    sums = table.group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*keys, "n_sum"]).rename_columns(table.column_names)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, 1 << 22):
        words = _words(batch["text"])
        langs = batch["lang"].take(words.value_parent_indices())
        columns = {
            "lang": langs,
            "text": words.flatten(),
            "n": np.ones(len(langs), np.int64),
        }
        yield from _sum_counts(pa.table(columns)).to_batches()


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        for level in _LEVELS:
            features, word_indices = _features(batch["text"], level)
            columns = {
                "lang": batch["lang"].take(word_indices),
                "level": np.full(len(word_indices), level),
                "feature": features,
                "n": batch["n"].take(word_indices),
            }
            yield from _sum_counts(pa.table(columns)).to_batches()


class _Scorer:
    """Scores words using a hash index over the model entries."""

    def __init__(self, entries: pa.Table):
        self.languages = entries["lang"].unique().sort()
        self._index = HashIndex(entries["feature"].to_numpy())
        self._columns = pc.index_in(entries["lang"], self.languages).to_numpy()
        self._gains = entries["gain"].to_numpy()

    def gains_of(self, words: pa.Array) -> np.ndarray:
        """Return the mean feature gain per language and word at the first level with a match."""
        gains = np.zeros((len(self.languages), len(words)))
        unmatched = np.arange(len(words))
        for level in _LEVELS:
            features, word_indices = _features(words.take(unmatched), level)
            hit_indices, entry_indices = self._index.find(features)
            scaled_gains = (
                self._gains[entry_indices]
                / np.bincount(word_indices)[word_indices[hit_indices]]
            )
            np.add.at(
                gains,
                (self._columns[entry_indices], unmatched[word_indices[hit_indices]]),
                scaled_gains,
            )
            unmatched = np.delete(unmatched, word_indices[hit_indices])
        return gains


def _identify(
    model: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scorer = _Scorer(model.value)
    for batch in split_text_batches(batches):
        predictions = np.full(len(batch), UNDETERMINED, object)
        scores = np.zeros(len(batch))
        words = _words(batch["text"])
        row_indices = words.value_parent_indices().to_numpy()
        tokens = words.flatten().dictionary_encode()
        if len(scorer.languages) and len(tokens):
            nonempty_rows, starts, n_words = np.unique(
                row_indices, return_index=True, return_counts=True
            )
            gains, token_ids = (
                scorer.gains_of(tokens.dictionary),
                tokens.indices.to_numpy(),
            )
            # Words in a text are highly correlated, so logits scale only with sqrt(word count).
            logits = np.array(
                [np.add.reduceat(row[token_ids], starts) for row in gains]
            )
            logits /= np.sqrt(n_words)
            predictions[nonempty_rows] = scorer.languages.take(
                logits.argmax(axis=0)
            ).tolist()
            scores[nonempty_rows] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
        )
