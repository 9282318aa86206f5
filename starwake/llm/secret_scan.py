"""Incremental secret scanning over file histories, with a ledger to avoid rescanning content.

Each file version is content-addressed by the SHA-256 of its text, its *blob*. The ledger records
the result for each blob and rule version, even when there are no findings. A run scans only the
pairs missing from the ledger, which come from new content and new or changed rules, and joins the
findings back to every path and version with that blob. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from starwake.llm.tables import text_or_empty
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize
from starwake.sources.versioned import VersionedTable


class Rule(NamedTuple):
    """A Java regex whose leftmost non-overlapping matches may contain a secret.

    The capture ``group`` must end the match, and counts as a secret if it has at least
    ``min_length`` characters. A finding spans the secret, or the entire match if ``whole_match``
    is set. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule's fields, which changes whenever the rule does."""
        return sha256(repr(tuple(self)).encode()).hexdigest()[:16]


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
        whole_match=True,
    ),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)

_SPANS_SCHEMA = "array<struct<start: long, end: long, version: string>>"


class SecretLedger:
    """A table with one row per blob and run: the rule ``versions`` applied, and their ``spans``.

    Each run is appended atomically, so an interrupted run is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"blob binary, versions array<string>, spans {_SPANS_SCHEMA}"
        self.table = VersionedTable(spark, folder, schema)

    @frees_scratch
    def scan(
        self,
        files: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> DataFrame:
        """Return each row's keys, such as path and commit, with the ``findings`` in its ``text``.

        A finding is ``(kind, start, end)`` in code points, with ``end`` exclusive. Findings are
        sorted by start, then by rule order. Null text is treated as empty. Keys are passed through
        unchanged and may be null or duplicated.
        """
        key_hash = xxhash64(struct(*keys)).alias("place")
        blob = unhex(sha2(text_or_empty(), 256)).alias("blob")
        file_hashes = materialize(
            files.select(struct(*keys).alias("keys"), key_hash, blob)
        )
        versions = lit([rule.version for rule in rules]).cast("array<string>")

        def needs_scan(version: Column) -> Column:
            return ~coalesce(array_contains("versions", version), lit(False))

        pending_blobs = materialize(
            file_hashes.groupBy("blob")
            .agg(F.min("place").alias("place"))
            .join(self._per_blob("versions"), "blob", "left")
            .select("place", "blob", transform(versions, needs_scan).alias("due"))
            .filter(array_max("due"))
        )
        if not pending_blobs.isEmpty():
            # Read each blob's text from a single key, so its duplicates are not shuffled together.
            blobs = (
                files.select(key_hash, blob, text_or_empty())
                .join(broadcast_if_small(pending_blobs), ["place", "blob"])
                .withColumn(
                    "versions", F.filter(versions, lambda _, rule: col("due")[rule])
                )
            )
            self.table.append(_scan(blobs, rules))

        current_spans = F.filter(
            "spans", lambda span: array_contains(versions, span.version)
        )
        findings = materialize(
            self._per_blob("spans").select(
                "blob", _as_findings(current_spans, rules).alias("findings")
            )
        )
        return file_hashes.join(findings, "blob", "left").select(
            "keys.*", coalesce("findings", array()).alias("findings")
        )

    def _per_blob(self, column: str) -> DataFrame:
        non_empty = self.table.read().filter(size(column) > 0)
        return non_empty.groupBy("blob").agg(
            flatten(collect_list(column)).alias(column)
        )


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan ``(blob, text, versions)`` rows and return the resulting ledger rows.

    Spark has no function that returns all match offsets, so they are derived from a running sum of
    the lengths of the matches and the gaps before them.
    """
    matches = flatten(array(*map(_matches, rules)))
    running_window = Window.partitionBy("blob", "version").orderBy("number")
    span = struct(expr("end - length AS start"), "end", "version")
    return (
        blobs.select("blob", "versions", inline_outer(matches))
        .repartition("blob")
        .distinct()
        .withColumn("end", F.sum("advance").over(running_window))
        .groupBy("blob", "versions")
        .agg(collect_list(when(col("is_secret"), span)).alias("spans"))
    )


def _matches(rule: Rule) -> Column:
    """Return the rule's matches in ``text``, or an empty array if it is not in ``versions``."""

    def extract_all(group: int) -> Column:
        return regexp_extract_all("text", lit(rule.pattern), group)

    def build_match_struct(match: Column, index: Column) -> Column:
        return struct(
            lit(rule.version).alias("version"),
            index.alias("number"),
            (length(match.gap) + length(match.whole)).alias("advance"),
            length(match.whole if rule.whole_match else match.secret).alias("length"),
            (length(match.secret) >= rule.min_length).alias("is_secret"),
        )

    parts = arrays_zip(
        split("text", rule.pattern), extract_all(0), extract_all(rule.group)
    )
    parts = parts.cast("array<struct<gap: string, whole: string, secret: string>>")
    matches = transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), build_match_struct
    )
    rule_applies = array_contains("versions", rule.version) & col("text").rlike(
        rule.pattern
    )
    return when(rule_applies, matches).otherwise(array())


def _as_findings(spans: Column, rules: Sequence[Rule]) -> Column:
    versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def to_sort_key(span: Column) -> Column:
        position = array_position(versions, span.version).cast("int")
        return struct(
            span.start.alias("start"), position.alias("rule"), span.end.alias("end")
        )

    def to_finding(span: Column) -> Column:
        kind = element_at(kinds, span.rule)
        return struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    return transform(sort_array(transform(spans, to_sort_key)), to_finding)
