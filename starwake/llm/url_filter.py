"""URL allowlists and blocklists: a blocked Bloom filter followed by an exact hash join.

A rule maps a canonical URL (a host and a path prefix) to a verdict. Each page URL is expanded into
the few candidate keys that could match a rule. The Bloom filter, whose size is bounded regardless
of the number of rules, drops nearly all non-matching candidates during the scan, so only possible
matches reach the join. Everything uses native DataFrame functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    translate,
)

from starwake.llm.bloom import MAX_BLOCKS, apply_bloom_filter
from starwake.sources.scratch import broadcast_if_small, frees_scratch, materialize

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_RULE_COLUMNS = ["rule_host", "rule_path"]


@frees_scratch
def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict)`` for each ``(page_id, url)`` row.

    A rule ``(host, path, verdict)`` matches URLs on its host or any subdomain by path prefix. The
    longest matching rule applies; ties prefer ``block`` over ``allow``, then the longer host. If no
    rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or has no
    ``://`` gets an empty host and path. Rules without a host or verdict are ignored, and a null
    path is treated as empty. Duplicate rows each get the same result.
    """
    normalized_rules = materialize(
        rules.filter("host != '' AND verdict IS NOT NULL")
        .select(_lower_case(col("host")), coalesce("path", lit("")), "verdict")
        .toDF(*_RULE_COLUMNS, "verdict")
        .groupBy(_RULE_COLUMNS)
        .agg(F.max("verdict").alias("verdict"))
    )
    # Both lists are bounded by the length of the longest rule.
    label_counts, path_lengths = normalized_rules.agg(
        collect_set(size(split("rule_host", r"\."))), collect_set(length("rule_path"))
    ).first()

    url = coalesce("url", lit(""))
    urls = pages.select(
        "page_id",
        _lower_case(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    candidates = (
        urls.withColumn("labels", explode(lit(label_counts).cast("array<int>")))
        .withColumn("length", explode(lit(path_lengths).cast("array<int>")))
        .filter("length <= length(path)")
        .withColumn("rule_host", expr("substring_index(host, '.', -labels)"))
        .withColumn("rule_path", expr("left(path, length)"))
    )
    rule = concat(*_RULE_COLUMNS)
    match_priority = struct(
        length(rule), "verdict", length("rule_host"), rule.alias("rule")
    )
    best_matches = (
        apply_bloom_filter(candidates, normalized_rules, _RULE_COLUMNS, max_blocks)
        .join(broadcast_if_small(normalized_rules), _RULE_COLUMNS)
        .groupBy(struct(urls.columns).alias("page"))
        .agg(F.max(match_priority).alias("ruling"))
    )
    return (
        urls.select(struct(urls.columns).alias("page"))
        .join(best_matches, "page", "left")
        .select(
            "page.*",
            "ruling.rule",
            coalesce("ruling.verdict", lit(default)).alias("verdict"),
        )
    )


def _lower_case(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)
