"""Tests for secret scanning. All credentials are fake."""

import random
import re
from collections import Counter
from hashlib import sha256

from starwake.llm import queries
from starwake.llm.secret_scan import BASE_RULES, RULES, Rule, SecretLedger
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sample
from tests.support import get_data_dir, collect_rows, stopped_before_commit, table

HISTORY_SCHEMA = "path string, revision int, text string"
KEY_COLUMNS = ["path", "revision"]


def brute_force_secret_scan(text, rules=RULES):
    spans = sorted(
        (
            match.start(0 if rule.kind == "assign" else rule.group),
            rule_index,
            match.end(rule.group),
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    )
    return tuple(
        (rules[rule_index].kind, start, end) for start, rule_index, end in spans
    )


def collect_findings(df):
    return Counter(
        (*keys, tuple(tuple(finding.values()) for finding in findings))
        for *keys, findings in collect_rows(df)
    )


def test_findings_match_brute_force(spark, tmp_path):
    rng = random.Random(8)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "to\u212aen",
        "=",
        " : ",
        "'",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "TESTONLY",
        "0123",
        "abcdef0123456789",
        "secret=",
        "x://u:p@h",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(300)
    ]
    texts += [
        "token=token token=12345678 " * 5_000,
        "f" * 100_000,
        "secret=token: 12345678",
    ]
    texts += ["-----BEGIN TEST PRIVATE KEY-----"]
    rows = [*enumerate(texts * 2), (None, texts[20])] + [(-1, "passwd=only-here")] * 3
    result = SecretLedger(spark, str(tmp_path)).scan(documents(spark, rows))
    assert collect_findings(result) == Counter(
        (doc_id, brute_force_secret_scan(text)) for doc_id, text in rows
    )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    def scan_and_count_pairs(history, rules):
        ledger = SecretLedger(spark, str(tmp_path))
        result = ledger.scan(table(spark, HISTORY_SCHEMA, history), KEY_COLUMNS, rules)
        expected = Counter(
            (*keys, brute_force_secret_scan(text, rules)) for *keys, text in history
        )
        assert collect_findings(result) == expected
        return ledger.table.read().selectExpr("explode(versions)").count()

    pin_rule = Rule("pin", r"\d{4}")
    word_rule = Rule("word", "sesame")
    history = [
        ("a", 1, "pin 123456"),
        ("a", 2, "clean"),
        ("copy of a", None, "pin 123456"),
    ]
    assert scan_and_count_pairs([], [pin_rule]) == 0
    assert (
        scan_and_count_pairs(history, [pin_rule])
        == scan_and_count_pairs(history, [pin_rule])
        == 2
    )
    history += [("a", 3, "pin 123456"), ("b", 3, "sesame 0000")]
    failing_ledger = SecretLedger(spark, str(tmp_path))
    with stopped_before_commit(failing_ledger.table):
        failing_ledger.scan(
            table(spark, HISTORY_SCHEMA, history), KEY_COLUMNS, [pin_rule, word_rule]
        )
    assert scan_and_count_pairs(history, [pin_rule, word_rule]) == 6
    assert (
        scan_and_count_pairs(history, [pin_rule._replace(pattern=r"\d{6}"), word_rule])
        == 9
    )


def test_sample_documents_match_brute_force(spark):
    def serialize_findings(findings):
        return ",".join(":".join(map(str, finding)) for finding in findings)

    def build_expected_row(text):
        base_findings = brute_force_secret_scan(text, BASE_RULES)
        counts = (
            sum(kind == rule.kind for kind, *_ in base_findings) for rule in BASE_RULES
        )
        return (
            *counts,
            sha256(serialize_findings(base_findings).encode()).hexdigest(),
            serialize_findings(brute_force_secret_scan(text)),
        )

    assert sorted(
        collect_rows(queries.secret_findings(spark, get_data_dir("sf0.01")))
    ) == sorted(
        (doc_id, *build_expected_row(text))
        for doc_id, text in sample("documents", "doc_id", "text")
    )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    cases = [
        ("😀 Token = 'abcdefgh'", (1, 0, 0), "assign:2:19", ""),
        ("password=1234567", (0, 0, 0), "", ""),
        ("secret=token: 12345678", (0, 0, 0), "", ""),
        ("apikey:" + "0f" * 16, (1, 0, 1), "assign:0:39,hex:7:39", ""),
        ("AKIATESTONLYTOKEN=12345678", (1, 1, 0), "access:0:17,assign:12:26", ""),
        ("passwd=12345678 x://u:pw@h", (1, 0, 0), "assign:0:15", ",url_password:22:24"),
    ]
    docs = documents(spark, enumerate(text for text, *_ in cases))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(collect_rows(queries.secret_findings(spark, str(tmp_path)))) == [
        (
            doc_id,
            *counts,
            sha256(base_findings.encode()).hexdigest(),
            base_findings + extra_findings,
        )
        for doc_id, (_, counts, base_findings, extra_findings) in enumerate(cases)
    ]
