"""Compare the strict JSON parser with Python's json module on synthetic and corrupted lines."""

import json
import random

from starwake.functions.strict_json import JsonField, with_json_fields
from tests.support import collect_rows, table

FIELDS = {
    "kind": JsonField("type"),
    "has_repo": JsonField("repo", "OBJECT"),
    "name": JsonField("repo.name"),
    "number": JsonField("repo.id", "BIGINT"),
}

EDGE_CASE_LINES = [
    "",
    " ",
    "null",
    "5",
    '"text"',
    "{}",
    "[]",
    "{}{}",
    "{},{}",
    "{},",
    "\ufeff{}",
    '\t{"type":"A"} ',
    '{"type":"A"} junk',
    '{"type":"A"}]} junk',
    '{"type":"A"},{"_seal":"1"}]} junk',
    '{"type":"A","_seal":{"x":1},"_misfit":"x","_items":5}',
    '[{"type":"A"}]',
    "{'type':'A'}",
    '{type:"A"}',
    '{"type":"A",}',
    '{"type":"A"} // note',
    '{"type":"A","x":NaN}',
    '{"type":"A","x":01}',
    '{"type":"A","x":"a\tb"}',
    r'{"type":"A","x":"\q"}',
    r'{"type":"\q,"repo":{"name":"x"}}',
    r'{"t\u0079pe":"\u0041","repo":{"name":"p\u00e4\/\"\ud83d\ude00"}}',
    '{"Type":"A","REPO":{"name":"x"}}',
    '{"type":5,"repo":{"name":true,"id":"7"}}',
    '{"type":["A"],"repo":{"name":{"a":1,"a":2},"id":7.0}}',
    '{"repo":{"id":9223372036854775807}}',
    '{"repo":{"id":9223372036854775808}}',
    '{"repo":{"id":-3,"name":""}}',
    '{"type":"true","repo":{"name":"-12.5e3"}}',
    '{"type":"[1]","repo":{"name":"{}"}}',
    '{"type":1e999,"repo":{"name":-0.5}}',
    '{"type":"é","repo":{"name":"星"}}',
    '{"type":"A"},"x":{"y":1}',
    '{"type":"A","repo":{"name":"x"}',
    '{"type":"A","repo":null}',
    '{"repo":"","type":"A"}',
    '{"repo":[{"name":"x"}],"type":"A"}',
    r'{"type":"A","repo":"{\"name\":\"x\"}"}',
    '{"type":"A","type":"B","repo":{"name":"x","name":"y"}}',
    '{"type":"A","type":null}',
    '{"type":"A","type":{"a":1,"a":2}}',
    '{"repo":{"name":"x"},"repo":{"id":1}}',
    '{"repo":{"name":"x"},"repo":5}',
    '{"repo":5,"repo":{"name":"x"}}',
    '{"payload":{"type":"A","repo":{"name":"x"}}}',
    json.dumps({"type": "A", "payload": "x" * 200_000}),
]


def parse_expected_fields(line):
    def reject_constant(constant):
        raise ValueError(constant)

    def typed_or_none(value, expected_type):
        return value if type(value) is expected_type else None

    try:
        event = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        event = None
    if not isinstance(event, dict):
        return (False, None, None, None, None)
    repo = typed_or_none(event.get("repo"), dict)
    name = typed_or_none((repo or {}).get("name"), str)
    repo_id = typed_or_none((repo or {}).get("id"), int)
    fits_bigint = repo_id is not None and -(2**63) <= repo_id < 2**63
    event_type = typed_or_none(event.get("type"), str)
    has_repo = repo is not None or None
    return (True, event_type, has_repo, name, repo_id if fits_bigint else None)


def assert_matches_python_parser(spark, lines):
    parsed_df = with_json_fields(
        table(spark, "line string", zip(lines)), "line", **FIELDS
    )
    for line, *fields in collect_rows(parsed_df):
        assert tuple(fields) == parse_expected_fields(line), line


def test_edge_case_lines_match_python_parser(spark):
    assert_matches_python_parser(spark, EDGE_CASE_LINES)


def test_fuzzed_lines_match_python_parser(spark):
    rng = random.Random(7)
    valid_line = (
        '{"type":"A","x":[1,{"y":null}],"repo":{"id":12,"name":"a/b"},"z":"\\n"}'
    )
    lines = []
    for _ in range(5000):
        characters = list(valid_line)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 2)] = rng.choice(
                [*"{}[]\":,\\ '0e-.", ""]
            )
        lines.append("".join(characters))
    assert_matches_python_parser(spark, lines)


def test_null_input_is_not_an_object(spark):
    parsed_df = with_json_fields(
        table(spark, "line string", [(None,)]), "line", **FIELDS
    )
    assert collect_rows(parsed_df) == [(None, False, None, None, None, None)]


def test_invalid_utf8_is_not_an_object(spark):
    lines_df = table(spark, "raw binary", [(b'{"type":"\xff"}',)]).selectExpr(
        "string(raw) AS line"
    )
    assert collect_rows(
        with_json_fields(lines_df, "line", **FIELDS).select("is_object")
    ) == [(False,)]
