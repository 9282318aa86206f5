"""Strict, typed field extraction from JSON text, built on ``from_json``.

``from_json`` alone is too permissive for accurate counts: it ignores trailing content after the
first value and coerces numbers and objects to strings. To detect trailing content, a sentinel field
(``_seal``) holding the text's checksum is appended. The parser reaches it only if it consumes the
entire input.

Nearly all rows need only a single fast-path parse. A row falls back to strict parsing only if that
parse fails or yields a string that may have been coerced from another JSON type.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

_STRICT = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_misfit')"
)
_NON_STRING_PATTERN = r"r'\A(?:[\[{]|(?:true|false|-?Infinity|-?\d[\d.eE+-]*+)\z)'"


class JsonField(NamedTuple):
    """A dotted path into a JSON object and the required type of its value.

    ``STRING`` and ``BIGINT`` fields return the value. An ``OBJECT`` field returns true and requires
    another field nested inside that object.
    """

    path: str
    sql_type: str = "STRING"

    def within(self, struct_expr: str) -> str:
        """Build SQL that reads this field from a parsed struct."""
        value = struct_expr + "".join(f".`{key}`" for key in self.path.split("."))
        return (
            f"if({value} IS NULL, NULL, true)" if self.sql_type == "OBJECT" else value
        )


def with_json_fields(rows: DataFrame, source: str, **fields: JsonField) -> DataFrame:
    """Add ``is_object`` and one column per field, parsed from the text column ``source``.

    ``is_object`` is true if the text is exactly one strictly valid JSON object. A field is null
    unless ``is_object`` is true and the value at its path has the required type. For duplicate
    keys, the last value is used.
    """
    text = f"`{source}`"

    def build_result(is_object: bool, values: Iterable[str]) -> str:
        struct_args = "".join(
            f", '{name}', {value}" for name, value in zip(fields, values)
        )
        return f"named_struct('is_object', {is_object}{struct_args})"

    use_fast_path = (
        f"_quick._misfit IS NULL AND _quick._seal = crc32({text})"
        + "".join(
            f" AND ({field.within('_quick')} RLIKE {_NON_STRING_PATTERN}) IS NOT TRUE"
            for field in fields.values()
            if field.sql_type == "STRING"
        )
    )
    fast_expr = build_result(
        True, (field.within("_quick") for field in fields.values())
    )
    strict_expr = build_result(
        True, (_extract_strict_value(text, field) for field in fields.values())
    )
    invalid_expr = build_result(False, ("NULL" for _ in fields))
    return (
        rows.selectExpr(
            "*", f"{_parse_with_sentinel(text, fields.values())} AS _quick"
        ).selectExpr(
            "* EXCEPT (_quick)",
            f"if({use_fast_path}, {fast_expr}, if({_is_single_object(text)}, {strict_expr}, {invalid_expr})) AS _json",
        )
        # The generator blocks predicate pushdown, which would repeat the parse in each predicate.
        .selectExpr("* EXCEPT (_json)", "inline(array(_json))")
    )


def _parse_with_sentinel(text: str, fields: Iterable[JsonField]) -> str:
    """Build SQL that parses the text with the sentinel appended as the object's last member."""
    prefix = f"string(substring(binary({text}), 1, octet_length({text}) - 1))"
    with_sentinel = f"""concat({prefix}, ',"_seal":', crc32({text}), '}}')"""
    schema = f"{_schema(fields)}, _seal: bigint, _misfit: string"
    is_candidate = f"endswith({text}, '}}') AND is_valid_utf8({text})"
    return f"from_json(if({is_candidate}, {with_sentinel}, NULL), 'struct<{schema}>', {_STRICT})"


def _is_single_object(text: str) -> str:
    """Build SQL that checks whether the text is exactly one JSON object.

    The text is parsed as the first element of an array whose second element must be the sentinel.
    """
    wrapped = (
        f"""concat('{{"items":[', {text}, ',{{"_seal":', crc32({text}), '}}]}}')"""
    )
    return f"""is_valid_utf8({text}) AND exists(
        array(from_json({wrapped}, 'items array<struct<_seal: string>>, _misfit string', {_STRICT})),
        parsed -> parsed._misfit IS NULL
            AND size(parsed.items) = 2
            AND get(parsed.items, 0) IS NOT NULL
            AND get(parsed.items, 1)._seal = string(crc32({text})))"""


def _extract_strict_value(text: str, field: JsonField) -> str:
    """Build SQL that extracts a field from a valid object, comparing its typed and string values.

    When the last value of a duplicate key does not match the schema, Spark keeps the earlier value.
    A string schema always matches, so the typed value is accepted only if the string value agrees.
    """
    raw = text
    for key in field.path.split("."):
        raw = f"from_json({raw}, '`{key}` string', {_STRICT}).`{key}`"
    leaf = JsonField(
        f"{field.path}._" if field.sql_type == "OBJECT" else field.path, "VARIANT"
    )
    typed = field.within(f"from_json({text}, 'struct<{_schema([leaf])}>', {_STRICT})")
    if field.sql_type == "OBJECT":
        return f"if(startswith({raw}, '{{'), {typed}, NULL)"
    is_valid = (
        f"schema_of_variant({typed}) = '{field.sql_type}' AND string({typed}) = {raw}"
    )
    return f"if({is_valid}, cast({typed} AS {field.sql_type}), NULL)"


def _schema(fields: Iterable[JsonField]) -> str:
    """Build the DDL field list for a nested struct containing the given fields."""
    leaves, nested = {}, {}
    for field in fields:
        key, _, subpath = field.path.partition(".")
        if subpath:
            nested.setdefault(key, []).append(field._replace(path=subpath))
        else:
            leaves[key] = field.sql_type
    types = leaves | {
        key: f"struct<{_schema(members)}>" for key, members in nested.items()
    }
    return ", ".join(f"`{key}`: {sql_type}" for key, sql_type in types.items())
