"""Column expressions for rendering prompt templates and cleaning model responses."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

# The lookbehind keeps matching linear-time on long runs of interior whitespace.
_SPACE = r"\p{IsWhite_Space}"
_OUTER_SPACE = rf"\A{_SPACE}++|(?<!{_SPACE}){_SPACE}++\z"


def strip_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only ASCII spaces."""
    return regexp_replace(text, _OUTER_SPACE, "")


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Replace each ``{field}`` placeholder with its column value; return null if any is null.

    Values are substituted in one pass, so braces and percent signs inside them are preserved.
    """
    parts = []
    for literal, field, format_spec, conversion in Formatter().parse(template):
        parts.append(lit(literal))
        if field is None:
            continue
        if field not in values or format_spec or conversion:
            raise ValueError(
                f"a template may hold only these plain fields: {', '.join(values)}"
            )
        parts.append(values[field].cast("string"))
    return concat(*parts)
