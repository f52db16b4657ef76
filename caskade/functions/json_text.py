"""Members of JSON objects with their values as written; Spark's own readers rewrite numbers (0.10 as 0.1)."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_refuse)
_SPACE = " \t\n\r"


def object_members(text: str | None) -> list[tuple[str, str, bool]]:
    """(name, value, is a number) of each member: strings without quotes, other values as written.

    Of a repeated name the last member counts. A text that isn't one whole
    JSON object has no members.
    """
    try:
        if not isinstance(_DECODER.decode(text or ""), dict):
            return []
    except ValueError:
        return []
    found, at = {}, text.index("{") + 1
    after_space = lambda i: len(text) - len(text[i:].lstrip(_SPACE))
    while text[at := after_space(at)] != "}":
        name, at = _DECODER.raw_decode(text, after_space(at + (text[at] == ",")))
        at = after_space(after_space(at) + 1)
        value, end = _DECODER.raw_decode(text, at)
        found[name] = (value if isinstance(value, str) else text[at:end], type(value) in (int, float))
        at = end
    return [(name, *value) for name, value in found.items()]


def members_of(text: Column | str) -> Column:
    """:func:`object_members` of a column."""
    return F.udf(object_members, "array<struct<name:string,value:string,is_number:boolean>>", useArrow=True)(text)
