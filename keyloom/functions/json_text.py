"""Strict parsing of JSON arrays of objects, with every member extracted as a string.

String members yield their content, and null or missing members yield null. All other values yield
compact JSON that preserves the original float literals and member order.

Parsing uses ``from_json``, which by itself ignores trailing content, rejects an entire array if one
element is not an object, converts float literals to doubles, and escapes emoji in nested values.
Most documents are unaffected and take a single-pass fast path. The rest fall back to per-element
parsing, with the affected values masked beforehand and restored afterwards.

The expressions are large, so those that take a column name are cached.
"""

from __future__ import annotations

import re
from functools import cache
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyloom.functions.keys import quoted
from keyloom.functions.logic import all_of, evaluate_once

# This random sentinel cannot occur in a document, so markers built from it never collide with input data.
_SENTINEL = uuid4().hex
_BODY = f"body{_SENTINEL}"
_FAULT = f"fault{_SENTINEL}"
_NUMBER_MASK, _STRING_MASK = f"#{_SENTINEL}n", f"#{_SENTINEL}s"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": _FAULT,
}

# Spark cannot read or write JSON nested deeper than 1000 levels. The envelope uses three of them.
MAX_DEPTH = 997

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_VALUE_END_LOOKAHEAD = r"(?=\s*+[,\]}])"
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?+(?:[eE][-+]?\d++)?+" + _VALUE_END_LOOKAHEAD
)
_NEXT_FLOAT_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^"\d-]++|-?\d++(?![.eE]))*+)({_FLOAT_PATTERN})'
)
_FLOAT_PREFILTER_PATTERN = r"\d[.eE][-+\deE]++" + _VALUE_END_LOOKAHEAD
_SURROGATE_ESCAPE = r"\uD"


def may_contain(column: str, search_text: str) -> Column:
    """Return false if no JSON string can contain the words in ``search_text``. Much cheaper than parsing.

    JSON encodes a letter or digit either literally or as a Unicode escape.
    """
    document = F.col(column)
    words = re.findall("[A-Za-z0-9]+", search_text)
    return all_of(document.contains(word) for word in words) | document.contains("\\u")


@cache
def is_json(column: str) -> Column:
    """Check whether the column contains exactly one valid JSON value. Returns false for null."""
    return _parse_single_value(F.col(column), "string").isNotNull()


def is_too_deep(column: str) -> Column:
    """Check whether array and object nesting exceeds ``MAX_DEPTH``, making the JSON unparseable."""

    def update_depth(depth: Column, bracket: Column) -> Column:
        return (
            F.when(depth > MAX_DEPTH, depth)
            .when(bracket.isin("[", "{"), depth + 1)
            .otherwise(depth - 1)
        )

    brackets = F.regexp_replace(column, _STRING_PATTERN + r'|[^"\[\]{}]++', "")
    return F.aggregate(F.split(brackets, ""), F.lit(0), update_depth) > MAX_DEPTH


@cache
def has_member(column: str, name: str) -> Column:
    """Check whether the column contains a JSON object with a non-null member called ``name``."""
    return _parse_single_value(F.col(column), f"struct<{quoted(name)}:string>")[0][
        name
    ].isNotNull()


def is_json_array(text: Column) -> Column:
    """Check whether the text is a valid JSON array. Returns false for null."""
    return _parse_array(text, "string", None).isNotNull()


@cache
def json_elements(column: str, *members: str, inside: str | None = None) -> Column:
    """Parse a JSON array into an array of structs with the given members as string fields.

    Reads the top-level array, or the one in the member named by ``inside``. Non-object elements become null.
    Returns null if the text is not valid JSON or has no array at that location.
    """
    text = F.col(column)
    element_schema = (
        "struct<" + ",".join(f"{quoted(name)}:string" for name in members) + ">"
    )

    def needs_fallback(member_text: Column) -> Column:
        has_double = member_text.contains(".") | member_text.contains("Infinity")
        return (
            has_double & text.rlike(_FLOAT_PREFILTER_PATTERN)
        ) | member_text.contains(_SURROGATE_ESCAPE)

    def keep_if_lossless(elements: Column) -> Column:
        member_text = F.concat_ws("", *[elements[name] for name in members])
        return F.when(~evaluate_once(member_text, needs_fallback), elements)

    def unmask_members(parsed: Column) -> Column:
        return evaluate_once(
            F.transform(F.array(*[parsed[name] for name in members]), _unmask),
            lambda values: F.struct(
                *[values[i].alias(name) for i, name in enumerate(members)]
            ),
        )

    def parse_element(element: Column) -> Column:
        parsed = F.from_json(element, element_schema, _STRICT_JSON_OPTIONS)
        return F.when(element.startswith("{"), evaluate_once(parsed, unmask_members))

    fast_path = evaluate_once(
        _parse_array(text, element_schema, inside), keep_if_lossless
    )
    fallback = F.transform(_parse_array(_mask(text), "string", inside), parse_element)
    return F.coalesce(fast_path, fallback)


@cache
def json_objects(column: str, *members: str) -> Column:
    """Parse like ``json_elements``, but return null unless every element is an object."""
    return evaluate_once(
        json_elements(column, *members),
        lambda elements: F.when(
            F.forall(elements, lambda element: element.isNotNull()), elements
        ),
    )


def _parse_array(text: Column, element_type: str, inside: str | None) -> Column:
    if inside is None:
        return _parse_single_value(text, f"array<{element_type}>")[0]
    return _parse_single_value(text, f"struct<{quoted(inside)}:array<{element_type}>>")[
        0
    ][inside]


def _parse_single_value(text: Column, data_type: str) -> Column:
    """Parse the text into a single-element array, or return null unless it is exactly one ``data_type`` value.

    The text is wrapped in an envelope whose sentinel key follows the value only if there is no trailing content.
    """
    envelope = F.concat(
        F.lit(f'{{"{_BODY}":{{"text":['), text, F.lit(f'],"{_SENTINEL}":[]}}}}')
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        body = parsed[_BODY]
        is_single_value = (F.size(body["text"]) == 1) & (
            F.get(F.map_keys(body), 1) == _SENTINEL
        )
        return F.when(parsed[_FAULT].isNull() & is_single_value, body["text"])

    schema = f"{_BODY} map<string,array<{data_type}>>, {_FAULT} string"
    return evaluate_once(
        F.from_json(envelope, schema, _STRICT_JSON_OPTIONS), unwrap_if_valid
    )


def _mask(text: Column) -> Column:
    """Convert float literals to tagged strings, and tag strings that could be mistaken for nested JSON."""
    floats_masked = F.regexp_replace(text, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MASK}$2"')
    return F.regexp_replace(
        floats_masked, r'"(?=[\[{]|\\u00[57][bB])', f'"{_STRING_MASK}'
    )


def _unmask(member: Column) -> Column:
    has_escaped_surrogates = member.substr(1, 1).isin("[", "{") & member.contains(
        _SURROGATE_ESCAPE
    )
    text = F.when(has_escaped_surrogates, _decode_surrogate_pairs(member)).otherwise(
        member
    )
    return F.regexp_replace(text, rf'{_STRING_MASK}|"?{_NUMBER_MASK}([^"]++)"?', "$1")


def _decode_surrogate_pairs(nested_json: Column) -> Column:
    """Decode only the surrogate escapes, by escaping everything else and parsing the result as a JSON string."""
    backslashes_delimited = F.regexp_replace(nested_json, r"\\\\", f"$0{_STRING_MASK}")
    escaped = F.regexp_replace(backslashes_delimited, r'\\(?!uD[89A-F])|"', r"\\$0")
    return F.get_json_object(F.concat(F.lit('["'), escaped, F.lit('"]')), "$[0]")
