"""Tests for strict JSON parsing, using Python's json module as the reference."""

import json
import random

from keyloom.functions.json_text import is_json, json_elements, may_contain
from tests.support import make_df


class RawNumber(str):
    """A JSON number that preserves its original text."""


def not_a_number(name: str):
    raise ValueError(name)


def parse_json(text: str):
    return json.loads(
        text, parse_float=RawNumber, parse_int=RawNumber, parse_constant=not_a_number
    )


def write(value, *, gap: str = "", ascii_only: bool = False) -> str:
    def serialize(item):
        return write(item, gap=gap, ascii_only=ascii_only)

    if isinstance(value, RawNumber):
        return str(value)
    if isinstance(value, list):
        return f"[{gap}" + f"{gap},".join(map(serialize, value)) + f"{gap}]"
    if isinstance(value, dict):
        return (
            "{"
            + f",{gap}".join(
                f"{serialize(k)}:{gap}{serialize(v)}" for k, v in value.items()
            )
            + f"{gap}}}"
        )
    return json.dumps(value, ensure_ascii=ascii_only)


def as_text(member):
    return member if member is None or isinstance(member, str) else write(member)


def expected_pairs(text: str | None):
    try:
        elements = parse_json(text)["valueList"]
    except (ValueError, TypeError, KeyError):
        return None
    if not isinstance(elements, list):
        return None
    return [
        (
            {name: as_text(element.get(name)) for name in ("key", "value")}
            if isinstance(element, dict)
            else None
        )
        for element in elements
    ]


def assert_matches_python_parser(spark, documents):
    df = make_df(spark, "text string", zip(documents))
    pairs = json_elements("text", "key", "value", inside="valueList").alias("pairs")
    for row in df.select("text", pairs).toArrow().to_pylist():
        assert row["pairs"] == expected_pairs(row["text"]), row["text"]


STRING_FRAGMENTS = [*'a я😀"\\/\n\t[]{},:', "1.50", "\\uD83D", "Infinity"]
NUMBER_LITERALS = [
    "0",
    "-7",
    "1.50",
    "0.10",
    "12345678.9",
    "1e3",
    "-2.5E-7",
    "1e999",
    "9" * 30,
]


def generate_random_value(rng: random.Random, depth: int = 0):
    def generate_string():
        return "".join(rng.choices(STRING_FRAGMENTS, k=rng.randrange(6)))

    kind = rng.randrange(6 if depth < 3 else 4)
    if kind < 4:
        return [
            generate_string(),
            generate_string(),
            RawNumber(rng.choice(NUMBER_LITERALS)),
            rng.choice([None, True, False]),
        ][kind]
    children = [generate_random_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return children if kind == 4 else {generate_string(): child for child in children}


def generate_random_document(rng: random.Random) -> str:
    def generate_element():
        field_names = rng.sample(["key", "value", "Key", "rev"], rng.randrange(5))
        return (
            {name: generate_random_value(rng) for name in field_names}
            if field_names
            else generate_random_value(rng)
        )

    document = {"valueList": [generate_element() for _ in range(rng.randrange(4))]}
    value = document if rng.random() < 0.9 else generate_random_value(rng)
    return write(
        value, gap=rng.choice(["", " ", "\n\t"]), ascii_only=rng.random() < 0.5
    )


def test_random_and_truncated_documents_match_python_parser(spark):
    rng = random.Random(1)
    documents = [generate_random_document(rng) for _ in range(5000)]
    assert_matches_python_parser(
        spark, documents + [text[: len(text) // 2] for text in documents]
    )


# Synthetic invalid JSON that lenient parsers accept.
NON_STANDARD_JSON = [
    "",
    " ",
    '{"valueList":[]} trailing',
    '{"valueList":[]}{"valueList":[]}',
    '{"valueList":[]},null',
    '{"valueList":[]}],"more":[1',
    '{"valueList":[]}],"more":[]}}',
    '{"valueList":[]}]},"more":{"text":[1',
    '{"valueList":[{"key":"a"},]}',
    "{'valueList':[]}",
    "{valueList:[]}",
    '{"valueList":[{"value":NaN}]}',
    '{"valueList":[{"value":01}]}',
    '{"valueList":[{"value":1.}]}',
    '{"valueList":[{"value":"raw\nline break"}]}',
    '{"valueList":[]/* note */}',
]


def test_only_standard_json_is_accepted(spark):
    valid_json = [
        "null",
        "7",
        '"text"',
        " [] ",
        '{"valueList":{}}',
        '[{"valueList":[]}]',
    ]
    df = make_df(spark, "text string", zip([*NON_STANDARD_JSON, *valid_json, None]))
    assert {row.text for row in df.where(is_json("text")).collect()} == set(valid_json)
    assert_matches_python_parser(spark, [*NON_STANDARD_JSON, *valid_json, None])


def test_large_documents_are_parsed_without_truncation(spark):
    many_pairs = [
        {"key": f"k{number}", "value": RawNumber(f"{number}.50")}
        for number in range(20_000)
    ]
    long_value = [{"key": "note", "value": 'я "' * 400_000}, RawNumber("7")]
    assert_matches_python_parser(
        spark, [write({"valueList": many_pairs}), write({"valueList": long_value})]
    )


def test_prefilter_keeps_documents_with_escaped_keys(spark):
    documents = ['["X_ANSWER"]', '["\\u0041NSWER"]', '["answer"]']
    filtered_df = make_df(spark, "text string", zip(documents)).where(
        may_contain("text", "%ANSWER%")
    )
    assert [row.text for row in filtered_df.collect()] == documents[:2]
