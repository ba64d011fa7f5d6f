"""Test wire format encoding and parsing. All corrupted messages and files here are synthetic."""

from __future__ import annotations

import json
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clicksieve.functions.wire import ACTION_FIELDS, encode_action
from clicksieve.jobs import ingest
from clicksieve.operators.parsing import validate_messages, parse_actions
from clicksieve.queries.common import read_stored_actions
from clicksieve.queries.feeds import replay_actions_to_topic
from clicksieve.sources.spool import read_whole_files
from tests.builders import T0, make_actions_df, make_actions, as_file, make_df, rows

LINE = (
    '{"unix_time": 1500028835, "category_id": 1000, "ip": "192.0.2.2", "type": "click"}'
)
ACTION = (1500028835, "1000", "192.0.2.2", "click")
WHITE_SPACE = " \t\n\r\f\v"


def create_numbered_df(spark, values):
    encoded = [value.encode() if isinstance(value, str) else value for value in values]
    return make_df(spark, "number bigint, value binary", enumerate(encoded))


def test_parsing_ignores_array_delimiters_and_formatting(spark):
    templates = ["{}", "{},", "[{},", "[{}]", "{}]", " \t[ {} ],\r\n", "{}]],,"]
    reordered = '{"type":"cl\\u0069ck","via":{"ip":"x"},"category_id":"1000","ip":"192.0.2.2","unix_time":1500028835}'
    parsed = parse_actions(
        create_numbered_df(
            spark, [template.format(LINE) for template in templates] + [reordered]
        )
    )
    assert rows(parsed, *ACTION_FIELDS, "ts") == [(*ACTION, 1500028835)] * 8


def test_string_values_are_parsed_like_binary_values(spark):
    assert rows(
        parse_actions(make_df(spark, "value string", [(LINE,)])), *ACTION_FIELDS
    ) == [ACTION]


def test_validation_reports_first_matching_rejection_reason(spark):
    invalid_timestamps = [
        '"15"',
        "15.0",
        "1e3",
        "0",
        "-1",
        str(2**32),
        str(2**64),
        "[1]",
    ]
    messages_by_reason = {
        "empty": [None, "", " \n", "[]", "[ ],"],
        "malformed": [
            "null",
            "17",
            '"text"',
            LINE[:-1],
            f"[[{LINE}",
            f"{LINE} x",
            f"{LINE},{LINE}",
            f"{LINE}{LINE}",
        ]
        + [
            LINE.replace('"', "'"),
            LINE.replace("1000", "NaN"),
            LINE.replace('k"', "k\n"),
            LINE.encode() + b"\xff",
        ],
        "bad_time": ["{}", '{"unix_time": null}']
        + [LINE.replace("1500028835", timestamp) for timestamp in invalid_timestamps],
        "no_ip": [
            '{"unix_time": 1}',
            '{"unix_time": 1, "ip": null}',
            LINE.replace("ip", "IP"),
        ],
        None: [
            '{"unix_time": 1, "ip": ""}',
            f'{{"unix_time": {2**32 - 1}, "ip": 7, "type": [], "category_id": {{}}}}',
        ],
    }
    expected = [
        (value, reason)
        for reason, values in messages_by_reason.items()
        for value in values
    ]
    actual = rows(
        validate_messages(create_numbered_df(spark, [value for value, _ in expected])),
        "number",
        "problem",
    )
    assert [(expected[index][0], reason) for index, reason in actual] == expected


def strict_json(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def expected_rejection_reason(value) -> str | None:
    if not isinstance(value, dict):
        return "malformed"
    if type(value.get("unix_time")) is not int or not 0 < value["unix_time"] < 2**32:
        return "bad_time"
    return "no_ip" if value.get("ip") is None else None


def generate_corrupted_variants(text: str, count: int) -> list[str]:
    rng, variants = Random(1), []
    for _ in range(count):
        variant = text
        for _ in range(rng.choice([1, 1, 2, 3])):
            offset = rng.randrange(len(variant) + 1)
            insertion = rng.choice([*'"\\{}[],: \n\t0-.ex', "", "null", "é"])
            variant = (
                variant[:offset]
                + insertion
                + variant[offset + rng.choice([0, 0, 1, 1, 12]) :]
            )
        variants.append(variant)
    return variants


def test_corrupted_message_validation_matches_strict_json_parser(spark):
    messages = generate_corrupted_variants(f"[{LINE},", 20_000)
    payloads = [
        message.lstrip(WHITE_SPACE).removeprefix("[").rstrip(f"{WHITE_SPACE}],")
        for message in messages
    ]
    actual = rows(
        validate_messages(create_numbered_df(spark, messages)), "number", "problem"
    )
    assert [
        messages[index]
        for index, reason in actual
        if reason != expected_rejection_reason(strict_json(payloads[index]))
    ] == []
    assert len(actual) == len(messages)


def test_corrupted_file_validation_matches_strict_json_parser(spark, tmp_path):
    contents = generate_corrupted_variants(f"[{LINE},\n{LINE}]", 5_000)
    contents += generate_corrupted_variants(
        f'[7, {LINE}, "a\\"b", [{LINE}], {json.dumps(LINE)}]', 2_000
    )
    loaded = ingest.load_files(
        make_df(spark, "file_id bigint, content string", enumerate(contents)),
        f"{tmp_path}/out",
    )
    arrays = {
        file_id: value
        for file_id, value in enumerate(map(strict_json, contents))
        if isinstance(value, list)
    }
    valid_actions = [
        (file_id, item["unix_time"])
        for file_id, items in arrays.items()
        for item in items
        if not expected_rejection_reason(item)
    ]
    assert rows(loaded.actions, "file_id", "unix_time") == sorted(valid_actions)
    assert rows(loaded.rejects) == [
        (file_id, "malformed")
        for file_id in range(len(contents))
        if file_id not in arrays
    ]


def test_loads_files_from_directory(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    contents = {
        "a b+%e.json": as_file(make_actions("a", "view", 2)),
        "cut.json": f"[{LINE}",
        "blank": "\n",
    }
    for name, content in contents.items():
        (tmp_path / "logs" / name).write_text(content)
    loaded = ingest.load_files(
        read_whole_files(spark, f"{tmp_path}/logs"), f"{tmp_path}/out"
    )
    assert rows(loaded.actions, "file_id", "ip") == [("a b+%e.json", "a")] * 2
    assert rows(loaded.rejects) == [("blank", "empty"), ("cut.json", "malformed")]


def test_load_quarantines_rejected_messages_and_never_overwrites(spark, tmp_path):
    messages = create_numbered_df(spark, [LINE, b"\x1f\x8b\xff", None])
    ingest.load_messages(messages, f"{tmp_path}/out")
    rejects = spark.read.parquet(f"{tmp_path}/out/outcome=rejected")
    assert rows(rejects, "number", "value", "problem") == [
        (1, b"\x1f\x8b\xff", "malformed"),
        (2, None, "empty"),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/out/outcome=accepted"), *ACTION_FIELDS
    ) == [ACTION]
    with pytest.raises(AnalysisException, match="already exists"):
        ingest.load_messages(messages, f"{tmp_path}/out")


ANY_ACTION = st.tuples(
    st.integers(1, 2**32 - 1), st.none() | st.text(), st.text(), st.none() | st.text()
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(ANY_ACTION, min_size=20))
def test_actions_round_trip_through_wire_format(spark, actions):
    actions_df = make_actions_df(spark, [(*action, T0) for action in actions])
    parsed = parse_actions(actions_df.select(encode_action().alias("value")))
    assert rows(parsed, *ACTION_FIELDS) == rows(actions_df, *ACTION_FIELDS)


def test_replayed_messages_match_stored_actions(spark, awkward_dir):
    replayed = replay_actions_to_topic(spark, awkward_dir)
    assert rows(replayed, *ACTION_FIELDS) == rows(
        read_stored_actions(spark, awkward_dir), *ACTION_FIELDS
    )
    assert replayed.filter(F.col("value").rlike("[\r\n]")).isEmpty()
    for *fields, value in rows(replayed):
        assert json.loads(value) == {
            name: field
            for name, field in zip(ACTION_FIELDS, fields)
            if field is not None
        }
