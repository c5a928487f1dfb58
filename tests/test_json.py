"""Test JSON expressions against Python's parser. The malformed inputs are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import json_value, read_distinct_rows, unwrap_extended_json
from tiffin.functions import numbers, times
from tiffin.functions.json import (
    array_elements,
    array_length,
    canonicalize,
    unwrap_export,
)
from tiffin.functions.text import surrogate_key
from tiffin.operators import fields
from tiffin.operators.fields import parse_json_fields
from tiffin.queries import quality


def evaluate(spark, expression, texts):
    return [
        row[0]
        for row in spark.createDataFrame([(text,) for text in texts], "t string")
        .selectExpr(expression)
        .collect()
    ]


def read(spark, field, values):
    df = spark.createDataFrame([(f'{{"f": {value}}}',) for value in values], "t string")
    return dict(
        zip(
            values,
            (
                row.found
                for row in parse_json_fields(df, "t", {"found": field}).collect()
            ),
        )
    )


def keys_ascend(value) -> bool:
    if isinstance(value, dict):
        return list(value) == sorted(value) and all(map(keys_ascend, value.values()))
    return not isinstance(value, list) or all(map(keys_ascend, value))


def test_parser_accepts_only_a_single_valid_json_object(spark):
    texts = [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '""',
            "[]",
            '[{"a":1}]',
            "{}",
            ' {"a": 1}\n',
            '{"a":1,"a":2}',
        ),
        *(
            '{"a":1} x',
            '{"a":1}{"a":2}',
            '{"a":1},{"a":2}',
            '{"a":1},',
            '{"a":1}]}',
            '{"a":1}],"x":[1',
            '{"a":1}}',
        ),
        *(
            "{'a':1}",
            "{a:1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
            '{"a":tru,"b":1}',
            '{"b":"\\x"}',
            '{"b":"\t"}',
        ),
        *(
            '{"a":1/**/}',
            '{"a":+1}',
            '{"a":.5}',
            '{"a":[1,}',
            '{"b":{"c":"cut',
            '\ufeff{"a":1}',
            '{"fault":"x"}',
        ),
    ]
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    for field_specs in (
        {},
        {"a": fields.text("a")},
        {"a": fields.amount("a"), "c": fields.text("b.c")},
    ):
        actual = {
            row.t: row.broken
            for row in parse_json_fields(df, "t", field_specs).collect()
        }
        assert actual == {
            text: not isinstance(json_value(text), dict) for text in texts
        }


@pytest.mark.parametrize(
    ("field", "expected"),
    [
        (
            fields.text("f"),
            {
                '" a\\u00e9 "': " aé ",
                "null": None,
                "5": "5",
                "true": "true",
                '{"b": [1]}': '{"b":[1]}',
                '1, "f": 2': "2",
            },
        ),
        (
            fields.text("f.id"),
            {
                '{"id": "x"}': "x",
                '{"ID": "x"}': None,
                '"{\\"id\\": 1}"': None,
                '{"id": 1, "id": 2}': "2",
            },
        ),
        (
            fields.amount("f"),
            {
                "999999999999.99": Decimal("999999999999.99"),
                "0.12345649999999999999": Decimal("0.123456"),
                "0.0000005": Decimal("0.000001"),
                "-0.0000001": 0,
                "1.5e2": 150,
                '" +7.50 "': Decimal("7.5"),
                **dict.fromkeys(
                    [
                        "999999999999.991",
                        "-1",
                        "1e400",
                        '"1e2"',
                        '"5."',
                        '".5"',
                        '"1,5"',
                        '"5\\n"',
                        "true",
                    ]
                ),
            },
        ),
        (
            fields.count("f"),
            {
                "2147483647": 2147483647,
                '" 007"': 7,
                "-0": 0,
                **dict.fromkeys(["2147483648", "2.0", "2e0", '"2.0"', '"٣"']),
            },
        ),
        (
            fields.rating("f"),
            {"32767": 32767, '"4"': 4, "32768": None, "-1": None, "4.5": None},
        ),
        (
            fields.time("f"),
            {
                '"2024-02-29T01:02:03.5"': datetime(2024, 2, 29, 1, 2, 3, 500000),
                '"2023-03-12 02:30:00"': datetime(2023, 3, 12, 2, 30),
                **dict.fromkeys(
                    [
                        '"2023-02-29 00:00:00"',
                        '"2023-01-01"',
                        '"2023-01-01 24:00:00"',
                        '"2023-1-1 0:0:0"',
                    ]
                ),
                **dict.fromkeys(
                    [
                        '"2023-01-01 00:00:00.1234567"',
                        '" 2023-01-01 00:00:00"',
                        '"0000-01-01 00:00:00"',
                    ]
                ),
            },
        ),
        (
            fields.address("f"),
            {
                '" Lipa , 5 , кв. 12, floor 3"': (" Lipa ", 5, 12),
                '",-32768,😀😀😀😀7"': ("", -32768, 7),
                **dict.fromkeys(
                    [
                        '"Lipa, 5а, кв. 1"',
                        '"Lipa, 5"',
                        '"Lipa, 5, 12"',
                        '"Lipa, 32768, кв. 1"',
                    ]
                ),
            },
        ),
        (
            fields.struct_array("f", key=fields.text("id"), units=fields.count("n")),
            {
                '[{"id": 1, "n": "2"}, 5, null, []]': [("1", 2), *[(None, None)] * 3],
                "[]": [],
                "{}": None,
                '"[]"': None,
            },
        ),
    ],
    ids=["text", "nested", "amount", "count", "rating", "time", "address", "elements"],
)
def test_parses_each_field_type(spark, field, expected):
    assert read(spark, field, list(expected)) == expected


def test_canonical_json_matches_if_and_only_if_values_are_equal(spark):
    values = [
        *(
            "5",
            "5.0",
            "5e0",
            "0.5E+1",
            "50e-1",
            '"5"',
            '"n5"',
            "0",
            "-0.0",
            "0e9",
            "100",
            "1e2",
            "-1.25",
            "-125e-2",
        ),
        *(
            "0.00000001",
            "1e-8",
            "1e400",
            "10e399",
            "1e401",
            "1" + "0" * 39,
            "1e39",
            "1" + "0" * 38 + "1",
            "true",
            "1",
        ),
        *(
            "0.1",
            "0.1000000000000000000000000000000000000001",
            "null",
            "[1,2]",
            "[2,1]",
            '"é"',
            '"\\u00e9"',
            '",1e5"',
        ),
        *(
            '{"b":1,"a":{"d":null}}',
            '{"a":{"d":null},"b":1e0}',
            '{"a":{},"b":1}',
            '{"a":0,"b":1,"a":{}}',
            '"\\"n1\\""',
        ),
        *(
            '{"😀":1,"Ａ":2,"z":3}',
            '{"\\uff21":2,"z":3,"\\ud83d\\ude00":1.0}',
            '["\\\\",1e1,"s"]',
            '["\\\\",10,"s"]',
        ),
    ]
    texts = [f'{{"v": {value}}}' for value in values]
    canonical_texts = evaluate(spark, canonicalize("t"), texts)
    assert [json_value(canonical) for canonical in canonical_texts] == [
        json_value(text) for text in texts
    ]
    assert all(
        (a == b) == (json_value(a) == json_value(b))
        for a in canonical_texts
        for b in canonical_texts
    )
    assert all(keys_ascend(json.loads(canonical)) for canonical in canonical_texts)
    assert evaluate(spark, canonicalize("t"), canonical_texts) == canonical_texts


_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text()
)
_VALUES = st.recursive(
    _SCALARS,
    lambda inner: st.lists(inner) | st.dictionaries(st.text(), inner),
    max_leaves=6,
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.dictionaries(st.text(), _VALUES, max_size=3), min_size=10, max_size=20)
)
def test_canonicalize_preserves_values_and_normalizes_formatting(spark, documents):
    texts = [json.dumps(document, ensure_ascii=False) for document in documents]
    reformatted_texts = [
        json.dumps(document, sort_keys=True, indent=2) for document in documents
    ]
    canonical_texts = evaluate(spark, canonicalize("t"), texts + reformatted_texts)
    assert canonical_texts[: len(texts)] == canonical_texts[len(texts) :]
    assert [json_value(canonical) for canonical in canonical_texts[: len(texts)]] == [
        json_value(text) for text in texts
    ]


def test_unwraps_only_valid_extended_json_wrappers_at_any_depth(spark):
    documents = [
        {
            "_id": {"$oid": 'a"$1\\'},
            "deep": [[{"at": {"$date": "2023-04-02T23:41:39.999Z"}}], None, [], "5"],
        },
        {"$oid": "top level"},
        {
            "a": {"$oid": 5},
            "b": {"$oid": "x", "more": 1},
            "c": '{"$oid":"in a string"}',
            "d": "{",
        },
        {
            "a": {"$date": "2023-02-29T00:00:00Z"},
            "b": {"$date": "2000-02-29 00:00:00Z"},
            "c": {"$date": "2023-01-01T00:00:00"},
        },
        {
            "a": {"$date": "2100-02-29T00:00:00Z"},
            "b": {"$date": "2023-04-31T00:00:00Z"},
            "note": "n" * 200_000,
        },
        {
            "a": {"$oid": {"$date": "2023-01-01T00:00:00Z"}},
            "b": {"$date": {"$oid": "2023-01-01T00:00:00Z"}},
        },
    ]
    results = evaluate(
        spark,
        unwrap_export("t"),
        [json.dumps(document, indent=1) for document in documents],
    )
    assert [json.loads(result) for result in results] == [
        unwrap_extended_json(document) for document in documents
    ]


def test_input_cannot_spoof_end_of_text_sentinel(spark):
    spoofed_texts = [
        '{"a":1},{"tiffin_end_of_text":"y"}',
        '{"a":1},{"tiffin_end_of_text":""}]} trailing',
    ]
    parsed_df = parse_json_fields(
        spark.createDataFrame([(text,) for text in spoofed_texts], "t string"), "t"
    )
    assert [row.broken for row in parsed_df.collect()] == [True, True]
    assert evaluate(spark, array_length("t"), ['[1],"tiffin_end_of_text"']) == [None]


def test_array_functions_require_a_single_valid_json_array(spark):
    texts = [
        "[]",
        '[1, null, {"b": 1e400}, "x"]',
        "[1] x",
        "[1],[2]",
        "[1",
        "{}",
        '"[]"',
        "[1e]",
        "",
        None,
    ]
    expected = [
        value if isinstance(value := json_value(text), list) else None for text in texts
    ]
    assert evaluate(spark, array_length("t"), texts) == [
        None if value is None else len(value) for value in expected
    ]
    assert [
        items and list(map(json_value, items))
        for items in evaluate(spark, array_elements("t"), texts)
    ] == expected


def test_timestamps_are_unaffected_by_dst_gap(spark):
    timestamp = times.timestamp_literal(datetime(2023, 3, 12, 2, 44, 59, 900))
    time_functions = [
        times.cut_to_second,
        times.quarter_hour_of,
        times.clock_text,
        times.microsecond_text,
    ]
    seconds_since_midnight = times.seconds_between(
        times.timestamp_literal(datetime(2023, 3, 12)), timestamp
    )
    assert spark.range(1).selectExpr(
        *(fn(timestamp) for fn in time_functions), seconds_since_midnight
    ).first() == (
        datetime(2023, 3, 12, 2, 44, 59),
        datetime(2023, 3, 12, 2, 30),
        "02:44:59",
        "2023-03-12 02:44:59.000900",
        9899,
    )


def test_ratio_avoids_double_rounding(spark):
    quotients = [
        numbers.ratio(num, denom, 4, 2)
        for num, denom in (("9", "8"), ("44949999999", "1e10"), ("1", "0"))
    ]
    assert spark.range(1).selectExpr(*quotients).first() == (
        Decimal("1.13"),
        Decimal("4.49"),
        None,
    )


def test_surrogate_key_respects_component_boundaries_and_propagates_nulls(spark):
    pairs = [("'ab'", "'c'"), ("'a'", "'bc'"), ("'a'", "NULL")]
    first_key, second_key, null_key = (
        spark.range(1).selectExpr(*(surrogate_key(*pair) for pair in pairs)).first()
    )
    assert len(first_key) == 16 and first_key != second_key and null_key is None


def test_equivalent_documents_reference_their_earliest_load_id(spark, dirty_folder):
    landed_rows = sorted(
        read_distinct_rows(dirty_folder, "order_docs"), key=lambda row: row["load_id"]
    )
    documents = {
        row["load_id"]: (row["object_id"], json_value(row["object_value"]))
        for row in landed_rows
    }
    rows = quality.json_canonical(spark, dirty_folder).collect()
    assert sorted(row.load_id for row in rows) == list(documents)
    for row in rows:
        if isinstance(documents[row.load_id][1], dict):
            assert (row.object_id, json_value(row.canonical_json)) == documents[
                row.load_id
            ]
            assert row.first_equal_load_id == next(
                load_id
                for load_id in documents
                if documents[load_id] == documents[row.load_id]
            )
        else:
            assert (row.canonical_json, row.first_equal_load_id) == (None, None)
