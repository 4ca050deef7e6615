"""Test message parsing and contract validation. The malformed messages are synthetic."""

from decimal import Decimal

import pytest

from eventlake.ingest.archive import REJECTED_LINES, replay_archive
from eventlake.ingest.parsing import parse_messages
from eventlake.ingest.validation import (
    INVALID_MESSAGES,
    VALID_MESSAGES,
    validate,
    with_violations,
)
from eventlake.plans.evolution import with_optional_fields
from eventlake.sources.registry import Contract, ContractField
from eventlake.sources.warehouse import LANDING
from tests.rows import (
    make_payload,
    column,
    event,
    create_df,
    collect_by_key,
    create_messages_df,
)

# For each column, map the field's raw JSON text to its expected parsed value.
FIELD_PARSING_CASES = {
    "quantity": {
        "3": 3,
        '"3"': 3,
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                "2147483648",
                "3.0",
                "3e0",
                '"3.0"',
                '" 3"',
                '""',
                '"three"',
                "true",
                "[3]",
                "{}",
                "null",
            ]
        ),
    },
    "price": {
        "12": Decimal("12"),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.00499999999999999999": Decimal("1.00"),
        '"12.345"': Decimal("12.35"),
        "1.5e2": Decimal("150"),
        '"1e-999999999"': Decimal("0"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        **dict.fromkeys(
            [
                "9999999999999999.995",
                "1e400",
                '"1e999999999"',
                '"NaN"',
                '"12,5"',
                "false",
                "[1]",
            ]
        ),
    },
    "device": {
        r'" Wéb\n\"\u00e9\ud83d\ude00"': ' Wéb\n"é😀',
        '""': "",
        '"null"': "null",
        "17": "17",
        "true": "true",
        '{"os":["a",1]}': '{"os":["a",1]}',
        "null": None,
    },
}


@pytest.mark.parametrize("name", FIELD_PARSING_CASES)
def test_fields_are_cast_leniently_without_rejecting_messages(spark, name):
    expected = {
        make_payload(**{name: text}): (value, None)
        for text, value in FIELD_PARSING_CASES[name].items()
    }
    assert (
        collect_by_key(
            parse_messages(create_messages_df(spark, expected)),
            "msg_value",
            name,
            "reason",
        )
        == expected
    )


def test_numeric_literals_are_preserved_regardless_of_double_round_trip(spark):
    integer_parts = ("0", "7", "99999", "100000", "12345678", "9007199254740993")
    suffixes = (
        "",
        ".0",
        ".5",
        ".05",
        ".99",
        ".00",
        ".50",
        ".125",
        ".0001",
        "e2",
        ".5E2",
        ".25e-1",
    )
    literals = [
        sign + integer_part + suffix
        for sign in ("", "-")
        for integer_part in integer_parts
        for suffix in suffixes
    ]
    templates = {"{}": "{}", " \n{} ": "{}", "[{}]": "[{}]", "[1.5,\t{}]": "[1.5,{}]"}
    expected = {
        make_payload(device=input_fmt.format(n)): output_fmt.format(n)
        for n in literals
        for input_fmt, output_fmt in templates.items()
    }
    assert (
        collect_by_key(
            parse_messages(create_messages_df(spark, expected)), "msg_value", "device"
        )
        == expected
    )


def test_message_must_be_single_well_formed_json_object(spark):
    invalid_payloads = [
        *[
            " ",
            "null",
            "7",
            '"text"',
            "text",
            "[]",
            f"[{make_payload()}]",
            make_payload()[:-1],
            make_payload()[1:],
        ],
        *[
            make_payload() + suffix
            for suffix in (
                "x",
                "}",
                "]",
                ",",
                ",null",
                make_payload(),
                "," + make_payload(),
            )
        ],
        *[
            make_payload().replace('"', "'"),
            make_payload(price="NaN"),
            make_payload(quantity="01"),
            make_payload(extra="[1,}"),
            make_payload(extra='"\n"'),
        ],
    ]
    expected = {
        **dict.fromkeys([None, ""], "no_value"),
        **dict.fromkeys(invalid_payloads, "not_object"),
        **dict.fromkeys(
            [
                make_payload(),
                f" \n{make_payload()}\r\n",
                make_payload(items="[]", broken='"yes"'),
                make_payload(extra='{"price":1}'),
            ]
        ),
    }
    assert (
        collect_by_key(
            parse_messages(create_messages_df(spark, expected)), "msg_value", "reason"
        )
        == expected
    )


def test_rejection_lists_all_missing_or_invalid_required_fields(spark):
    invalid_timestamps = [
        '"2025-02-29T00:00:00Z"',
        '"2025-03-08T24:00:00Z"',
        '"2025-03-08T23:59:60Z"',
        '"2025-03-08T12:00:00"',
        '"2025-03-08T12:00:00.5Z"',
        '"2025-03-08T12:00:00+00:00"',
        r'"2025-03-08T12:00:00Z\n"',
        "1741435200",
    ]
    expected = {
        "{}": "event_id,event_type,event_time,user_id,session_id,ingested_at",
        make_payload(session_id="null", event_type=None): "event_type,session_id",
        make_payload(event_id=None, EVENT_ID='"e"'): "event_id",
        make_payload(event_id='""', event_time='"2024-02-29T00:00:00Z"'): None,
        **{make_payload(event_time=text): "event_time" for text in invalid_timestamps},
    }
    assert (
        collect_by_key(
            parse_messages(create_messages_df(spark, expected)),
            "msg_value",
            "bad_fields",
        )
        == expected
    )


def test_optional_fields_are_extracted_only_from_top_level_of_valid_json(spark):
    expected = {
        '{"campaign_id":" Spring "}': " Spring ",
        r'{"campaign\u005fid":"escaped"}': "escaped",
        '{"campaign_id":7}': "7",
        '{"note":"' + "x" * 200_000 + '","campaign_id":"last"}': "last",
        **dict.fromkeys(
            [
                '{"a":{"campaign_id":"inner"}}',
                '{"Campaign_id":"x"}',
                '{"campaign_id":"cut",',
                None,
            ]
        ),
    }
    events_df = create_df(
        spark, [event("e", raw_payload=payload) for payload in expected]
    )
    assert (
        collect_by_key(with_optional_fields(events_df), "raw_payload", "campaign_id")
        == expected
    )


CONTRACT = Contract(
    1,
    1,
    (
        ContractField("id", "string", False),
        ContractField("ID", "int", True),
        ContractField("net.price", "double", True),
        ContractField("size", "enum", True, ("small", "large")),
        ContractField("photo", "bytes", False),
    ),
)


def test_contract_validation_is_stricter_than_parsing(spark):
    expected = {
        '{"id":"a","ID":-1,"net.price":2,"size":"small","other":[]}': [],
        '{"id":"","ID":null,"net.price":1e400}': [],
        '{"id":null}': [("id", "missing")],
        '{"id":1,"ID":"1","net.price":"1"}': [
            (name, "wrong_type") for name in ("id", "ID", "net.price")
        ],
        '{"ID":1.0,"size":"Small"}': [
            ("id", "missing"),
            ("ID", "wrong_type"),
            ("size", "not_in_enum"),
        ],
        '{"id":"a","ID":2147483648,"size":0}': [
            ("ID", "wrong_type"),
            ("size", "wrong_type"),
        ],
        "[]": [("$", "not_object")],
    }
    assert (
        collect_by_key(
            with_violations(create_messages_df(spark, expected), CONTRACT),
            "msg_value",
            "violations",
        )
        == expected
    )


def test_validation_stores_each_message_once(spark, warehouse):
    violations_df = validate(
        create_messages_df(spark, ['{"id":"a"}', '{"ID":true}', None]),
        CONTRACT,
        warehouse,
    )
    assert column(violations_df, "topic_offset") == [1, 1, 2]
    assert column(warehouse.read(VALID_MESSAGES), "topic_offset") == [0]
    assert column(warehouse.read(INVALID_MESSAGES), "topic_offset") == [1, 2]


def test_validation_without_contract_checks_only_json_structure(spark, warehouse):
    assert collect_by_key(
        validate(create_messages_df(spark, ["{}", "{"]), None, warehouse),
        "topic_offset",
        "field_name",
    ) == {1: "$"}


def test_archive_replay_is_idempotent_and_stores_lines_as_payloads(warehouse, tmp_path):
    line = make_payload(raw_payload='"inner"')
    (tmp_path / "march").mkdir()
    (tmp_path / "march" / "a.jsonl").write_text(f"{line}\n\n{line[:20]}\n")
    (tmp_path / "b.jsonl").write_text(line)
    replay_archive(warehouse, str(tmp_path))
    replay_archive(warehouse, f"{tmp_path}/")
    assert column(warehouse.read(LANDING), "raw_payload") == [line, line]
    assert collect_by_key(warehouse.read(REJECTED_LINES), "raw_payload", "reason") == {
        "": "no_value",
        line[:20]: "not_object",
    }


def test_rejects_json_injection_into_parser_wrapper(spark):
    suffixes = [
        ",null]}",
        ",null]} junk",
        ',null],"x":[1',
        "}}",
        ',"x":null}}',
        ',"x":null},"y":{"z":1',
        ',"x":null',
    ]
    injection_payloads = [make_payload() + suffix for suffix in suffixes] + [
        f'null}},"entries":{{"x":{make_payload()}',
        f'],"items":[{make_payload()}',
    ]
    assert [
        row.reason
        for row in parse_messages(
            create_messages_df(spark, injection_payloads)
        ).collect()
    ] == ["not_object"] * len(injection_payloads)


def test_preserves_valid_numeric_literals_and_rejects_malformed_ones(spark):
    literals = ["1.10", "1e3", "1e400", "-0", '[1.50,{"a":2E1},"3.0"]']
    literals += ["12345678901234567890.5", "12345678901234567891.5"]
    payloads = [
        make_payload(note='"\\" 1.0,"', user_id=text, price="1234567890123456.78e0")
        for text in literals
    ]
    parsed_rows = (
        parse_messages(create_messages_df(spark, payloads))
        .orderBy("topic_offset")
        .collect()
    )
    assert [(row.user_id, str(row.price)) for row in parsed_rows] == [
        (text, "1234567890123456.78") for text in literals
    ]
    invalid_payloads = [
        make_payload(user_id=text) for text in ("01.5", "1.", "1.5.5", "1e", "{1.5:2}")
    ]
    assert {
        row.reason
        for row in parse_messages(create_messages_df(spark, invalid_payloads)).collect()
    } == {"not_object"}
