"""Tests for message decoding and encoding. All malformed messages here are synthetic."""

import json
import math
import re
from datetime import datetime, timezone
from decimal import Decimal
from hashlib import md5

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.support import make_messages_df, money, payload, collect_rows, run_sql, when
from tickwright.operators import messages
from tickwright.queries.polling import tick_republish
from tickwright.schemas import TICK_COLUMNS

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?", re.ASCII)
TIME = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)

SYMBOL_TEXTS = [
    '"aapl"',
    '" a "',
    '""',
    r'"\u00e9\n\""',
    '"ßßßßßß"',
    '"😀😀😀😀😀😀"',
    '"ABCDEFGHIJK"',
]
SYMBOL_TEXTS += ['"a\tb"', r'"a\qb"', "'a'", '"$1"', "12.50", "true", "null"]
NUMBER_TEXTS = [
    "2.675",
    '"2.675"',
    "-0.004",
    "18567e-2",
    "99999999.994",
    "99999999.996",
    "1e999",
    "0e99999",
    "12.9",
]
NUMBER_TEXTS += [
    "9223372036854775807.9",
    "9.223372036854775807E+18",
    "9223372036854775808",
    "-9223372036854775808",
]
NUMBER_TEXTS += [
    "0.99999999999999999999999999999999999999999",
    "-7e-99999",
    "0.0000000000000000000000012e25",
    "-0",
]
NUMBER_TEXTS += [
    "NaN",
    "Infinity",
    "-Infinity",
    '"NaN"',
    "+Infinity",
    "-NaN",
    "INF",
    "01",
    "1.",
    ".5",
    "+1",
    "null",
]
NUMBER_TEXTS += [
    '" 1"',
    r'"1\n"',
    '"01"',
    '"1d"',
    '"١"',
    '""',
    "true",
    "[1]",
    '{"a": 1}',
]
TIME_TEXTS = [
    f'"{text}"'
    for text in [
        *[
            f"2025-03-09T02:30:00{suffix}"
            for suffix in ["Z", "", ".9999999999999Z", ".5-05:00", "+23:59", "-00:30"]
        ],
        *[
            f"2025-03-09T02:30:00{suffix}"
            for suffix in ["+24:00", "z", ".Z", "+0530", "+05:60", " ", r"\n"]
        ],
        *[
            "2024-02-29 00:00:00",
            "2025-02-29T00:00:00Z",
            "2025-01-01T24:00:00Z",
            "2025-01-01T23:59:60Z",
        ],
        *[
            "1500-03-01T00:00:00.25Z",
            "0000-01-01T00:00:00Z",
            "2025-01-01",
            "2025-01-01T10:00",
            "2024",
        ],
    ]
] + ["1735686942", "null"]
DEFAULT_FIELDS = dict(
    zip(messages.PAYLOAD_FIELDS, ['"A"', "1.5", "7", '"2025-02-03T10:00:00Z"'])
)
FIELD_VARIANTS = dict(
    zip(messages.PAYLOAD_FIELDS, [SYMBOL_TEXTS, NUMBER_TEXTS, NUMBER_TEXTS, TIME_TEXTS])
)


def encode_payload(**texts):
    return (
        "{"
        + ", ".join(
            f'"{name}": {text}' for name, text in (DEFAULT_FIELDS | texts).items()
        )
        + "}"
    ).encode()


def decode_in_python(value):
    """Decode a message with Python's standard parsers and return the tick or the reject reason."""
    try:
        fields = json.loads(
            (value or b"").decode(), parse_float=str, parse_int=str, parse_constant=str
        )
    except ValueError:
        return "malformed"
    if not isinstance(fields, dict):
        return "malformed"
    if any(fields.get(name) is None for name in DEFAULT_FIELDS):
        return "missing_field"
    symbol, price, volume, timestamp_text = (
        str(fields[name]) for name in DEFAULT_FIELDS
    )
    if len(symbol.upper()) > 10:
        return "bad_symbol"
    if not NUMBER.fullmatch(price) or not abs(round(float(price), 2)) < 1e8:
        return "bad_price"
    if not NUMBER.fullmatch(volume) or not -(2**63) - 1 < Decimal(volume) < 2**63:
        return "bad_volume"
    try:
        timestamp = datetime.fromisoformat(TIME.fullmatch(timestamp_text)[0])
    except (TypeError, ValueError):
        return "bad_timestamp"
    timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    return (
        symbol.upper(),
        money(round(float(price), 2)),
        math.trunc(Decimal(volume)),
        timestamp,
    )


def assert_decoded_like_python(spark, values):
    classified_df = messages.classify(make_messages_df(spark, values)).orderBy(
        "msg_offset"
    )
    actual = [
        reason or tuple(tick)
        for reason, *tick in collect_rows(classified_df, "reject_reason", *TICK_COLUMNS)
    ]
    assert dict(zip(values, actual)) == {
        value: decode_in_python(value) for value in values
    }


def test_field_parsing_matches_python_reference(spark):
    variants = [
        {name: text} for name, texts in FIELD_VARIANTS.items() for text in texts
    ]
    assert_decoded_like_python(
        spark,
        [
            encode_payload(**texts, **extra)
            for texts in variants
            for extra in ({}, {"x": "[1]"})
        ],
    )


def test_message_must_be_one_complete_strict_json_object(spark):
    valid = encode_payload()
    values = [
        None,
        b"",
        b" ",
        b"null",
        b"7",
        b'"text"',
        b"{}",
        b"[" + valid + b"]",
        b"\r\n " + valid + b"\t\n",
    ]
    values += [
        valid + suffix
        for suffix in (
            b"x",
            b",",
            b"]",
            b"]}",
            b"}",
            valid,
            b"," + valid,
            b"\0",
            b"\x0b",
            b'"',
        )
    ]
    values += [
        valid + b',{"_end":"end"}]} junk',
        valid + b',{"_end":"%s"}]}' % md5(valid).hexdigest().encode(),
    ]
    values += [valid[:length] for length in range(len(valid))] + [
        b"\xef\xbb\xbf" + valid,
        valid.replace(b"A", b"\xff"),
    ]
    values += [
        valid.replace(b'"', b"'"),
        valid.replace(b"price", b"Price"),
        valid.replace(b"price", rb"pr\u0069ce"),
    ]
    endings = [
        ",",
        ', "price": 2',
        ', "price": null',
        ", 5: 1",
        ', "x": 01',
        ', "x": tru',
        " /* */",
    ]
    endings += [', "x": {"price": 9}']
    endings += [
        ', "_end": "end"',
        ', "x": "' + r"\"1 " * 20_000 + '"',
        ', "x": [' + "1," * 20_000 + "NaN]",
    ]
    assert_decoded_like_python(
        spark, values + [valid[:-1] + ending.encode() + b"}" for ending in endings]
    )


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.randoms(use_true_random=True))
def test_fuzzed_message_decoding_matches_python_reference(spark, rng):
    values = []
    for _ in range(3000):
        value = encode_payload(
            **{
                name: rng.choice(texts)
                for name, texts in FIELD_VARIANTS.items()
                if rng.random() < 0.3
            }
        )
        position = rng.randrange(len(value))
        noise = bytes(rng.choices(b'"\\{}[],:.-+e019 \n', k=rng.randrange(3)))
        values.append(value[:position] + noise + value[position + rng.randrange(3) :])
    assert_decoded_like_python(
        spark, [value for value in values if not re.search(rb"e[+-]?\d{9}", value)]
    )


def test_nested_symbol_preserves_raw_json_text(spark):
    texts = ["[1]", '["1",1.50]', '{"A":-2E3}']
    decoded_df = messages.decode(
        make_messages_df(spark, [encode_payload(symbol=text) for text in texts])
    )
    assert [
        symbol for (symbol,) in collect_rows(decoded_df.orderBy("msg_offset"), "symbol")
    ] == texts


def test_deduplicate_ticks_keeps_first_arrival(spark):
    values = [
        payload("aapl", 10, 5, "2024-02-01T04:30:00Z"),
        payload("AAPL", 9, 6, "2024-01-31T23:30:00-05:00"),
    ]
    deduplicated_df = messages.deduplicate_ticks(
        messages.decode(make_messages_df(spark, values))
    )
    assert collect_rows(deduplicated_df, *TICK_COLUMNS) == [
        ("AAPL", money(10), 5, when("2024-02-01 04:30"))
    ]


def test_republished_messages_match_stored_ticks(spark, data_dir):
    stored_ticks = {
        (
            tick["symbol"],
            f"{tick['event_timestamp'].astimezone(timezone.utc):%Y-%m-%dT%H:%M:%S.%fZ}",
        ): tick
        for tick in run_sql(data_dir, "FROM raw_ticks").to_pylist()
    }
    for key, value, symbol, price, volume, timestamp in collect_rows(
        tick_republish(spark, data_dir)
    ):
        tick = stored_ticks.pop((key, timestamp))
        assert (symbol, price, volume) == (
            tick["symbol"],
            tick["price"],
            tick["volume"],
        )
        assert json.loads(value, parse_float=Decimal) == dict(
            zip(DEFAULT_FIELDS, [symbol, price, volume, timestamp])
        )
    assert not stored_ticks
