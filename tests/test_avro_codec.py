"""The Avro codec and the framed decoder against independent bytes and exact round trips."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tidepool.functions import avro
from tidepool.operators import decode
from tests import avro_writer as w

# Record schemas of a small event subject; id 2 adds a field with a default.
EVENT_V1 = {"type": "record", "name": "Event", "fields": [
    {"name": "event_id", "type": "long"},
    {"name": "ts", "type": {"type": "long", "logicalType": "local-timestamp-micros"}},
    {"name": "user_id", "type": "long"},
    {"name": "event_type", "type": {"type": "enum", "name": "EventType",
                                    "symbols": ["click", "error", "purchase", "signup", "view"]}},
    {"name": "value", "type": "double"},
    {"name": "props", "type": ["null", "string"], "default": None},
]}
EVENT_V2 = {**EVENT_V1, "fields": EVENT_V1["fields"] + [
    {"name": "channel", "type": "string", "default": "web"}]}

# Bodies written by the Apache Avro 1.12.1 Java library for the records beside them.
JAVA_BODIES = [
    (1, "00eeb4f588e2f5860610023333333333331a4002127b226b223a2036397d",
     (0, 1704067207179575, 8, "error", 6.55, '{"k": 69}')),
    (1, "0100800108000000000000000000", (-1, 0, 64, "view", 0.0, None)),
    (2, "02000200000000000000f03f0004c3a5", (1, 0, 1, "click", 1.0, None, "å")),
]


# Both readers: the closure reader and the generated one must agree everywhere.
READERS = [avro.compile_reader, avro.compile_fast_reader]


@pytest.mark.parametrize("compile_reader", READERS)
@pytest.mark.parametrize("schema_id,hex_body,expected", JAVA_BODIES)
def test_decodes_bytes_from_the_java_library(schema_id, hex_body, expected, compile_reader):
    schema = EVENT_V1 if schema_id == 1 else EVENT_V2
    reader = compile_reader(avro.parse_schema(schema))
    assert avro.decode_exact(reader, bytes.fromhex(hex_body)) == expected


def test_spark_types_follow_the_standard_mapping():
    st = avro.record_struct(avro.parse_schema(EVENT_V2))
    assert [(f.name, avro.type_text(f.dataType), f.nullable) for f in st.fields] == [
        ("event_id", "bigint", False), ("ts", "timestamp_ntz", False), ("user_id", "bigint", False),
        ("event_type", "string", False), ("value", "double", False), ("props", "string", True),
        ("channel", "string", False)]


COVERAGE = {"type": "record", "name": "Everything", "namespace": "t", "fields": [
    {"name": "b", "type": "boolean"},
    {"name": "i", "type": "int"},
    {"name": "l", "type": "long"},
    {"name": "f", "type": "float"},
    {"name": "d", "type": "double"},
    {"name": "s", "type": "string"},
    {"name": "e", "type": {"type": "enum", "name": "E", "symbols": ["A", "B"]}},
    {"name": "raw", "type": "bytes"},
    {"name": "fx", "type": {"type": "fixed", "name": "F4", "size": 4}},
    {"name": "ns", "type": ["null", "string"]},
    {"name": "sn", "type": ["string", "null"]},
    {"name": "il", "type": ["int", "long"]},
    {"name": "u", "type": ["null", "int", "string"]},
    {"name": "rec", "type": {"type": "record", "name": "Inner", "fields": [
        {"name": "x", "type": "int"}, {"name": "tags", "type": {"type": "array", "items": "string"}}]}},
    {"name": "again", "type": "Inner"},
    {"name": "arr", "type": {"type": "array", "items": "long"}},
    {"name": "m", "type": {"type": "map", "values": "long"}},
    {"name": "day", "type": {"type": "int", "logicalType": "date"}},
    {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
    {"name": "tms", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    {"name": "dec", "type": {"type": "bytes", "logicalType": "decimal", "precision": 9, "scale": 2}},
]}


def coverage_body(variant: int) -> tuple[bytes, tuple]:
    lo, hi = -(1 << 63), (1 << 63) - 1
    if variant == 0:
        body = (w.boolean_bytes(True) + w.long_bytes(-7) + w.long_bytes(lo) + w.float_bytes(1.5)
                + w.double_bytes(-2.25) + w.string_bytes("") + w.long_bytes(1) + w.bytes_bytes(b"\x00\xff")
                + b"abcd" + w.long_bytes(0) + w.long_bytes(0) + w.string_bytes("x") + w.long_bytes(0)
                + w.long_bytes(5) + w.long_bytes(0) + w.long_bytes(3) + w.array_bytes([])
                + w.long_bytes(4) + w.array_bytes([w.string_bytes("t")])
                + w.array_bytes([]) + w.map_bytes([]) + w.long_bytes(-1) + w.long_bytes(0)
                + w.long_bytes(1500) + w.bytes_bytes((-12345).to_bytes(3, "big", signed=True)))
        expected = (True, -7, lo, 1.5, -2.25, "", "B", b"\x00\xff", b"abcd", None, "x", 5, None,
                    (3, []), (4, ["t"]), [], [], -1, 0, 1_500_000, Decimal("-123.45"))
        return body, expected
    body = (w.boolean_bytes(False) + w.long_bytes(2**31 - 1) + w.long_bytes(hi) + w.float_bytes(0.0)
            + w.double_bytes(1e300) + w.string_bytes("héllo\n") + w.long_bytes(0) + w.bytes_bytes(b"")
            + b"\x00\x00\x00\x00" + w.long_bytes(1) + w.string_bytes("y") + w.long_bytes(1)
            + w.long_bytes(1) + w.long_bytes(-9) + w.long_bytes(2) + w.string_bytes("u")
            + w.long_bytes(0) + w.array_bytes([w.string_bytes("a"), w.string_bytes("b")])
            + w.long_bytes(1) + w.array_bytes([])
            + w.array_bytes([w.long_bytes(lo), w.long_bytes(hi)])
            + w.map_bytes([("k", w.long_bytes(1)), ("", w.long_bytes(-1))])
            + w.long_bytes(19000) + w.long_bytes(1704067207179575) + w.long_bytes(-1)
            + w.bytes_bytes((5).to_bytes(1, "big", signed=True)))
    expected = (False, 2**31 - 1, hi, 0.0, 1e300, "héllo\n", "A", b"", b"\x00\x00\x00\x00", "y", None,
                -9, (None, "u"), (0, ["a", "b"]), (1, []), [lo, hi], [("k", 1), ("", -1)], 19000,
                1704067207179575, -1000, Decimal("0.05"))
    return body, expected


@pytest.mark.parametrize("compile_reader", READERS)
@pytest.mark.parametrize("variant", [0, 1])
def test_round_trip_of_every_type(variant, compile_reader):
    body, expected = coverage_body(variant)
    reader = compile_reader(avro.parse_schema(COVERAGE))
    assert avro.decode_exact(reader, body) == expected


def test_coverage_types_in_spark():
    st = avro.record_struct(avro.parse_schema(COVERAGE))
    types = {f.name: avro.type_text(f.dataType) for f in st.fields}
    assert types["il"] == "bigint"
    assert types["u"] == "struct<member0:int,member1:string>"
    assert types["rec"] == types["again"] == "struct<x:int,tags:array<string>>"
    assert types["m"] == "map<string,bigint>"
    assert types["day"] == "date" and types["ts"] == "timestamp" and types["dec"] == "decimal(9,2)"
    assert {f.name: f.nullable for f in st.fields}["sn"] is True


@pytest.mark.parametrize("body", [
    b"\x02" + b"\xff" * 11,                # varint longer than ten bytes
    b"",                                   # nothing at all
    bytes.fromhex("00eeb4f588e2f586"),     # truncated
    bytes.fromhex("0100800108000000000000000000") + b"\x00",  # trailing byte
    bytes.fromhex("01008001") + w.long_bytes(5) + bytes(8) + b"\x00",  # enum index out of range
    w.long_bytes(1) + b"\x00\x00" + w.long_bytes(-4),  # negative string length further on
])
@pytest.mark.parametrize("compile_reader", READERS)
def test_bad_bodies_are_rejected(body, compile_reader):
    reader = compile_reader(avro.parse_schema(EVENT_V1))
    with pytest.raises(avro.AvroError):
        avro.decode_exact(reader, body)


def test_recursive_schema_is_rejected():
    with pytest.raises(avro.AvroError):
        avro.parse_schema({"type": "record", "name": "Node", "fields": [
            {"name": "next", "type": ["null", "Node"]}]})


def test_resolution_and_compatibility():
    v1, v2 = avro.parse_schema(EVENT_V1), avro.parse_schema(EVENT_V2)
    assert avro.can_read(v1, v2) and avro.can_read(v2, v1)
    no_default = {**EVENT_V1, "fields": EVENT_V1["fields"] + [{"name": "channel", "type": "string"}]}
    assert not avro.can_read(v1, avro.parse_schema(no_default))
    as_string = {**EVENT_V1, "fields": [{"name": "event_id", "type": "string"}] + EVENT_V1["fields"][1:]}
    assert not avro.can_read(v1, avro.parse_schema(as_string))
    promoted = {**EVENT_V1, "fields": [{"name": "event_id", "type": "double"}] + EVENT_V1["fields"][1:]}
    assert avro.can_read(v1, avro.parse_schema(promoted))
    fewer_symbols = json.loads(json.dumps(EVENT_V1))
    fewer_symbols["fields"][3]["type"]["symbols"] = ["click", "view"]
    assert not avro.can_read(v1, avro.parse_schema(fewer_symbols))
    rec = avro.decode_exact(avro.compile_reader(v1), bytes.fromhex(JAVA_BODIES[1][1]))
    assert avro.projection(v1, v2).apply(rec) == JAVA_BODIES[1][2] + ("web",)


def registry(spark, rows):
    return spark.createDataFrame(
        [(sid, "events-value", v, json.dumps(s)) for sid, v, s in rows],
        "schema_id int, subject string, version int, schema_json string")


def test_framed_decoder_reasons_and_values(spark):
    reg = registry(spark, [(1, 1, EVENT_V1), (2, 2, EVENT_V2)])
    good1 = w.frame(1, bytes.fromhex(JAVA_BODIES[0][1]))
    good2 = w.frame(2, bytes.fromhex(JAVA_BODIES[2][1]))
    cases = [
        (0, good1, None), (1, good2, None), (2, None, None), (3, b"\x00\x00\x00", "short_frame"),
        (4, b"\x01" + good1[1:], "bad_magic"), (5, w.frame(9, b"\x00"), "unknown_schema"),
        (6, good1[:-3], "bad_body"), (7, good1 + b"\x00", "bad_body"),
        (8, w.frame(1, bytes.fromhex("01008001") + w.long_bytes(7) + bytes(8) + b"\x00"), "bad_body"),
        (9, b"plain text, not a frame", "bad_magic"),
    ]
    msgs = spark.createDataFrame([("t", 0, o, v) for o, v, _ in cases],
                                 "topic string, partition int, offset bigint, value binary")
    out = decode.decode_framed(msgs, decode.subject_schemas(reg, "events-value"))
    got = {r.offset: r for r in out.collect()}
    for o, _, reason in cases:
        assert got[o].error == reason, o
    assert got[3].schema_id is None and got[4].schema_id is None and got[5].schema_id == 9
    r0, r1 = got[0], got[1]
    assert (r0.event_id, r0.user_id, r0.event_type, r0.value, r0.props, r0.channel) == (
        0, 8, "error", 6.55, '{"k": 69}', "web")
    assert r0.ts == datetime.datetime(2024, 1, 1, 0, 0, 7, 179575)
    assert (r1.event_id, r1.event_type, r1.channel) == (1, "click", "å")
    assert got[6].event_id is None and got[2].schema_id is None
    assert isinstance(out.schema["ts"].dataType, T.TimestampNTZType)


def test_reader_skips_an_incompatible_newer_version(spark):
    broken = {**EVENT_V2, "fields": [{"name": "event_id", "type": "string"}] + EVENT_V2["fields"][1:]}
    reg = registry(spark, [(1, 1, EVENT_V1), (2, 2, EVENT_V2), (3, 3, broken)])
    schemas = decode.subject_schemas(reg, "events-value")
    assert json.loads(decode.default_reader(schemas)) == EVENT_V2


def test_bare_decoder_modes(spark):
    msgs = spark.createDataFrame([(bytes.fromhex(JAVA_BODIES[1][1]),), (b"\x02",)], "value binary")
    rows = decode.decode_bare(msgs, json.dumps(EVENT_V1)).collect()
    assert rows[0].event_type == "view" and all(v is None for v in rows[1])
    with pytest.raises(Exception):
        decode.decode_bare(msgs, json.dumps(EVENT_V1), mode="FAILFAST").collect()


def _outcome(reader, body):
    try:
        return avro.decode_exact(reader, body)
    except avro.AvroError:
        return "rejected"


def test_readers_agree_on_random_bytes():
    import random

    rnd = random.Random(13)
    schemas = [EVENT_V1, EVENT_V2, COVERAGE]
    pairs = [(avro.compile_reader(avro.parse_schema(s)), avro.compile_fast_reader(avro.parse_schema(s)))
             for s in schemas]
    good = [bytes.fromhex(b) for _, b, _ in JAVA_BODIES] + [coverage_body(0)[0], coverage_body(1)[0]]
    for _ in range(3000):
        base = bytearray(rnd.choice(good))
        for _ in range(rnd.randint(0, 3)):
            op = rnd.random()
            if op < 0.4 and base:
                base[rnd.randrange(len(base))] = rnd.randrange(256)
            elif op < 0.7 and base:
                del base[rnd.randrange(len(base)):]
            else:
                base += bytes(rnd.randrange(256) for _ in range(rnd.randint(1, 4)))
        body = bytes(base)
        for slow, fast in pairs:
            assert _outcome(slow, body) == _outcome(fast, body)


def test_reader_coverage_counts_what_each_version_can_read(spark):
    from tidepool.operators import messages

    no_default = {**EVENT_V1, "fields": EVENT_V1["fields"] + [{"name": "channel", "type": "string"}]}
    reg = registry(spark, [(1, 1, EVENT_V1), (2, 2, EVENT_V2), (3, 3, no_default)])
    schemas = decode.subject_schemas(reg, "events-value")
    bodies = [w.frame(1, bytes.fromhex(JAVA_BODIES[0][1]))] * 3 + [w.frame(2, bytes.fromhex(JAVA_BODIES[2][1]))]
    bodies += [b"\x00\x00", w.frame(1, b"\x01")]  # made-up unreadable values
    msgs = spark.createDataFrame([("t", 0, i, b) for i, b in enumerate(bodies)],
                                 "topic string, partition int, offset bigint, value binary")
    decoded = decode.decode_framed(msgs, schemas)
    got = {r.reader_version: (r.n_readable, r.n_decodable) for r in
           messages.reader_coverage(decoded, schemas, "events-value").collect()}
    assert got == {1: (4, 4), 2: (4, 4), 3: (1, 4)}


def test_projected_reader_equals_decode_then_project():
    v1, v2 = avro.parse_schema(EVENT_V1), avro.parse_schema(EVENT_V2)
    promoted = {**EVENT_V2, "fields": [{"name": "event_id", "type": "double"}] + EVENT_V2["fields"][1:]}
    for writer, reader in ((v1, v2), (v2, v1), (v1, avro.parse_schema(promoted)), (v2, v2)):
        proj = avro.projection(writer, reader)
        fast = avro.compile_fast_reader(writer, proj)
        slow = avro.compile_reader(writer)
        for _, hex_body, _ in JAVA_BODIES:
            body = bytes.fromhex(hex_body)
            a, b = _outcome(fast, body), _outcome(slow, body)
            assert a == (b if b == "rejected" else proj.apply(b))


READERS = [avro.compile_reader, avro.compile_fast_reader]


@pytest.mark.parametrize("compile_reader", READERS)
def test_values_that_no_column_can_hold_are_rejected(compile_reader):
    def read(kind, body):
        node = avro.parse_schema(json.dumps({"type": "record", "name": "R", "fields": [{"name": "x", "type": kind}]}))
        return compile_reader(node)(body, 0)[0][0]

    millis = {"type": "long", "logicalType": "timestamp-millis"}
    money = {"type": "bytes", "logicalType": "decimal", "precision": 38, "scale": 2}
    with pytest.raises(avro.AvroError):
        read("long", b"\xff" * 9 + b"\x7f")
    with pytest.raises(avro.AvroError):
        read(millis, w.long_bytes(1 << 62))
    with pytest.raises(avro.AvroError):
        read(money, w.bytes_bytes((10 ** 38).to_bytes(17, "big")))
    assert read("long", w.long_bytes(-(1 << 63))) == -(1 << 63)
    digits = 12345678901234567890123456789012345678
    assert str(read(money, w.bytes_bytes(digits.to_bytes(16, "big")))) == "123456789012345678901234567890123456.78"


def test_framed_messages_without_any_schema_are_unknown(spark):
    rows = spark.createDataFrame([(1, w.frame(9, b"x")), (2, None)], "id int, value binary")
    got = {r.id: r.error for r in decode.decode_framed(rows, {}).collect()}
    assert got == {1: "unknown_schema", 2: None}


def test_schemas_are_resolved_at_every_level():
    def event(inner, kinds, extra=()):
        kind = {"type": "enum", "name": "Kind", "symbols": kinds, "default": kinds[0]}
        return avro.parse_schema({"type": "record", "name": "E", "fields": [
            {"name": "place", "type": ["null", {"type": "record", "name": "Place", "fields": inner}]},
            {"name": "kinds", "type": {"type": "array", "items": kind}},
            {"name": "either", "type": ["null", "int", "string"]}, *extra]})

    city, zone = {"name": "city", "type": "string"}, {"name": "zone", "type": "int"}
    writer = event([city, zone], ["other", "view", "tap"])
    tags = {"name": "tags", "type": {"type": "map", "values": {"type": "array", "items": "int"}},
            "default": {"a": [1]}}
    reader = event([{**zone, "type": "double"}, {"name": "land", "type": "string", "default": "GB"}, city],
                   ["other", "view"], [tags])
    resolve = avro.projection(writer, reader)
    assert resolve.apply((("Bath", 3), ["tap", "view"], (None, "x"))) == (
        (3.0, "GB", "Bath"), ["other", "view"], (None, "x"), [("a", [1])])
    assert resolve.apply((None, [], None)) == (None, [], None, [("a", [1])])


def test_array_items_need_bytes():
    with pytest.raises(avro.AvroError):
        avro.parse_schema({"type": "array", "items": "null"})
