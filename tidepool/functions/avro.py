"""Avro binary codec and type mapping, written from the Apache Avro specification.

The decoders in ``tidepool.operators.decode`` run this codec inside ``mapInArrow`` tasks:
the executors decode whole Arrow batches, one reader per writer schema, prepared once per
task.  Unlike Spark's ``from_avro``, it gives each undecodable message a reason and needs no
extra package.

A *reader* here is a compiled closure ``read(buf, pos) -> (value, pos)``.  Records decode
to tuples in field order; maps to ``list[(key, value)]`` (Arrow's map layout); arrays to
lists; enums to their symbol text; logical timestamps stay integer microseconds so the
Arrow stage can cast whole columns at once.
"""

from __future__ import annotations

import json
import struct
from dataclasses import dataclass
from decimal import Decimal
from typing import Any, Callable

import pyarrow as pa
from pyspark.sql import types as T

PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# Type promotions that Avro schema resolution allows, writer type -> reader types.
PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}


class AvroError(ValueError):
    """Raised when bytes are not exactly one value of the schema."""


# --------------------------------------------------------------------------- schemas


def parse_schema(schema: str | dict | list) -> Any:
    """Parse schema JSON and inline named-type references, so every node is self-contained.

    Recursive records are rejected: they have no finite Spark type.
    """
    if isinstance(schema, str):
        schema = json.loads(schema)
    named: dict[str, Any] = {}

    def full_name(name: str, namespace: str | None) -> str:
        if "." in name or not namespace:
            return name
        return f"{namespace}.{name}"

    def walk(node: Any, namespace: str | None, stack: tuple[str, ...]) -> Any:
        if isinstance(node, str):
            if node in PRIMITIVES:
                return {"type": node}
            key = node if node in named else full_name(node, namespace)
            if key in stack:
                raise AvroError(f"recursive schema through {key}")
            if key not in named:
                raise AvroError(f"unknown type {node}")
            return named[key]
        if isinstance(node, list):
            return {"type": "union", "branches": [walk(b, namespace, stack) for b in node]}
        kind = node["type"]
        if isinstance(kind, (dict, list)) or (isinstance(kind, str) and kind not in (
                "record", "error", "enum", "fixed", "array", "map") and kind not in PRIMITIVES):
            inner = walk(kind, namespace, stack)
            out = dict(inner)
            if "logicalType" in node:
                out = {**inner, **{k: v for k, v in node.items() if k != "type"}}
            return out
        if kind in ("record", "error"):
            ns = node.get("namespace", namespace)
            name = full_name(node["name"], ns)
            ns = name.rsplit(".", 1)[0] if "." in name else ns
            rec = {"type": "record", "name": name, "fields": []}
            named[name] = rec
            short = name.rsplit(".", 1)[-1]
            named.setdefault(short, rec)
            for f in node["fields"]:
                rec["fields"].append({
                    "name": f["name"],
                    "type": walk(f["type"], ns, stack + (name,)),
                    **({"default": f["default"]} if "default" in f else {}),
                })
            return rec
        if kind in ("enum", "fixed"):
            ns = node.get("namespace", namespace)
            name = full_name(node["name"], ns)
            out = dict(node)
            out["name"] = name
            named[name] = out
            named.setdefault(name.rsplit(".", 1)[-1], out)
            return out
        if kind == "array":
            items = walk(node["items"], namespace, stack)
            if _min_size(items) == 0:
                raise AvroError("array items that take no bytes: a few bytes could claim any length")
            return {"type": "array", "items": items}
        if kind == "map":
            return {"type": "map", "values": walk(node["values"], namespace, stack)}
        return dict(node)  # primitive with attributes, e.g. a logical type

    return walk(schema, None, ())


def _nullable_union(node: dict) -> tuple[bool, dict | None]:
    """For ``["null", T]`` (either order) return (True, T); otherwise (False, None)."""
    branches = node["branches"]
    non_null = [b for b in branches if b["type"] != "null"]
    if len(branches) == 2 and len(non_null) == 1:
        return True, non_null[0]
    return False, None


def spark_type(node: dict) -> T.DataType:
    """Spark type of an Avro schema node, following Spark's standard Avro mapping."""
    kind = node["type"]
    logical = node.get("logicalType")
    if kind == "int" and logical == "date":
        return T.DateType()
    if kind == "long" and logical in ("timestamp-millis", "timestamp-micros"):
        return T.TimestampType()
    if kind == "long" and logical in ("local-timestamp-millis", "local-timestamp-micros"):
        return T.TimestampNTZType()
    if kind in ("bytes", "fixed") and logical == "decimal":
        return T.DecimalType(node["precision"], node.get("scale", 0))
    simple = {"null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
              "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
              "bytes": T.BinaryType(), "string": T.StringType(), "enum": T.StringType(),
              "fixed": T.BinaryType()}
    if kind in simple:
        return simple[kind]
    if kind == "array":
        return T.ArrayType(spark_type(node["items"]), containsNull=_is_nullable(node["items"]))
    if kind == "map":
        return T.MapType(T.StringType(), spark_type(node["values"]),
                         valueContainsNull=_is_nullable(node["values"]))
    if kind == "record":
        return T.StructType([T.StructField(f["name"], spark_type(f["type"]), _is_nullable(f["type"]))
                             for f in node["fields"]])
    if kind == "union":
        ok, inner = _nullable_union(node)
        if ok:
            return spark_type(inner)
        kinds = sorted(b["type"] for b in node["branches"] if b["type"] != "null")
        if kinds == ["int", "long"]:
            return T.LongType()
        if kinds == ["double", "float"]:
            return T.DoubleType()
        members = [b for b in node["branches"] if b["type"] != "null"]
        return T.StructType([T.StructField(f"member{i}", spark_type(b), True)
                             for i, b in enumerate(members)])
    raise AvroError(f"unsupported Avro type {kind}")


def _is_nullable(node: dict) -> bool:
    return node["type"] == "null" or (
        node["type"] == "union" and any(b["type"] == "null" for b in node["branches"]))


def record_struct(schema: Any) -> T.StructType:
    """Spark struct of a record schema; nullable exactly where Avro allows null."""
    node = parse_schema(schema) if not isinstance(schema, dict) or "fields" not in schema else schema
    st = spark_type(node)
    if not isinstance(st, T.StructType):
        raise AvroError("schema is not a record")
    return st


def type_text(dt: T.DataType) -> str:
    """Lower-case type text without spaces, e.g. ``array<string>``, ``map<string,bigint>``."""
    return dt.simpleString().replace(" ", "").lower()


# --------------------------------------------------------------------------- decoding


#: Largest number of milliseconds that still is a 64-bit number of microseconds.
MOST_MILLIS = ((1 << 63) - 1) // 1000


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    b = buf[pos]
    pos += 1
    n = b & 0x7F
    shift = 7
    while b & 0x80:
        if shift > 63:
            raise AvroError("varint longer than 10 bytes")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        shift += 7
    if n >> 64:
        raise AvroError("long out of range")
    return (n >> 1) ^ -(n & 1), pos


def _read_int(buf: bytes, pos: int) -> tuple[int, int]:
    v, pos = _read_long(buf, pos)
    if not -(1 << 31) <= v < (1 << 31):
        raise AvroError("int out of range")
    return v, pos


def _read_length(buf: bytes, pos: int) -> tuple[int, int]:
    n, pos = _read_long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise AvroError("invalid length")
    return n, pos


_DOUBLE = struct.Struct("<d").unpack_from
_FLOAT = struct.Struct("<f").unpack_from


def _read_double(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 8 > len(buf):
        raise AvroError("truncated double")
    return _DOUBLE(buf, pos)[0], pos + 8


def _read_float(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 4 > len(buf):
        raise AvroError("truncated float")
    return _FLOAT(buf, pos)[0], pos + 4


def _read_boolean(buf: bytes, pos: int) -> tuple[bool, int]:
    b = buf[pos]
    if b > 1:
        raise AvroError("invalid boolean")
    return b == 1, pos + 1


def _read_bytes(buf: bytes, pos: int) -> tuple[bytes, int]:
    n, pos = _read_length(buf, pos)
    return buf[pos:pos + n], pos + n


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _read_length(buf, pos)
    return buf[pos:pos + n].decode("utf-8", "replace"), pos + n


def _read_null(buf: bytes, pos: int) -> tuple[None, int]:
    return None, pos


def _decimal(unscaled: bytes, scale: int) -> Decimal:
    """Built from its digits: arithmetic would round to the context's 28."""
    n = int.from_bytes(unscaled, "big", signed=True)
    return Decimal((int(n < 0), tuple(map(int, str(abs(n)))), -scale))


def compile_reader(node: dict) -> Callable[[bytes, int], tuple[Any, int]]:
    """Build a reader closure for a parsed schema node."""
    kind = node["type"]
    logical = node.get("logicalType")
    if kind in ("bytes", "fixed") and logical == "decimal":
        scale, limit = node.get("scale", 0), 10 ** node["precision"]
        raw = compile_reader({k: v for k, v in node.items() if k != "logicalType"})

        def read_decimal(buf, pos):
            b, pos = raw(buf, pos)
            if abs(int.from_bytes(b, "big", signed=True)) >= limit:
                raise AvroError("decimal exceeds its precision")
            return _decimal(b, scale), pos
        return read_decimal
    if kind == "long" and logical in ("timestamp-millis", "local-timestamp-millis"):
        def read_millis(buf, pos):
            v, pos = _read_long(buf, pos)
            if not -MOST_MILLIS <= v <= MOST_MILLIS:
                raise AvroError("timestamp out of range")
            return v * 1000, pos
        return read_millis
    if kind == "null":
        return _read_null
    if kind == "boolean":
        return _read_boolean
    if kind == "int":
        return _read_int
    if kind == "long":
        return _read_long
    if kind == "float":
        return _read_float
    if kind == "double":
        return _read_double
    if kind == "bytes":
        return _read_bytes
    if kind == "string":
        return _read_string
    if kind == "fixed":
        size = node["size"]

        def read_fixed(buf, pos):
            if pos + size > len(buf):
                raise AvroError("truncated fixed")
            return buf[pos:pos + size], pos + size
        return read_fixed
    if kind == "enum":
        symbols = tuple(node["symbols"])
        count = len(symbols)

        def read_enum(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < count:
                raise AvroError("enum index out of range")
            return symbols[i], pos
        return read_enum
    if kind == "array":
        item = compile_reader(node["items"])
        item_size = _min_size(node["items"])

        def read_array(buf, pos):
            out = []
            n, pos = _read_long(buf, pos)
            while n != 0:
                if n < 0:
                    n = -n
                    _, pos = _read_long(buf, pos)
                if n * item_size > len(buf) - pos:
                    raise AvroError("invalid length")
                for _ in range(n):
                    v, pos = item(buf, pos)
                    out.append(v)
                n, pos = _read_long(buf, pos)
            return out, pos
        return read_array
    if kind == "map":
        value = compile_reader(node["values"])

        def read_map(buf, pos):
            out = []
            n, pos = _read_long(buf, pos)
            while n != 0:
                if n < 0:
                    n = -n
                    _, pos = _read_long(buf, pos)
                if n > len(buf) - pos:
                    raise AvroError("invalid length")
                for _ in range(n):
                    k, pos = _read_string(buf, pos)
                    v, pos = value(buf, pos)
                    out.append((k, v))
                n, pos = _read_long(buf, pos)
            return out, pos
        return read_map
    if kind == "union":
        ok, inner = _nullable_union(node)
        branches = [compile_reader(b) for b in node["branches"]]
        if ok:
            return _union_reader(branches)
        kinds = sorted(b["type"] for b in node["branches"] if b["type"] != "null")
        if kinds in (["int", "long"], ["double", "float"]):
            return _union_reader(branches)
        members = [i for i, b in enumerate(node["branches"]) if b["type"] != "null"]
        width = len(members)
        slot = {m: j for j, m in enumerate(members)}

        def read_struct_union(buf, pos):
            i, pos = _read_long(buf, pos)
            if not 0 <= i < len(branches):
                raise AvroError("union index out of range")
            v, pos = branches[i](buf, pos)
            if i not in slot:
                return None, pos
            row = [None] * width
            row[slot[i]] = v
            return tuple(row), pos
        return read_struct_union
    if kind == "record":
        fields = [compile_reader(f["type"]) for f in node["fields"]]

        def read_record(buf, pos):
            vals = []
            for f in fields:
                v, pos = f(buf, pos)
                vals.append(v)
            return tuple(vals), pos
        return read_record
    raise AvroError(f"unsupported Avro type {kind}")


def _min_size(node: dict) -> int:
    """Fewest bytes one value of the node can take, to reject absurd block counts early."""
    kind = node["type"]
    if kind == "null":
        return 0
    if kind == "double":
        return 8
    if kind == "float":
        return 4
    if kind == "fixed":
        return node["size"]
    if kind == "record":
        return sum(_min_size(f["type"]) for f in node["fields"])
    return 1


def _union_reader(branches):
    count = len(branches)

    def read_union(buf, pos):
        i, pos = _read_long(buf, pos)
        if not 0 <= i < count:
            raise AvroError("union index out of range")
        return branches[i](buf, pos)
    return read_union


def decode_exact(reader, buf: bytes, start: int = 0):
    """Decode one value from ``buf[start:]``; the bytes must hold exactly that value."""
    try:
        value, pos = reader(buf, start)
    except IndexError:
        raise AvroError("truncated") from None
    except struct.error:
        raise AvroError("truncated") from None
    if pos != len(buf):
        raise AvroError("trailing bytes")
    return value


# --------------------------------------------------------------------------- resolution


@dataclass(frozen=True)
class Projection:
    """How to turn a writer-schema record tuple into reader-schema field values."""

    sources: tuple  # per reader field: ("field", writer index, converter) or ("default", value)

    def apply(self, rec: tuple) -> tuple:
        out = []
        for src in self.sources:
            if src[0] == "field":
                v = rec[src[1]]
                out.append(src[2](v) if src[2] is not None and v is not None else v)
            else:
                out.append(src[1])
        return tuple(out)


def _members(union: dict) -> list[dict]:
    return [b for b in union["branches"] if b["type"] != "null"]


def _many_valued(node: dict) -> bool:
    """Whether values of a union are held as one slot per member (see :func:`spark_type`)."""
    return (node["type"] == "union" and not _nullable_union(node)[0]
            and sorted(m["type"] for m in _members(node)) not in (["int", "long"], ["double", "float"]))


def _in_slot(members: list[dict], i: int, value: Any) -> tuple:
    return tuple(value if j == i else None for j in range(len(members)))


def _default_value(node: dict, value: Any) -> Any:
    """A default as the schema states it, in the codec's in-memory form."""
    if value is None:
        return None
    if _many_valued(node):  # the default belongs to the first branch
        return _in_slot(_members(node), 0, _default_value(_members(node)[0], value))
    base = _members(node)[0] if node["type"] == "union" else node
    if base["type"] == "map":
        return [(k, _default_value(base["values"], v)) for k, v in value.items()]
    if base["type"] == "array":
        return [_default_value(base["items"], v) for v in value]
    if base["type"] == "record":
        return tuple(_default_value(f["type"], value.get(f["name"], f.get("default")))
                     for f in base["fields"])
    if base["type"] in ("bytes", "fixed"):
        raw = value.encode("latin-1")
        return _decimal(raw, base.get("scale", 0)) if base.get("logicalType") == "decimal" else raw
    if base.get("logicalType") in ("timestamp-millis", "local-timestamp-millis"):
        return value * 1000
    return value


def can_read(writer: dict, reader: dict) -> bool:
    """Whether data written with ``writer`` resolves against ``reader`` under Avro rules."""
    wk, rk = writer["type"], reader["type"]
    if wk == "union":
        return all(can_read(b, reader) for b in writer["branches"])
    if rk == "union":
        return any(can_read(writer, b) for b in reader["branches"])
    if wk in PRIMITIVES and rk in PRIMITIVES:
        return wk == rk or rk in PROMOTIONS.get(wk, set())
    if wk != rk:
        return False
    if wk == "record":
        wfields = {f["name"]: f for f in writer["fields"]}
        for rf in reader["fields"]:
            wf = wfields.get(rf["name"])
            if wf is None:
                if "default" not in rf:
                    return False
            elif not can_read(wf["type"], rf["type"]):
                return False
        return True
    if wk == "enum":
        if set(writer["symbols"]) - set(reader["symbols"]):
            return "default" in reader
        return True
    if wk == "fixed":
        return writer.get("size") == reader.get("size")
    if wk == "array":
        return can_read(writer["items"], reader["items"])
    if wk == "map":
        return can_read(writer["values"], reader["values"])
    return True


def _utf8_bytes(v: str) -> bytes:
    return v.encode("utf-8")


def _utf8_text(v: bytes) -> str:
    return v.decode("utf-8", "replace")


def _record_sources(writer: dict, reader: dict) -> tuple:
    """Per reader field: where its value comes from (see :class:`Projection`)."""
    index = {f["name"]: i for i, f in enumerate(writer["fields"])}
    sources = []
    for rf in reader["fields"]:
        i = index.get(rf["name"])
        if i is None:
            sources.append(("default", _default_value(rf["type"], rf["default"])))
        else:
            sources.append(("field", i, _converter(writer["fields"][i]["type"], rf["type"])))
    return tuple(sources)


def _converter(writer: dict, reader: dict) -> Callable[[Any], Any] | None:
    """Turns a non-null value of the writer's type into the reader's; None when it stays as it is."""
    if _many_valued(writer):
        each = [_converter(m, reader) for m in _members(writer)]

        def from_slots(slots):
            i = next((i for i, v in enumerate(slots) if v is not None), None)
            return None if i is None else each[i](slots[i]) if each[i] else slots[i]
        return None if writer == reader else from_slots
    if writer["type"] == "union":
        members = _members(writer)
        return _converter(members[0], reader) if members else None
    if reader["type"] == "union":
        members = _members(reader)
        fits = [i for i, m in enumerate(members) if can_read(writer, m)]
        if not fits:
            return None
        i = next((i for i in fits if members[i]["type"] == writer["type"]), fits[0])
        inner = _converter(writer, members[i])
        if not _many_valued(reader):
            return inner
        return lambda v: _in_slot(members, i, inner(v) if inner else v)
    wt, rt = writer["type"], reader["type"]
    if wt == "string" and rt == "bytes":
        return _utf8_bytes
    if wt == "bytes" and rt == "string":
        return _utf8_text
    if wt in ("int", "long") and rt in ("float", "double"):
        return float
    if wt == "enum" and set(writer["symbols"]) - set(reader["symbols"]):
        known, other = frozenset(reader["symbols"]), reader["default"]
        return lambda v: v if v in known else other
    if wt == "array":
        item = _converter(writer["items"], reader["items"])
        return item and (lambda vs: [None if v is None else item(v) for v in vs])
    if wt == "map":
        item = _converter(writer["values"], reader["values"])
        return item and (lambda kvs: [(k, None if v is None else item(v)) for k, v in kvs])
    if wt == "record":
        sources = _record_sources(writer, reader)
        same = tuple(("field", i, None) for i in range(len(writer["fields"])))
        return None if sources == same else Projection(sources).apply
    return None


def projection(writer: dict, reader: dict) -> Projection:
    """Field mapping from a writer record to a reader record, resolved at every level."""
    if not can_read(writer, reader):
        raise AvroError("writer schema cannot be read with the reader schema")
    return Projection(_record_sources(writer, reader))


# --------------------------------------------------------------------------- arrow


def arrow_type(dt: T.DataType) -> pa.DataType:
    """Arrow type of a Spark type, as ``mapInArrow`` expects it."""
    if isinstance(dt, T.TimestampType):
        return pa.timestamp("us", tz="UTC")
    if isinstance(dt, T.TimestampNTZType):
        return pa.timestamp("us")
    if isinstance(dt, T.DateType):
        return pa.date32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.FloatType):
        return pa.float32()
    if isinstance(dt, T.DoubleType):
        return pa.float64()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.BinaryType):
        return pa.binary()
    if isinstance(dt, T.DecimalType):
        return pa.decimal128(dt.precision, dt.scale)
    if isinstance(dt, T.NullType):
        return pa.null()
    if isinstance(dt, T.ArrayType):
        return pa.list_(arrow_type(dt.elementType))
    if isinstance(dt, T.MapType):
        return pa.map_(arrow_type(dt.keyType), arrow_type(dt.valueType))
    if isinstance(dt, T.StructType):
        return pa.struct([pa.field(f.name, arrow_type(f.dataType), f.nullable) for f in dt.fields])
    raise TypeError(f"no Arrow type for {dt}")


def _to_arrow_value(dt: T.DataType, v: Any) -> Any:
    """Convert a codec value to what ``pa.array`` accepts for the Arrow type of ``dt``."""
    if v is None:
        return None
    if isinstance(dt, T.StructType):
        return {f.name: _to_arrow_value(f.dataType, x) for f, x in zip(dt.fields, v)}
    if isinstance(dt, T.ArrayType):
        return [_to_arrow_value(dt.elementType, x) for x in v]
    if isinstance(dt, T.MapType):
        return [(k, _to_arrow_value(dt.valueType, x)) for k, x in v]
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return _micros_to_datetime(v, isinstance(dt, T.TimestampType))
    if isinstance(dt, T.DateType):
        import datetime
        return datetime.date(1970, 1, 1) + datetime.timedelta(days=v)
    return v


def _micros_to_datetime(v: int, utc: bool):
    import datetime
    base = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc if utc else None)
    return base + datetime.timedelta(microseconds=v)


def column_array(dt: T.DataType, values: list) -> pa.Array:
    """Build one Arrow column from codec values of a Spark type."""
    at = arrow_type(dt)
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return pa.array(values, pa.int64()).cast(at)
    if isinstance(dt, T.DateType):
        return pa.array(values, pa.int32()).cast(at)
    if isinstance(dt, (T.StructType, T.ArrayType, T.MapType)) and _has_temporal(dt):
        return pa.array([_to_arrow_value(dt, v) for v in values], at)
    if isinstance(dt, T.StructType):
        return pa.array([None if v is None else dict(zip(dt.names, v)) for v in values], at)
    return pa.array(values, at)


def _has_temporal(dt: T.DataType) -> bool:
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return True
    if isinstance(dt, T.ArrayType):
        return _has_temporal(dt.elementType)
    if isinstance(dt, T.MapType):
        return _has_temporal(dt.valueType)
    if isinstance(dt, T.StructType):
        return any(_has_temporal(f.dataType) for f in dt.fields)
    return False


# --------------------------------------------------------------------------- generated readers


class _Emitter:
    """Writes the Python source of a reader for one schema, with varints decoded inline.

    Record, primitive, enum, union, array and map nodes are emitted as straight-line code;
    fixed and decimal values call the closure readers.  The generated function decodes the
    same values and rejects the same inputs as :func:`compile_reader`, several times faster,
    because it makes no call per field.
    """

    def __init__(self):
        self.lines: list[str] = []
        self.env: dict[str, Any] = {"AvroError": AvroError, "_D": _DOUBLE, "_F": _FLOAT}
        self.count = 0

    def name(self, stem: str) -> str:
        self.count += 1
        return f"{stem}{self.count}"

    def put(self, depth: int, text: str) -> None:
        self.lines.append("    " * depth + text)

    def varint(self, depth: int, var: str) -> None:
        b, v, s = self.name("_b"), self.name("_v"), self.name("_s")
        self.put(depth, f"{b} = buf[pos]; pos += 1; {v} = {b} & 0x7F")
        self.put(depth, f"if {b} & 0x80:")
        self.put(depth + 1, f"{s} = 7")
        self.put(depth + 1, "while True:")
        self.put(depth + 2, f"{b} = buf[pos]; pos += 1; {v} |= ({b} & 0x7F) << {s}")
        self.put(depth + 2, f"if not {b} & 0x80: break")
        self.put(depth + 2, f"{s} += 7")
        self.put(depth + 2, f"if {s} > 63: raise AvroError('varint longer than 10 bytes')")
        self.put(depth + 1, f"if {v} >> 64: raise AvroError('long out of range')")
        self.put(depth, f"{var} = ({v} >> 1) ^ -({v} & 1)")

    def length(self, depth: int, var: str) -> None:
        self.varint(depth, var)
        self.put(depth, f"if {var} < 0 or pos + {var} > L: raise AvroError('invalid length')")

    def value(self, node: dict, depth: int, var: str) -> None:
        kind = node["type"]
        logical = node.get("logicalType")
        if (kind in ("bytes", "fixed") and logical == "decimal") or kind == "fixed":
            helper = self.name("_h")
            self.env[helper] = compile_reader(node)
            self.put(depth, f"{var}, pos = {helper}(buf, pos)")
        elif kind == "null":
            self.put(depth, f"{var} = None")
        elif kind == "boolean":
            b = self.name("_b")
            self.put(depth, f"{b} = buf[pos]")
            self.put(depth, f"if {b} > 1: raise AvroError('invalid boolean')")
            self.put(depth, f"{var} = {b} == 1; pos += 1")
        elif kind == "int":
            self.varint(depth, var)
            self.put(depth, f"if not -2147483648 <= {var} < 2147483648: raise AvroError('int out of range')")
        elif kind == "long":
            self.varint(depth, var)
            if logical in ("timestamp-millis", "local-timestamp-millis"):
                self.put(depth, f"if not {-MOST_MILLIS} <= {var} <= {MOST_MILLIS}: raise AvroError('timestamp out of range')")
                self.put(depth, f"{var} = {var} * 1000")
        elif kind in ("float", "double"):
            size, fn = (4, "_F") if kind == "float" else (8, "_D")
            self.put(depth, f"if pos + {size} > L: raise AvroError('truncated {kind}')")
            self.put(depth, f"{var} = {fn}(buf, pos)[0]; pos += {size}")
        elif kind in ("string", "bytes"):
            n = self.name("_n")
            self.length(depth, n)
            text = ".decode('utf-8', 'replace')" if kind == "string" else ""
            self.put(depth, f"{var} = buf[pos:pos + {n}]{text}; pos += {n}")
        elif kind == "enum":
            symbols = self.name("_sym")
            self.env[symbols] = tuple(node["symbols"])
            i = self.name("_i")
            self.varint(depth, i)
            self.put(depth, f"if not 0 <= {i} < {len(node['symbols'])}: raise AvroError('enum index out of range')")
            self.put(depth, f"{var} = {symbols}[{i}]")
        elif kind == "record":
            parts = []
            for f in node["fields"]:
                part = self.name("_f")
                self.value(f["type"], depth, part)
                parts.append(part)
            self.put(depth, f"{var} = ({', '.join(parts)}{',' if len(parts) == 1 else ''})")
        elif kind in ("array", "map"):
            self.block(node, depth, var)
        elif kind == "union":
            self.union(node, depth, var)
        else:
            raise AvroError(f"unsupported Avro type {kind}")

    def block(self, node: dict, depth: int, var: str) -> None:
        is_map = node["type"] == "map"
        item = node["values"] if is_map else node["items"]
        c, x, k = self.name("_c"), self.name("_x"), self.name("_k")
        self.put(depth, f"{var} = []")
        self.varint(depth, c)
        self.put(depth, f"while {c} != 0:")
        self.put(depth + 1, f"if {c} < 0:")
        self.put(depth + 2, f"{c} = -{c}")
        self.varint(depth + 2, self.name("_skip"))
        least = 1 if is_map else _min_size(item)
        self.put(depth + 1, f"if {c} * {least} > L - pos: raise AvroError('invalid length')")
        self.put(depth + 1, f"for _ in range({c}):")
        if is_map:
            n = self.name("_n")
            self.length(depth + 2, n)
            self.put(depth + 2, f"{k} = buf[pos:pos + {n}].decode('utf-8', 'replace'); pos += {n}")
            self.value(item, depth + 2, x)
            self.put(depth + 2, f"{var}.append(({k}, {x}))")
        else:
            self.value(item, depth + 2, x)
            self.put(depth + 2, f"{var}.append({x})")
        self.varint(depth + 1, c)

    def union(self, node: dict, depth: int, var: str) -> None:
        branches = node["branches"]
        ok, _ = _nullable_union(node)
        kinds = sorted(b["type"] for b in branches if b["type"] != "null")
        i = self.name("_u")
        self.varint(depth, i)
        self.put(depth, f"if not 0 <= {i} < {len(branches)}: raise AvroError('union index out of range')")
        if ok or kinds in (["int", "long"], ["double", "float"]):
            for j, b in enumerate(branches):
                self.put(depth, f"{'if' if j == 0 else 'elif'} {i} == {j}:")
                self.value(b, depth + 1, var)
            return
        members = [j for j, b in enumerate(branches) if b["type"] != "null"]
        width = len(members)
        for j, b in enumerate(branches):
            self.put(depth, f"{'if' if j == 0 else 'elif'} {i} == {j}:")
            if b["type"] == "null":
                self.put(depth + 1, f"{var} = None")
                continue
            tmp = self.name("_m")
            self.value(b, depth + 1, tmp)
            slots = ["None"] * width
            slots[members.index(j)] = tmp
            self.put(depth + 1, f"{var} = ({', '.join(slots)}{',' if width == 1 else ''})")


def compile_fast_reader(node: dict, project: Projection | None = None
                        ) -> Callable[[bytes, int], tuple[Any, int]]:
    """Generated-code reader for a parsed schema node (same results as :func:`compile_reader`).

    With ``project`` (a writer-to-reader :class:`Projection` of a record node) the reader
    returns the reader schema's tuple directly, as ``project.apply`` would.
    """
    em = _Emitter()
    em.put(0, "def read(buf, pos):")
    em.put(1, "L = len(buf)")
    if project is None:
        em.value(node, 1, "_out")
    else:
        if node["type"] != "record":
            raise AvroError("a projection needs a record schema")
        parts = []
        for f in node["fields"]:
            part = em.name("_f")
            em.value(f["type"], 1, part)
            parts.append(part)
        out = []
        for src in project.sources:
            if src[0] == "default":
                const = em.name("_def")
                em.env[const] = src[1]
                out.append(const)
            elif src[2] is None:
                out.append(parts[src[1]])
            else:
                conv = em.name("_conv")
                em.env[conv] = src[2]
                out.append(f"(None if {parts[src[1]]} is None else {conv}({parts[src[1]]}))")
        em.put(1, f"_out = ({', '.join(out)}{',' if len(out) == 1 else ''})")
    em.put(1, "return _out, pos")
    source = "\n".join(em.lines)
    exec(compile(source, "<avro-reader>", "exec"), em.env)
    return em.env["read"]
