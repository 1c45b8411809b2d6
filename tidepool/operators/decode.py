"""Decode Avro message values into typed columns.

Registry-framed values (byte 0 = 0, bytes 1-4 = big-endian schema id, then the body) are
decoded with their own writer schema and resolved to one reader schema, so rows written
by different schema versions land in the same columns.  Unframed values are decoded with
one fixed writer schema.

The work runs on the executors in ``mapInArrow``: each task compiles the readers once and
decodes whole Arrow batches.  Every message gets a reason when it cannot be read, so the
caller can route it to a dead-letter table instead of failing the batch.  Only the small
registry (a handful of schema texts per subject) is read on the driver.
"""

from __future__ import annotations

from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import avro

# Reasons a framed value is not decoded, in the order they are checked.
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
INCOMPATIBLE_SCHEMA = "incompatible_schema"

# Name under which ``keep_value`` carries the raw message bytes, so a record field may
# itself be called ``value``.
RAW_VALUE = "_message_value"


def subject_schemas(registry: DataFrame, subject: str) -> dict[int, tuple[int, str]]:
    """``{schema_id: (version, schema_json)}`` of one registry subject.

    A registry holds a few versions per subject, so this small lookup is collected once
    and shipped to the tasks inside the decoder closure.
    """
    rows = (registry.where(F.col("subject") == subject)
            .select("schema_id", "version", "schema_json").collect())
    return {int(r.schema_id): (int(r.version), r.schema_json) for r in rows}


#: Reader schema where none is registered: every framed message is ``unknown_schema``.
NO_FIELDS = '{"type": "record", "name": "Unregistered", "fields": []}'


def default_reader(schemas: dict[int, tuple[int, str]]) -> str:
    """The newest version that can read data of every older version of the subject.

    A later version that breaks compatibility (and so cannot be the table schema of the
    older data) is skipped.
    """
    by_version = sorted(schemas.values())
    parsed = [(v, avro.parse_schema(js), js) for v, js in by_version]
    for i in range(len(parsed) - 1, -1, -1):
        _, reader, text = parsed[i]
        if all(avro.can_read(w, reader) for _, w, _ in parsed[:i]):
            return text
    raise ValueError("subject has no schema")


def _reader_fields(reader_json: str) -> T.StructType:
    return avro.record_struct(avro.parse_schema(reader_json))


def framed_output_schema(passthrough: T.StructType, reader_json: str) -> T.StructType:
    fields = list(passthrough.fields)
    fields.append(T.StructField("schema_id", T.IntegerType(), True))
    fields.append(T.StructField("error", T.StringType(), True))
    for f in _reader_fields(reader_json).fields:
        fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def decode_framed(messages: DataFrame, schemas: dict[int, tuple[int, str]],
                  reader_json: str | None = None, value_col: str = "value",
                  keep_value: bool | str = False) -> DataFrame:
    """Decode registry-framed Avro in ``value_col`` with each message's writer schema.

    Output: every input column except ``value_col``, then ``schema_id`` (null when the
    frame is short or has a bad magic byte), ``error`` (null when decoded, else one of
    short_frame, bad_magic, unknown_schema, bad_body, incompatible_schema) and the reader
    schema's fields, all null on error.  A null value gives null schema_id, error and
    fields; callers decide whether it is a tombstone.  ``keep_value`` also keeps the raw
    bytes, as column ``_message_value``, for dead-letter rows: True keeps them on every
    row, ``"errors"`` only on rows with an error (the rest null), which keeps a decoded
    batch small when only its dead letters need the bytes.
    """
    reader_json = reader_json or (default_reader(schemas) if schemas else NO_FIELDS)
    passthrough = T.StructType(
        [T.StructField(RAW_VALUE, f.dataType, True) if f.name == value_col else f
         for f in messages.schema.fields if keep_value or f.name != value_col])
    out_schema = framed_output_schema(passthrough, reader_json)
    reader_struct = _reader_fields(reader_json)
    writer_texts = {sid: js for sid, (_, js) in schemas.items()}
    keep = [value_col if name == RAW_VALUE else name for name in passthrough.names]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader_node = avro.parse_schema(reader_json)
        prepared = {}
        for sid, text in writer_texts.items():
            node = avro.parse_schema(text)
            try:
                proj = avro.projection(node, reader_node)
            except avro.AvroError:
                proj = None
            # A resolvable writer decodes straight into the reader's field order.
            prepared[sid] = (avro.compile_fast_reader(node, proj), proj is not None)
        width = len(reader_struct.fields)
        empty = (None,) * width
        arrow_out = _arrow_schema(out_schema)
        for batch in batches:
            values = batch.column(value_col).to_pylist()
            ids, errors, rows = [], [], []
            for buf in values:
                if buf is None:
                    ids.append(None)
                    errors.append(None)
                    rows.append(empty)
                    continue
                if len(buf) < 5:
                    ids.append(None)
                    errors.append(SHORT_FRAME)
                    rows.append(empty)
                    continue
                if buf[0] != 0:
                    ids.append(None)
                    errors.append(BAD_MAGIC)
                    rows.append(empty)
                    continue
                sid = int.from_bytes(buf[1:5], "big", signed=True)
                ids.append(sid)
                entry = prepared.get(sid)
                if entry is None:
                    errors.append(UNKNOWN_SCHEMA)
                    rows.append(empty)
                    continue
                try:
                    rec = avro.decode_exact(entry[0], buf, 5)
                except avro.AvroError:
                    errors.append(BAD_BODY)
                    rows.append(empty)
                    continue
                if not entry[1]:
                    errors.append(INCOMPATIBLE_SCHEMA)
                    rows.append(empty)
                    continue
                errors.append(None)
                rows.append(rec)
            cols = [batch.column(name) for name in keep]
            if keep_value == "errors":
                raw_at = keep.index(value_col)
                cols[raw_at] = pa.array([v if e is not None else None for v, e in zip(values, errors)],
                                        pa.binary())
            cols.append(pa.array(ids, pa.int32()))
            cols.append(pa.array(errors, pa.string()))
            columns = list(zip(*rows)) if rows else [[] for _ in range(width)]
            for f, vals in zip(reader_struct.fields, columns):
                cols.append(avro.column_array(f.dataType, list(vals)))
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_out)

    return messages.mapInArrow(run, out_schema)


def decode_bare(messages: DataFrame, writer_json: str, mode: str = "PERMISSIVE",
                value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode unframed Avro bodies with one fixed writer schema.

    ``mode`` PERMISSIVE turns a value that is not exactly one record into a row of nulls;
    FAILFAST raises and fails the task.  Output: the ``keep`` columns, then the record's
    fields as top-level columns.
    """
    mode = mode.upper()
    if mode not in ("PERMISSIVE", "FAILFAST"):
        raise ValueError("mode must be PERMISSIVE or FAILFAST")
    record = _reader_fields(writer_json)
    kept = [messages.schema[k] for k in keep]
    out_schema = T.StructType(kept + [T.StructField(f.name, f.dataType, True) for f in record.fields])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = avro.compile_fast_reader(avro.parse_schema(writer_json))
        width = len(record.fields)
        empty = (None,) * width
        arrow_out = _arrow_schema(out_schema)
        for batch in batches:
            rows = []
            for buf in batch.column(value_col).to_pylist():
                if buf is None:
                    rows.append(empty)
                    continue
                try:
                    rows.append(avro.decode_exact(reader, buf))
                except avro.AvroError:
                    if mode == "FAILFAST":
                        raise
                    rows.append(empty)
            cols = [batch.column(k) for k in keep]
            columns = list(zip(*rows)) if rows else [[] for _ in range(width)]
            for f, vals in zip(record.fields, columns):
                cols.append(avro.column_array(f.dataType, list(vals)))
            yield pa.RecordBatch.from_arrays(cols, schema=arrow_out)

    return messages.mapInArrow(run, out_schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, avro.arrow_type(f.dataType), f.nullable) for f in schema.fields])


def frame_schema_id(value: Column) -> Column:
    """Schema id of a framed value, as a Spark expression (null when the frame is short)."""
    return F.when(F.length(value) >= 5,
                  F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint").cast("int"))
