"""A minimal Avro binary encoder for tests: builds exact bytes for chosen values."""

from __future__ import annotations

import struct


def long_bytes(n: int) -> bytes:
    z = (n << 1) ^ (n >> 63)
    out = bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)
    return bytes(out)


def string_bytes(s: str) -> bytes:
    b = s.encode("utf-8")
    return long_bytes(len(b)) + b


def bytes_bytes(b: bytes) -> bytes:
    return long_bytes(len(b)) + b


def double_bytes(x: float) -> bytes:
    return struct.pack("<d", x)


def float_bytes(x: float) -> bytes:
    return struct.pack("<f", x)


def boolean_bytes(b: bool) -> bytes:
    return b"\x01" if b else b"\x00"


def array_bytes(items: list[bytes]) -> bytes:
    if not items:
        return b"\x00"
    return long_bytes(len(items)) + b"".join(items) + b"\x00"


def map_bytes(pairs: list[tuple[str, bytes]]) -> bytes:
    if not pairs:
        return b"\x00"
    return long_bytes(len(pairs)) + b"".join(string_bytes(k) + v for k, v in pairs) + b"\x00"


def frame(schema_id: int, body: bytes) -> bytes:
    return b"\x00" + schema_id.to_bytes(4, "big") + body
