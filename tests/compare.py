"""Order-free comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, datetime.date):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return ("f", "nan")
        return ("n", round(f, 6) + 0.0)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("y", bytes(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), norm(x)) for k, x in v.items())))
    if v is None:
        return ("0",)
    return ("s", str(v))


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def assert_same(spark_rows, duck_rows, columns):
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a != b:
        only_a = list((a - b).elements())[:5]
        only_b = list((b - a).elements())[:5]
        raise AssertionError(f"results differ for columns {columns}:\n"
                             f"only in job ({sum((a - b).values())}): {only_a}\n"
                             f"only in reference ({sum((b - a).values())}): {only_b}")
