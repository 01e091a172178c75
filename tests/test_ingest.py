"""The raw-line parser against an independent Python parser, and the reports built on it."""

import json
import re
import struct
from collections import Counter

import duckdb
import pytest
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.sources import json_lines

INT = re.compile(r"^-?[0-9]+$")
NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$")


def _f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def _reject_constant(name):
    raise ValueError(name)


def brute_parse(schema, body):
    """(status or reason, typed values) of one line, by Python's json module."""
    if body.strip() == "":
        return "blank", None
    try:
        top = json.loads(body, object_pairs_hook=lambda p: ("OBJ", p), parse_constant=_reject_constant)
    except ValueError:
        return "not_json", None
    if not (isinstance(top, tuple) and top[0] == "OBJ"):
        return "not_json", None
    keys = [k for k, _ in top[1]]
    if len({k.lower() for k in keys}) < len(keys):
        return "duplicate_key", None
    d = {k.lower(): v for k, v in top[1]}
    out = []
    for f in schema.fields:
        v = d.get(f.name.lower())
        if v is None:
            out.append(None)
            continue
        t = f.dataType
        if isinstance(t, T.StringType):
            if not isinstance(v, str):
                return "wrong_type", None
            out.append(v)
        elif isinstance(t, (T.LongType, T.IntegerType)):
            lim = 2**63 if isinstance(t, T.LongType) else 2**31
            if isinstance(v, bool) or not isinstance(v, (int, str)):
                return "wrong_type", None
            if isinstance(v, str):
                if not INT.match(v):
                    return "wrong_type", None
                v = int(v)
            if not -lim <= v < lim:
                return "wrong_type", None
            out.append(v)
        else:
            if isinstance(v, (bool, tuple)) or not isinstance(v, (int, float, str)):
                return "wrong_type", None
            if isinstance(v, str):
                if not NUM.match(v):
                    return "wrong_type", None
            out.append(_f32(float(v)))
    return "good", tuple(out)


def _expected(rows, source):
    good, bad = Counter(), Counter()
    for s, fp, ln, body in rows:
        if s != source:
            continue
        status, vals = brute_parse(schemas.LANDING_SCHEMAS[source], body)
        if status == "good":
            good[(fp, ln) + vals] += 1
        elif status != "blank":
            bad[(s, fp, ln, body, status)] += 1
    return good, bad


# Made-up lines exercising every parsing rule.
EDGE_LINES = [
    '{"user":"a@example.com","timeStamp":1,"x":1.5,"y":2,"z":"0.25"}',
    '{"USER":"b@example.com","TIMESTAMP":"4","X":"-1e2","y":null}',
    '{"user":"c","timeStamp":9007199254740993,"x":0.1,"extra":{"a":[1,2]},"a.b":1}',
    '{"user":"d","timeStamp":"zz"}',
    '{"user":"e","timeStamp":1.5}',
    '{"user":"f","timeStamp":99999999999999999999}',
    '{"user":5}',
    '{"user":"g","x":true}',
    '{"x":1,"X":2}',
    '{"a":1,"a":2}',
    '{"x":',
    "not json",
    "[1,2]",
    '"text"',
    "",
    "   ",
    '{"user":"h\\u00e9\\n","timeStamp":-7}',
    '{"user":"i","x":"n/a"}',
    '{"extra":1}',
    '{"user":"j"} trailing',
]


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ('{"user":"a","timeStamp":1} {"user":"b","timeStamp":2}', "not_json"),
        ('{"user":"a","timeStamp":1},{"user":"b","timeStamp":2}', "not_json"),
        ('{"user":"a","timeStamp":1}}', "not_json"),
        ('{"user":"a","timeStamp":1,"USER":"b"} junk', "not_json"),
        ('{"user":"a","timeStamp":1,"USER":"b"}', "duplicate_key"),
        ('{"user":"a","timeStamp":"12\\n"}', "wrong_type"),
        ('{"user":"a","timeStamp":"12"}', None),
    ],
)
def test_a_line_is_one_object(spark, body, reason):
    # Damaged lines made up for the test.
    lines = spark.createDataFrame([(body,)], "body string")
    assert json_lines.classify_lines(lines, schemas.ACCELEROMETER_LANDING).first().reason == reason
