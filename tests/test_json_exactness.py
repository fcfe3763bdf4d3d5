"""Which lines are one JSON object, and how exactly their values are staged.

All lines below are made up for the tests.
"""

from __future__ import annotations

import pytest

from encore.sources.json_lines import parse_log_lines
from tests.test_staging import PATHS


@pytest.mark.parametrize("line, reason, column, value", [
    ('{"deviceHint":{"song":5},"song":"99 Red"}', None, "song", "99 Red"),
    ('{"deviceHint":{"song":5},"song":7.50}', None, "song", "7.50"),
    ('{"song":1.50e3,"deviceHint":{"song":5}}', None, "song", "1.50e3"),
    ('{"deviceHint":[{"a":{"song":4}}, "\\"song\\": 6"],"song":1541077528796.0}', None, "song", "1541077528796.0"),
    ('{"song":"5"}', None, "song", "5"),
    ('{"ts":"NaN"}', "bad_value", None, None),
    ('{"length":"NaN"}', "bad_value", None, None),
    ('{"length":"Infinity"}', "bad_value", None, None),
    ('{"length":"5d"}', "bad_value", None, None),
    ('{"length":" 5.5 "}', None, "length", 5.5),
    ('{"ts":1}] [{"a":1}', "malformed", None, None),
    ('{"ts":1},"w":{"a":1}', "malformed", None, None),
    ('{"ts":1,"ts":2}', None, "ts", 2),
    ('{"song":"a","song":1.50 , "x":{"song":3}, "song":2.0e1 }', None, "song", "2.0e1"),
    ('{"song":1.50,"level":"a \\"song\\": 6"}', None, "song", "1.50"),
    ('{"x\\"song":9,"song":3.10,"x\\"song":4}', None, "song", "3.10"),
    ('{"song":1.0,"song" : 2.50\n}', None, "song", "2.50"),
    ('{"song":2.50,"level":"song"}', None, "song", "2.50"),
    ('{"song":2.50,"level":"a{b"}', None, "song", "2.50"),
    ('{"song":1.' + "0" * 900 + '}', None, "song", "1." + "0" * 900),
    ('{"level":"a]","ts":3}', None, "ts", 3),
    ('{"ts":1}]', "malformed", None, None),
    ('{"ts":1.541990258796E12}', None, "ts", 1541990258796),
    ('{"ts":"15e-1"}', "bad_value", None, None),
    ('{"status":1e10}', "bad_value", None, None),
    ('{"ts":1e400}', "bad_value", None, None),
    ('{' + ",".join(f'"key{k}":{{"song":{k}}}' for k in range(20_000)) + ',"song":1.50}', None, "song", "1.50"),
])
def test_line(spark, line, reason, column, value):
    row = parse_log_lines(spark.createDataFrame([("f", 1, line)], "src_file STRING, line_no INT, line STRING"), PATHS).first()
    assert row["reason"] == reason
    if column:
        assert row[column] == value
