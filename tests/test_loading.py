"""Loaders against a brute-force reading of the same rules, line by line in Python."""

from __future__ import annotations

import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest
from encore.plans import loading
from encore.schemas import STAGING_EVENTS, STAGING_SONGS

NUMERIC = re.compile(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
INT_RANGE = {"int": 2**31, "bigint": 2**63}


def _text(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (dict, list)):
        return json.dumps(value)
    return str(value)


def _convert(text, dtype, width=None, numeric_text=False):
    """(value, reason) for one text value under the loading rules."""
    blank = text is None or text.strip() == ""
    if dtype == "string":
        value = text
        if numeric_text and not blank and NUMERIC.match(text):
            d = Decimal(text.strip())
            value = format(d.normalize(), "f") if d == d.to_integral_value() else format(d.normalize(), "f")
        if width is not None and value is not None and len(value) > width:
            return None, "too_long"
        return value, None
    if blank:
        return None, None
    try:
        d = Decimal(text.strip())
        if not d.is_finite():
            raise InvalidOperation
    except InvalidOperation:
        return None, ("overflow" if NUMERIC.match(text) else "bad_number")
    if abs(d) >= Decimal(10) ** 20:
        return None, "overflow"
    if dtype in INT_RANGE:
        if d != d.to_integral_value():
            return None, "bad_number"
        if not -INT_RANGE[dtype] <= int(d) < INT_RANGE[dtype]:
            return None, "overflow"
        return int(d), None
    p, s = map(int, re.match(r"decimal\((\d+),(\d+)\)", dtype).groups())
    q = d.quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (p - s):
        return None, "overflow"
    return q, None


def _parse(text, spec, keys, numeric_text=()):
    stripped = text.strip()
    try:
        obj, end = json.JSONDecoder(parse_float=Decimal).raw_decode(stripped)
        ok = isinstance(obj, dict) and end == len(stripped)
    except ValueError:
        ok = False
    if not ok:
        return None, (None, None, "malformed")
    row, error = [], None
    for (name, dtype), key in zip(spec.columns, keys):
        text = _text(obj.get(key))
        value, reason = _convert(text, dtype, spec.widths.get(name), name in numeric_text)
        if reason and error is None:
            error = (name, text, reason)
        row.append(value)
    return (tuple(row) if error is None else None), error


def _expected(path, spec, text_col, numeric_text=()):
    table = pq.read_table(path).to_pylist()
    keys = [c for c, _ in spec.columns]
    good, bad = [], []
    for rec in table:
        text = rec[text_col]
        if text is None or text.strip() == "":
            continue
        row, error = _parse(text, spec, keys, numeric_text)
        if error:
            bad.append((rec["file_path"], rec.get("line_no"), *error))
        else:
            good.append(row)
    return good, bad


def _norm_rows(rows):
    return sorted((tuple(None if v is None else (v.normalize() if isinstance(v, Decimal) else v) for v in r) for r in rows), key=repr)


def test_too_many_rejects_fail_without_writing(spark, odd_dir):
    from encore.jobs import warehouse

    wh = warehouse(spark, "reject_dwh")
    wh.reset([STAGING_EVENTS])
    lines = spark.read.parquet(os.path.join(odd_dir, "log_lines.parquet"))
    parsed = loading.parse_event_lines(lines, loading.json_paths_of(None))
    with pytest.raises(loading.LoadRejected):
        loading.stage(wh, STAGING_EVENTS, parsed, max_rejects=0)
    assert wh.row_count("staging_events") == 0


def test_trailing_second_object_is_malformed(spark):
    # Made-up log lines for the test.
    lines = spark.createDataFrame(
        [("f", 1, '{"ts": 1, "userId": "7"}{"ts": 2}'), ("f", 2, '{"ts": 1, "userId": "7.0"}'),
         ("f", 3, '{"ts": 1, "song": "a}b"}'), ("f", 4, '   '), ("f", 5, '[1]'), ("f", 6, '{"ts": "1.5"}'),
         ("f", 7, '{"ts": 1, "registration": 1.5E12}'), ("f", 8, '{"ts": 1, "length": 10000}')],
        "file_path string, line_no int, line string",
    )
    parsed = loading.parse_event_lines(lines, loading.json_paths_of(None))
    rows = {r.line_no: r for r in parsed.collect()}
    assert 4 not in rows
    assert rows[1]._error.reason == "malformed"
    assert rows[2]._error is None and rows[2].userId == 7
    assert rows[3]._error is None and rows[3].song == "a}b"
    assert rows[5]._error.reason == "malformed"
    assert (rows[6]._error.column_name, rows[6]._error.reason) == ("ts", "bad_number")
    assert rows[7].registration == "1500000000000"
    assert (rows[8]._error.column_name, rows[8]._error.reason) == ("length", "overflow")


def test_csv_lines_parse_quotes_and_types(spark):
    # Made-up CSV export lines for the test.
    lines = spark.createDataFrame(
        [("a.csv", 1, "num_songs,artist_id,artist_latitude,artist_longitude,artist_location,artist_name,song_id,title,duration,year"),
         ("a.csv", 2, '1,AR1,35.145,,"Memphis, TN","The ""Q"" Band",SO1,nan,200.123455,1999'),
         ("a.csv", 3, "1,AR2,,,,,SO2,x,1,")],
        "file_path string, line_no int, line string",
    )
    from encore.sources.csv_records import parse_csv_lines

    rows = parse_csv_lines(lines, STAGING_SONGS).collect()
    assert len(rows) == 2
    r = [x for x in rows if x.song_id == "SO1"][0]
    assert r.artist_location == "Memphis, TN" and r.artist_name == 'The "Q" Band' and r.title == "nan"
    assert str(r.artist_latitude) == "35.15" and str(r.duration) == "200.12346" and r.year == 1999
    s = [x for x in rows if x.song_id == "SO2"][0]
    assert s.artist_location is None and s.year is None
