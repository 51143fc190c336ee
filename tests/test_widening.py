"""Records of several schema versions in one table: new columns, late old records, replays, unusable records."""

import itertools
import json

import pytest

from lakeloom.streaming.widening import WideningTable

SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key string, value string"
FIELDS = {1: {"id": "int32"}, 2: {"id": "int64", "offset": "string"}, 3: {"id": "int64", "a `b`": "double"}}


def _record(offset, version, *values):
    """A made-up record that carries its own schema."""
    fields = [{"field": name, "type": kind} for name, kind in FIELDS[version].items()]
    value = {"schema": {"type": "struct", "version": version, "fields": fields}, "payload": dict(zip(FIELDS[version], values))}
    return ("t", 0, offset, None, None, json.dumps(value))


def _rows(table):
    return {r["offset"]: (r["schema_version"], r["row"].asDict()) for r in table.read().collect()}


BATCHES = [[_record(0, 1, 5), _record(1, 1, None)], [_record(2, 2, 2**40, "x"), _record(0, 1, 5)], [_record(3, 3, 7, 0.5), _record(4, 1, 8)]]


def test_columns_appear_without_restart(spark, tmp_path):
    table = WideningTable(spark, str(tmp_path / "t"))
    assert table.read().count() == 0
    for batch_id, batch in enumerate(BATCHES):
        for _ in range(2):  # each batch is replayed once
            table.load(spark.createDataFrame(batch, SCHEMA), batch_id)
            assert len(table.columns()) == batch_id + 1
    empty = {"id": None, "offset": None, "a `b`": None}
    assert _rows(table) == {
        0: (1, empty | {"id": 5}),
        1: (1, empty),
        2: (2, empty | {"id": 2**40, "offset": "x"}),
        3: (3, empty | {"id": 7, "a `b`": 0.5}),
        4: (1, empty | {"id": 8}),
    }


def test_any_order_gives_the_same_rows(spark, tmp_path):
    found = []
    for number, order in enumerate(itertools.islice(itertools.permutations(BATCHES), 1, 6, 2)):
        table = WideningTable(spark, str(tmp_path / str(number)))
        for batch_id, batch in enumerate(order):
            table.load(spark.createDataFrame(batch, SCHEMA), batch_id)
        found.append(_rows(table))
    assert found[0] == found[1] == found[2]


def test_unusable_records_and_changed_types(spark, tmp_path):
    table = WideningTable(spark, str(tmp_path / "t"))
    values = [None, "no json", '{"schema": {"version": 1}, "payload": {}}', '{"payload": {"id": 1}}']
    rows = [("t", 0, 10 + i, None, None, v) for i, v in enumerate(values)]
    table.load(spark.createDataFrame([*rows, _record(0, 1, 5)], SCHEMA), 0)
    assert set(_rows(table)) == {0}
    assert {r["offset"] for r in spark.read.parquet(f"{table.dest}/errors").collect()} == {10, 11, 12, 13}
    changed = _record(1, 1, "x")[:-1] + (_record(1, 1, "x")[-1].replace("int32", "string"),)
    with pytest.raises(ValueError, match="id is bigint but version 1 has string"):
        table.load(spark.createDataFrame([changed], SCHEMA), 1)
