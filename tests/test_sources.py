"""Readers and writers: CSV seeds, exports, copies, materialization and JDBC."""

import glob
import os
import uuid

import pyarrow.parquet as pq
import pytest

from lakeloom.sources import csv as csv_source
from lakeloom.sources.export import copy_table, export_relations, like, materialize, same_rows

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _customers(spark):
    return spark.createDataFrame(
        [(1, " Ann", "A."), (2, "Bo, Jr", None), (3, 'Cy "C"', "C.")], "id bigint, first_name string, last_name string"
    )


def test_seed_round_trip_with_crlf(spark, tmp_path):
    original = _customers(spark)
    path = str(tmp_path / "seed")
    csv_source.write_csv(original, path, line_sep="\r\n")
    text = b"".join(open(f, "rb").read() for f in glob.glob(f"{path}/*.csv"))
    assert b"\r\n" in text
    loaded = csv_source.load_seed(spark, path, "id BIGINT, first_name STRING, last_name STRING")
    assert same_rows(loaded, original)


def test_like_patterns():
    assert like("user_cdc", "%cdc") and like("user_cdc", "user_c_c") and not like("user_cdc", "pay%")


def test_export_writes_zstd_and_dry_run_writes_nothing(spark, tmp_path):
    relations = {("lake", "customers"): _customers(spark), ("lake", "other"): _customers(spark).limit(1)}
    manifest = export_relations(spark, relations, str(tmp_path / "out"), table_pattern="cust%").collect()
    assert [(r["relation"], r["row_count"], r["exported"]) for r in manifest] == [("customers", 3, True)]
    files = glob.glob(str(tmp_path / "out" / "lake" / "customers.parquet" / "*.parquet"))
    groups = [pq.ParquetFile(f).metadata for f in files]
    codecs = {m.row_group(0).column(0).compression for m in groups if m.num_row_groups}
    assert codecs == {"ZSTD"}
    dry = export_relations(spark, relations, str(tmp_path / "dry"), enabled=False).collect()
    assert {r["exported"] for r in dry} == {False} and not os.path.exists(tmp_path / "dry")


def test_exports_of_one_name_in_two_schemas_stay_apart(spark, tmp_path):
    relations = {("a", "t"): _customers(spark), ("b", "t"): _customers(spark).limit(1)}
    manifest = export_relations(spark, relations, str(tmp_path)).collect()
    assert [spark.read.parquet(r["target"]).count() for r in manifest] == [3, 1]


def test_copy_and_materialize(spark, tmp_path):
    source = str(tmp_path / "src")
    _customers(spark).write.parquet(source)
    counts = copy_table(spark, source, str(tmp_path / "dst"), "parquet", "orc", "customers").first()
    assert counts["source_rows"] == counts["target_rows"] == 3
    assert same_rows(spark.read.orc(str(tmp_path / "dst")), spark.read.parquet(source))
    model = _customers(spark)
    for kind in ("view", "table", "files"):
        stored = materialize(model, f"m_{kind}", kind, str(tmp_path / "files") if kind == "files" else None)
        assert same_rows(stored, model)


def test_fingerprints_tell_multisets_apart(spark):
    a = spark.createDataFrame([(1, None), (None, 1), (2, 2), (2, 2)], "x int, y int")
    swapped = spark.createDataFrame([(None, 1), (1, None), (2, 2), (2, 2)], "x int, y int")
    nulls_moved = spark.createDataFrame([(1, None), (1, None), (2, 2), (2, 2)], "x int, y int")
    fewer_copies = spark.createDataFrame([(1, None), (None, 1), (2, 2)], "x int, y int")
    assert same_rows(a, swapped) and same_rows(a, swapped, exact=True)
    for other in (nulls_moved, fewer_copies):
        assert not same_rows(a, other) and not same_rows(a, other, exact=True)


def test_export_catalog_by_patterns(spark, tmp_path):
    from lakeloom.sources.export import export_catalog

    _customers(spark).createOrReplaceTempView("cust_view")
    _customers(spark).limit(2).createOrReplaceTempView("other_view")
    manifest = {r["relation"]: r for r in export_catalog(spark, str(tmp_path / "out"), table_pattern="cust%").collect()}
    assert set(manifest) == {"cust_view"} and manifest["cust_view"]["row_count"] == 3
    assert same_rows(spark.read.parquet(manifest["cust_view"]["target"]), _customers(spark))


def test_strict_csv_read_fails_on_a_malformed_record(spark, tmp_path):
    good = tmp_path / "good.csv"
    good.write_text('a,b\n1,"x, y"\n2,z\n')
    rows = csv_source.scan_csv_strict(spark, str(good)).collect()
    assert [tuple(r) for r in rows] == [("1", "x, y"), ("2", "z")]
    bad = tmp_path / "bad.csv"
    bad.write_text("a,b\n1,2\n3,4,5\n")
    with pytest.raises(Exception):
        csv_source.scan_csv_strict(spark, str(bad)).collect()
