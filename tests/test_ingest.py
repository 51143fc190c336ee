"""CSV ingestion: strict parsing, names, cell classes, types, dates and formats."""

import datetime as dt

from pyspark.sql import functions as F

from lakeloom.functions import csvtext
from lakeloom.operators import ingest, rowid


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _split_line(text):
    """Brute-force field splitter: None when a quote is misplaced or unbalanced."""
    cells, i = [], 0
    while True:
        if i < len(text) and text[i] == '"':
            value, i = "", i + 1
            while True:
                if i >= len(text):
                    return None
                if text[i] == '"':
                    if i + 1 < len(text) and text[i + 1] == '"':
                        value, i = value + '"', i + 2
                        continue
                    i += 1
                    break
                value, i = value + text[i], i + 1
            if i < len(text) and text[i] != ",":
                return None
        else:
            j = i
            while j < len(text) and text[j] != ",":
                if text[j] == '"':
                    return None
                j += 1
            value, i = text[i:j], j
        cells.append(value)
        if i >= len(text):
            return cells
        i += 1


def _python_parse(lines):
    """Strict parse of one file's (line_no, line) pairs, or None when the file is rejected."""
    records = []
    for line_no, line in sorted(lines):
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        cells = _split_line(text)
        if cells is None:
            return None
        records.append((line_no, cells))
    if any(len(c) != len(records[0][1]) for _, c in records):
        return None
    return records


def test_strict_parse_matches_brute_force(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/upload_lines.parquet")
    parsed = ingest.strict_parse(lines)
    got = {}
    for r in parsed["records"].collect():
        got.setdefault(r["file_name"], []).append((r["line_no"], list(r["cells"])))
    by_file = {}
    for r in lines.collect():
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    for name, file_lines in by_file.items():
        expected = _python_parse(file_lines)
        if expected is None:
            assert name not in got, name
        else:
            assert sorted(got[name]) == expected, name


def test_quotes_commas_and_rejections(spark):
    # Made-up uploads: one clean file, one with a short record, one with a stray quote.
    files = {
        "good.csv": ['a,b,c\r', '"x, y","say ""hi""",', "", '1,,3'],
        "short.csv": ["a,b", "1,2", "3"],
        "quote.csv": ["a,b", 'x"y,2'],
    }
    parsed = ingest.strict_parse(_lines(spark, files))
    records = {(r["file_name"], r["line_no"]): list(r["cells"]) for r in parsed["records"].collect()}
    assert records[("good.csv", 2)] == ["x, y", 'say "hi"', ""]
    assert records[("good.csv", 4)] == ["1", "", "3"]
    assert {f for f, _ in records} == {"good.csv"}
    rejected = {r["file_name"]: r["first_bad_line"] for r in parsed["rejected"].collect()}
    assert rejected == {"short.csv": 3, "quote.csv": 2}


def test_column_names(spark):
    header = ["Unit Price ($)", "2nd try", "Order", "a", "A", "a!", "id", "$", "x" * 70, " Name"]
    files = {"My Data_2.csv": [",".join(header), ",".join(["1"] * len(header))]}
    parsed = ingest.strict_parse(_lines(spark, files))
    names = [r["column_name"] for r in ingest.column_names(parsed["records"]).orderBy("position").collect()]
    assert names == ["unit_price", "_2nd_try", "_order", "a", "a1", "a2", "id1", "col8", "x" * 63, "_name"]
    table = parsed["files"].select(csvtext.table_name_from_file(F.col("file_name"))).first()[0]
    assert table == "mydata2"


def _classes(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    return [r[0] for r in df.select(csvtext.cell_class(F.col("cell"))).collect()]


def test_cell_classes(spark):
    cells = ["", "12:30:00", "2021-03-04 10:11:12", "2021-03-04T10:11:12Z", "2021-03-04", "03/04/2021",
             "42", "3000000000", "1.5", "1e3", "true", "yes", "00000000-0000-0000-0000-000000000000",
             "0123456789abcdef0123456789ABCDEF", " 42", "1d", "null", "2022-02-31", "0001-01-01", "x" * 256]
    assert _classes(spark, cells) == [
        "NULL", "TIME", "TIMESTAMP", "TIMESTAMP", "DATE", "DATE", "INT", "BIGINT", "FLOAT", "FLOAT",
        "BOOLEAN", "VARCHAR(255)", "UUID", "UUID", "VARCHAR(255)", "VARCHAR(255)", "VARCHAR(255)",
        "VARCHAR(255)", "VARCHAR(255)", "TEXT",
    ]


def test_type_inference_widens(spark):
    files = {
        "t.csv": [
            "i,f,b,d,u,big,mix,empty",
            "1,1.5,true,2021-03-04,00000000-0000-0000-0000-000000000000,7,1,",
            "2,2,false,2021-03-05,0123456789abcdef0123456789abcdef,3000000000,x,",
        ]
    }
    parsed = ingest.strict_parse(_lines(spark, files))
    classified = ingest.classify_cells(ingest.data_cells(parsed["records"]))
    types = [r["column_type"] for r in ingest.infer_types(classified).orderBy("position").collect()]
    assert types == ["INT", "FLOAT", "BOOLEAN", "DATE", "UUID", "BIGINT", "VARCHAR(255)", "VARCHAR(255)"]


def test_null_audit(spark):
    parsed = ingest.strict_parse(_lines(spark, {"n.csv": ["c", "x", "", "Null"]}))
    row = ingest.null_literal_audit(parsed["records"]).first()
    assert (row["empty_cells"], row["null_literals"], row["passed"]) == (0, 1, False)


def test_null_audit_counts_empty_cells(spark):
    parsed = ingest.strict_parse(_lines(spark, {"n.csv": ["c,d", "x,", ",1", "Null,2"]}))
    rows = {r["position"]: r for r in ingest.null_literal_audit(parsed["records"]).collect()}
    assert (rows[1]["empty_cells"], rows[1]["null_literals"]) == (1, 1)
    assert (rows[2]["empty_cells"], rows[2]["null_literals"]) == (1, 0)


def test_dates(spark):
    cells = ["2021-03-04", "2021/03/04", "03/04/2021", "2008-02-29", "2021-03-04T10:11:12.1234567+02:00",
             "2022-02-31", "2021-13-01", "2021-03-00", "123", "0001-01-01"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = [r[0] for r in df.select(csvtext.parse_timestamp_text(F.col("cell"))).collect()]
    utc = dt.timezone.utc
    march4 = dt.datetime(2021, 3, 4)
    assert got[:3] == [march4] * 3
    assert got[3] == dt.datetime(2008, 2, 29)
    assert got[4] == dt.datetime(2021, 3, 4, 8, 11, 12, 123456)
    assert got[5:] == [None] * 5
    assert utc is not None


def test_format_rules(spark):
    files = {"f.csv": ["ok,customer_id,status", "true,00000000-0000-0000-0000-000000000000,active",
                       "yes,abc,Active", ",,", "null,0123456789abcdef0123456789abcdef,closed"]}
    parsed = ingest.strict_parse(_lines(spark, files))
    named = ingest.named_cells(ingest.data_cells(parsed["records"]), ingest.column_names(parsed["records"]))
    rules = {"ok": ("boolean", None), "customer_id": ("uuid", None), "status": ("enum", ("active", "paused", "closed"))}
    out = ingest.validate_formats(named, rules)
    failures = {r["line_no"]: list(r["failed_rules"]) for r in out["failures"].collect()}
    assert failures == {3: ["customer_id:uuid", "ok:boolean", "status:enum"], 5: ["ok:boolean"]}
    assert {r["line_no"] for r in ingest.clean_records(parsed["records"], out["failures"]).collect()} == {2, 4}


def test_dense_row_id_is_gap_free(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"), (F.col("id") % 3).alias("g"))
    ids = rowid.dense_row_id(df, ["g", "k"]).collect()
    assert sorted(r["row_id"] for r in ids) == list(range(1, 5001))
    ordered = sorted(ids, key=lambda r: r["row_id"])
    assert [(r["g"], r["k"]) for r in ordered] == sorted((r["g"], r["k"]) for r in ids)


def test_upload_load_writes_typed_tables(spark, tmp_path):
    files = {"My Data_1.csv": ["id,Amount,When", "a,1,2021-03-04", "b,2,2021-03-05"], "bad.csv": ["a,b", "1"]}
    parsed = ingest.strict_parse(_lines(spark, files))
    classified = ingest.classify_cells(ingest.data_cells(parsed["records"]))
    summary = ingest.ingest_files(
        parsed, ingest.column_names(parsed["records"]), ingest.infer_types(classified), str(tmp_path / "t")
    )
    rows = {r["file_name"]: r for r in summary.collect()}
    assert rows["My Data_1.csv"]["columns"] == "id:BIGINT,id1:VARCHAR(255),amount:INT,when:DATE"
    assert rows["bad.csv"]["status"] == "rejected" and rows["bad.csv"]["columns"] is None
    table = spark.read.parquet(str(tmp_path / "t")).where("table = 'mydata1'").orderBy("id").collect()
    assert [(r["id"], r["id1"], r["amount"]) for r in table] == [(1, "a", 1), (2, "b", 2)]
    assert table[0]["when"] == dt.date(2021, 3, 4)
    # A second load appends after the largest stored id.
    ingest.ingest_files(parsed, ingest.column_names(parsed["records"]), ingest.infer_types(classified), str(tmp_path / "t"))
    again = spark.read.parquet(str(tmp_path / "t")).where("table = 'mydata1'")
    assert sorted(r["id"] for r in again.collect()) == [1, 2, 3, 4]


def test_ingest_straight_from_csv_files(spark, tmp_path):
    folder = tmp_path / "uploads"
    folder.mkdir()
    # Made-up upload files; one has CRLF line ends.
    (folder / "Sales 2024.csv").write_bytes(b"Order,Qty\r\n1,2\r\n2,3\r\n")
    (folder / "notes.csv").write_text("a,b\n" + "\n".join(f"x{i},{i}" for i in range(500)) + "\n")
    lines = ingest.read_csv_lines(spark, str(folder))
    got = {(r["file_name"], r["line_no"]): r["line"] for r in lines.collect()}
    assert got[("notes.csv", 1)] == "a,b" and got[("notes.csv", 501)] == "x499,499"
    summary = {r["file_name"]: r for r in ingest.ingest_csv(spark, str(folder), str(tmp_path / "t")).collect()}
    assert summary["Sales 2024.csv"]["columns"] == "id:BIGINT,_order:INT,qty:INT"
    assert summary["notes.csv"]["rows_loaded"] == 500
    notes = spark.read.parquet(str(tmp_path / "t")).where("table = 'notes'")
    assert sorted(r["id"] for r in notes.collect()) == list(range(1, 501))


def test_loaded_tables_of_different_schemas_read_back_apart(spark, tmp_path):
    from lakeloom.plans.uploads import read_loaded_table

    files = {"a.csv": ["x,y", "1,2021-03-04"], "b.csv": ["name", "Ann", "Bo"]}
    parsed = ingest.strict_parse(_lines(spark, files))
    classified = ingest.classify_cells(ingest.data_cells(parsed["records"]))
    root = str(tmp_path / "t")
    ingest.ingest_files(parsed, ingest.column_names(parsed["records"]), ingest.infer_types(classified), root)
    a = read_loaded_table(spark, root, "a")
    b = read_loaded_table(spark, root, "b")
    assert a.columns == ["id", "x", "y"] and [tuple(r) for r in a.collect()] == [(1, 1, dt.date(2021, 3, 4))]
    assert b.columns == ["id", "name"] and sorted(tuple(r) for r in b.collect()) == [(1, "Ann"), (2, "Bo")]


def _load(spark, files, root):
    parsed = ingest.strict_parse(_lines(spark, files))
    records = parsed["records"]
    summary = ingest.ingest_files(parsed, ingest.column_names(records), ingest.column_types(records), root)
    return {r["file_name"]: (r["status"], r["rows_loaded"], r["columns"]) for r in summary.collect()}


def test_load_of_repeated_names_headers_only_and_clashing_tables(spark, tmp_path):
    from lakeloom.plans.uploads import read_loaded_table

    root = str(tmp_path / "t")
    # Made-up uploads: repeated names, a header without records, two files for one table.
    files = {
        "twice.csv": ["a,a,a1,table_name", "1,2,3,x"],
        "empty.csv": ["b,c"],
        "My Data.csv": ["x", "1", "2"],
        "my_data.csv": ["y", "1"],
        "mydata.txt": ["x", "5"],
    }
    loaded = _load(spark, files, root)
    text = "VARCHAR(255)"
    assert loaded == {
        "twice.csv": ("loaded", 1, f"id:BIGINT,a:INT,a1:INT,a11:INT,table_name:{text}"),
        "empty.csv": ("loaded", 0, f"id:BIGINT,b:{text},c:{text}"),
        "My Data.csv": ("loaded", 2, "id:BIGINT,x:INT"),
        "my_data.csv": ("rejected", 0, None),
        "mydata.txt": ("loaded", 1, "id:BIGINT,x:INT"),
    }
    assert [tuple(r) for r in read_loaded_table(spark, root, "twice").collect()] == [(1, 1, 2, 3, "x")]
    empty = read_loaded_table(spark, root, "empty")
    assert empty.columns == ["id", "b", "c"] and empty.count() == 0
    assert sorted(tuple(r) for r in read_loaded_table(spark, root, "mydata").collect()) == [(1, 1), (2, 2), (3, 5)]
    # A later load keeps to the columns that the table has.
    again = _load(spark, {"empty.csv": ["b,c", "p,q"], "mydata.csv": ["y", "1"]}, root)
    assert again["empty.csv"][:2] == ("loaded", 1) and again["mydata.csv"][0] == "rejected"
    assert [tuple(r) for r in read_loaded_table(spark, root, "empty").collect()] == [(1, "p", "q")]


def test_columns_of_a_file_without_records(spark):
    records = ingest.strict_parse(_lines(spark, {"h.csv": ["a,b"]}))["records"]
    assert sorted(tuple(r) for r in ingest.column_types(records).collect()) == [("h.csv", 1, "VARCHAR(255)"), ("h.csv", 2, "VARCHAR(255)")]
    assert sorted(tuple(r) for r in ingest.null_literal_audit(records).collect()) == [("h.csv", 1, 0, 0, True), ("h.csv", 2, 0, 0, True)]


def test_typed_and_rejected_records_make_up_all(spark):
    # One cell of forty does not fit the type that the others give the column.
    lines = ["n,f,b,d,t"] + [f"{i},{i}.5,true,2021-03-04,x" for i in range(38)] + [",,,,", "oops,1,false,03/05/2021,y"]
    records = ingest.strict_parse(_lines(spark, {"t.csv": lines}))["records"]
    types = ingest.column_types(records, 0.95)
    rejects = ingest.cast_rejects(ingest.classify_cells(ingest.data_cells(records)), types)
    assert [tuple(r) for r in rejects.collect()] == [("t.csv", 41, [1])]
    typed = ingest.typed_cells(records, types, rejects)
    rows = {(r["line_no"], r["position"]): tuple(r)[3:] for r in typed.collect()}
    assert {line for line, _ in rows} == set(range(2, 41))
    assert [rows[(3, p)] for p in range(1, 6)] == [
        ("INT", 1, None, None, None, None),
        ("FLOAT", None, 1.5, None, None, None),
        ("BOOLEAN", None, None, True, None, None),
        ("DATE", None, None, None, dt.datetime(2021, 3, 4), None),
        ("VARCHAR(255)", None, None, None, None, "x"),
    ]
    assert all(rows[(40, p)][1:] == (None,) * 5 for p in range(1, 6))


def test_clean_and_failed_records_of_the_uploads_make_up_all(spark, small_dir):
    from lakeloom.plans import uploads

    everything = uploads.parsed_uploads(spark, small_dir)["records"].where("NOT is_header").count()
    clean, failed = uploads.clean_upload_records(spark, small_dir), uploads.format_validation(spark, small_dir)
    assert clean.count() + failed.count() == everything
    typed = uploads.typed_upload_rows(spark, small_dir).select("file_name", "line_no").distinct().count()
    assert typed + uploads.typed_cast_rejects(spark, small_dir).count() == everything
