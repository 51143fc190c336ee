"""Streaming jobs: any split into batches, restarts and redelivery give the batch result."""

import os

import pytest
from pyspark.sql import functions as F

from lakeloom.operators import cdc
from lakeloom.sources.tables import stream_folder
from lakeloom.streaming import incremental, labels
from tests.support import normalized


def _split_into_files(df, folder, parts, seed=7):
    """Write ``df`` as ``parts`` files in shuffled order, one per micro-batch."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        shuffled.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i:02d}")
        )
    return [os.path.join(folder, f"part{i:02d}") for i in range(parts)]


def _stage(spark, sources, inbox, upto):
    """Copy the first ``upto`` split files into the watched folder."""
    for i, path in enumerate(sources[:upto]):
        target = os.path.join(inbox, f"batch{i:02d}.parquet")
        if not os.path.exists(target):
            for name in os.listdir(path):
                if name.endswith(".parquet"):
                    os.link(os.path.join(path, name), target)


@pytest.fixture
def payments(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/payment_cdc.parquet")


def test_latest_payments_any_split_and_restart(spark, payments, tmp_path):
    parts = _split_into_files(payments, str(tmp_path / "split"), 4)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "ck")
    _stage(spark, parts, str(inbox), 2)
    incremental.start_latest_payments(stream_folder(spark, str(inbox), payments.schema, 1), result, checkpoint)
    _stage(spark, parts, str(inbox), 4)  # restart after more files arrived
    incremental.start_latest_payments(stream_folder(spark, str(inbox), payments.schema, 1), result, checkpoint)
    got = incremental.latest_table(spark, result).read(incremental.LATEST_SCHEMA)
    expected = incremental.latest_payment_rows(cdc.latest_n_per_key(payments))
    key = ["user_id", "payment_id", "amount", "offset", "timestamp"]
    assert normalized(got.select(*key).collect()) == normalized(expected.select(*key).collect())


def test_replayed_batch_leaves_result_unchanged(spark, payments, tmp_path):
    table = incremental.latest_table(spark, str(tmp_path / "t"))
    rows = incremental.latest_payment_rows(payments)
    first, second = rows.where("offset % 2 = 0"), rows.where("offset % 2 = 1")
    table.upsert(first, 0, incremental.merge_latest, incremental.LATEST_SCHEMA)
    table.upsert(second, 1, incremental.merge_latest, incremental.LATEST_SCHEMA)
    before = normalized(table.read(incremental.LATEST_SCHEMA).collect())
    table.upsert(second, 1, incremental.merge_latest, incremental.LATEST_SCHEMA)
    after = normalized(table.read(incremental.LATEST_SCHEMA).collect())
    assert table.latest() == 1 and before == after
    assert after == normalized(incremental.merge_latest(None, rows).collect())


def test_batch_rewrites_only_touched_buckets(spark, payments, tmp_path):
    table = incremental.state_table(spark, str(tmp_path / "s"))
    rows = incremental.state_rows(payments)
    table.upsert(rows, 0, incremental.merge_state, incremental.STATE_SCHEMA)
    one_id = rows.limit(1)
    table.upsert(one_id, 1, incremental.merge_state, incremental.STATE_SCHEMA)
    current = table.version_map()
    assert sorted(current.values()).count(1) == 1 and len(current) == table.buckets
    assert normalized(table.read(incremental.STATE_SCHEMA).collect()) == normalized(
        incremental.merge_state(None, rows).collect()
    )


def test_payment_state_any_order_matches_replay(spark, payments, tmp_path):
    parts = _split_into_files(payments, str(tmp_path / "split"), 5, seed=3)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    _stage(spark, parts, str(inbox), 5)
    state = str(tmp_path / "state")
    incremental.start_payment_state(stream_folder(spark, str(inbox), payments.schema, 1), state, str(tmp_path / "ck"))
    live = incremental.live_payments(incremental.state_table(spark, state).read(incremental.STATE_SCHEMA))
    expected = cdc.current_state(payments, ("id", "user_id", "amount"))
    assert normalized(live.collect()) == normalized(expected.collect())


def test_label_pairs_respect_the_delay(spark, small_dir, tmp_path):
    preds = spark.read.parquet(f"{small_dir}/predictions.parquet")
    truth = spark.read.parquet(f"{small_dir}/ground_truth.parquet")
    dest = str(tmp_path / "pairs")
    labels.start_pairing(
        spark.readStream.schema(preds.schema).option("pathGlobFilter", "predictions.parquet").parquet(small_dir),
        spark.readStream.schema(truth.schema).option("pathGlobFilter", "ground_truth.parquet").parquet(small_dir),
        dest,
        str(tmp_path / "ck"),
    )
    pairs = labels.PairingStore(spark, dest).pairs()
    assert pairs.where("label_ts < prediction_ts OR label_ts > prediction_ts + INTERVAL 3 DAYS").count() == 0
    p, g = preds.alias("p"), truth.alias("g")
    expected = p.join(g, (F.col("p.id") == F.col("g.id")) & (F.col("g.ts") >= F.col("p.ts"))
                      & (F.col("g.ts") <= F.col("p.ts") + F.expr("INTERVAL 3 DAYS"))).count()
    assert pairs.count() == expected


def _split_by_time(df, ts, folder, bounds):
    """Write ``df`` as one file per time range (arrival in event-time order)."""
    paths = []
    edges = [None, *bounds, None]
    for i in range(len(edges) - 1):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(ts) >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(F.col(ts) < F.lit(edges[i + 1]))
        path = os.path.join(folder, f"part{i:02d}")
        part.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_label_pairs_across_batches_and_restart(spark, small_dir, tmp_path):
    import datetime as dt

    preds = spark.read.parquet(f"{small_dir}/predictions.parquet")
    truth = spark.read.parquet(f"{small_dir}/ground_truth.parquet")
    bounds = [dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc), dt.datetime(2024, 3, 21, tzinfo=dt.timezone.utc)]
    pred_parts = _split_by_time(preds, "ts", str(tmp_path / "ps"), bounds)
    truth_parts = _split_by_time(truth, "ts", str(tmp_path / "ts"), bounds)
    pin, tin = tmp_path / "pin", tmp_path / "tin"
    pin.mkdir()
    tin.mkdir()
    dest, checkpoint = str(tmp_path / "pairs"), str(tmp_path / "ck")

    def run():
        labels.start_pairing(
            stream_folder(spark, str(pin), preds.schema, 1), stream_folder(spark, str(tin), truth.schema, 1), dest, checkpoint
        )

    for upto in (1, 2):
        _stage(spark, pred_parts, str(pin), upto)
        _stage(spark, truth_parts, str(tin), upto)
        run()
    _stage(spark, pred_parts, str(pin), 3)
    _stage(spark, truth_parts, str(tin), 3)
    run()  # a restart after more files arrived
    pairs = labels.PairingStore(spark, dest).pairs()
    p, g = preds.alias("p"), truth.alias("g")
    expected = p.join(g, (F.col("p.id") == F.col("g.id")) & (F.col("g.ts") >= F.col("p.ts"))
                      & (F.col("g.ts") <= F.col("p.ts") + F.expr("INTERVAL 3 DAYS"))).select(
        F.col("p.id"), "p.model", F.col("p.ts").alias("prediction_ts"), "p.prediction",
        F.col("g.ts").alias("label_ts"), "g.label")
    assert normalized(pairs.collect()) == normalized(expected.collect())


def test_old_days_are_not_read_and_replays_add_nothing(spark, tmp_path):
    import datetime as dt

    store = labels.PairingStore(spark, str(tmp_path / "pairs"))
    schema = "kind string, id long, model string, ts timestamp, value int"
    day = [dt.datetime(2024, 3, d, 12) for d in range(1, 20)]
    batches = [
        [("labels", 1, None, day[3], 1), ("labels", 2, None, day[1], 0)],  # labels come first
        [("predictions", 1, "m", day[0], 1), ("predictions", 2, "m", day[2], 0), ("predictions", 1, "n", day[1], 0)],
        [("predictions", 9, "m", day[15], 1), ("labels", 9, None, day[16], 1), ("labels", 9, None, day[16], 1)],
    ]
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # each batch is replayed once
            store.add(spark.createDataFrame(rows, schema), batch_id)
    found = sorted((row["id"], row["model"], row["label"]) for row in store.pairs().collect())
    assert found == [(1, "m", 1), (1, "n", 1), (9, "m", 1), (9, "m", 1)]
    read = store.earlier("labels", {19_798, 19_799}, 3).inputFiles()  # 2024-03-16 and 17
    assert read and all("day=19799" in path for path in read)
