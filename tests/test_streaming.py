"""Streaming jobs on small made-up deliveries: restarts, copies and replays count once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecpipe.plans.examples import class_balance_of
from vecpipe.streaming import examples as stream_examples
from vecpipe.streaming import lines as stream_lines
from vecpipe.operators.least_squares import LinearModel
from vecpipe.functions.featurize import RandomFFTRecipe

EXAMPLE_DDL = (
    "example_id bigint, split string, label double, features array<double>, writer_id bigint, "
    "source_file string, line_no int, captured_at timestamp, received_at timestamp"
)


def example(i, split="train", label=1.0, width=784, value=1.0, day=1):
    feats = [0.0] * width
    if width:
        feats[i % width] = value
    ts = f"2026-03-{day:02d} 10:00:00"
    return (i, split, label, feats, None, "made-up.csv", i, ts, ts)


def land(spark, rows, landing):
    # rows are made up for the test
    df = spark.createDataFrame(rows, "example_id bigint, split string, label double, features array<double>, "
                                     "writer_id bigint, source_file string, line_no int, captured_at string, "
                                     "received_at string")
    df = df.withColumn("captured_at", F.to_timestamp("captured_at")).withColumn(
        "received_at", F.to_timestamp("received_at"))
    df.coalesce(1).write.mode("append").parquet(landing)
    return df.schema


def test_validation_stream_restart(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    first = [example(1), example(2), example(2), example(3, width=10), example(4, label=0.0)]
    second = [example(2), example(5, split="test", label=None), example(6, split="score", label=None)]
    schema = land(spark, first, landing)
    stream_examples.validate_stream(spark, landing, work, schema)
    land(spark, second, landing)
    stream_examples.validate_stream(spark, landing, work, schema)
    stream_examples.validate_stream(spark, landing, work, schema)
    quarantine = {r.example_id: r.reason for r in stream_examples.stream_quarantine(spark, work).collect()}
    assert quarantine == {3: "width", 4: "label_range", 5: "null_label"}
    clean = spark.read.parquet(f"{work}/clean").select("example_id").toPandas().example_id
    assert sorted(clean) == [1, 2, 6]


def test_classify_and_daily_error_streams(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    recipe = RandomFFTRecipe()
    w = np.zeros((512, 10))
    w[0, 2] = 1.0  # bin 0 (a sign-weighted row sum) votes for class 3
    model = LinearModel(w, recipe)
    rows = [example(i, split="test", label=3.0 if i % 2 else 1.0, value=5.0, day=1 + i % 3) for i in range(12)]
    schema = land(spark, rows[:6], landing)
    stream_examples.daily_error_stream(spark, landing, f"{work}/daily", schema, model)
    land(spark, rows[6:] + rows[:2], landing)
    stream_examples.daily_error_stream(spark, landing, f"{work}/daily", schema, model)
    days = stream_examples.daily_error(spark, f"{work}/daily").toPandas()
    assert days.n_rows.sum() == 12 and len(days) == 3
    stream_examples.classify_stream(spark, landing, f"{work}/cls", schema, model, splits=("test",))
    preds = stream_examples.stream_predictions(spark, f"{work}/cls").toPandas()
    assert len(preds) == 12 and preds.example_id.is_unique


def test_line_stream_counts_lines_once(spark, scratch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    # made-up delivered lines, one file delivered twice
    good = "3," + ",".join(["0"] * 784)
    rows = [("in/train-1.csv", 1, good), ("in/train-1.csv", 2, "label,x"), ("in/test-2.csv", 1, good)]
    schema_df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    schema_df.coalesce(1).write.mode("append").parquet(landing)
    stream_lines.ingest_stream(spark, landing, work, schema_df.schema)
    schema_df.coalesce(1).write.mode("append").parquet(landing)
    stream_lines.ingest_stream(spark, landing, work, schema_df.schema)
    got = stream_lines.ingested_examples(spark, work).toPandas()
    bad = stream_lines.ingested_quarantine(spark, work).toPandas()
    assert sorted(zip(got.file_name, got.role)) == [("in/test-2.csv", "test"), ("in/train-1.csv", "train")]
    assert list(bad.reason) == ["not_a_number"]


def test_class_balance_of_small_table(spark):
    df = spark.createDataFrame([(1, "train", 1.0), (2, "train", 2.0), (3, "score", None)],
                               "example_id bigint, split string, label double")
    got = {(r.split, r.label): (r.n_examples, r.share) for r in class_balance_of(df).collect()}
    assert got == {("train", 1): (1, 0.5), ("train", 2): (1, 0.5), ("score", None): (1, 1.0)}


def test_validated_table_round_trip(spark, odd, scratch):
    from vecpipe.plans.examples import quarantine_of, validate_examples
    from vecpipe.sources.examples import clean_examples, read_clean_examples
    from vecpipe.sources.tables import read_table

    first = f"{scratch}/first"
    got = validate_examples(spark, odd, first).toPandas().sort_values("example_id").reset_index(drop=True)
    want = quarantine_of(spark, odd).toPandas().sort_values("example_id").reset_index(drop=True)
    assert got.equals(want[got.columns])
    train = read_clean_examples(spark, first, "train").select("example_id").toPandas()
    direct = clean_examples(read_table(spark, odd, "scan_examples"), "train").select("example_id").toPandas()
    assert sorted(train.example_id) == sorted(direct.example_id)
    assert validate_examples(spark, odd, f"{scratch}/second").count() == len(got)
    with pytest.raises(Exception):
        validate_examples(spark, odd, first)


def test_replayed_batch_is_written_once(spark, scratch):
    from pyspark.sql.types import StructType

    from vecpipe.streaming.common import file_stream, read_batches, run_until_caught_up, write_batch

    landing, sink, ckpt = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ckpt"
    spark.createDataFrame([(i,) for i in range(10)], "k bigint").coalesce(1).write.parquet(landing)
    schema = StructType.fromJson({"type": "struct", "fields": [
        {"name": "k", "type": "long", "nullable": True, "metadata": {}}]})
    crashed = []

    def write_then_crash(batch, batch_id):
        write_batch(batch, sink, batch_id)
        if not crashed:
            crashed.append(batch_id)
            raise RuntimeError("stop after the sink write, before the commit")

    stream = file_stream(spark, landing, schema)
    try:
        run_until_caught_up(stream, ckpt, write_then_crash)
    except Exception:
        pass
    assert crashed == [0]
    run_until_caught_up(file_stream(spark, landing, schema), ckpt, lambda b, i: write_batch(b, sink, i))
    rows = read_batches(spark, sink, "k bigint").toPandas()
    assert sorted(rows.k) == list(range(10)) and set(rows.batch) == {0}


def test_running_sums_open_one_version_a_batch(spark, scratch, monkeypatch):
    landing, work = f"{scratch}/landing", f"{scratch}/work"
    opened = []
    read = stream_examples.read_version

    def watched(spark, table_dir, schema, batch=None):
        rows, version = read(spark, table_dir, schema, batch)
        opened.append((batch, [f.rsplit("/", 3)[-3] for f in rows.inputFiles()]))
        return rows, version

    monkeypatch.setattr(stream_examples, "read_version", watched)
    for k in range(6):
        schema = land(spark, [example(10 * k + i, value=2.0) for i in range(3)] + [example(0)], landing)
    stream_examples.normal_equations_stream(spark, landing, work, schema, max_files_per_trigger=1)
    land(spark, [example(1), example(100)], landing)
    stream_examples.normal_equations_stream(spark, landing, work, schema, max_files_per_trigger=1)
    assert len(opened) >= 7
    assert all(set(folders) <= {f"batch={batch}"} for batch, folders in opened)
    sums = stream_examples.current_sums(spark, work)
    assert sums.select("n_rows").distinct().collect()[0].n_rows == 19


def test_tables_of_batches_are_marked_whatever_the_session_says(spark, scratch):
    from vecpipe.streaming.common import read_batches, write_batch

    setting = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    spark.conf.set(setting, "false")
    try:
        write_batch(spark.range(3), f"{scratch}/table", 0)
    finally:
        spark.conf.unset(setting)
    assert read_batches(spark, f"{scratch}/table", "id bigint").count() == 3
