"""Distinct examples keep their vectors as they are and take little memory meanwhile."""

import math

from vecpipe.sources.examples import distinct_examples, read_clean_examples, read_quarantine, write_validated_examples

# Made-up vectors: whole numbers, fractions, numbers beyond short integers, and faulty ones.
VECTORS = [
    [0.0, 255.0, 7.0],
    [0.0, 0.5, 1.0],
    [70000.0, -32768.0],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, None],
    [1e300],
    [],
    None,
]


def test_vectors_stay_as_they_are(spark):
    rows = [(i, v) for i, v in enumerate(VECTORS)]
    found = distinct_examples(spark.createDataFrame(rows + rows, "example_id long, features array<double>"))
    assert found.columns == ["example_id", "features"]
    assert found.schema["features"].dataType.elementType.typeName() == "double"
    assert sorted(map(repr, found.collect())) == sorted(f"Row(example_id={i}, features={v!r})" for i, v in rows)


def test_sorted_rows_hold_whole_numbers_as_short_integers(spark):
    rows = spark.createDataFrame([(1, [3.0] * 784)] * 2, "example_id long, features array<double>")
    plan = distinct_examples(rows)._jdf.queryExecution().optimizedPlan().toString()
    below = plan.split("Aggregate", 1)[1]
    assert "as array<smallint>" in below and "whole_features" in below


def test_splits_of_the_table_are_not_sorted(spark):
    rows = spark.createDataFrame([(1, [3.0] * 784)] * 2, "example_id long, features array<double>")
    above, below = distinct_examples(rows)._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "SortAggregate" in above and "Sort" not in below


def test_many_copies_and_missing_ids_count_once(spark):
    ids = [7] * 500 + list(range(20)) + [None] * 30
    rows = spark.createDataFrame([(i, [1.0, 0.5]) for i in ids], "example_id long, features array<double>")
    assert sorted(map(repr, (r.example_id for r in distinct_examples(rows).collect()))) == sorted(
        map(repr, [*range(20), None])
    )


def test_validated_table_keeps_vectors_and_splits(spark, scratch):
    # Made-up examples: whole and fractional vectors in every split, one of them too short.
    rows = [(i, split, 1.0, [i + part, 2.0]) for i, (split, part) in enumerate(
        [("train", 0.0), ("test", 0.5), ("train", 0.25), ("score", 0.0), ("test", 0.0)]
    )] + [(9, "train", 1.0, [1.0])]
    schema = "example_id long, split string, label double, features array<double>"
    out = write_validated_examples(spark.createDataFrame(rows + rows, schema), f"{scratch}/validated", 2)
    found = read_clean_examples(spark, out).select("example_id", "split", "label", "features").collect()
    assert sorted(map(tuple, found)) == rows[:-1]
    assert [tuple(r) for r in read_quarantine(spark, out).collect()] == [(9, "train", "width")]
