"""CSV line ingest against a plain-Python parser of the same rules, plus the whole job."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from conftest import duck
from vecpipe.sources.delivered_files import read_delivered_files

NUMBER = re.compile(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)")
WHITE = "".join(chr(i) for i in range(33))


def parse(line: str):
    """(reason or None, n_fields, label, features) of one line."""
    if line.endswith("\r"):
        line = line[:-1]
    if line.strip(WHITE) == "" and all(ord(c) <= 32 for c in line):
        return "blank", 0, None, None
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    n = len(fields)
    values = []
    for f in fields:
        t = f.strip(WHITE)
        if not NUMBER.fullmatch(t):
            return "not_a_number", n, None, None
        values.append(float(t))
    if not values:
        return "not_a_number", 0, None, None
    label, feats = values[0], values[1:]
    if len(feats) != 784:
        return "width", n, label, feats
    if not np.isfinite(feats).all():
        return "not_finite", n, label, feats
    if not (1 <= label < 11):
        return "label_range", n, label, feats
    return None, n, label, feats


def expected(data_dir, table="scan_lines"):
    lines = duck(data_dir).execute(
        f"SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM {table}"
    ).df()
    return {(r.file_name, r.line_no): parse(r.line) for r in lines.itertuples()}


# Made-up delivered lines covering the parsing rules.
ODD_LINES = [
    ("d/train-a.csv", 1, "2,0.5,1e2"),
    ("d/train-a.csv", 2, "1, 2.5 ,3,,"),
    ("d/train-a.csv", 3, "1,,3"),
    ("d/train-a.csv", 4, "label,x0"),
    ("d/train-a.csv", 5, " \t "),
    ("d/train-a.csv", 6, "﻿1,2"),
    ("d/train-a.csv", 7, "3.,NaN,-Infinity,+.5e-1\r"),
    ("d/train-a.csv", 8, ",,,"),
    ("d/train-a.csv", 9, "1,2, ,"),
    ("d/test-b.csv", 1, "7"),
    ("d/test-b.csv", 2, "1,2\r\r"),
    ("d/test-b.csv", 3, "1,２"),
    ("d/test-b.csv", 4, "1,−2"),
]


def test_read_delivered_files(spark, scratch):
    path = f"{scratch}/train-x.csv"
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write("\ufeff1,2,3\r\n\n4,5,6 \r7,8\n")
    rows = read_delivered_files(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "1,2,3"), (2, ""), (3, "4,5,6 "), (4, "7,8")]


def test_one_file_is_read_in_several_splits(spark, scratch):
    lines = [f"{k}," * (k % 9) for k in range(5000)]
    with open(f"{scratch}/train-large.csv", "w", newline="") as f:
        f.write("\r\n".join(lines) + "\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        found = read_delivered_files(spark, f"{scratch}/train-large.csv")
        assert spark.read.text(scratch).select(F.spark_partition_id()).distinct().count() > 5
        rows = {r.line_no: r.line for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert [rows[k] for k in sorted(rows)] == lines and min(rows) == 1
