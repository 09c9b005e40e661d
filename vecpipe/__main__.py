"""Command line: the whole classification job over delivered CSV files.

    python -m vecpipe classify --train TRAIN_FILES... --test TEST_FILES... \\
        --work-dir SHARED_FOLDER [--blocks 1] [--seed 0] [--master local[*]]

Train and test files are lines of ``label,x0,x1,...``. The job ingests them
(accepted rows and a quarantine with reasons go below ``--work-dir``), fits
least squares on random-sign FFT features of the train files, scores the test
files and prints the elapsed time and the held-out error percentage.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vecpipe.functions.featurize import RandomFFTRecipe
from vecpipe.plans.ingest import run_classification
from vecpipe.sources.delivered_files import read_delivered_files


def main(argv=None) -> dict:
    parser = argparse.ArgumentParser(prog="python -m vecpipe")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("classify", help="fit on train files, report the error on test files")
    job.add_argument("--train", nargs="+", required=True)
    job.add_argument("--test", nargs="+", required=True)
    job.add_argument("--work-dir", required=True, help="shared folder for ingested tables")
    job.add_argument("--blocks", type=int, default=1, help="random sign/FFT/rectifier blocks")
    job.add_argument("--seed", type=int, default=0, help="seed of the sign sequence")
    job.add_argument("--width", type=int, default=784, help="input vector width")
    job.add_argument("--classes", type=int, default=10, help="number of classes")
    job.add_argument("--master", default=None)
    job.add_argument("--ui", action="store_true", help="serve the Spark web UI while running")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("vecpipe-classify").config(
        "spark.ui.enabled", "true" if args.ui else "false"
    )
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{args.work_dir}/checkpoints")
    train = read_delivered_files(spark, args.train).withColumn("role", F.lit("train"))
    test = read_delivered_files(spark, args.test).withColumn("role", F.lit("test"))
    lines = train.unionByName(test)
    recipe = RandomFFTRecipe(width=args.width, seed=args.seed, num_classes=args.classes, blocks=args.blocks)
    result = run_classification(spark, lines, f"{args.work_dir}/{uuid.uuid4().hex}", recipe)
    print(f"Pipeline took {result['seconds']:.0f} s, error was {result['error_percent']} "
          f"({result['n_wrong']} of {result['n_rows']} test rows)")
    return result


if __name__ == "__main__":
    main()
