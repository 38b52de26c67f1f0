"""Run one analysis over a data folder and write its result.

    python -m tessera ratings.movie_rating_summary_job --data /warehouse --out /reports/m1
    python -m tessera shop.category_revenue_job --data /warehouse --out /reports/c7 --format csv

The job is named by its module under ``tessera.plans`` or ``tessera.streaming``, or by
the full name of any other module, and its ``*_job`` function; it receives the session and the data folder.  Unless
``spark.sql.shuffle.partitions`` is set, partitions follow the size of that folder.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from tessera.session import build_session, scale_settings

PACKAGES = ("tessera.plans", "tessera.streaming")


def resolve(name: str):
    module_name, _, func = name.rpartition(".")
    if not func.endswith("_job"):
        raise SystemExit(f"{name}: name a *_job function, e.g. ratings.movie_rating_summary_job")
    for full_name in [f"{package}.{module_name}" for package in PACKAGES] + [module_name]:
        try:
            module = importlib.import_module(full_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, func):
            return getattr(module, func)
    raise SystemExit(f"{name}: no such job")


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files below a folder of any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="module.function, e.g. reviews.top_positive_words_job")
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", required=True, help="output folder (must not exist)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(f"tessera {args.job}", master=args.master)
    if not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        for key, value in scale_settings(folder_bytes(spark, args.data), spark.sparkContext.defaultParallelism).items():
            spark.conf.set(key, value)
    result = job(spark, args.data)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)


if __name__ == "__main__":
    main()
