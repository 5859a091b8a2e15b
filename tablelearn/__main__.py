"""Command line: run a workflow by name.

    spark-submit -m tablelearn houses --data DIR --output DIR
    python -m tablelearn digits --data DIR --output DIR
    python -m tablelearn rescore-houses --model DIR --data DIR --output DIR
    python -m tablelearn rescore-digits --model DIR --data DIR --output DIR

``--data`` is a folder of Parquet tables (house_sales, house_listings,
digit_images, digit_queries), or of headed CSV files with ``--format csv``. Jobs
write the model, metrics and predictions under ``--output``: a single headed CSV
file, or many with ``--many-files``.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import DataFrame, SparkSession

from tablelearn.plans.digits import rescore_images, run_digit_job
from tablelearn.plans.house_price import rescore_listings, run_house_price_job
from tablelearn.sources import files, tables


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablelearn", description=__doc__.split("\n")[0])
    parser.add_argument("workflow", choices=["houses", "digits", "rescore-houses", "rescore-digits"])
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument("--output", required=True, help="folder for model, metrics, predictions")
    parser.add_argument("--model", help="saved model folder (rescore workflows)")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet",
                        help="of the tables in --data: NAME.parquet, or headed NAME.csv")
    parser.add_argument("--many-files", action="store_true",
                        help="write predictions in parallel, as many files instead of one")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tablelearn-{args.workflow}").getOrCreate()
    out = args.output.rstrip("/")
    one = not args.many_files

    def table(name: str) -> DataFrame:
        if args.format == "csv":
            return getattr(files, f"read_{name}_csv")(spark, f"{args.data.rstrip('/')}/{name}.csv")
        return tables.read_table(spark, args.data, name)

    if args.workflow == "houses":
        run_house_price_job(spark, table("house_sales"), table("house_listings"), output_dir=out, single_file=one)
        print(json.dumps(spark.read.json(f"{out}/metrics").first().asDict()))
    elif args.workflow == "digits":
        run = run_digit_job(spark, table("digit_images"), table("digit_queries"), output_dir=out, single_file=one)
        print(json.dumps({"held_out_accuracy": run.held_out_accuracy,
                          "mean_f1": list(run.model.avgMetrics)}))
    elif args.workflow == "rescore-houses":
        if not args.model:
            parser.error("--model is required")
        rescore_listings(spark, args.model, table("house_listings"),
                         output_path=f"{out}/predictions", single_file=one)
    else:
        if not args.model:
            parser.error("--model is required")
        rescore_images(spark, args.model, table("digit_queries"),
                       output_path=f"{out}/predictions", single_file=one)
    return 0


if __name__ == "__main__":
    sys.exit(main())
