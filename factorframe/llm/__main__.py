"""Run a ready-made corpus job on a data folder and write its result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from factorframe.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.language_id,
        jobs.toxic_passages,
        jobs.quality_rules,
        jobs.quality_classifier,
        jobs.minhash_dedup,
        jobs.embedding_dedup,
        jobs.personal_data,
        jobs.bpe_round_trip,
        jobs.token_shards,
        jobs.best_fit_packing,
        jobs.merkle_manifest,
        jobs.token_counts,
        jobs.periodic_runs,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected job. Cluster configuration comes from ``spark-submit``."""
    parser = argparse.ArgumentParser(prog="factorframe.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "out_dir", help="gets the table result, and the files of a job that writes any"
    )
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"factorframe {args.job}").config(
        "spark.ui.enabled", "false"
    )
    job = JOBS[args.job]
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    options = (
        {"out_dir": args.out_dir}
        if job in (jobs.token_shards, jobs.merkle_manifest)
        else {}
    )
    job(spark, args.data_dir, **options).write.parquet(f"{args.out_dir}/result")


if __name__ == "__main__":
    main()
