"""Run one corpus operator on a corpus folder and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedloom.llm import queries
from feedloom.session import build_session
from feedloom.sources.scratch import temporary_scratch

JOBS = {
    "conversations": queries.chat_conversations,
    "contamination": queries.benchmark_overlap,
    "mixture": queries.source_mixture,
    "urls": queries.url_verdicts,
    "simhash": queries.simhash_groups,
    "languages": queries.document_languages,
    "embeddings": queries.embedding_groups,
    "archive": queries.archived_pages,
    "repeats": queries.repeated_bytes,
    "toxicity": queries.toxicity_scores,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the job specified in ``argv``, creating a session if ``spark`` is not provided."""
    parser = argparse.ArgumentParser(prog="python -m feedloom.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus", required=True, help="folder with the tables that the job reads"
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"feedloom {args.job}")
    with temporary_scratch(spark):
        JOBS[args.job](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
