"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage takes the Spark session, the previous stage's output and the corpus directory, from which it may read the
labels or the benchmark. Handling of null, empty and duplicate rows is documented on the operator each stage calls.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.corpus import RECIPE, corpus_toxicity_model, read_table
from feedloom.llm.decontamination import decontaminate
from feedloom.llm.frames import temp_column_name
from feedloom.llm.memory import releases_memory
from feedloom.llm.mixing import mix_documents
from feedloom.llm.repeats import remove_repeated_passages
from feedloom.llm.simhash import drop_near_duplicates
from feedloom.llm.toxicity import drop_toxic
from feedloom.session import build_session
from feedloom.sources.scratch import (
    materialize,
    materialize_in_small_batches,
    temporary_scratch,
)


@releases_memory
def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels."""
    return drop_toxic(docs, corpus_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of more than 50 words or at least 400 bytes.

    ``n_chars`` is recomputed for shortened documents. Documents that lose all their text are dropped.
    """
    original_length_col = temp_column_name()
    length = F.length("text")
    deduped = remove_repeated_passages(docs.withColumn(original_length_col, length))
    return deduped.withColumn(
        "n_chars",
        F.when(length < F.col(original_length_col), length).otherwise(F.col("n_chars")),
    ).drop(original_length_col)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the corpus's benchmark table."""
    return materialize_in_small_batches(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mixed_to_recipe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the recipe's weights at the same total token count, with one row per sampled document and ``epoch``."""
    return mix_documents(docs, RECIPE)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_passages),
    ("benchmark_decontamination", without_benchmark_text),
    ("source_mixing", mixed_to_recipe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line, keeping only the final output."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into a training mixture."
    )
    parser.add_argument(
        "--corpus",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder to write to")
    args = parser.parse_args(argv)
    spark = spark or build_session("corpus pipeline")
    with temporary_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
