"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the ``documents`` schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from smelthouse.llm import bpe, jobs, mixing, near_duplicates, repeats, toxicity
from smelthouse.session import build_session
from smelthouse.storage.scratch import materialize_result


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, jobs.toxicity_model(spark, docs, sf_dir), rejected=["toxic"]
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their five-word shingles."""
    return near_duplicates.deduplicate_documents(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence, and update ``n_chars``."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mixing recipe, returning one row per copy."""
    return mixing.mix(docs, jobs.RECIPE)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning ``doc_id``, ``token_ids`` and ``n_tokens``."""
    return bpe.encode(docs).withColumn("n_tokens", size("token_ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_duplicates),
    ("suffix_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a directory's documents, materializing each stage's output as Parquet."""

    def run_stages() -> DataFrame:
        docs = jobs.read_corpus_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_result(spark, run_stages)


def main() -> None:
    """Run the pipeline from the command line or under ``spark-submit``."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new Parquet folder for the token ids")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    options = parser.parse_args()
    run(build_session(options.master), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
