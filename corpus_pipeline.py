"""Pipeline that turns raw documents into packed training sequences.

The stages are quality filtering, toxicity filtering, near-duplicate removal and sequence packing.
Each stage takes the session, the previous stage's output, and the data directory, which holds the
labelled documents used to train the two classifiers.

Every stage accepts full texts of any length and returns empty output for empty input. The filters
preserve all columns, regardless of name, and the first two treat duplicate rows identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mapwright.llm import jobs, simhash
from mapwright.session import new_scratch_dir
from mapwright.sources.tables import read_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that meet the quality threshold, scoring each on its text only.

    Null text is scored as an empty string. If there are no labels, all rows are kept.
    """
    return docs.filter(
        jobs.build_quality_model(spark, sf_dir).score("text") >= jobs.QUALITY_THRESHOLD
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows below the toxicity threshold, scoring each on its text only.

    Null text is scored as an empty string. If there are no confirmed examples, all rows are kept.
    """
    return docs.filter(
        jobs.build_toxicity_model(spark, sf_dir).score("text") < jobs.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each SimHash group.

    Exact duplicates share a group, as do all null and empty texts.
    """
    return simhash.drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents into training sequence segments, with their token ids.

    Null or empty text yields only the end-of-document id. Null sources are packed as one group.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed segments.

    Each stage's result is written as Parquet to a new ``<output_dir>/<stage name>`` directory and
    read back as the next stage's input. ``output_dir`` defaults to a scratch directory on the
    session's shared storage.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, spread=True)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = read_parquet(spark, f"{output_dir}/{name}")
    return docs
