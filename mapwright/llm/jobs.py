"""Jobs that apply the operators, with production settings, to the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) for
a subset of the documents, and ``embeddings`` (vec_id, embedding), each stored as ``NAME.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from mapwright.llm import licenses, packing, search, sharding, simhash
from mapwright.llm.bpe import BytePairCodec
from mapwright.llm.quality import QualityModel, train_quality_model
from mapwright.llm.toxicity import ToxicityModel, train_toxicity_model
from mapwright.llm.training import is_held_out
from mapwright.sources.tables import read_parquet

# Minimum scores (inclusive) for classifying a document as high quality or toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
END_OF_DOCUMENT = 1
# Storage size of a document's id, counted in addition to its text.
ID_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents", spread: bool = False
) -> DataFrame:
    """Read all columns of a table in the data directory. See ``read_parquet`` for ``spread``."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", spread=spread)


def document_shards(
    spark: SparkSession,
    data_dir: str,
    regions: int = 2,
    racks_per_region: int = 3,
    shards_per_rack: int = 4,
) -> DataFrame:
    """Assign each document a shard and slot, and compute its shard after scaling out by one shard.

    Placement depends only on the id and the shard tree, which the ``law`` column records as 'key'.
    The new shard is in its own region, so rows only ever move to that shard. Readers can verify
    the shards with ``size`` and ``text_crc32``, both of which treat null text as empty.
    """
    num_shards = regions * racks_per_region * shards_per_rack
    tree, expanded_tree = (
        sharding.build_uniform_tree(shard_count, racks_per_region, shards_per_rack)
        for shard_count in (num_shards, num_shards + 1)
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + ID_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(manifest, tree).select(
        *manifest.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.place(col("doc_id"), expanded_tree)["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents, excluding the held-out fold."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return train_quality_model(
        documents.join(_read_training_labels(spark, data_dir, "quality"), "doc_id")
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Score every document for quality and predict whether it is high quality."""
    score = build_quality_model(spark, data_dir).score("text")
    return _add_predictions(
        read_corpus_table(spark, data_dir, spread=True), score, threshold
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the documents labelled toxic, excluding the held-out fold.

    All documents are used as unlabelled data. Negative labels only contribute to the class prior.
    """
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    labels = _read_training_labels(spark, data_dir, "toxic")
    prior = labels.agg(avg((col("toxic") == 1).cast("int"))).first()[0] or 0.0
    positives = documents.join(labels.filter(col("toxic") == 1), "doc_id")
    return train_toxicity_model(positives, documents, prior)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Score every document for toxicity and predict whether it is toxic."""
    score = build_toxicity_model(spark, data_dir).score("text")
    return _add_predictions(
        read_corpus_table(spark, data_dir, spread=True), score, threshold
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read_corpus_table(spark, data_dir, spread=True))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2048-token sequences that each match the corpus's source mixture.

    Returns one row per document piece.
    """
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    return packing.pack(documents, tokenizer_path, END_OF_DOCUMENT).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents and return each piece's placement, with a checksum instead of token ids."""
    documents = read_corpus_table(spark, data_dir, spread=True)
    return pack_documents(documents, tokenizer_dir).drop("ids")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning its token count and digests of both results."""
    codec = BytePairCodec(_resolve_tokenizer_path(tokenizer_dir, "word_bpe_49k.json"))
    documents = read_corpus_table(spark, data_dir, spread=True)
    return documents.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    query_step: int = 100,
    scale: float = 1024.0,
) -> DataFrame:
    """Find the top-k inner product matches for embeddings whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", search.quantize("embedding", scale).alias("vector")
    )
    return search.top_inner_products(
        vectors.filter(col("vec_id") % query_step == 0), vectors, k
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences stated in each document. The base columns cover exact phrase matches."""
    return licenses.scan_licenses(
        read_corpus_table(spark, data_dir, spread=True)
    ).select(
        "doc_id",
        "n_words",
        col("n_phrases").alias("n_base"),
        "first_word",
        "last_word",
        array_join("phrase_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", label_col)
    return labels.filter(col(label_col).isNotNull() & ~is_held_out(col("doc_id")))


def _add_predictions(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    """Return the path to a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
