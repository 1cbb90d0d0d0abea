"""Read source files from a data directory's ``source_files`` table or, if absent, its raw files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    instr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    url_decode,
    xxhash64,
)

from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint
from mapwright.sources.filesystem import Location, list_scan_files, escape_glob
from mapwright.sources.tables import read_table
from mapwright.sources.text_files import split_file_lines


def read_source_files(
    spark: SparkSession, data_dir: str, suffix: str = ""
) -> DataFrame:
    """Return ``file_path``, ``delivered_at`` and ``content`` for files ending in ``suffix``."""
    if _has_source_files_table(spark, data_dir):
        files_df = read_table(spark, data_dir, "source_files", spread=True)
    else:
        files_df = _read_binary_files(spark, data_dir)
    return files_df.filter(col("file_path").endswith(suffix))


def read_source_lines(spark: SparkSession, data_dir: str, suffix: str) -> DataFrame:
    """Return ``file_path``, ``line_no`` and ``line`` for text files ending in ``suffix``.

    Raw files in a directory are read in input splits, so they can be arbitrarily large.
    """
    if _has_source_files_table(spark, data_dir):
        return split_file_lines(read_source_files(spark, data_dir, suffix))
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"*{suffix}", lineSep="\n"
    )
    path = _decode_uri("_metadata.file_path")
    lines_df = checkpoint(
        reader.text(escape_glob(data_dir)).select(
            _below(_root_prefix(spark, data_dir), path).alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("number"),
            regexp_replace(make_valid_utf8("value"), r"\r\z", "").alias("line"),
        )
    )
    # Generated IDs are consecutive within a split, so the cumulative line count minus the split's
    # maximum ID is the offset that converts its IDs to line numbers.
    cumulative_line_count = F.sum(count("*")).over(
        Window.partitionBy("file_path").orderBy("split")
    )
    offsets_df = lines_df.groupBy("file_path", "split").agg(
        (cumulative_line_count - F.max("number")).alias("shift")
    )
    joined_df = lookup_join(lines_df, offsets_df, ["file_path", "split"])
    return joined_df.selectExpr("file_path", "number + shift AS line_no", "line")


def compute_input_fingerprint(spark: SparkSession, data_dir: str, *tables: str) -> str:
    """Hash the paths, sizes and modification times of the source files and ``tables``' files."""
    input_names = (
        ["source_files.parquet"]
        if _has_source_files_table(spark, data_dir)
        else ["feeds", "maps"]
    )
    input_names += [f"{table}.parquet" for table in tables]
    existing_names = filter(Location(spark, data_dir).exists, input_names)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(
        [escape_glob(f"{data_dir}/{name}") for name in existing_names]
    )
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(digest)).first()[0] or "0"


def _has_source_files_table(spark: SparkSession, data_dir: str) -> bool:
    return Location(spark, data_dir).exists("source_files.parquet")


def _root_prefix(spark: SparkSession, data_dir: str) -> str:
    return f"{Location(spark, data_dir).absolute()}/"


def _decode_uri(uri_col: str) -> Column:
    return url_decode(replace(uri_col, lit("+"), lit("%2B")))


def _below(root: str, path: Column) -> Column:
    return substr(path, instr(path, root) + len(root))


def _read_binary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    scan_df = reader.load(escape_glob(data_dir))
    root = _root_prefix(spark, data_dir)
    files_df = scan_df.select(
        _below(root, col("path")).alias("file_path"),
        col("modificationTime").alias("delivered_at"),
        "content",
    )
    # Spark lists zero-byte files but returns no rows for them. Add them back so that jobs can
    # distinguish empty files from missing ones.
    listed_files_df = list_scan_files(scan_df).select(
        _below(root, _decode_uri("uri")).alias("file_path")
    )
    empty_files_df = listed_files_df.join(
        files_df, "file_path", "left_anti"
    ).withColumn("content", lit(b""))
    return files_df.unionByName(empty_files_df, allowMissingColumns=True)
