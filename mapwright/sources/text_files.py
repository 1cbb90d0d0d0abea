"""Read delivered text files and ZIP archives as numbered lines.

Only extraction is sequential. It yields blocks of whole lines, which are repartitioned across all
tasks before being split, so one very large file does not cause skew in downstream stages.

Text is decoded as UTF-8: a leading byte-order mark is dropped and invalid bytes become U+FFFD.
Lines end with LF or CRLF, and the final line terminator is optional.
"""

from __future__ import annotations

import codecs
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode, split

from mapwright.operators.skew import lookup_join
from mapwright.session import checkpoint, get_parallelism
from mapwright.sources.decoding import decode_rows

BLOCK_BYTES = 2**18

_BLOCK_SCHEMA = (
    "file_path string, member string, header string, first_line bigint, text string"
)
# Exceptions the standard library raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnpackedArchives(NamedTuple):
    # Columns: file_path, csv_members (a count) and problem (the error, if the archive is unreadable)
    archives: DataFrame
    # Columns: file_path, member, line_no, line and header. Includes partial reads of corrupt archives.
    raw_lines: DataFrame

    def lines(self) -> DataFrame:
        """Return ``file_path``, ``member``, ``line_no`` and ``line`` for readable archives only."""
        corrupt_df = self.archives.filter(col("problem").isNotNull()).select(
            "file_path"
        )
        return lookup_join(
            self.raw_lines.drop("header"), corrupt_df, ["file_path"], "left_anti"
        )


def split_file_lines(files_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Split files into one row per line, with ``file_path``, ``line_no`` and ``line``."""

    def read_file_blocks(file_path: str, content: bytes) -> Iterator[dict]:
        for block in _blocks(io.BytesIO(content), block_bytes):
            yield {"file_path": file_path, **block}

    blocks_df = decode_rows(
        files_df.select("file_path", "content"), read_file_blocks, _BLOCK_SCHEMA
    )
    return _explode_lines(blocks_df).drop("member", "header")


def unpack_archives(
    files_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> UnpackedArchives:
    """Extract the lines of all '.csv' members of ZIP archives, verifying checksums while reading."""

    def unpack_archive(file_path: str, content: bytes) -> Iterator[dict]:
        try:
            for row in _decode_archive(content, block_bytes):
                yield {"file_path": file_path, **row}
        except _CORRUPT_ARCHIVE_ERRORS as error:
            yield {"file_path": file_path, "problem": f"unreadable archive: {error}"}

    schema = f"{_BLOCK_SCHEMA}, csv_members int, problem string"
    decoded_df = checkpoint(
        decode_rows(files_df.select("file_path", "content"), unpack_archive, schema)
    )
    is_block = col("member").isNotNull()
    return UnpackedArchives(
        decoded_df.filter(~is_block).select("file_path", "csv_members", "problem"),
        _explode_lines(decoded_df.filter(is_block)),
    )


def _decode_archive(content: bytes, block_bytes: int) -> Iterator[dict]:
    """Yield the blocks of each CSV member, then the CSV member count if all checksums pass."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    member_names = archive.namelist()
    if len(set(member_names)) < len(member_names):
        raise zipfile.BadZipFile("a member name is repeated")
    for name in member_names:
        with archive.open(name) as stream:
            if name.endswith(".csv"):
                yield from (
                    {"member": name, **block} for block in _blocks(stream, block_bytes)
                )
            while stream.read(BLOCK_BYTES):
                pass
    yield {"csv_members": sum(name.endswith(".csv") for name in member_names)}


def _blocks(stream: BinaryIO, block_bytes: int) -> Iterator[dict]:
    first_line_no, header = 1, None
    block = (stream.read(block_bytes) + stream.readline()).removeprefix(codecs.BOM_UTF8)
    while block:
        text = (
            block.replace(b"\r\n", b"\n").removesuffix(b"\n").decode(errors="replace")
        )
        header = text.partition("\n")[0] if header is None else header
        yield {"header": header, "first_line": first_line_no, "text": text}
        first_line_no += block.count(b"\n")
        block = stream.read(block_bytes) + stream.readline()


def _explode_lines(blocks_df: DataFrame) -> DataFrame:
    return (
        blocks_df.repartition(
            get_parallelism(blocks_df.sparkSession), "file_path", "member", "first_line"
        )
        .select("*", posexplode(split("text", r"\n")).alias("offset", "line"))
        .withColumn("line_no", col("first_line") + col("offset"))
        .select("file_path", "member", "line_no", "line", "header")
    )
