"""Synthetic document generators and helpers for loading test data into Spark."""

import os
import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ka lo mi ne ru sa te vo an el ir os ü é th st".split()
STOP_WORDS = "the of and a to in is".split()
# Made-up placeholders for toxic terms: two whole words, and a stem that takes any suffix.
BLOCKED_WORDS = ("blorg", "snivx")
BLOCKED_STEM = "grawz"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "two  WORDS\n",
    "ÉCOLE école İstanbul ΟΔΟΣ K  no-break space \u0085 next",
    "é combining, 日本語のテキストです 🙂🙂 \x00 nul",
    "it's we'll 12,345.6 ... a\n\n b   c \n d  ",
    "before<|endoftext|>after <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "same " * 40,
    "x" * 700,
]


def random_word(rng):
    if rng.random() < 0.3:
        return rng.choice(STOP_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))


def prose(seed, words=120):
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    parts = []
    is_sentence_start = True
    for _ in range(words):
        separator = rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
        parts.append(
            (random_word(rng).capitalize() if is_sentence_start else random_word(rng))
            + separator
        )
        is_sentence_start = "." in separator
    return "".join(parts).strip()


def junk(seed, words=120):
    """Generate low-quality text by corrupting prose in one of three ways."""
    parts = prose(seed, words).split()
    if seed % 3 == 0:
        return " ".join(f"{part.upper()}!!" for part in parts)
    return " | ".join(parts) if seed % 3 == 1 else " ".join(parts[:1] * words)


def abusive(seed, words=120):
    """Generate prose with three blocked terms inserted at random positions."""
    rng = random.Random(seed)
    parts = prose(seed, words).split(" ")
    for _ in range(3):
        blocked_term = (
            rng.choice(BLOCKED_WORDS) if seed % 2 else BLOCKED_STEM + random_word(rng)
        )
        parts.insert(rng.randrange(len(parts) + 1), blocked_term)
    return " ".join(parts)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def make_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_corpus(data_dir, documents=(), labels=(), embeddings=()):
    tables = {
        "documents": (
            documents,
            "doc_id long, text string, source string, score string",
        ),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "embeddings": (embeddings, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def get_data_dir(name):
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def read_rows(data_dir, name="documents"):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def records(df):
    return df.toArrow().to_pylist()
