"""Detect license statements with an exact set-similarity join of text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words. As in
PPJoin (Xiao, Wang, Lin and Yu, 2008), word sets are sorted by ascending corpus frequency. A
matching pair must share a word in their prefixes (prefix filter), the block must have enough words
(length filter), and enough words must remain after the first shared one (positional filter).
Candidate pairs are then verified, so there are no false negatives or false positives.

Blocks are twice as long as the longest template and overlap by half, so any template-length
passage is fully contained in at least one block, regardless of line breaks.

Uses only built-in SQL functions. Documents are tokenized once, and only matches are shuffled.
"""

from __future__ import annotations

import math
import re
import string
import zlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    array_size,
    array_sort,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    crc32,
    explode,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    translate,
    when,
)

from mapwright.functions.arrays import nested_literal, let
from mapwright.llm.license_templates import TEMPLATES, Template
from mapwright.llm.rows import named
from mapwright.operators.layers import with_columns_once
from mapwright.session import checkpoint

THRESHOLD = 0.8
# Matches runs of digits, letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Code for out-of-vocabulary words, i.e. those that appear in no template.
UNKNOWN_WORD_CODE = 0
MIN_STRIDE = 8


def find_similar_blocks(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return all (block, template) pairs that meet the threshold; phrases require every word.

    Each row has the document key, ``block_start`` and ``block_words`` (both measured in words), the
    ``template`` index, and ``containment``: the fraction of template words found in the block.
    """
    join = _TemplateJoin(documents, templates, threshold, key, text)
    return join.pairs().select(
        col("key").alias(key),
        "block_start",
        F.size("block").alias("block_words"),
        "template",
        "containment",
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    threshold: float = THRESHOLD,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Summarize the license statements in each document, scanning its full text at any length.

    Words are runs of digits, letters and non-ASCII characters; only A-Z is lowercased. Each row has
    the key and ``n_words``; the number of phrase occurrences (``n_phrases``), the zero-based word
    positions where the first and last ones start (``first_word``, ``last_word``), and their
    ``phrase_labels``; the ``labels`` of all matching templates; and their maximum containment as
    ``score``. Label arrays are deduplicated and sorted.

    Returns one row per input row, even for null or duplicate keys. Documents with no match,
    including null or empty ones, get no labels and a score of 0. Other columns are ignored.
    """
    join = _TemplateJoin(documents, templates, threshold, key, text)
    block = col("block")
    phrase = col("phrase")
    phrase_offsets = col("places")
    # Search only offsets in the first half of each block, so overlaps are not double-counted.
    offsets = F.filter(
        sequence(lit(0), lit(join.stride - 1)),
        lambda offset: F.slice(block, offset + 1, F.size(phrase)) == phrase,
    )
    keywords_ok = (F.size(array_except("needs", block)) == 0) & ~arrays_overlap(
        "unless", block
    )
    label = col("label")
    start = col("block_start")
    match_stats = (
        with_columns_once(join.pairs(), places=when(phrase.isNotNull(), offsets))
        .filter(keywords_ok & (phrase.isNull() | (F.size(phrase_offsets) > 0)))
        .groupBy("number")
        .agg(
            F.sum(array_size(phrase_offsets)).alias("n_phrases"),
            F.min(start + array_min(phrase_offsets)).alias("first_word"),
            F.max(start + array_max(phrase_offsets)).alias("last_word"),
            collect_set(when(phrase.isNotNull(), label)).alias("phrase_labels"),
            collect_set(label).alias("labels"),
            F.max("containment").alias("score"),
        )
    )
    word_counts = join.coded.select(
        "number", "key", F.size("codes").cast("long").alias("n_words")
    )
    empty_labels = array().cast("array<string>")
    return word_counts.join(match_stats, "number", "left").select(
        col("key").alias(key),
        "n_words",
        coalesce("n_phrases", lit(0)).alias("n_phrases"),
        "first_word",
        "last_word",
        array_sort(coalesce("phrase_labels", empty_labels)).alias("phrase_labels"),
        array_sort(coalesce("labels", empty_labels)).alias("labels"),
        coalesce("score", lit(0.0)).alias("score"),
    )


def tokenize_template(text: str) -> list[str]:
    """Split template text into words using the same rules as for documents."""
    return [word.encode().lower().decode() for word in re.findall(WORD_PATTERN, text)]


class _TemplateJoin:
    """Set-similarity join between dictionary-encoded documents and templates."""

    def __init__(
        self,
        documents: DataFrame,
        templates: Sequence[Template],
        threshold: float,
        key: str,
        text: str,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold is a share of a template's words, unlike {threshold}."
            )
        if not templates or not all(
            tokenize_template(template.wording) for template in templates
        ):
            raise ValueError(
                "There must be templates, and each needs at least one word."
            )
        self._templates = templates
        self._threshold = threshold
        self.stride = max(
            MIN_STRIDE, *(len(tokenize_template(t.wording)) for t in templates)
        )
        template_text = " ".join(f"{t.wording} {t.needs} {t.unless}" for t in templates)
        vocabulary = sorted(set(tokenize_template(template_text)))
        self._codes = {
            word: code for code, word in enumerate(vocabulary, UNKNOWN_WORD_CODE + 1)
        }
        words = regexp_extract_all(coalesce(named(text), lit("")), lit(WORD_PATTERN), 0)
        self.coded = checkpoint(
            documents.select(
                monotonically_increasing_id().alias("number"),
                named(key).alias("key"),
                transform(words, self._code_of).alias("codes"),
            )
        )

    def pairs(self) -> DataFrame:
        """Return the (block, template) pairs that meet the containment threshold."""
        ranks = self._ranks()
        index = self._prefix_index(ranks)
        min_overlap = min(index["overlap"].to_pylist())
        tokens = col("tokens")
        size = F.size("tokens")
        overlap = col("overlap")
        blocks = self._blocks(ranks).filter(size >= min_overlap)
        prefix = F.slice(tokens, 1, size - min_overlap + 1)
        probes = blocks.select("*", posexplode(prefix).alias("position", "token"))

        # Safe to broadcast: the index is built from the templates and doesn't grow with the corpus.
        index_df = broadcast(self.coded.sparkSession.createDataFrame(index))
        length_filter = size >= overlap
        positional_filter = least(size - col("position"), "left_in_template") >= overlap
        candidates = probes.join(index_df, "token").filter(
            length_filter & positional_filter
        )

        shared = col("shared")
        # A pair can join on several prefix tokens. Deduplicate by keeping the first shared token.
        return (
            with_columns_once(
                candidates, shared=array_intersect("template_tokens", tokens)
            )
            .filter((F.size(shared) >= overlap) & (shared[0] == col("token")))
            .withColumn("containment", F.size(shared) / F.size("template_tokens"))
        )

    def _code_of(self, word: Column) -> Column:
        """Look up a word's code in a small hash table, avoiding a map literal's linear scan."""
        buckets = [{} for _ in range(4 * len(self._codes) + 1)]
        for vocab_word, code in self._codes.items():
            buckets[zlib.crc32(vocab_word.lower().encode()) % len(buckets)][
                vocab_word
            ] = code
        table = nested_literal(
            [bucket or None for bucket in buckets], "array<map<string,int>>"
        )
        bucket = table[(crc32(lower(word)) % len(buckets)).cast("int")]
        # Most words hash to an empty bucket, which skips the exact but slow ASCII lowercasing.
        ascii_lower = translate(word, string.ascii_uppercase, string.ascii_lowercase)
        return coalesce(bucket[ascii_lower], lit(UNKNOWN_WORD_CODE))

    def _ranks(self) -> list[int]:
        """Return the rank of each word code by ascending corpus frequency."""
        codes_df = self.coded.select(
            explode(array_remove("codes", UNKNOWN_WORD_CODE)).alias("code")
        )
        counts = dict(codes_df.groupBy("code").count().collect())
        codes = range(len(self._codes) + 1)
        order = sorted(codes, key=lambda code: (counts.get(code, 0), code))
        return sorted(codes, key=order.__getitem__)

    def _blocks(self, ranks: list[int]) -> DataFrame:
        """Return one row per ``block``, with the sorted ranks of its distinct words as ``tokens``."""

        def split_into_blocks(codes: Column) -> Column:
            starts = sequence(lit(1), greatest(F.size(codes), lit(1)), lit(self.stride))
            return transform(
                starts, lambda start: F.slice(codes, start, 2 * self.stride)
            )

        exploded = posexplode_outer(let(col("codes"), split_into_blocks)).alias(
            "index", "block"
        )
        start = col("index").cast("long") * self.stride
        blocks = self.coded.select("number", "key", exploded).withColumn(
            "block_start", start
        )
        known_codes = array_distinct(array_remove("block", UNKNOWN_WORD_CODE))
        rank_lookup = nested_literal(ranks, "array<int>")
        tokens = sort_array(transform(known_codes, lambda code: rank_lookup[code]))
        return with_columns_once(blocks.drop("index"), tokens=tokens)

    def _prefix_index(self, ranks: list[int]) -> pa.Table:
        """Build an inverted index with one row per prefix token of each template."""
        rows = []
        for template_id, template in enumerate(self._templates):
            word_codes, required_codes, excluded_codes = (
                [self._codes[word] for word in tokenize_template(text)]
                for text in (template.wording, template.needs, template.unless)
            )
            tokens = sorted({ranks[code] for code in word_codes})
            threshold = 1 if template.phrase else self._threshold
            overlap = max(1, math.ceil(round(threshold * len(tokens), 9)))
            rows += [
                {
                    "token": token,
                    "left_in_template": len(tokens) - position,
                    "overlap": overlap,
                    "template": template_id,
                    "label": template.label,
                    "template_tokens": tokens,
                    "needs": required_codes,
                    "unless": excluded_codes,
                    "phrase": word_codes if template.phrase else None,
                }
                for position, token in enumerate(tokens[: len(tokens) - overlap + 1])
            ]
        int_cols = ("token", "left_in_template", "overlap", "template")
        list_cols = ("template_tokens", "needs", "unless", "phrase")
        types = dict.fromkeys(int_cols, pa.int32()) | dict.fromkeys(
            list_cols, pa.list_(pa.int32())
        )
        return pa.Table.from_pylist(rows, pa.schema(types | {"label": pa.string()}))
