"""Byte-pair encoding (BPE) in a single traversal of a trie of distinct words, plus decoding.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is *compatible*,
meaning that encoding just that pair's text gives the same two tokens (van Antwerpen and Neubeck,
2024). A prefix therefore has exactly one possible last token: the suffix token that is compatible
with the last token of the remaining prefix. That token is the only state a trie node needs. It is
computed once for all words below the node, and each word is encoded by backtracking from its end.

Tokenizer files use the ``tokenizers`` library's format, and ids and decoded text match its output.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import array_compact
from tokenizers import Tokenizer

from mapwright.llm.batches import (
    Converter,
    map_batches,
    sizes_to_offsets,
    get_value_sizes,
    to_lists,
)
from mapwright.llm.pieces import (
    BYTE_LEVEL_PATTERN,
    build_unicode_to_byte_table,
    encode_by_pieces,
)

# Larger batches share more words and prefixes between texts.
BATCH_BYTES = 8 * 2**20
# A task clears its word cache or token-pair cache once that cache exceeds this size.
MAX_CACHE_ENTRIES = 500_000
NO_TOKEN = -1

# Normalisers that apply to each word independently and at most lowercase plain Latin text.
LOWERCASE = {"type": "Lowercase"}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
PER_WORD_NORMALIZERS = ({"type": "NFC"}, COLLAPSE_WHITESPACE, LOWERCASE)
# Split pattern for tokenizers that use an end-of-word suffix and drop whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class BytePairCodec:
    """A byte-level BPE tokenizer, with an optional end-of-word suffix, exposed as Column functions.

    The tokenizer file is loaded on construction and serialised with the codec, so executors do not
    need access to it. Special tokens in the input are recognised but never added, and there is no
    truncation or padding. Rows are processed independently, so duplicate rows and other columns do
    not affect the result.
    """

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        self._splitter = WordSplitter(config)
        self._merges = MergeTable(config["model"])
        self._decoder = Decoder(config)

    def encode(self, text: Column | str) -> Column:
        """Encode text of any length as token ids. Null or empty text gives an empty array."""
        return map_batches(text, self.start_encoding, "array<int>", BATCH_BYTES)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. A null array gives ''."""
        decoder = self._decoder
        return map_batches(array_compact(ids), lambda: decoder.decode, "string")

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of ``ids`` and ``decoded``."""

        def make_converter() -> Converter:
            encode = self.start_encoding()

            def convert(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                decoded = self._decoder.decode(ids)
                return pc.make_struct(ids, decoded, field_names=["ids", "decoded"])

            return convert

        return map_batches(
            text, make_converter, "ids array<int>, decoded string", BATCH_BYTES
        )

    def start_encoding(self) -> Converter:
        """Return a function that encodes an Arrow string array as token ids, caching recent words."""
        splitter = self._splitter
        walker = TrieWalker(self._merges)
        # Special tokens are keyed by str and words by bytes, so their keys cannot collide.
        cache: dict[bytes | str, bytes] = {}

        def encode_words(words_by_piece: list[list]) -> pa.Array:
            if not cache or len(cache) > MAX_CACHE_ENTRIES:
                cache.clear()
                cache.update(
                    {
                        token: _pack_ids([token_id])
                        for token, token_id in splitter.special.items()
                    }
                )
            cache.update(
                walker.encode(
                    set(chain.from_iterable(words_by_piece)).difference(cache)
                )
            )
            packed_ids = [
                b"".join(map(cache.__getitem__, words)) for words in words_by_piece
            ]
            return pa.array(packed_ids, pa.binary())

        return lambda texts: to_lists(
            *encode_by_pieces(
                texts,
                splitter.special,
                lambda pieces: encode_words(splitter.split_plain(pieces)),
                lambda pieces: encode_words(splitter.split(pieces)),
            )
        )


class WordSplitter:
    """Normalises and pre-tokenizes pieces of text into words. Merges never cross word boundaries."""

    def __init__(self, config: dict) -> None:
        added_tokens = config["added_tokens"]
        normalizers = _steps(config["normalizer"], "normalizers")
        self._pattern = _get_split_pattern(
            _steps(config["pre_tokenizer"], "pretokenizers")
        )
        unsupported_options = ("lstrip", "rstrip", "single_word", "normalized")
        if (
            any(step not in PER_WORD_NORMALIZERS for step in normalizers)
            or (COLLAPSE_WHITESPACE in normalizers and self._pattern != WORD_PATTERN)
            or any(
                token[option]
                for token in added_tokens
                for option in unsupported_options
            )
            or any(len(token["content"].split()) != 1 for token in added_tokens)
        ):
            raise ValueError(
                "This tokenizer's normaliser or added tokens are not supported."
            )
        self.special = {token["content"]: token["id"] for token in added_tokens}
        self._lowercase = LOWERCASE in normalizers
        self._alphabet = build_unicode_to_byte_table()
        # The library tokenizer is only needed for its Unicode handling, so its vocabulary is empty.
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._rules = Tokenizer.from_str(
            json.dumps(config | {"model": empty_model, "added_tokens": []})
        )

    def split(self, pieces: pa.Array) -> list[list[bytes | str]]:
        """Split each piece into words (as bytes) and special tokens (as str)."""
        special_tokens = sorted(self.special, key=len, reverse=True)
        split_on_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        ).split
        return [
            [word for part in split_on_special(text) for word in self._words(part)]
            for text in (piece.decode(errors="replace") for piece in pieces.to_pylist())
        ]

    def split_plain(self, pieces: pa.Array) -> list[list[bytes]]:
        """Split pieces of plain Latin text into words, as a fast path for ``split``."""
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False)
        texts = map(str.lower, texts) if self._lowercase else texts
        words_by_piece = map(regex.compile(self._pattern).findall, texts)
        return [[word.encode() for word in words] for words in words_by_piece]

    def _words(self, text: str) -> list[bytes | str]:
        if text in self.special:
            return [text]
        if self._rules.normalizer:
            text = self._rules.normalizer.normalize_str(text)
        words = self._rules.pre_tokenizer.pre_tokenize_str(text)
        return [word.translate(self._alphabet).encode("latin-1") for word, _ in words]


class MergeTable:
    """The vocabulary of a BPE model and the merge rule that produces each token."""

    def __init__(self, model: dict) -> None:
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(
            model.get(option) for option in unsupported_options
        ):
            raise ValueError("Only plain BPE models are supported.")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self.size = max(vocab.values()) + 1
        # Token ids keyed by bytes, for word-internal and word-final tokens respectively.
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {} if word_suffix else self.inner
        self.lengths = [1] * self.size
        self._made_at = [-1] * self.size
        self._parts = [(NO_TOKEN, NO_TOKEN)] * self.size
        self._ranks: dict[tuple[int, int], int] = {}

        bytes_by_id = {}
        for code_point, byte in build_unicode_to_byte_table().items():
            for ids_by_bytes, token in (
                (self.inner, chr(code_point)),
                (self.final, chr(code_point) + word_suffix),
            ):
                ids_by_bytes[bytes([byte])], bytes_by_id[vocab[token]] = vocab[
                    token
                ], bytes([byte])
        for rank, merge in enumerate(model["merges"]):
            pair = merge.split(" ") if isinstance(merge, str) else merge
            left = vocab[pair[0]]
            right = vocab[pair[1]]
            merged = vocab["".join(pair)]
            # Skip merges whose tokens can never be adjacent, as they cannot affect any encoding.
            if (
                left in bytes_by_id
                and right in bytes_by_id
                and self.are_compatible(left, right)
            ):
                ids_by_bytes = (
                    self.final
                    if self.final.get(bytes_by_id[right]) == right
                    else self.inner
                )
                bytes_by_id[merged] = bytes_by_id[left] + bytes_by_id[right]
                ids_by_bytes[bytes_by_id[merged]], self.lengths[merged] = merged, len(
                    bytes_by_id[merged]
                )
                self._ranks[left, right] = self._made_at[merged] = rank
                self._parts[merged] = left, right

    def are_compatible(self, left: int, right: int) -> bool:
        """Check that no merge across the token boundary precedes the merges that form the two tokens.

        Their merges are undone in reverse rank order. On equal rank, the leftmost merge applies first.
        """
        ranks = self._ranks
        token_ranks = self._made_at
        parts = self._parts
        rank_limit = float("inf")
        while ranks.get((left, right), rank_limit) >= rank_limit:
            if token_ranks[left] > token_ranks[right]:
                rank_limit = token_ranks[left]
                left = parts[left][1]
            elif token_ranks[right] >= 0:
                rank_limit = token_ranks[right] + 1
                right = parts[right][0]
            else:
                return True
        return False


def build_trie(words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Yield the branches of a trie of distinct words as (depth, word) pairs in depth-first order.

    Words are inserted in sorted order, so each adds one branch. Its depth is the length of the
    common prefix with the previous word, and the remaining bytes are new nodes.
    """
    prev_word = b""
    for word in sorted(words):
        depth = 0
        for byte, prev_byte in zip(word, prev_word):
            if byte != prev_byte:
                break
            depth += 1
        yield depth, word
        prev_word = word


class TrieWalker:
    """Encodes a set of words by propagating each prefix's last token down their trie."""

    def __init__(self, merges: MergeTable) -> None:
        self._merges = merges
        self._compatible: dict[int, bool] = {}
        tokens = chain(merges.inner, merges.final)
        self._beginnings = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Yield each word with its packed token ids."""
        inner = self._merges.inner
        final = self._merges.final
        lengths = self._merges.lengths
        # The state of each node on the path from the root: the last token of its prefix, and the
        # smallest start offset of any token that could extend to this node.
        path = [(NO_TOKEN, 0)]
        for depth, word in build_trie(words):
            end = len(word)
            del path[min(depth + 1, end) :]
            for prefix_length in range(len(path), end):
                path.append(self._state(word, prefix_length, path, inner))
            ids = [self._state(word, end, path, final)[0]]
            while end := end - lengths[ids[-1]]:
                ids.append(path[end][0])
            yield word, _pack_ids(ids[::-1])

    def _state(
        self,
        word: bytes,
        end: int,
        path: list[tuple[int, int]],
        ids_by_bytes: dict[bytes, int],
    ) -> tuple[int, int]:
        """Compute the state of the node for ``word[:end]`` from the states of its ancestors."""
        min_start = path[end - 1][1]
        while word[min_start:end] not in self._beginnings:
            min_start += 1
        for start in range(min_start, end - 1):
            token_id = ids_by_bytes.get(word[start:end])
            if token_id is not None and (
                start == 0 or self._fits(path[start][0], token_id)
            ):
                return token_id, min_start
        # Exactly one token is compatible, so if no longer one is, it must be the single-byte token.
        return ids_by_bytes[word[end - 1 : end]], min_start

    def _fits(self, left: int, right: int) -> bool:
        cache_key = left * self._merges.size + right
        is_compatible = self._compatible.get(cache_key)
        if is_compatible is None:
            if len(self._compatible) > MAX_CACHE_ENTRIES:
                self._compatible.clear()
            is_compatible = self._compatible[cache_key] = self._merges.are_compatible(
                left, right
            )
        return is_compatible


class Decoder:
    """Decodes token ids to text.

    Token bytes are concatenated if the config specifies a decoder. Otherwise, token strings are
    joined with spaces.
    """

    def __init__(self, config: dict) -> None:
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"A decoder of type {decoder_type} is not supported.")
        tokens_by_id = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        unicode_to_byte = build_unicode_to_byte_table()
        bytes_by_id = {
            token_id: (
                token.translate(unicode_to_byte).encode("latin-1")
                if decoder_type
                else token.encode()
            )
            for token_id, token in tokens_by_id.items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self._tokens = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = sizes_to_offsets(get_value_sizes(id_lists))
        unknown_id = len(self._tokens) - 1
        tokens = self._tokens.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                sizes_to_offsets(np.array(tokens.is_valid()))[offsets],
            )
        joined = pc.binary_join(to_lists(tokens, offsets), self._separator)
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _steps(config: dict | None, steps_key: str) -> list[dict]:
    return config.get(steps_key, [config]) if config else []


def _get_split_pattern(steps: list[dict]) -> str:
    """Return the regex that matches words for either of the two supported pre-tokenizers."""
    word_split_step = {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
    }
    *split_steps, last_step = steps or [{}]
    if last_step.get("type") == "ByteLevel" and not last_step["add_prefix_space"]:
        if not split_steps and last_step.get("use_regex", True):
            return BYTE_LEVEL_PATTERN
        if split_steps == [word_split_step | {"invert": True}] and not last_step.get(
            "use_regex", True
        ):
            return WORD_PATTERN
    raise ValueError("This tokenizer's pre-tokenizer is not supported.")
