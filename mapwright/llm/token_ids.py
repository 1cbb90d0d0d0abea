"""Fast batch tokenization that produces the same token ids as the ``tokenizers`` library."""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from mapwright.llm.batches import sizes_to_offsets, to_binary, to_bytes
from mapwright.llm.pieces import (
    BYTE_LEVEL_PATTERN,
    build_unicode_to_byte_table,
    encode_by_pieces,
)


class BatchTokenizer:
    """Encode texts with any tokenizer file, without adding special tokens, truncating or padding.

    The file is read on construction and serialised with the instance, so executors need no copy.

    For a plain byte-level BPE, only the distinct words in a batch are encoded. Ordinary words use
    ``tiktoken`` with the same vocabulary, which produces the same ids several times faster.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ranks = _get_byte_ranks(config)
        self.size = Tokenizer.from_str(self._definition).get_vocab_size()
        self._library = self._ranked = self._token_bytes = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        if self._library is None:
            self._load()
        if self._ranks:
            return encode_by_pieces(
                texts, self._special, self._by_ranks, self._by_library
            )
        ids, offsets = to_bytes(self._by_library(texts))
        return ids.view(np.int32), offsets // 4

    def _load(self) -> None:
        self._library = Tokenizer.from_str(self._definition)
        self._library.no_truncation()
        self._library.no_padding()
        if self._ranks:
            self._token_bytes = np.array([len(token) for token in self._ranks])
            self._ranked = tiktoken.Encoding(
                "ranks",
                pat_str=BYTE_LEVEL_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )

    def _by_library(self, texts: pa.Array) -> pa.Array:
        id_lists = [
            self._library.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        ]
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        return to_binary(
            ids, sizes_to_offsets(np.fromiter(map(len, id_lists), np.int64))
        )

    def _by_ranks(self, pieces: pa.Array) -> pa.Array:
        # Plain pieces have a leading space and no trailing one, so concatenating them cannot merge tokens.
        data, offsets = to_bytes(pieces)
        ids = np.array(self._ranked.encode_ordinary(data.tobytes().decode()), np.int32)
        return to_binary(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )


def _get_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks in id order, or return None if ranks do not define the tokenizer."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or len(token["content"].split()) != 1
            for token in config["added_tokens"]
        )
    )
    if not is_plain_bpe:
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    tokens = sorted(model["vocab"], key=model["vocab"].get)[: 256 + len(merged_tokens)]
    if tokens[256:] != merged_tokens or model["vocab"][tokens[-1]] != len(tokens) - 1:
        return None
    unicode_to_byte = build_unicode_to_byte_table()
    return {
        token.translate(unicode_to_byte).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }
