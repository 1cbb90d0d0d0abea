"""Deduplicate the words in a batch so that each is tokenized only once.

A byte-level BPE token never spans a non-whitespace character and the whitespace after it. Splitting
at those boundaries yields *pieces* (words with their leading whitespace) that encode independently.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mapwright.llm.batches import get_value_sizes, to_binary, to_bytes

# The built-in split pattern of byte-level pre-tokenizers.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Matches UTF-8 bytes: spaces or newlines, then visible ASCII or Latin letters U+00C0 to U+027F.
SIMPLE_PIECE_PATTERN = r"^[ \n]+(?:[!-~]|[\xC3-\xC9][\x80-\xBF])+$"
MAX_SIMPLE_PIECE_BYTES = 128

# Encodes each piece as a binary value containing its token IDs as 32-bit integers.
PieceEncoder = Callable[[pa.Array], pa.Array]


def encode_by_pieces(
    texts: pa.Array,
    special_tokens: Iterable[str],
    encode_simple: PieceEncoder,
    encode_general: PieceEncoder,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token IDs and per-text offsets, treating nulls as empty.

    Short Latin words that contain no ``special_tokens`` go to ``encode_simple``, which may use a
    fast path: they are already normalized and behave the same in every Unicode version.
    """
    data, offsets = to_bytes(texts)
    split_points = _cuts(data, offsets)
    dict_array = to_binary(data, split_points).dictionary_encode()
    pieces = dict_array.dictionary

    is_simple = np.array(pc.match_substring_regex(pieces, SIMPLE_PIECE_PATTERN))
    is_simple &= get_value_sizes(pieces) <= MAX_SIMPLE_PIECE_BYTES
    for token in special_tokens:
        is_simple &= ~np.array(pc.match_substring(pieces, token))
    encoded = pa.concat_arrays(
        [
            encode_general(pieces.filter(~is_simple)),
            encode_simple(pieces.filter(is_simple)),
        ]
    )
    order = (
        np.where(
            is_simple, np.cumsum(is_simple) + np.sum(~is_simple), np.cumsum(~is_simple)
        )
        - 1
    )
    ids, id_offsets = to_bytes(encoded.take(order).take(dict_array.indices))
    return ids.view(np.int32), id_offsets[np.searchsorted(split_points, offsets)] // 4


def build_unicode_to_byte_table() -> dict[int, int]:
    """Build a ``str.translate`` table that maps byte-level vocabulary characters to bytes.

    Printable bytes map to themselves; the rest are assigned code points starting at 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries and spaces or newlines known to follow non-whitespace."""
    whitespace_idx = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev_byte = data[whitespace_idx - 1]
    lead_byte = data[whitespace_idx - 2]
    follows_ascii = (prev_byte > ord(" ")) & (prev_byte <= ord("~"))
    # These lead bytes start the two-byte characters U+00C0 to U+07FF, none of which is whitespace.
    follows_letter = (lead_byte >= 0xC3) & (lead_byte <= 0xDF) & (prev_byte >= 0x80)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[whitespace_idx[follows_ascii | follows_letter]] = True
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
