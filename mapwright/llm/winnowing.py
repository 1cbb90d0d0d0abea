"""Fingerprint texts by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Every run of k words gets a rolling hash, and of every window of w consecutive hashes the least is
kept with its position; of equal ones, the rightmost. The choice depends on nothing outside the
window, which guarantees that two texts with w + k - 1 consecutive words in common share a
fingerprint inside that passage. About 2 in w + 1 hashes are kept.

Built from SQL functions alone. Each text is handled within its row and in linear time, so nothing
is shuffled, repeated rows and other columns make no difference, and no rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    bitwise_not,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from mapwright.functions.arrays import flat_map, let

NGRAM_WORDS = 5
WINDOW_SIZE = 8
# Thai, kana and Chinese characters: scripts without spaces, in which each character is a word.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0E7F\u3040-\u30FF\u3400-\u9FFF"
WORD_PATTERN = rf"[a-z\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]+|[{UNSPACED_SCRIPT_RANGES}]"
# SQL cannot scan along an array, so the hash is rolled this many times and then started afresh.
ROTATION_BITS = 11
POSITION_BITS = 30
FINGERPRINTS_TYPE = "array<struct<position:int,hash:bigint>>"


def fingerprints(
    text: Column | str, gram_words: int = NGRAM_WORDS, window: int = WINDOW_SIZE
) -> Column:
    """The ``position`` (in words, from 0) and ``hash`` of the runs that stand for a whole text.

    Case, punctuation and white space are ignored. A text of fewer than ``gram_words`` words is one
    run, and one too short for a window keeps its least hash. A text that is null or has no words
    has no fingerprints.
    """
    if not 0 < gram_words < 64 or window < 1:
        raise ValueError("A run needs 1 to 63 words, and a window at least one run.")
    words = regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)
    return let(
        transform(words, lambda word: xxhash64(word)),
        lambda symbols: when(
            F.size(symbols) > 0, winnow(rolling_hashes(symbols, gram_words), window)
        ).otherwise(array().cast(FINGERPRINTS_TYPE)),
    )


def dice_similarity(one: Column, other: Column) -> Column:
    """The share of two texts' distinct hashes that both have (the Dice coefficient), from 0 to 1.

    Two texts without fingerprints are alike.
    """
    sizes = [F.size(array_distinct(side["hash"])) for side in (one, other)]
    common = F.size(array_intersect(one["hash"], other["hash"]))
    return coalesce(try_divide(2 * common, sizes[0] + sizes[1]), lit(1.0))


def rolling_hashes(symbols: Column, size: int) -> Column:
    """The cyclic-polynomial hash of each ``size`` consecutive longs of a non-empty array.

    Each hash comes from the one before: rotate, take out the symbol that left, put in the new one.
    """
    last_start = greatest(F.size(symbols) - size, lit(0))

    def push(hashed: Column, symbol: Column) -> Column:
        return _rotate_left(hashed, 1).bitwiseXOR(symbol)

    def roll_from(start: Column) -> Column:
        def rolled_on(*hashes: Column) -> Column:
            if len(hashes) > ROTATION_BITS:
                return array(*hashes)
            leaving, entering = (
                get(symbols, start + (len(hashes) + n)) for n in (-1, size - 1)
            )
            following = push(hashes[-1], entering).bitwiseXOR(
                _rotate_left(leaving, size)
            )
            return let(following, lambda bound: rolled_on(*hashes, bound))

        first = aggregate(F.slice(symbols, start + 1, size), lit(0).cast("long"), push)
        return let(first, rolled_on)

    runs = flat_map(sequence(lit(0), last_start, lit(ROTATION_BITS + 1)), roll_from)
    return F.slice(runs, 1, last_start + 1)


def winnow(hashes: Column, window: int) -> Column:
    """The least of each ``window`` consecutive hashes, by their leading 34 bits, listed once each.

    The other bits make room for the position, counted downwards, so that a plain minimum picks the
    rightmost of equal hashes.
    """
    position_mask = 2**POSITION_BITS - 1

    def minima(least: Column, span: int = 1) -> Column:
        """Widen the minima of every ``span`` ranks, by doubling, to those of whole windows."""
        if span == window:
            return F.slice(least, 1, greatest(F.size(least) - window + 1, lit(1)))
        shift = min(span, window - span)
        later = F.slice(least, shift + 1, F.size(least))
        wider = zip_with(least, later, lambda one, other: F.least(one, other))
        return let(wider, lambda bound: minima(bound, span + shift))

    def select(all_hashes: Column) -> Column:
        def fingerprint(rank: Column) -> Column:
            position = bitwise_not(rank).bitwiseAND(position_mask).cast("int")
            return struct(
                position.alias("position"), all_hashes[position].alias("hash")
            )

        ranks = transform(
            all_hashes, lambda value, at: value.bitwiseOR(position_mask) - at
        )
        return transform(array_distinct(let(ranks, minima)), fingerprint)

    return let(hashes, select)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
