import random
from functools import reduce
from operator import xor

import pytest
import regex
import xxhash
from pyspark.sql.functions import col

from mapwright.llm.winnowing import fingerprints, dice_similarity
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose
from tests.support.tables import tuples


def naive_winnow(text, k=5, w=8):
    """Compute fingerprints by hashing each k-gram from scratch and scanning every window in full."""
    cjk_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}]"
    words = regex.findall(
        rf"{cjk_pattern}|(?:(?!{cjk_pattern})[\p{{L}}\p{{N}}\p{{M}}])+",
        (text or "").lower(),
    )
    word_hashes = [xxhash.xxh64_intdigest(word.encode(), 42) for word in words]
    kgrams = [
        word_hashes[i : i + k]
        for i in range(max(len(word_hashes) - k + 1, bool(word_hashes)))
    ]
    hashes = [
        reduce(
            xor,
            (
                value << shift | value >> 64 - shift
                for shift, value in enumerate(kgram[::-1])
            ),
        )
        for kgram in kgrams
    ]
    hashes = [(value + 2**63) % 2**64 - 2**63 for value in hashes]
    min_positions = {
        min(
            range(start, min(start + w, len(hashes))),
            key=lambda i: (hashes[i] >> 30, -i),
        )
        for start in range(max(len(hashes) - w + 1, bool(hashes)))
    }
    return [{"position": i, "hash": hashes[i]} for i in sorted(min_positions)]


def compute_fingerprints(spark, texts, *args):
    df = make_df(
        spark,
        [(n, text, 0) for n, text in enumerate(texts)],
        "n int, text string, hash int",
    )
    return [
        result
        for _, result in sorted(tuples(df.select("n", fingerprints("text", *args))))
    ]


@pytest.mark.parametrize(("k", "w"), [(5, 8), (1, 1), (3, 4), (40, 25)])
def test_fingerprints_match_brute_force(spark, k, w):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b " * 50,
        *(prose(n, n) for n in range(90)),
    ]
    assert compute_fingerprints(spark, texts, k, w) == [
        naive_winnow(text, k, w) for text in texts
    ]


def test_long_text_is_fingerprinted_without_truncation(spark):
    text = prose(0, 150_000)
    [result] = compute_fingerprints(spark, [text])
    assert result == naive_winnow(text)
    assert len(result) == pytest.approx(150_000 * 2 / 9, rel=0.02)


def test_empty_input_returns_no_rows(spark):
    assert compute_fingerprints(spark, []) == []


def test_ties_select_the_rightmost_hash(spark):
    [result] = compute_fingerprints(spark, ["again " * 15])
    assert [fingerprint["position"] for fingerprint in result] == [7, 8, 9, 10]


def test_detects_every_shared_twelve_word_passage(spark):
    rng, cases = random.Random(0), []
    for n in range(200):
        passage, offsets = prose(-n - 1, 12), (rng.randrange(40), rng.randrange(40))
        texts = [
            f"{prose(rng.random(), offset)} {passage} {prose(rng.random(), 9)}"
            for offset in offsets
        ]
        cases.append((offsets, texts))
    results = iter(
        compute_fingerprints(spark, [text for _, texts in cases for text in texts])
    )
    for offsets, _ in cases:
        left, right = (
            {(fp["position"] - offset, fp["hash"]) for fp in next(results)}
            for offset in offsets
        )
        assert any(0 <= position <= 7 for position, _ in left & right)


def test_dice_similarity_of_identical_disjoint_and_overlapping_texts(spark):
    text = prose(0, 2000)
    pairs = [(text, text.upper()), (None, "?!"), (text, None), (text, prose(1, 2000))]
    pairs.append((text, text[: len(text) // 2] + prose(2, 1000)))
    df = make_df(spark, pairs, "one string, other string")
    df = df.select(*(fingerprints(name).alias(name) for name in df.columns))
    scores = [
        value
        for (value,) in tuples(df.select(dice_similarity(col("one"), col("other"))))
    ]
    assert scores == [1, 1, 0, 0, pytest.approx(0.5, abs=0.05)]
