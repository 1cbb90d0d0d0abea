import hashlib
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mapwright.llm import jobs
from mapwright.llm.batches import to_lists
from mapwright.llm.bpe import BytePairCodec, MergeTable, TrieWalker, build_trie
from mapwright.llm.token_ids import BatchTokenizer
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, prose, get_tokenizer_path
from tests.support.tables import assert_rows_equal

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "́",
    "'s",
    "a",
    "aa",
    "the",
    "É",
    "ß",
    "1",
    "!",
]
FRAGMENTS += ["<|endoftext|>", "</w>", "Σ", "語", "=", "--"]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
    "".join
)


@pytest.fixture(scope="module", params=TOKENIZER_FILES)
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return BytePairCodec(path)


@pytest.fixture(scope="module")
def assert_same_ids(path, library, codec):
    trie_encoder = codec.start_encoding()
    batch_tokenizer = BatchTokenizer(path)

    def assert_ids_match_reference(texts):
        expected = [
            library.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert trie_encoder(pa.array(texts, pa.string())).to_pylist() == expected
        assert (
            to_lists(*batch_tokenizer.encode(pa.array(texts, pa.string()))).to_pylist()
            == expected
        )

    return assert_ids_match_reference


def test_trie_has_one_node_per_distinct_prefix():
    words = {b"to", b"tea", b"team", b"ten", b"in"}
    branches = list(build_trie(words))
    assert branches == [(0, b"in"), (0, b"tea"), (3, b"team"), (2, b"ten"), (1, b"to")]
    prefixes = {word[:end] for word in words for end in range(1, len(word) + 1)}
    assert sum(len(word) - depth for depth, word in branches) == len(prefixes)


def test_word_final_tokens_encode_to_their_own_ids(path):
    merges = MergeTable(json.loads(Path(path).read_text())["model"])
    encoded = TrieWalker(merges).encode(merges.final)
    assert {
        word: np.frombuffer(ids, np.int32).item() for word, ids in encoded
    } == merges.final


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_match_reference_on_arbitrary_text(assert_same_ids, texts):
    assert_same_ids(texts)


def test_ids_match_reference_on_low_code_points(assert_same_ids):
    characters = map(
        chr, [*range(0x900), *range(0x1680, 0x1681), *range(0x2000, 0x2070)]
    )
    assert_same_ids(
        [f"x {char} a{char}b {char}{char}\n1{char}  {char}'s" for char in characters]
    )


def test_ids_match_reference_on_edge_cases_and_long_texts(assert_same_ids):
    repeated_chars = [char * count for char in "a!=é" for count in range(1, 70)]
    assert_same_ids(
        [
            *EDGE_CASE_TEXTS,
            *repeated_chars,
            prose(0, 20_000),
            prose(1, 9000).replace(" ", ""),
        ]
    )
    assert_same_ids([None, ""])


def test_column_encode_and_decode_match_reference(spark, library, codec):
    df = make_df(
        spark,
        [(text, "taken") for text in EDGE_CASE_TEXTS * 2],
        "text string, ids string",
    )
    df = df.withColumn("ids", codec.encode("text")).withColumn(
        "back", codec.decode("ids")
    )
    for row in corpus.records(df):
        assert (
            row["ids"]
            == library.encode(row["text"] or "", add_special_tokens=False).ids
        )
        assert row["back"] == library.decode(row["ids"], skip_special_tokens=False)


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, library, codec):
    df = make_df(
        spark, [(None,), ([],), ([64, None, -5, 10**6, 127],)], "ids array<int>"
    )
    assert_rows_equal(
        df.select(codec.decode("ids")), [("",), ("",), (library.decode([64, 127]),)]
    )


def test_rejects_unsupported_tokenizer_config(tmp_path, path):
    unsupported_config = json.loads(Path(path).read_text()) | {
        "normalizer": {"type": "NFKC"}
    }
    (tmp_path / "other.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="not supported"):
        BytePairCodec(str(tmp_path / "other.json"))


def test_round_trip_digests_match_reference_on_sample_corpus(spark):
    library = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILES[0]))
    data_dir = corpus.get_data_dir("sf0.001")

    def build_expected_row(row):
        ids = library.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        return row["doc_id"], len(ids), *digests

    assert_rows_equal(
        jobs.token_round_trips(spark, data_dir),
        map(build_expected_row, corpus.read_rows(data_dir)),
    )
