import zlib
from collections import Counter, defaultdict, deque
from fractions import Fraction

import numpy as np
import pytest
from tokenizers import Tokenizer

from mapwright.llm import jobs
from mapwright.llm.packing import (
    CREDIT_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    records,
    get_tokenizer_path,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, tuples

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web", "web", "web", "books", "code", None]


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def documents():
    return [(n, prose(n, 1 + n * 7 % 90), SOURCES[n % 6]) for n in range(600)]


def simulate_deficit_round_robin(schedule):
    """Return the (queue, position) of every token in deficit round robin order."""
    queues = [deque(range(length)) for length in schedule.lengths]
    deficits = [Fraction(0)] * len(queues)
    emitted = []
    while any(queues):
        for queue_id, queue in enumerate(queues):
            deficits[queue_id] += Fraction(
                int(schedule.quanta[queue_id]), CREDIT_PER_TOKEN
            )
            while queue and deficits[queue_id] >= schedule.packet:
                deficits[queue_id] -= schedule.packet
                emitted += [
                    (queue_id, queue.popleft())
                    for _ in range(min(schedule.packet, len(queue)))
                ]
    return emitted


def tokens_by_source(pieces):
    """Return the token counts per source for each sequence, ordered by sequence ID."""
    counts = defaultdict(Counter)
    for piece in pieces:
        counts[piece["sequence_id"]][piece["source"]] += piece["length"]
    return [counts[sequence_id] for sequence_id in range(len(counts))]


@pytest.mark.parametrize("packet", [1, 4, 50])
def test_schedule_matches_deficit_round_robin_simulation(packet):
    schedule = DeficitRoundRobin.sharing(
        32, [700, 0, 45, 301, 9], [5, 1, 0.05, 2.2, 3], packet
    )
    queues, positions = np.array(simulate_deficit_round_robin(schedule)).T
    assert schedule.place_of(queues, positions).tolist() == list(range(1055))


def test_every_token_is_packed_exactly_once(spark, tmp_path, vocabulary, documents):
    edge_cases = [
        (n, text, f"rare-{n}") for n, text in enumerate(EDGE_CASE_TEXTS * 8, 1000)
    ]
    rows = [*documents, *edge_cases, (-1, prose(0, 40_000), "books")]
    pieces = records(jobs.packed_pieces(spark, write_corpus(tmp_path, rows)))
    tokenizer = Tokenizer.from_file(vocabulary)
    ids_by_doc = {
        doc_id: tokenizer.encode(text or "").ids + [1] for doc_id, text, _ in rows
    }

    doc_lengths, seq_lengths = Counter(), Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        token_ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            doc_lengths[piece["doc_id"]],
            len(token_ids),
        )
        content = np.array(
            token_ids[piece["start"] : piece["start"] + piece["length"]], "<u4"
        )
        assert piece["length"] > 0 and piece["ids_crc32"] == zlib.crc32(content)
        doc_lengths[piece["doc_id"]] += piece["length"]
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == seq_lengths[piece["sequence_id"]]
        seq_lengths[piece["sequence_id"]] += piece["length"]
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert [seq_lengths[i] for i in range(len(seq_lengths) - 1)] == [2048] * (
        len(seq_lengths) - 1
    )

    windows = tokens_by_source(pieces)
    total = sum(windows, Counter())
    for window in windows[:-2]:
        for source in ("web", "books", "code"):
            assert window[source] / 2048 == pytest.approx(
                total[source] / total.total(), abs=0.06
            )


def test_windows_follow_mixture_weights_until_a_source_is_exhausted(
    spark, vocabulary, documents
):
    mixture = {"web": 2, "books": 5, None: 1}
    df = make_df(spark, documents, SCHEMA)
    windows = tokens_by_source(
        records(pack(df, vocabulary, 0, mixture=mixture, window=100, packet=1))
    )
    exhausted_at = max(index for index, window in enumerate(windows) if window["books"])
    assert all(
        window["web"] == pytest.approx(25, abs=1) for window in windows[:exhausted_at]
    )
    assert all(
        window["books"] == pytest.approx(62.5, abs=1.5)
        for window in windows[:exhausted_at]
    )
    # Tokens are indivisible, so the fractional deficit carries over and averages out across windows.
    assert sum(window["books"] for window in windows[:exhausted_at]) == pytest.approx(
        62.5 * exhausted_at, abs=1
    )
    assert sum(
        window["web"] for window in windows[exhausted_at + 1 :][:30]
    ) == pytest.approx(2000, abs=25)


def test_deficits_carry_across_partitions(spark, vocabulary):
    def pack_with_partitions(num_partitions):
        df = spark.range(0, 400, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "repeat('some words ', int(id % 23)) AS text",
            "id % 7 % 3 AS source",
        )
        return pack(df, vocabulary, 1, window=64)

    assert_rows_equal(pack_with_partitions(7), tuples(pack_with_partitions(1)))


def test_handles_nulls_duplicates_and_column_name_collisions(spark, vocabulary):
    rows = [(None, "a b", None, 9, 9), (1, None, "x", 9, 9), (1, None, "x", 9, 9)]
    pieces_df = pack(
        make_df(spark, rows, f"{SCHEMA}, queue int, ids int"),
        vocabulary,
        70_000,
        window=6,
    )
    assert_rows_equal(pieces_df.select("doc_id", "length"), [(None, 3), (1, 1), (1, 1)])
    [sequence] = records(assemble_sequences(pieces_df, pad_id=7, window=6))
    assert sequence["tokens"] == 5 and len(sequence["offsets"]) == 3
    token_ids = np.frombuffer(sequence["ids"], "<u4").tolist()
    assert (token_ids.count(70_000), token_ids[-1], len(token_ids)) == (3, 7, 6)


def test_sequence_with_power_of_two_length_is_not_padded(spark, vocabulary):
    pieces_df = pack(make_df(spark, [(1, "a b c", "x")], SCHEMA), vocabulary, 1)
    assert [len(row["ids"]) for row in records(assemble_sequences(pieces_df, 0))] == [
        16
    ]


def test_weights_must_be_positive(spark, vocabulary):
    with pytest.raises(ValueError, match="positive"):
        pack(make_df(spark, [], SCHEMA), vocabulary, 1, mixture={"web": 0})
