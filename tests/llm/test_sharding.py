import math
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from mapwright.llm import jobs
from mapwright.llm.sharding import Shard, assign_shards, place, build_uniform_tree
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, records, write_corpus
from tests.support.tables import assert_rows_equal, count_rows_per_task, tuples

SHARD_TREE = [
    leaf._replace(weight=1 + leaf.shard % 3) for leaf in build_uniform_tree(18, 2, 3)
]


def places(spark, tree, num_rows=30_000):
    placements_df = spark.range(num_rows).select(place(col("id"), tree).alias("place"))
    return tuples(placements_df.select("place.*"))


def expected_leaf(key, leaves):
    def straw2_score(level, node_id):
        digest = 42
        for part in (
            struct.pack("<q", key),
            struct.pack("<i", level),
            struct.pack("<i", node_id),
        ):
            digest = xxhash.xxh64_intdigest(part, digest)
        weight = sum(leaf.weight for leaf in leaves if leaf[level] == node_id)
        return math.log(((digest >> 11) + 1) / 2**53) / weight

    for level in range(3):
        selected = max(
            {leaf[level] for leaf in leaves},
            key=lambda node_id: straw2_score(level, node_id),
        )
        leaves = [leaf for leaf in leaves if leaf[level] == selected]
    return leaves[0][:3]


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_matches_python_reference(spark):
    assert places(spark, SHARD_TREE, 500) == [
        expected_leaf(key, SHARD_TREE) for key in range(500)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(
        shard for _, _, shard in places(spark, [*SHARD_TREE, Shard(0, 0, 99, 0)])
    )
    assert 99 not in counts
    for leaf in SHARD_TREE:
        assert counts[leaf.shard] == pytest.approx(30_000 * leaf.weight / 36, rel=0.12)


def test_rows_move_only_into_subtrees_that_gained_weight(spark):
    reweighted_tree = [
        leaf._replace(weight=9) if leaf.shard == 7 else leaf for leaf in SHARD_TREE
    ]
    moves = [
        pair
        for pair in zip(places(spark, SHARD_TREE), places(spark, reweighted_tree))
        if pair[0] != pair[1]
    ]
    assert moves
    for old, new in moves:
        level = next(level for level in range(3) if old[level] != new[level])
        assert new[: level + 1] == SHARD_TREE[7][: level + 1]


def test_slots_do_not_depend_on_partitioning(spark):
    df = spark.range(5000).toDF("doc_id")
    expected = tuples(assign_shards(df.coalesce(1), SHARD_TREE))
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 37)
    assert_rows_equal(
        assign_shards(session.range(5000).toDF("doc_id").repartition(5), SHARD_TREE),
        expected,
    )


def test_hot_key_stays_on_one_shard_without_task_skew(spark):
    df = spark.range(20_000).selectExpr(
        "id", "if(id % 2 = 0, 'hot', string(id)) AS site"
    )
    assigned_df = assign_shards(df, build_uniform_tree(2, 1, 2), key="site", order="id")
    result = records(assigned_df)
    assert len({row["shard"] for row in result if row["site"] == "hot"}) == 1
    assert_contiguous_slots(result)
    assert max(count_rows_per_task(assigned_df)) < 5000


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [(key, "old", "r", "s", 1) for key in (None, None, 1, 1, 1, 2)]
    schema = "doc_id long, Shard string, row string, stripe string, `a.b` int"
    assigned_df = assign_shards(make_df(spark, rows, schema), SHARD_TREE)
    assert assigned_df.columns == [
        "doc_id",
        "row",
        "stripe",
        "a.b",
        "region",
        "rack",
        "shard",
        "slot",
    ]
    result = records(assigned_df)
    assert [(row["row"], row["stripe"], row["a.b"]) for row in result] == [
        ("r", "s", 1)
    ] * 6
    assert len({(row["doc_id"], row["shard"]) for row in result}) == 3
    assert_contiguous_slots(result)


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0), Shard(1, 1, 0)]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        place(lit(1), tree)


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, "é" * 500_000, *map(str, range(6000))]
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    result = records(jobs.document_shards(spark, data_dir))
    assert sorted(row["doc_id"] for row in result) == list(range(len(texts)))
    assert {row["shard"] for row in result} == set(range(24))
    assert_contiguous_slots(result)
    for row in result:
        content = (texts[row["doc_id"]] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 8,
            zlib.crc32(content),
        )
        assert row["grown_shard"] in (row["shard"], 24)
    assert sum(row["grown_shard"] == 24 for row in result) == pytest.approx(
        240, rel=0.2
    )
