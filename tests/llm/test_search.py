import math

import duckdb
import numpy as np
import pytest

from mapwright.llm import jobs, jobs_sql
from mapwright.llm.search import PivotTable, top_inner_products
from tests.llm.corpus import get_data_dir, make_df, write_corpus
from tests.support.tables import assert_rows_equal

SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


def assert_matches_sql(spark, data_dir):
    conn = duckdb.connect()
    conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = conn.sql(jobs_sql.NEAREST_EMBEDDINGS).fetchall()
    assert expected
    assert_rows_equal(jobs.nearest_embeddings(spark, data_dir), expected)


@pytest.mark.parametrize("spread", [2, 1000, 10**9])
def test_search_across_many_blocks_is_exact_with_ties_and_large_scores(spark, spread):
    vectors = np.random.default_rng(0).integers(-spread, spread, (900, 4)).tolist()
    rows = [
        (n - 450, vectors[0] if n % 3 == 0 else vector)
        for n, vector in enumerate(vectors)
    ]
    result_df = top_inner_products(
        make_df(spark, rows[::20], SCHEMA),
        make_df(spark, rows, SCHEMA),
        7,
        block_values=1000,
        queries_per_block=16,
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::20], rows, 7))


def test_upper_bounds_hold_and_prune_most_clustered_candidates():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    points = centres[rng.integers(40, size=8000)] + rng.normal(0, 0.1, (8000, 32))
    vectors = np.floor(1024 * points / np.linalg.norm(points, axis=1)[:, None]).astype(
        np.int64
    )
    table = PivotTable(np.arange(8000), vectors, 32)
    for query in vectors[:50]:
        scores = vectors @ query
        assert (table.upper_bounds(query) >= scores).all()
        top_ids, _ = table.search(query, 10, None)
        assert top_ids.tolist() == np.argsort(-scores, stable=True)[:10].tolist()
    assert table.scored < 0.1 * 50 * 8000


@pytest.mark.parametrize("size", [1020, 1030, 2100])
def test_scores_are_exact_near_float32_precision_limit(size):
    vectors = size + np.random.default_rng(size).integers(-2, 3, (9000, 8))
    table = PivotTable(np.arange(9000), vectors, 8)
    for query in vectors[:20]:
        expected_ids = np.argsort(-(vectors @ query), stable=True)[:10]
        assert np.array_equal(
            table.search(query, 10, None), [expected_ids, vectors[expected_ids] @ query]
        )


def test_handles_invalid_rows_duplicates_and_column_name_collisions(spark):
    valid_rows = [(1, [1, 2, 3]), (2, [5]), (3, []), (4, [-1, 0, 1])]
    skipped_rows = [
        (1, [1, 2, 3]),
        (2, [6]),
        (None, [9]),
        (5, None),
        (6, [1, None]),
        (7, [2**31, 0]),
    ]
    df = make_df(spark, valid_rows + skipped_rows, SCHEMA)
    df = df.selectExpr("*", "0 AS id", "0 AS score", "0 AS cell")
    assert_rows_equal(
        top_inner_products(df, df, 10), brute_force_top_k(valid_rows, valid_rows, 10)
    )
    self_match_df = top_inner_products(
        df.filter("vec_id = 1"), df, 1, exclude_own=False
    )
    assert_rows_equal(self_match_df, [(1, 1, 1, 14)])


def test_job_skips_non_finite_vectors(spark, tmp_path):
    vectors = np.random.default_rng(2).normal(size=(320, 3)).tolist()
    vectors[1:5] = None, [None, 9.0, 9.0], [math.inf, 0.0, 0.0], [-math.inf, 0.0, 0.0]
    vectors[100] = [math.nan, 1.0, 1.0]
    assert_matches_sql(spark, write_corpus(tmp_path, embeddings=enumerate(vectors)))


def test_job_matches_sql_on_sample_embeddings(spark):
    assert_matches_sql(spark, get_data_dir("sf0.1"))
