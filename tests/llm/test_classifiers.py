from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, lit

from mapwright.llm import jobs, quality, toxicity
from mapwright.llm.training import bounded_sample
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, abusive, make_df, junk, prose, records
from tests.support.tables import assert_rows_equal, tuples

LABELLED_SCHEMA = "doc_id long, text string, quality int"


def score_texts(spark, model, texts):
    df = make_df(spark, enumerate(texts), "n int, text string, score string")
    return [score for _, score in sorted(tuples(df.select("n", model.score("text"))))]


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, junk(n), 0) if n % 4 == 0 else (n, prose(n, 1 + n % 150), 1)
        for n in range(600)
    ]
    return make_df(
        spark,
        [*rows, *rows[:9], (None, None, 0), (700, "unlabelled", None)],
        LABELLED_SCHEMA,
    )


@pytest.fixture(scope="module")
def network(examples):
    return quality.train_quality_model(examples, steps=300)


@pytest.fixture(scope="module")
def detector(spark):
    positives = [(n, abusive(n)) for n in range(1000, 1080)] * 2 + [(None, None)]
    unlabelled = [(n, abusive(n) if n % 9 == 0 else prose(n)) for n in range(900)]
    edge_cases = list(enumerate(EDGE_CASE_TEXTS, 2000))
    return toxicity.train_toxicity_model(
        make_df(spark, positives), make_df(spark, unlabelled + edge_cases), 0.11
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(9000).selectExpr("if(id % 3 = 0, 1, id) AS key", "id AS value")
    sample = tuples(bounded_sample(df, 50, "key"))
    assert len(sample) == len({key for key, _ in sample}) == 50
    assert_rows_equal(bounded_sample(df.repartition(5), 50, "key"), sample)


@pytest.mark.parametrize("length", [0, 1, 196, 197, 198, 389, 390, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).integers(0, 255, length, np.uint8).tobytes()
    chunks, offsets = quality.split_into_chunks(pa.array([b"before", text, None]))
    text_chunks = [chunk.tobytes() for chunk in chunks[offsets[1] : offsets[2]]]
    assert all(chunk.rstrip(b"\xff") in text for chunk in text_chunks)
    for start in range(length):
        assert any(
            text[start : start + quality.FILTER_WIDTH] in chunk for chunk in text_chunks
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value + rng.normal(0, 0.2, value.shape)
        for name, value in quality.init_weights(rng).items()
    }
    batch = (
        rng.integers(0, 256, (4, 2, quality.CHUNK_BYTES), np.uint8),
        np.arange(4) % 2 == 0,
    )
    _, gradients = quality.loss_and_gradients(weights, *batch)
    for name, value in weights.items():
        delta = rng.normal(0, 1e-7, value.shape)
        loss_plus, loss_minus = (
            quality.loss_and_gradients(weights | {name: value + sign * delta}, *batch)[
                0
            ]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        )


def test_scores_match_naive_convolution(spark, network):
    weights = network.weights
    text = prose(1, 70) + junk(3, 30)
    logits = []
    for chunk in quality.split_into_chunks(pa.array([text]))[0]:
        embedded = weights["embedding"][chunk]
        windows = np.lib.stride_tricks.sliding_window_view(
            embedded, quality.FILTER_WIDTH, axis=0
        )
        feature_maps = (
            np.einsum("pew,wef->pf", windows, weights["filters"])
            + weights["filter_bias"]
        )
        pooled = np.maximum(feature_maps, 0).max(axis=0)
        hidden = np.maximum(pooled @ weights["hidden"] + weights["hidden_bias"], 0)
        logits.append(hidden @ weights["output"] + weights["output_bias"])
    expected = 1 / (1 + np.exp(-np.mean(logits)))
    assert score_texts(spark, network, [text]) == [pytest.approx(expected, abs=1e-5)]


def test_quality_model_separates_unseen_prose_from_junk(spark, network):
    seeds = range(5000, 5090)
    assert min(score_texts(spark, network, map(prose, seeds))) >= 0.3
    assert np.mean(np.array(score_texts(spark, network, map(junk, seeds))) < 0.3) > 0.9


def test_repetitive_chunks_repeat_a_substring_of_the_source_chunk():
    chunks = quality.split_into_chunks(pa.array([prose(1), "short", None]), 1)[0][
        :, None
    ]
    rng = np.random.default_rng(0)
    ((repeated,),) = quality.make_repetitive_chunks(chunks, rng)
    periods = range(1, quality.MAX_REPEAT_BYTES + 1)
    period = next(
        size for size in periods if np.array_equal(repeated[size:], repeated[:-size])
    )
    assert repeated[:period].tobytes() in chunks[0].tobytes()
    assert len(quality.make_repetitive_chunks(chunks[1:], rng)) == 0


def test_quality_model_rejects_repetitive_text_without_labelled_examples_of_it(spark):
    rows = [
        (n, junk(3 * n + n % 2), 0) if n < 10 else (n, prose(n), 1) for n in range(70)
    ]
    model = quality.train_quality_model(
        make_df(spark, rows, LABELLED_SCHEMA), steps=300
    )
    seeds = range(5000, 5060)
    assert min(score_texts(spark, model, map(prose, seeds))) >= 0.3
    assert max(score_texts(spark, model, [junk(3 * seed + 2) for seed in seeds])) < 0.3


def test_quality_model_scores_long_text_without_truncation(spark, network):
    good, bad = prose(1, 60_000), junk(3, 60_000)
    mostly_junk, mostly_prose = score_texts(
        spark, network, [good[:9000] + bad, bad[:9000] + good]
    )
    assert mostly_junk < 0.3 < mostly_prose


def test_training_is_deterministic_and_ignores_extra_columns(examples):
    extended_df = examples.withColumns({"key": lit(0), "label": lit(0)}).repartition(3)
    model_a, model_b = (
        quality.train_quality_model(df, steps=5) for df in (examples, extended_df)
    )
    assert all(
        np.array_equal(model_a.weights[name], model_b.weights[name])
        for name in model_a.weights
    )


@pytest.mark.parametrize("model", ["network", "detector"])
def test_edge_case_texts_get_valid_probabilities(spark, request, model):
    scores = score_texts(spark, request.getfixturevalue(model), EDGE_CASE_TEXTS * 2)
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1])
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )


def test_models_without_examples_reject_nothing(spark):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    small_df = make_df(spark, [(1, "a b"), (2, "c")])
    assert score_texts(
        spark, quality.train_quality_model(empty_df), [junk(0), None]
    ) == [0.5, 0.5]
    assert score_texts(
        spark, toxicity.train_toxicity_model(empty_df, small_df, 0.1), ["a", None]
    ) == [0, 0]
    assert (
        max(
            score_texts(
                spark,
                toxicity.train_toxicity_model(small_df, small_df, 0.1),
                ["a", None],
            )
        )
        < 0.5
    )


def test_risk_matches_supervised_risk_with_true_class_prior():
    toxic = np.array([2.0, -1.0])
    clean = np.array([-3.0, 0.5, -1.0, 1.0, -2.0, 0.0])
    logits = np.concatenate([toxic, toxic, clean])
    is_labelled = np.arange(10) < 2
    risk, gradients = toxicity.non_negative_risk(logits, is_labelled, 0.25)
    assert risk == pytest.approx(
        (np.logaddexp(0, -toxic).sum() + (1 / (1 + np.exp(-clean))).sum()) / 8
    )
    perturbed_risks = [
        toxicity.non_negative_risk(logits + 1e-7 * unit, is_labelled, 0.25)[0]
        for unit in np.eye(10)
    ]
    assert (np.array(perturbed_risks) - risk) / 1e-7 == pytest.approx(
        gradients, abs=1e-6
    )


def test_risk_stays_non_negative_when_overfitting():
    logits = np.array([9.0, 9.0, -9.0, -9.0])
    is_labelled = np.arange(4) < 2
    risk, gradients = toxicity.non_negative_risk(logits, is_labelled, 0.5)
    assert 0 <= risk < 1e-3
    assert not gradients[2:].any()


def test_word_features_do_not_cross_text_boundaries():
    def extract_features(texts):
        hashes, word_ids, offsets = toxicity.hash_word_features(pa.array(texts))
        return [
            sorted(hashes[(start <= word_ids) & (word_ids < end)])
            for start, end in pairwise(offsets)
        ]

    texts = ["Übel", "", "lowercase", None, "ab"]
    assert extract_features(texts) == [
        extract_features([f" {(text or '').upper()}, "])[0] for text in texts
    ]


def test_toxicity_model_detects_unseen_abuse_without_negative_labels(spark, detector):
    seeds = range(5000, 5100)
    assert min(score_texts(spark, detector, map(abusive, seeds))) >= 0.5
    assert max(score_texts(spark, detector, map(prose, seeds))) < 0.5


def test_long_text_is_flagged_only_when_it_contains_abuse(spark, detector):
    long_text = prose(7, 100_000)
    clean_score, toxic_score = score_texts(
        spark, detector, [long_text, f"{long_text} {abusive(1, 3)}"]
    )
    assert clean_score < 0.5 <= toxic_score


def test_length_penalty_is_capped_at_one_passage():
    features = np.unique(
        toxicity.hash_word_features(pa.array(corpus.BLOCKED_WORDS[:1]))[0]
    )
    scorer = toxicity.ToxicityModel(
        features, np.ones(len(features)), -1.0, 2.0
    ).start_scoring()
    texts = [
        corpus.BLOCKED_WORDS[0] + " the" * num_words
        for num_words in (5, 500, 2048, 50_000)
    ]
    short, medium, at_cap, over_cap = scorer(pa.array(texts)).to_pylist()
    assert short > medium > at_cap == over_cap


def test_small_training_set_gives_low_false_positive_rate(spark):
    train_dir = corpus.get_data_dir("sf0.01")
    eval_dir = corpus.get_data_dir("sf0.1")
    is_good = (
        jobs.build_quality_model(spark, train_dir).score("text")
        >= jobs.QUALITY_THRESHOLD
    )
    is_toxic = (
        jobs.build_toxicity_model(spark, train_dir).score("text")
        >= jobs.TOXICITY_THRESHOLD
    )
    labels_df = jobs.read_corpus_table(spark, eval_dir, "labels")
    eval_df = jobs.read_corpus_table(spark, eval_dir).join(labels_df, "doc_id")
    pass_rates = dict(
        eval_df.groupBy("quality").agg(avg(is_good.cast("int"))).collect()
    )
    flag_rates = dict(eval_df.groupBy("toxic").agg(avg(is_toxic.cast("int"))).collect())
    assert pass_rates[1] > 0.995 and pass_rates[0] < 0.03
    assert flag_rates[0] < 0.015 and flag_rates[1] > 0.75


@pytest.mark.parametrize(
    ("job", "label", "threshold"),
    [(jobs.quality_scores, "quality", 0.3), (jobs.toxicity_scores, "toxic", 0.5)],
)
def test_held_out_accuracy(spark, job, label, threshold):
    data_dir = corpus.get_data_dir("sf0.1")
    true_labels = {
        row["doc_id"]: row[label] for row in corpus.read_rows(data_dir, "labels")
    }
    result = records(job(spark, data_dir))
    assert len(result) == len(corpus.read_rows(data_dir))
    assert all(row["held_out"] == corpus.is_held_out(row["doc_id"]) for row in result)
    assert all(row["predicted"] == (row["score"] >= threshold) for row in result)
    eval_rows = [
        row for row in result if row["held_out"] and row["doc_id"] in true_labels
    ]
    assert (
        np.mean([row["predicted"] == true_labels[row["doc_id"]] for row in eval_rows])
        > 0.975
    )


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory, job):
    documents = [(n, (abusive, junk, prose, prose)[n % 4](n, 30)) for n in range(120)]

    def run_job(flip_held_out):
        flips = [flip_held_out and corpus.is_held_out(n) for n in range(120)]
        labels = [
            (n, int(flip ^ (n % 4 != 1)), int(flip ^ (n % 4 == 0)))
            for n, flip in enumerate(flips)
        ]
        return job(
            spark,
            corpus.write_corpus(tmp_path_factory.mktemp("fold"), documents, labels),
        )

    assert_rows_equal(run_job(True), tuples(run_job(False)))
