import random
import re
from fractions import Fraction

import pytest

from mapwright.llm import jobs
from mapwright.llm.license_templates import NOTICES, Template
from mapwright.llm.licenses import scan_licenses, find_similar_blocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    get_data_dir,
    make_df,
    prose,
    read_rows,
    records,
    write_corpus,
)
from tests.support.tables import assert_rows_equal

LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_base_findings(doc_id, text):
    words = tokenize(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    first = min(starts, default=None)
    last = max(starts, default=None)
    return doc_id, len(words), len(matches), first, last, labels


def assert_base_findings(spark, data_dir):
    expected = [
        expected_base_findings(row["doc_id"], row["text"])
        for row in read_rows(data_dir)
    ]
    assert_rows_equal(
        jobs.license_findings(spark, data_dir).drop("labels", "score"), expected
    )


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "1"])
def test_similarity_join_matches_brute_force(spark, threshold):
    rng = random.Random(0)
    vocabulary = [f"w{n}" for n in range(40)]

    def sample_words(count):
        return rng.choices(vocabulary, [1 / rank for rank in range(1, 41)], k=count)

    template_words = [sample_words(count) for count in (1, 3, 5, 5, 8, 10, 10, 12)]
    texts = [sample_words(rng.randrange(90)) for _ in range(150)]
    expected = [
        (doc_id, start, len(block), template_id, float(containment))
        for doc_id, words in enumerate(texts)
        for start in range(0, len(words), 12)
        for block in [words[start : start + 24]]
        for template_id, tokens in enumerate(map(set, template_words))
        if (containment := Fraction(len(tokens & set(block)), len(tokens)))
        >= Fraction(threshold)
    ]
    df = make_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    templates = [Template("any", " ".join(words)) for words in template_words]
    assert_rows_equal(find_similar_blocks(df, templates, float(threshold)), expected)


def test_phrases_are_counted_once_at_any_offset(spark, tmp_path):
    texts = [
        f"{'x ' * offset}ALL rights\nreserved; cc_by CC-BY cc" for offset in range(50)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "by cc",
        "cc cc by by",
        "all rights réservés",
        "cc by",
        "cc by " * 999,
    ]
    texts.append(f"General Public License {prose(0, 150_000)} general, public: LICENSE")
    assert_base_findings(spark, write_corpus(tmp_path, enumerate(texts)))


def test_phrase_findings_match_reference_on_sample_corpus(spark):
    assert_base_findings(spark, get_data_dir("sf0.01"))


def test_notices_match_only_their_own_label(spark):
    texts = [
        f"{prose(n, 30 + n)}\n{notice.wording}\n{prose(n)}"
        for n, notice in enumerate(NOTICES)
    ]
    for row in records(scan_licenses(make_df(spark, enumerate(texts)))):
        assert set(row["labels"]) - set(row["phrase_labels"]) == {
            NOTICES[row["doc_id"]].label
        }
        assert row["score"] == 1


def test_handles_reworded_notices_duplicates_and_column_name_collisions(spark):
    reworded = "Available under the\nApache License (version 2.0)"
    rows = [
        (1, reworded),
        (1, reworded),
        (None, "Released under the ISC License"),
        (2, None),
    ]
    findings_df = scan_licenses(
        make_df(spark, rows).selectExpr("*", "0 AS labels", "0 AS number")
    )
    assert_rows_equal(
        findings_df.selectExpr("doc_id", "n_words", "array_join(labels, ',')", "score"),
        [(1, 8, "apache-2.0", 7 / 8)] * 2 + [(None, 5, "", 0.0), (2, 0, "", 0.0)],
    )
