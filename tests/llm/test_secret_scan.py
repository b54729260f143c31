"""All credentials here are synthetic test data, generated from seeded random numbers."""

import random
import string
from collections import Counter

import pytest

from curbstar.llm.secret_candidates import (
    MEASURES,
    CandidateFeatureExtractor,
    find_candidates,
)
from curbstar.llm.secret_scan import fit_secret_model, scan_for_secrets
from tests.llm.support import prose, with_clashing_columns
from tests.support import to_multiset, create_dataframe

FINDINGS_SCHEMA = "path string, text string, start int, end int, is_secret boolean"
DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
PLACEHOLDER_WORDS = (
    "insert your value here example sample change this replace dummy".split()
)


def made_up_finding(seed):
    """Generate a synthetic finding whose label is distinguishable only by its value, context or path."""
    rng = random.Random(seed)
    random_key = "7" + "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    name, value, path, is_secret = [
        ("api_key", random_key, "src/settings.py", True),
        ("token", rng.randbytes(20).hex(), "src/settings.py", True),
        ("commit", rng.randbytes(20).hex(), "src/settings.py", False),
        (
            "api_key",
            "_".join(rng.sample(PLACEHOLDER_WORDS, 4)),
            "src/settings.py",
            False,
        ),
        ("api_key", random_key, "tests/fixtures.py", False),
    ][seed % 5]
    prefix = f'{prose(seed, 8)} {name} = "'
    return (
        path,
        f'{prefix}{value}" {prose(-seed, 5)}',
        len(prefix),
        len(prefix) + len(value),
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, 0, 1, True), ("a", "text", 3, 99, False)]
    invalid_rows += [("a", "text", None, 2, True), ("a", "text", 0, 2, None)]
    return fit_secret_model(
        create_dataframe(
            spark, [*map(made_up_finding, range(600)), *invalid_rows], FINDINGS_SCHEMA
        ),
        max_findings=500,
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('DB_PASSWORD: "hunter22", plain words', [("hunter22", "assignment")]),
        ("redis://app:s3cr3t@example.com", [("s3cr3t", "url_password")]),
        (
            "token=eyJhbGciOiJ1.eyJzdWIiOiIx.c2lnbmF0dXJl",
            [("eyJhbGciOiJ1.eyJzdWIiOiIx.c2lnbmF0dXJl", "web_token")],
        ),
        (
            "-----BEGIN PRIVATE KEY-----\nMIIEvQIBADANBgkq\nhkiG\n-----END",
            [("MIIEvQIBADANBgkq\nhkiG", "private_key")],
        ),
        (
            "é😀 a1b2c3d4e5f6a7b8c9 and incomprehensibilities",
            [("a1b2c3d4e5f6a7b8c9", "random_string")],
        ),
    ],
)
def test_each_rule_finds_its_candidate_once(text, expected):
    assert [
        (text[start:end], rule) for start, end, rule in find_candidates(text)
    ] == expected


def test_extracts_character_and_context_features():
    features = CandidateFeatureExtractor(["your", "here"])(
        'my apiKey = "your9Xhere" now', 13, 23
    )
    measures = dict(zip(MEASURES, features["measures"], strict=True))
    assert [
        measures[name]
        for name in ("length", "class_transitions", "dictionary_coverage")
    ] == [10, 3 / 9, 0.8]
    assert features["neighbours"] == ["my", "api", "key", "then now"]


def test_random_forest_filters_false_positives_on_holdout_set(spark, model):
    holdout = {seed: made_up_finding(seed) for seed in range(1000, 1300)}
    docs_df = create_dataframe(
        spark,
        [(seed, text, path) for seed, (path, text, *_) in holdout.items()],
        DOCUMENTS_SCHEMA,
    )
    predictions = scan_for_secrets(docs_df, model).collect()
    assert {row.doc_id: (row.start, row.end) for row in predictions} == {
        seed: row[2:4] for seed, row in holdout.items()
    }
    assert sum(
        row.is_secret == holdout[row.doc_id][4] for row in predictions
    ) >= 0.98 * len(holdout)


def test_scan_handles_null_empty_duplicate_and_large_documents(spark, model):
    path, text, start, *_ = made_up_finding(2000)
    padding = f"{prose(1, 200_000)} {'a' * 500_000} "
    rows = [
        (1, None, path),
        (2, "", None),
        (None, text, None),
        (3, text, path),
        (3, text, path),
    ]
    rows += [(4, padding + text, path)]
    docs_df = with_clashing_columns(create_dataframe(spark, rows, DOCUMENTS_SCHEMA))
    expected = [(None, start), (3, start), (3, start), (4, len(padding) + start)]
    assert to_multiset(scan_for_secrets(docs_df, model), "doc_id", "start") == Counter(
        expected
    )
    assert scan_for_secrets(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize("seeds", [[], [2, 7]])
def test_flags_all_candidates_when_training_data_lacks_a_class(spark, seeds):
    untrained_model = fit_secret_model(
        create_dataframe(spark, map(made_up_finding, seeds), FINDINGS_SCHEMA)
    )
    docs_df = create_dataframe(
        spark, [(1, made_up_finding(12)[1], "a")], DOCUMENTS_SCHEMA
    )
    assert to_multiset(
        scan_for_secrets(docs_df, untrained_model), "probability", "is_secret"
    ) == Counter([(1.0, True)])
