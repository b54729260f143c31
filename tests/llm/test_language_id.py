import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from curbstar.llm import queries
from curbstar.llm.gru import PADDING, BiGRU
from curbstar.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    documents,
    prose,
    sample_folder,
    sample_rows,
    with_clashing_columns,
)
from tests.support import to_multiset, create_dataframe

LABELLED_SCHEMA = "text string, lang string"
FAST_TRAINING = TrainingConfig(steps=60, texts_per_language=10)


def shifted(seed, count):
    """Generate text in a second synthetic language by shifting `prose` output to Greek code points."""
    return "".join(
        chr(ord(char) + 0x350) if char != " " else " " for char in prose(seed, count)
    )


TWO_LANGUAGES = [
    (generate_text(seed, 60), lang)
    for seed in range(20)
    for generate_text, lang in ((prose, "aa"), (shifted, "bb"))
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "cc"), ("123", "cc"), ("unlabelled", None)]
    return fit_language_model(
        create_dataframe(spark, TWO_LANGUAGES + invalid_rows, LABELLED_SCHEMA),
        FAST_TRAINING,
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = BiGRU.untrained(3, 2, rng, np.float64)
    windows = rng.choice([1, 2, 3, PADDING], (6, 4))
    labels = np.array([0, 1, 1, 0])
    _, gradient = network.loss_and_gradient(windows, labels)
    for name in BiGRU._fields:
        step = 1e-6 * rng.standard_normal(getattr(network, name).shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        central_diff = (
            network_plus.loss_and_gradient(windows, labels)[0]
            - network_minus.loss_and_gradient(windows, labels)[0]
        ) / 2
        assert central_diff == pytest.approx(
            (getattr(gradient, name) * step).sum(), rel=1e-4
        )


def test_bigru_uses_left_and_right_context():
    network = BiGRU.untrained(4, 2, np.random.default_rng(0))
    middle_probs = network.probabilities(np.array([[1, 9, 1], [2, 2, 2], [3, 3, 9]]))[
        1, 0
    ]
    assert len(set(middle_probs)) == 3


def test_identifies_language_of_held_out_sample_documents(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in sample_rows("documents")}
    rows = queries.document_languages(spark, sample_folder()).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_every_byte_is_labelled(model):
    text = prose(50, 40)[:128] + shifted(51, 40)
    ((_, probabilities),) = model.label_bytes(pa.array([text]))
    assert probabilities.sum() == pytest.approx(len(text.encode()))
    assert probabilities.sum(axis=0).argmax(axis=0).tolist()[:4] == [0, 0, 1, 1]


def test_training_is_invariant_to_row_order_and_duplicates(spark, model):
    retrained_model = fit_language_model(
        create_dataframe(
            spark, TWO_LANGUAGES[::-1] + TWO_LANGUAGES[:1] * 100, LABELLED_SCHEMA
        ).repartition(5),
        FAST_TRAINING,
    )
    assert retrained_model.languages == model.languages == ["aa", "bb"]
    assert all(map(np.array_equal, retrained_model.network, model.network))


def test_identify_languages_handles_edge_cases_and_uses_full_text(spark, model):
    mostly_greek_text = f"{prose(1, 10_000)} {shifted(2, 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 €!"),
        (None, prose(4, 9)),
        (None, prose(4, 9)),
        (5, mostly_greek_text),
    ]
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "score", lit("stale")
    )
    result_df = identify_languages(docs_df, model)
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    assert to_multiset(
        result_df.select("doc_id", "lang_pred", F.round("score"))
    ) == Counter(
        [
            (1, "und", 0),
            (2, "und", 0),
            (3, "und", 0),
            (None, "aa", 1),
            (None, "aa", 1),
            (5, "bb", 1),
        ]
    )
    assert identify_languages(docs_df.limit(0), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("only one", "aa")], ("aa", 1))]
)
def test_fewer_than_two_languages_need_no_training(spark, rows, expected):
    predictions_df = identify_languages(
        documents(spark, [(1, "word")]),
        fit_language_model(create_dataframe(spark, rows, LABELLED_SCHEMA)),
    )
    assert to_multiset(predictions_df, "lang_pred", "score") == Counter([expected])
