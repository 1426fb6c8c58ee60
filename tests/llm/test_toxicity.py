"""Tests for the recurrent network and toxicity scoring. The toxic terms here are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from epilake.llm.network_training import TrainingConfig, fit_network
from epilake.llm.queries import toxicity_scores
from epilake.llm.text_network import (
    Architecture,
    TextNetwork,
    split_into_windows,
    init_weights,
)
from epilake.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    read_stored_rows,
    write_documents,
    write_table,
)
from tests.support import assert_rows, create_df

TINY_ARCHITECTURE = Architecture(
    window_words=4, overlap_words=2, hash_bits=3, vector_size=2, state_size=2
)
LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def example(number):
    toxic_terms = f"zyx{generate_text(number, 1)} zyxwit" if number % 4 == 0 else ""
    return f"{generate_text(number, 5 + number % 60)} {toxic_terms} {generate_text(-number, number % 7)}"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def network():
    texts = pa.array([example(number) for number in range(400)])
    return fit_network(texts, (np.arange(400) % 4 == 0).astype(int))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: values.shape
        for name, values in init_weights(TINY_ARCHITECTURE, rng).items()
    }
    model = TextNetwork(
        TINY_ARCHITECTURE,
        {name: rng.normal(0, 0.4, shape) for name, shape in shapes.items()},
    )
    texts = pa.array(["a bb ccc a dd ee ff", "", "été x"])
    labels = np.array([1, 0, 0])

    def compute_loss():
        return -np.log(np.abs(1 - labels - model.score(texts))).mean()

    gradients = model.loss_gradients(
        split_into_windows(texts, TINY_ARCHITECTURE), labels
    )
    for name, values in model.weights.items():
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert gradients[name][index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-5
            ), name


def test_overlapping_windows_count_every_word_once():
    for size in range(12):
        windows = split_into_windows(
            pa.array([" ".join(f"w{n}" for n in range(size))]), TINY_ARCHITECTURE
        )
        word_weights = np.bincount(
            windows.codes.ravel(), windows.shares.ravel(), size + 1
        )
        assert word_weights.tolist() == [1] * size + [0]


def test_character_features_generalize_to_unseen_words(network):
    clean_score, toxic_score = network.score(
        pa.array([generate_text(999, 20), f"{generate_text(999, 20)} ZYXOID zyxus"])
    )
    assert clean_score < 0.5 < toxic_score


def test_detects_toxic_passage_at_end_of_long_text(network):
    text = generate_text(1000, 30_000)
    clean_score, toxic_score = network.score(
        pa.array([text, f"{text} {' '.join(map(example, range(40)))}"])
    )
    assert clean_score < 0.5 < toxic_score


def test_toxic_passage_is_not_diluted_by_surrounding_text(network):
    # The lengths are multiples of the stride, so the passage always fills the same window.
    passage = f"{generate_text(999, 23)} zyxoid zyxwit {generate_text(998, 23)}"
    padding_texts = [generate_text(1000, length) for length in (0, 200, 2_000, 400_000)]
    scores = network.score(
        pa.array([f"{text} {passage} {text}" for text in padding_texts])
    )
    odds = scores / (1 - scores)
    assert odds[0] > 1 and odds.min() >= 0.99 * odds[0]
    assert network.score(pa.array(padding_texts)).max() < 0.5


def test_model_learns_from_long_texts(spark):
    rows = [
        (number, f"{generate_text(2_000 + number, 800)} {example(number)}")
        for number in range(80)
    ]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(n, int(n % 4 == 0)) for n, _ in rows]
    )
    model = train_toxicity(create_documents_df(spark, rows), labels_df)
    clean_score, toxic_score = model.score(
        pa.array([f"{generate_text(999, 800)} {example(n)}" for n in (101, 100)])
    )
    assert clean_score < 0.5 < toxic_score


def test_batch_scores_match_individual_scores(network):
    texts = [example(number) for number in range(6)] + [""]
    individual_scores = [network.score(pa.array([text]))[0] for text in texts]
    assert network.score(pa.array(texts)) == pytest.approx(individual_scores, abs=1e-5)


def test_filter_distinguishes_rows_with_duplicate_ids(spark, network):
    clean_rows = [(1, example(1)), (None, example(2)), (3, None), (4, ""), (4, "")]
    docs_df = create_documents_df(
        spark, [*clean_rows, (1, example(4)), (None, example(8))]
    )
    assert_rows(drop_toxic(docs_df, network), clean_rows)


def test_precision_and_recall_on_held_out_documents(spark, large_archive):
    labels = dict(read_stored_rows(large_archive, "labels", *LABELS_SCHEMA))
    scored_rows = toxicity_scores(spark, large_archive).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in scored_rows)
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    predicted, actual = np.array(
        [(row.predicted, labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert actual[predicted == 1].mean() > 0.95
    assert predicted[actual == 1].mean() > 0.88


def test_training_ignores_held_out_duplicate_and_null_labels(spark, tmp_path):
    rows = [(number, example(number)) for number in range(80)] + EDGE_CASE_ROWS
    true_labels = [(number, int(number % 4 == 0)) for number in range(80)]
    flipped_labels = [
        (number, toxic ^ is_held_out(number)) for number, toxic in true_labels
    ]
    results = []
    for name, labels in {
        "a": true_labels,
        "b": flipped_labels * 2 + [(None, 1), (9002, None)],
    }.items():
        write_table(tmp_path / name, "labels", LABELS_SCHEMA, labels)
        scored_df = toxicity_scores(spark, write_documents(tmp_path / name, rows))
        results.append(sorted(row.score for row in scored_df.collect()))
    assert results[0] == results[1]
    assert len(results[0]) == len(rows) and all(0 <= score <= 1 for score in results[0])


def test_empty_tables(spark):
    empty_docs_df = create_documents_df(spark, [])
    empty_labels_df = create_df(spark, "doc_id long, toxic int", [])
    untrained_model = train_toxicity(
        empty_docs_df, empty_labels_df, schedule=TrainingConfig(steps=1)
    )
    assert score_toxicity(empty_docs_df, untrained_model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, example(4))]), untrained_model)
        .first()
        .score
        < 0.05
    )
