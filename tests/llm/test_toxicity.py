"""Test the toxicity classifier. The toxic terms in these tests are synthetic nonsense words."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stallbook.llm import text_cnn, toxicity
from stallbook.llm.languages import (
    LogitHistogram,
    calibrate,
    fit_language_centroids,
    assign_languages,
    compute_word_profiles,
)
from stallbook.llm.queries import read_table, toxicity_scores
from stallbook.llm.toxicity import (
    TOXICITY_THRESHOLD,
    Training,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from stallbook.llm.words import Words
from tests.llm.corpus import (
    create_documents_df,
    collect_documents,
    edge_case_documents,
    random_text,
    table,
)
from tests.support import assert_same_rows, collect_rows


def toxic_text(seed: int) -> str:
    return " ".join(f"{word} grawlix{word}" for word in random_text(seed, 3).split())


def labels(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def get_embedding_rows(texts: list[str]) -> list[np.ndarray]:
    return text_cnn.compute_embedding_indices(Words(texts))


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        (n, f"{random_text(n, 40)} {toxic_text(n) if n % 5 == 0 else ''}")
        for n in range(200)
    ]
    valid_labels = [(n, int(n % 5 == 0)) for n in range(200)]
    edge_case_labels = [
        (0, 1),
        (1, None),
        (None, 1),
        (901, 0),
        (906, 0),
        (907, 0),
        (5000, 1),
        (2, 7),
    ]
    return fit_toxicity(
        create_documents_df(spark, docs + edge_case_documents()),
        labels(spark, valid_labels + edge_case_labels),
    )


def test_held_out_f1_is_high_for_every_language(spark, large_sample):
    scored_df = toxicity_scores(spark, large_sample).filter("held_out")
    for table_name in ("labels", "documents"):
        scored_df = scored_df.join(
            read_table(spark, large_sample, table_name), "doc_id"
        )
    f1 = (
        2
        * F.sum(col("predicted") * col("toxic"))
        / F.sum(col("predicted") + col("toxic"))
    )
    f1_by_language = dict(scored_df.groupBy("lang").agg(f1).collect())
    assert len(f1_by_language) > 1 and min(f1_by_language.values()) > 0.85


def test_detects_unseen_toxic_text_even_at_end_of_long_document(spark, model):
    clean_docs = [(1, random_text(301, 50)), *edge_case_documents()]
    toxic_docs = [
        (2, toxic_text(302).upper()),
        (None, f"{random_text(303, 60_000)} {toxic_text(303)}"),
    ]
    assert_same_rows(
        collect_documents(
            drop_toxic(create_documents_df(spark, clean_docs + toxic_docs), model)
        ),
        clean_docs,
    )


def test_score_depends_only_on_text(spark, model):
    rows = [(1, toxic_text(1)), *edge_case_documents()]
    for text, score in collect_rows(
        score_toxicity(create_documents_df(spark, rows), model), "text", "score"
    ):
        assert 0 <= score <= 1 and score == pytest.approx(
            model.scores([text or ""])[0], abs=1e-6
        )


def test_model_fitted_without_labels_rejects_nothing(spark):
    untrained_model = fit_toxicity(create_documents_df(spark, []), labels(spark, []))
    assert untrained_model.scores(["", toxic_text(1)]).max() < TOXICITY_THRESHOLD
    assert score_toxicity(create_documents_df(spark, []), untrained_model).isEmpty()


@pytest.mark.parametrize(
    "training", [Training(max_per_label=10), Training(max_bytes=4000)]
)
def test_calibration_counts_each_labelled_text_once(spark, monkeypatch, training):
    docs = [
        (n, f"{random_text(n, 40)} {toxic_text(n) if n % 5 == 0 else ''}")
        for n in range(200)
    ]
    duplicates = [(1000 + n, text) for n, text in docs[:50]] + docs[:50]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in docs[:150] + duplicates]
    histograms = []

    def spy_calibrate(centroids, histogram):
        histograms.append(histogram)
        return calibrate(centroids, histogram)

    monkeypatch.setattr(toxicity, "calibrate", spy_calibrate)
    fit_toxicity(
        create_documents_df(spark, docs + duplicates + edge_case_documents()),
        labels(spark, label_rows),
        training,
    )
    assert np.bincount(histograms[0].labels, histograms[0].counts).tolist() == [120, 30]


def test_gradients_match_finite_differences():
    inputs = get_embedding_rows([random_text(n, 9) for n in range(4)])
    targets = np.array([0, 1, 1, 0])
    rng = np.random.default_rng(1)
    initial_network = text_cnn.train([], targets[:0])
    network = text_cnn.TextCnn(
        *(rng.normal(0, 0.3, weights.shape) for weights in initial_network)
    )
    network.filters[initial_network.filters == 0] = 0

    def compute_loss() -> float:
        logits = network.logits(inputs)
        return (np.logaddexp(0, logits) - targets * logits).sum()

    embedding_indices, (word_grads, *layer_grads) = network.gradients(inputs, targets)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, embedding_indices, word_grads[..., None, :])
    for weights, grad in zip(network, [embedding_grads, *layer_grads]):
        max_index = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-6
        assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
            grad[max_index], rel=1e-3
        )


def test_language_with_lower_logits_gets_lower_threshold():
    stopwords = ["the of and " * 9, "der die und " * 9]
    targets = np.arange(400) // 2 % 2
    profiles = compute_word_profiles(
        get_embedding_rows([stopwords[n % 2] + random_text(n, 20) for n in range(400)])
    )
    logits = 4.0 * targets - 5 * (np.arange(400) % 2)
    centroids = fit_language_centroids(profiles, clusters=2)
    languages = assign_languages(profiles, centroids)
    calibration = calibrate(
        centroids, LogitHistogram(languages, logits, targets, np.ones(400))
    )
    english_threshold, german_threshold = calibration.thresholds(TOXICITY_THRESHOLD)[
        languages[:2]
    ]
    assert 0 < english_threshold < 4 and -5 < german_threshold < -1
    assert np.array_equal(
        calibration.probabilities(logits, languages) >= TOXICITY_THRESHOLD, targets == 1
    )
