"""Toxicity scores from a convolutional classifier, calibrated by language.

The network (see ``text_cnn``) is trained on a bounded sample of labelled documents. It is more
confident in well-represented languages, so its logits are calibrated per language (see
``languages``). Calibration uses every labelled document: sampled ones through cross-validation, and
the rest through a histogram aggregated in Spark. A single probability threshold thus maps to a
different logit threshold per language. Both the score and the language depend only on the text.

The model has a fixed size of about 17 MB. It is broadcast, so scoring needs no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from stallbook.functions.columns import column
from stallbook.llm.batches import map_text_batches, split_text_batches
from stallbook.llm.bloom import BloomFilter
from stallbook.llm.languages import (
    Calibration,
    LogitHistogram,
    calibrate,
    fit_language_centroids,
    assign_languages,
    compute_word_profiles,
)
from stallbook.llm.rows import (
    as_long_id,
    checkpoint_table,
    unique_column_name,
    as_valid_text,
)
from stallbook.llm.text_cnn import BATCH_SIZE, TextCnn, compute_embedding_indices, train
from stallbook.llm.words import Words
from stallbook.operators.joins import lookup_join

TOXICITY_THRESHOLD = 0.3
NUM_FOLDS = 3
# Max pooling bounds the logits, so the number of histogram bins does not grow with the corpus.
LOGIT_BIN_WIDTH = 1 / 64


@dataclass(frozen=True)
class Training:
    """Size limits for the training sample, and the number of language clusters.

    At most ``max_per_label`` documents per label are sampled by hash. They are taken untruncated,
    in text hash order, up to a total of ``max_bytes``.
    """

    max_per_label: int = 2500
    max_bytes: int = 32 << 20
    languages: int = 6


class ToxicityModel(NamedTuple):
    """A fitted network and its calibration."""

    network: TextCnn
    calibration: Calibration

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        encoded_texts = compute_embedding_indices(Words(texts))
        languages = self.calibration.languages(compute_word_profiles(encoded_texts))
        return self.calibration.probabilities(
            self.network.logits(encoded_texts), languages
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: Training = Training(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose id has a 0 or 1 label in ``labels``.

    Null ids and labels are ignored, and an id or text with both labels counts as toxic. Texts are
    deduplicated to prevent leakage between training and held-out data. If there are no toxic
    examples, all scores are low.
    """
    valid_labels = labels.select(
        as_long_id(id_column), column(label_column).cast("int")
    ).toDF("id", "label")
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    texts = docs.select(
        as_long_id(id_column).alias("id"), as_valid_text(text_column).alias("text")
    )
    labels_by_id = valid_labels.groupBy("id").agg(F.max("label").alias("label"))
    valid_labels = checkpoint_table(
        labels_by_id.join(texts.select("id").distinct(), "id", "left_semi")
    )

    sample = _sample_training_data(texts, valid_labels, config)
    encoded_texts = [
        text
        for batch in _iter_text_batches(sample)
        for text in compute_embedding_indices(Words(batch))
    ]
    targets = sample["label"].to_numpy()
    profiles = compute_word_profiles(encoded_texts)
    network = train(encoded_texts, targets)
    centroids = fit_language_centroids(profiles, config.languages)
    languages = assign_languages(profiles, centroids)
    sample_hist = LogitHistogram(
        languages,
        _out_of_fold_logits(encoded_texts, targets),
        targets,
        np.ones(len(encoded_texts)),
    )

    sample_hashes = broadcast(
        docs.sparkSession.createDataFrame(sample.select(["hash"]))
    )
    holdout_texts = texts.withColumn("hash", xxhash64("text")).join(
        sample_hashes, "hash", "left_anti"
    )
    holdout_hist = _logit_histogram(holdout_texts, valid_labels, network, centroids)
    combined_hist = LogitHistogram(*map(np.concatenate, zip(sample_hist, holdout_hist)))
    return ToxicityModel(network, calibrate(centroids, combined_hist))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add or replace ``score_column`` with a 0-1 score of the full text, treating null as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(map(tuple, model)))

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        network, calibration = broadcast_model.value
        local_model = ToxicityModel(TextCnn(*network), Calibration(*calibration))
        scores = map(local_model.scores, _iter_text_batches(pa.table({"text": texts})))
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn(score_column, toxicity(as_valid_text(text_column)))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = TOXICITY_THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving the input columns."""
    score_column = unique_column_name(docs, "score")
    scored = score_toxicity(docs, model, text_column, score_column)
    return scored.filter(col(score_column) < threshold).drop(score_column)


def _sample_training_data(
    texts: DataFrame, labels: DataFrame, config: Training
) -> pa.Table:
    non_toxic, toxic = (
        labels.filter(col("label") == label)
        .orderBy(xxhash64("id"))
        .limit(config.max_per_label)
        for label in (0, 1)
    )
    sampled = texts.join(broadcast(non_toxic.union(toxic)), "id")
    deduplicated = sampled.groupBy("text").agg(F.max("label").alias("label"))
    text_bytes = octet_length("text")
    eligible = deduplicated.filter(text_bytes <= config.max_bytes).withColumn(
        "hash", xxhash64("text")
    )
    with_running_total = eligible.withColumn(
        "bytes", F.sum(text_bytes).over(Window.orderBy("hash"))
    )
    return with_running_total.filter(col("bytes") <= config.max_bytes).toArrow()


def _logit_histogram(
    texts: DataFrame, labels: DataFrame, network: TextCnn, centroids: np.ndarray
) -> LogitHistogram:
    """Count distinct labelled texts by language, logit bin and label.

    Texts are scored map-side to avoid shuffling them.
    """
    broadcast_model = texts.sparkSession.sparkContext.broadcast(
        (tuple(network), centroids)
    )

    def score_batch(batch: pa.RecordBatch) -> Iterator[list]:
        weights, local_centroids = broadcast_model.value
        encoded_texts = compute_embedding_indices(Words(batch["text"].to_pylist()))
        logit_bins = np.rint(
            TextCnn(*weights).logits(encoded_texts) / LOGIT_BIN_WIDTH
        ).astype(np.int64)
        yield [
            batch["id"],
            batch["hash"],
            assign_languages(compute_word_profiles(encoded_texts), local_centroids),
            logit_bins,
        ]

    candidates, _ = BloomFilter.of(labels, xxhash64("id")).split(texts, xxhash64("id"))
    scored = checkpoint_table(
        map_text_batches(
            candidates, score_batch, "id long, hash long, language long, step long"
        )
    )
    labelled = lookup_join(scored, labels, "id", "inner")
    group_keys = "language", "step", "label"
    deduplicated = labelled.groupBy("hash").agg(
        *(F.max(key).alias(key) for key in group_keys)
    )
    histogram = (
        deduplicated.groupBy(*group_keys)
        .count()
        .toArrow()
        .sort_by([(key, "ascending") for key in group_keys])
    )
    broadcast_model.unpersist()
    languages, logit_bins, targets, counts = (
        values.to_numpy() for values in histogram.columns
    )
    return LogitHistogram(languages, logit_bins * LOGIT_BIN_WIDTH, targets, counts)


def _iter_text_batches(texts: pa.Table) -> Iterator[list[str]]:
    return (
        batch["text"].to_pylist() for batch in split_text_batches(texts.to_batches())
    )


def _out_of_fold_logits(
    encoded_texts: list[np.ndarray], targets: np.ndarray
) -> np.ndarray:
    """Return each example's logit from a network trained on the other stratified folds."""
    logits = np.zeros(len(encoded_texts))
    label_order = np.argsort(targets, kind="stable")
    for fold in range(NUM_FOLDS):
        holdout_indices = label_order[fold::NUM_FOLDS]
        train_indices = np.setdiff1d(label_order, holdout_indices)
        network = train(
            [encoded_texts[k] for k in train_indices], targets[train_indices]
        )
        for start in range(0, len(holdout_indices), BATCH_SIZE):
            batch_indices = holdout_indices[start : start + BATCH_SIZE]
            logits[batch_indices] = network.logits(
                [encoded_texts[k] for k in batch_indices]
            )
    return logits
