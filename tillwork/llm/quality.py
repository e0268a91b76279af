"""Quality classifier built on pooled random-indexing vectors and a small calibrated network."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.batches import Batches, map_batches, map_texts, values
from tillwork.llm.frames import store, utf8_bytes
from tillwork.llm.network import MLPClassifier, fit_network
from tillwork.llm.word_vectors import (
    FEATURES,
    context_vectors,
    pool_features,
    shrink_features,
)

MAX_EXAMPLES = 20_000


def _add_features(contexts: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        pooled = pool_features(values(batch["text"]), contexts.value)
        features = pa.array(list(pooled), pa.list_(pa.float32()))
        yield batch.drop_columns("text").append_column("features", features)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model: broadcast word vectors (always 8 MiB), feature medians and the network."""

    contexts: Broadcast
    typical: np.ndarray
    network: MLPClassifier

    def score(self, text: Column) -> Column:
        """Return the predicted probability that each text has label 1.

        The score depends only on the full text, so duplicate rows get the same score. Null, empty
        and blank texts score 0.
        """

        def predict_batch(texts: Iterator[bytes]) -> pa.Array:
            features = pool_features(texts, self.contexts.value)
            scores = self.network.probabilities(shrink_features(features, self.typical))
            return pa.array(scores * features.any(axis=1))

        return map_texts(text, predict_batch, "double")

    def accepted(
        self, docs_df: DataFrame, threshold: float, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, with all columns unchanged."""
        return docs_df.filter(self.score(F.col(text_col)) >= threshold)


def fit_quality_classifier(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> QualityClassifier:
    """Fit word vectors on all of ``docs_df`` and train the network on the labelled documents.

    At most ``max_examples`` labelled documents are sampled, using a seeded hash of their id.
    Labels other than 0 and 1, null ids and ids with no matching document are ignored; conflicting
    labels for an id resolve to 0. If only one class remains, it is predicted for every text that
    has words. If no examples remain, as with empty tables, those texts get label 1. Other columns
    are ignored.
    """
    texts_df = docs_df.select(
        F.col(id_col).alias("id"), utf8_bytes(text_col).alias("text")
    )
    contexts = docs_df.sparkSession.sparkContext.broadcast(context_vectors(texts_df))
    sample_key = F.xxhash64(F.lit(seed), "id")
    sampled_labels_df = store(
        labels_df.filter(F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(label_col).cast("int").alias("label"))
        .join(texts_df, "id", "left_semi")
        .orderBy(sample_key, "id")
        .limit(max_examples),
        "examples",
    )
    labelled_df = texts_df.join(F.broadcast(sampled_labels_df), "id").select(
        F.xxhash64(sample_key, "text").alias("draw"), "label", "text"
    )
    schema = "draw long, label int, features array<float>"
    features_df = map_batches(labelled_df, partial(_add_features, contexts), schema)
    # Document ids may not be unique, so apply the limit again after the join.
    examples = features_df.orderBy("draw").limit(max_examples).toArrow()
    features = pc.list_flatten(examples["features"]).to_numpy().reshape(-1, FEATURES)
    medians = np.median(features, axis=0) if len(features) else np.zeros(FEATURES)
    network = fit_network(
        shrink_features(features, medians), examples["label"].to_numpy(), seed=seed
    )
    return QualityClassifier(contexts, medians, network)
