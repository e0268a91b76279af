"""Test word vectors, the neural network and held-out accuracy. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, documents, random_text
from tests.support import as_multiset, make_df
from tillwork.llm import queries, word_vectors
from tillwork.llm.network import fit_network, fit_temperature
from tillwork.llm.quality import fit_quality_classifier
from tillwork.llm.recipe import is_held_out, read_corpus_table
from tillwork.llm.word_vectors import DIMENSIONS, context_vectors, pool_features
from tillwork.llm.words import concat_texts, word_hashes, word_spans


def test_word_spans_match_bytes_split_and_distinct_words_hash_uniquely():
    rng = Random(0)
    fragments = [
        b"a",
        b"\x00",
        "é".encode(),
        b"12345678",
        b"87654321",
        b" ",
        b"\n",
        b"\x0b",
        b"\x1c",
    ]
    texts = [b"".join(rng.choices(fragments, k=i % 30)) for i in range(900)]
    data, _ = concat_texts(texts)
    spans = word_spans(data)
    words = [data[start:end].tobytes() for start, end in zip(*spans)]
    assert words == [word for text in texts for word in text.split()]
    hashes = word_hashes(data, *spans).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_words_with_same_context_get_same_vector(monkeypatch):
    texts = [
        (b"the cat sleeps",),
        (b"the dog sleeps",),
        (b"sleeps owl the",),
        (b"lonely",),
        (b"",),
    ]
    contexts = context_vectors(make_df("text binary", texts).repartition(3))
    cat, dog, owl, lonely = pool_features(
        [b"cat", b"dog", b"owl", b"lonely"], contexts
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and cat @ owl < 0.7 and not lonely.any()

    text = b"the cat sleeps, THE dog dog sleeps!"
    single_batch_features = pool_features([text], contexts)
    monkeypatch.setattr(word_vectors, "_WORDS_AT_ONCE", 2)
    assert pool_features([text], contexts) == pytest.approx(
        single_batch_features, abs=1e-3
    )


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_network(points[:1000], labels[:1000])
    assert ((network.probabilities(points[1000:]) > 0.5) == labels[1000:]).mean() > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    true_logits = rng.normal(scale=2, size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-true_logits))).astype(float)
    assert fit_temperature(3 * true_logits, labels) == pytest.approx(3, rel=0.07)


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, shop_dir, tmp_path
):
    scores = queries.quality_classifier(spark, shop_dir).toPandas()
    docs, labels_df = (
        read_corpus_table(spark, shop_dir, name) for name in ("documents", "labels")
    )
    held_out = scores[scores.held_out].merge(labels_df.toPandas())
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9

    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs.drop("lang", "source").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_scores = dict(
        queries.quality_classifier(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert retrained_scores == pytest.approx(dict(zip(scores.doc_id, scores.score)))


def test_handles_edge_case_documents_and_labels():
    rng = Random(7)
    high_quality = [(i, random_text(rng, 60)) for i in range(60)]
    low_quality = [
        (100 + i, random_text(rng, 60).replace(" ", "### ")) for i in range(30)
    ]
    edge_cases = [
        (200, random_text(rng, 120_000)),
        (None, high_quality[1][1]),
        high_quality[2],
    ]
    labels = [(i, 1) for i in range(50)] + [(100 + i, 0) for i in range(20)]
    labels += [(0, 1), (100, 1), (55, None), (56, 7), (None, 0), (999, 0)]
    docs = documents(
        [*high_quality, *low_quality, *edge_cases, (201, None), (202, ""), (203, " \n")]
    )
    classifier = fit_quality_classifier(
        docs, make_df("doc_id long, quality int", labels), max_examples=60
    )
    assert as_multiset(classifier.accepted(docs, 0.5)) == as_multiset(
        (*row, *CONFLICTING_COLUMNS) for row in high_quality + edge_cases
    )


@pytest.mark.parametrize("labels, chance", [([], 1), ([1, 1], 1), ([0], 0)])
def test_single_class_or_empty_labels_give_constant_probability(labels, chance):
    network = fit_network(np.ones((len(labels), 3)), np.array(labels))
    assert network.probabilities(np.eye(3)).tolist() == [chance] * 3
