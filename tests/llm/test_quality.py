import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from holdfast.llm import quality
from holdfast.llm.batches import matrix_to_lists
from holdfast.llm.quality import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    text_statistics,
)
from holdfast.llm.queries import quality_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    table,
)
from tests.support import pairwise_auc

LABELS_SCHEMA = {"doc_id": pa.int64(), "quality": pa.int32()}


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_statistics_match_known_values_regardless_of_batch():
    text = "Go go go! 42#\nsame line.\nsame line."
    (statistics,) = quality.compute_statistics(pa.array([text]))
    ratios = dict(zip(STATISTICS, statistics**2))
    byte_counts = {
        "capitals": 1,
        "digits": 2,
        "stops": 2,
        "exclamations": 1,
        "symbols": 1,
    }
    byte_counts |= {"line_breaks": 3, "repeated_line_bytes": 10}
    word_counts = {
        "short_words": 4,
        "distinct_words": 6,
        "commonest_word": 1,
        "doubled_words": 0,
    }
    assert {name: ratios[name] * 36 for name in byte_counts} == pytest.approx(
        byte_counts
    )
    assert {name: ratios[name] * 8 for name in word_counts} == pytest.approx(
        word_counts
    )
    assert (
        quality.compute_statistics(pa.array(["same line.\nGo", "", text, "line."]))[2]
        == statistics
    ).all()


def test_fourier_features_approximate_gaussian_plus_linear_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 4))
    features = FourierFeatures(np.zeros(4), np.full(4, 2), rng.normal(size=(4, 4000)))(
        points
    )
    kernel = (
        np.exp(-((points[:, None] - points) ** 2).sum(2) / 8) + points @ points.T / 4
    )
    assert np.abs(features @ features.T - kernel).max() < 0.06


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 9, 25)
    totals = rng.binomial(weights, np.linspace(0.1, 0.9, 25))
    expected = [
        max(
            min(
                totals[start:end].sum() / weights[start:end].sum()
                for end in range(i + 1, 26)
            )
            for start in range(i + 1)
        )
        for i in range(25)
    ]
    assert quality.isotonic_regression(totals, weights) == pytest.approx(expected)


def test_distributed_ridge_fit_satisfies_global_normal_equations(spark):
    points = np.random.default_rng(2).normal(size=(200, len(STATISTICS)))
    targets = (np.abs(points[:, 0]) < 1).astype(int)
    statistics_table = pa.table(
        {"doc_id": range(200), "statistics": matrix_to_lists(points)}
    )
    statistics_df = spark.createDataFrame(statistics_table)
    labels_df = make_df(spark, LABELS_SCHEMA, enumerate(targets.tolist()))
    ridge = fit_quality_model(
        statistics_df.repartition(5), labels_df, frequencies=16, penalty=0.3
    ).ridge
    features = ridge.features(points)
    assert features.T @ (targets - ridge(points)) == pytest.approx(0.3 * ridge.weights)


def test_held_out_documents_are_ranked_and_calibrated(spark, data):
    rows = {row.doc_id: row for row in quality_scores(spark, data).collect()}
    assert sorted(rows) == sorted(doc["doc_id"] for doc in table(data, "documents"))
    for row in rows.values():
        assert row.held_out == held_out(row.doc_id) and 0 <= row.score <= 1
        assert row.predicted == (row.score >= 0.3)
    held_out_labels = [
        label for label in table(data, "labels") if held_out(label["doc_id"])
    ]
    targets = np.array([label["quality"] for label in held_out_labels])
    scores = np.array([rows[label["doc_id"]].score for label in held_out_labels])
    assert (
        pairwise_auc(targets, scores) > 0.97 and ((scores - targets) ** 2).mean() < 0.03
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    flipped_labels = [
        label | {"quality": label["quality"] ^ held_out(label["doc_id"])}
        for label in table(small_data, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small_data}/documents.parquet")
    scores_before, scores_after = (
        {row.doc_id: row.score for row in quality_scores(spark, data_dir).collect()}
        for data_dir in (small_data, str(tmp_path))
    )
    assert scores_after == pytest.approx(scores_before, abs=1e-6)


def test_handles_edge_case_texts_and_labels(spark):
    good_texts = [generate_text(80, seed) for seed in range(12)]
    spam_texts = [f"BUY{n}!! " * 80 for n in range(12)]
    docs_df = make_documents_df(
        spark,
        [*good_texts, *spam_texts, *EDGE_CASE_TEXTS, good_texts[0]],
        [*range(31), None],
    )
    labels = [(doc_id, int(doc_id < 12)) for doc_id in range(1, 23)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
    ]
    model = fit_quality_model(
        text_statistics(docs_df), make_df(spark, LABELS_SCHEMA, labels)
    )
    scored_df = model.score_texts(docs_df, docs_df.columns)
    assert sorted(scored_df.columns) == sorted(docs_df.columns)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert len(scores) == 32 and all(0 <= score <= 1 for score in scores.values())
    assert (
        scores[0] == scores[None] > 0.7
        and scores[23] < 0.3
        and scores[24] == scores[25]
    )
    assert model.score_texts(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    "marks, wanted", [([], 0.5), ([(0, 1)], 1), ([(0, 0), (3, 0)], 0)]
)
def test_insufficient_labels_give_constant_score(spark, marks, wanted):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(
        text_statistics(docs_df), make_df(spark, LABELS_SCHEMA, marks)
    )
    assert {row.score for row in model.score_texts(docs_df).collect()} == {wanted}
