import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import struct

from tests.llm.corpora import (
    assert_preserves_input,
    to_multiset,
    create_documents,
    generate_text,
    run_sql,
)
from tiffin.llm.additive_model import AdditiveModel, BoostingConfig
from tiffin.llm.factorization import SGDConfig
from tiffin.llm.quality import fit_quality_model, score_quality
from tiffin.llm.queries import quality_scores, read_table, toxicity_scores
from tiffin.llm.toxicity import fit_toxicity_model, score_toxicity
from tiffin.llm.training import sample_labelled_documents

parametrize_classifiers = pytest.mark.parametrize(
    ("fit", "score"),
    [(fit_quality_model, score_quality), (fit_toxicity_model, score_toxicity)],
)


def create_labels(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label int")


@pytest.mark.parametrize(
    ("query", "column"), [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_recall_is_high_for_both_classes(spark, data_root, query, column):
    data_dir = str(data_root / "sf0.1")
    labels = dict(run_sql(f"SELECT doc_id, {column} FROM labels", data_dir))
    rows = query(spark, data_dir).where("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if labels.get(row.doc_id) == label
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize(
    ("query", "folds", "fold"), [(quality_scores, 3, 1), (toxicity_scores, 5, 0)]
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_folder, tmp_path, query, folds, fold
):
    labels = run_sql("SELECT doc_id, quality, toxic FROM labels", sample_folder)
    held_out_mask = [zlib.crc32(str(row[0]).encode()) % folds == fold for row in labels]
    flipped = [
        (doc_id, quality ^ flip, toxic ^ flip)
        for (doc_id, quality, toxic), flip in zip(labels, held_out_mask)
    ]
    spark.createDataFrame(flipped, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_folder}/documents.parquet")
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        query(spark, sample_folder)
    )


def test_additive_model_detects_pairwise_interaction():
    features = np.random.default_rng(0).random((5, 4_000))
    labels = ((features[1] > 0.5) ^ (features[3] > 0.5)).astype(int)

    def compute_accuracy(config: BoostingConfig) -> float:
        model = AdditiveModel.fit(
            features[:, :3_000], labels[:3_000], np.ones(3_000), config
        )
        return np.mean(
            (model.probabilities(features[:, 3_000:]) >= 0.5) == labels[3_000:]
        )

    assert compute_accuracy(BoostingConfig(pairs=1)) > 0.95
    assert compute_accuracy(BoostingConfig(pairs=0)) < 0.6


def test_factorization_machine_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic slurs: each word is toxic with one fictional group and harmless with the other.
    rng = random.Random(0)
    pairs = [
        (rng.choice(["mossy", "rusty"]), rng.choice(["elves", "bots"]))
        for _ in range(800)
    ]
    labels = [int(pair in {("mossy", "elves"), ("rusty", "bots")}) for pair in pairs]
    docs = create_documents(
        spark,
        [
            f"{word} {generate_text(seed, 20)} {group}"
            for seed, (word, group) in enumerate(pairs)
        ],
    )

    def compute_accuracy(config: SGDConfig) -> float:
        model = fit_toxicity_model(
            docs, create_labels(spark, enumerate(labels[:600])), descent=config
        )
        rows = score_toxicity(docs.where("doc_id >= 600"), model).collect()
        return np.mean([row.predicted == labels[row.doc_id] for row in rows])

    assert compute_accuracy(SGDConfig()) > 0.95
    assert compute_accuracy(SGDConfig(rank=0)) < 0.7


def test_detects_toxic_passage_at_end_of_long_clean_text(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = (
        read_table(spark, data_dir, "labels")
        .where("doc_id % 4 > 0")
        .selectExpr("doc_id", "toxic AS label")
    )
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    held_out_sql = "SELECT text, toxic FROM documents JOIN labels USING (doc_id) WHERE doc_id % 4 = 0 ORDER BY doc_id"
    clean_texts, toxic_texts = (
        [text for text, label in run_sql(held_out_sql, data_dir) if label == target]
        for target in (0, 1)
    )
    long_texts = [" ".join(clean_texts[start::40]) for start in range(40)]

    def count_flagged(texts) -> int:
        return (
            score_toxicity(create_documents(spark, texts), model)
            .where("predicted = 1")
            .count()
        )

    assert count_flagged(long_texts) <= 2
    assert count_flagged(map(" ".join, zip(long_texts, toxic_texts))) >= 32


def test_sampling_caps_size_and_preserves_minority_class(spark):
    labels = create_labels(
        spark, [(doc_id, int(doc_id < 20)) for doc_id in range(2_000)] * 2
    )
    sample = sample_labelled_documents(
        create_documents(spark, ["text"] * 2_000), labels, struct("text"), 100
    )
    assert (len(sample.labels), sample.labels.sum()) == (100, 20)
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.01)


@parametrize_classifiers
def test_handles_edge_case_rows_and_labels(spark, awkward, fit, score):
    labels = create_labels(
        spark,
        [
            (1, 0),
            (2, None),
            (None, 1),
            (4, 1),
            (5, 0),
            (5, 0),
            (6, 0),
            (6, 1),
            (3, 7),
            (99, 1),
        ],
    )
    scored_df = score(awkward, fit(awkward, labels))
    assert_preserves_input(scored_df, awkward)
    rows = scored_df.select("doc_id", "score", "predicted").collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for same_score_ids in ({1, 2}, {5}):
        assert len({row.score for row in rows if row.doc_id in same_score_ids}) == 1


@parametrize_classifiers
def test_handles_empty_input_and_single_class(spark, awkward, fit, score):
    labels = create_labels(spark, [(4, 0), (5, 0)])
    for model in (fit(awkward, labels.limit(0)), fit(awkward.limit(0), labels)):
        assert to_multiset(score(awkward, model).select("score", "predicted")) == {
            (0.5, 1): 9
        }
    model = fit(awkward, labels)
    assert to_multiset(score(awkward, model).select("predicted")) == {(0,): 9}
    assert score(awkward.limit(0), model).isEmpty()
