from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import to_multiset, create_documents, generate_text
from tiffin.storage.scratch import materialize

BENCHMARK_ITEM = generate_text(999, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    create_documents(spark, [BENCHMARK_ITEM]).withColumnRenamed(
        "doc_id", "item_id"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def collect_ids_per_stage(spark, docs, data_dir) -> list[Counter]:
    ids_per_stage, input_columns = [], docs.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, data_dir))
        ids_per_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    return ids_per_stage


def test_each_stage_outputs_expected_documents(spark, folder):
    texts = [generate_text(seed, 100) for seed in range(60)]
    texts += [
        "123 456",
        texts[0],
        f"{texts[1]} edited",
        f"{generate_text(70, 100)} {BENCHMARK_ITEM}",
    ]
    docs = create_documents(
        spark, texts, lang=["en"] * 64, source=["a"] * 40 + ["b"] * 24
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    identified, deduplicated, decontaminated, mixed, sharded = collect_ids_per_stage(
        spark, docs, folder
    )
    assert set(range(64)) - set(identified) == {60}
    assert set(identified - deduplicated) == {61, 62}
    assert set(deduplicated - decontaminated) == {63}
    assert [count for doc_id, count in sorted(mixed.items())] == [1] * 20 + [2] * 20
    assert (
        sharded
        == mixed
        == Counter(row.doc_id for row in corpus_pipeline.run(spark, folder).collect())
    )


def test_job_writes_shards(spark, folder):
    docs = create_documents(
        spark,
        [generate_text(seed, 20) for seed in range(5)],
        lang=["en"] * 5,
        source=["a"] * 5,
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    corpus_pipeline.main([folder, f"{folder}/shards"])
    assert to_multiset(
        spark.read.parquet(f"{folder}/shards/shard=s").select(*docs.columns)
    ) == to_multiset(docs)


def test_handles_edge_case_rows(spark, awkward, folder):
    identified, deduplicated, decontaminated, mixed, sharded = collect_ids_per_stage(
        spark, awkward, folder
    )
    assert identified == {4: 1, 5: 2, 6: 2, None: 1}
    assert deduplicated == decontaminated == {4: 1, 5: 1, 6: 1}
    assert sharded == mixed == {5: 3, 6: 3}


def test_handles_empty_input(spark, awkward, folder):
    assert collect_ids_per_stage(spark, awkward.limit(0), folder) == [Counter()] * 5
