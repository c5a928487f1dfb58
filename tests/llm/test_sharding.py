from tests.llm.corpora import (
    assert_preserves_input,
    to_multiset,
    collect_by_id,
    create_documents,
)
from tiffin.llm.queries import document_shards
from tiffin.llm.sharding import assign_shards, build_shard_manifest, write_shards


def reference_shards(rows: list, max_bytes: int, prefix: str = "") -> dict[int, str]:
    if len(rows) <= 1 or sum(row.n_bytes for row in rows) <= max_bytes:
        return {row.doc_id: f"s{prefix}" for row in rows}
    rows_by_bit = {
        bit: [row for row in rows if f"{row.hashed % 2**64:064b}"[len(prefix)] == bit]
        for bit in "01"
    }
    return reference_shards(
        rows_by_bit["0"], max_bytes, prefix + "0"
    ) | reference_shards(rows_by_bit["1"], max_bytes, prefix + "1")


def test_splits_only_oversized_buckets_to_any_depth(spark):
    texts = ["é" * (300 if i % 3 == 0 else i % 40) for i in range(900)] + ["x" * 5_000]
    rows = (
        assign_shards(create_documents(spark, texts), 1_000)
        .selectExpr("*", "xxhash64(doc_id, text) AS hashed")
        .collect()
    )
    assert {row.doc_id: row.shard for row in rows} == reference_shards(rows, 1_000)
    assert max(row.shard_depth for row in rows) > 12


def test_corpus_at_size_limit_fits_in_one_shard(spark):
    assert to_multiset(
        build_shard_manifest(
            assign_shards(create_documents(spark, ["12345"] * 20), 100)
        )
    ) == to_multiset([("s", 0, 20, 100)])


def test_adding_documents_only_splits_existing_shards(spark):
    docs_df = create_documents(spark, [f"document {i}" for i in range(600)])
    before = collect_by_id(assign_shards(docs_df.where("doc_id < 500"), 450))
    after = collect_by_id(assign_shards(docs_df, 450))
    assert all(
        after[doc_id].shard.startswith(row.shard) for doc_id, row in before.items()
    )
    assert any(after[doc_id].shard == row.shard for doc_id, row in before.items())


def test_duplicate_rows_over_size_limit_use_overflow_shards(spark):
    docs_df = create_documents(
        spark, ["ten bytes."] * 300, [7] * 105 + list(range(100, 295))
    )
    manifest = build_shard_manifest(assign_shards(docs_df, 100)).collect()
    assert max(row.n_bytes for row in manifest) <= 100
    assert sum(row.n_docs for row in manifest) == 300
    assert sorted(
        int(row.shard.split("-")[1]) for row in manifest if "-" in row.shard
    ) == list(range(11))


def test_write_shards_round_trips_with_one_file_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents(spark, [f"document {i}" for i in range(200)]), 600
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "shards")).select(*sharded_df.columns)
    ) == to_multiset(sharded_df)
    assert (
        len(list(tmp_path.glob("shards/*/*.parquet")))
        == build_shard_manifest(sharded_df).count()
    )


def test_query_assigns_shard_to_every_document(spark, sample_folder):
    assigned_df = (
        document_shards(spark, sample_folder)
        .where("shard IS NOT NULL")
        .select("doc_id")
    )
    assert to_multiset(assigned_df) == to_multiset(
        spark.read.parquet(f"{sample_folder}/documents.parquet").select("doc_id")
    )


def test_handles_edge_cases_and_empty_input(awkward):
    sharded_df = assign_shards(awkward, 600)
    assert_preserves_input(sharded_df, awkward)
    assert all(
        row.n_bytes <= 600 or row.n_docs == 1
        for row in build_shard_manifest(sharded_df).collect()
    )
    assert to_multiset(sharded_df.where("doc_id < 3").select("n_bytes")) == {(0,): 2}
    assert assign_shards(awkward.limit(0)).isEmpty()
