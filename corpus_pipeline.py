"""Pipeline that turns raw documents into training shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory containing
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last returns rows from its input
unmodified, including any extra columns. An empty input produces an empty output.

Usage: ``spark-submit --py-files tiffin.zip corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.language import fit_language_model, filter_by_language_score
from tiffin.llm.mixing import assign_cyclic_weights, plan_mix
from tiffin.llm.near_duplicates import drop_near_duplicates
from tiffin.llm.queries import read_table
from tiffin.llm.sharding import assign_shards, write_shards
from tiffin.session import build_session
from tiffin.storage.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in ``lang``.

    Filtering uses the model's score, so a null or incorrect ``lang`` label does not itself drop a row.
    """
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per near-duplicate group (five-word shingle similarity >= 80%)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap and leave the rest unmodified."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to cyclic weights of 1, 2, 3 (null source last), targeting the same total size.

    Each row is emitted zero to three times and keeps its id.
    """
    return plan_mix(docs, assign_cyclic_weights(docs)).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard``, ``shard_depth`` and ``n_bytes``, then repartition by shard."""
    return assign_shards(docs).repartition("shard")


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    return materialize(_build_last_stage(spark, sf_dir), "shards")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one Parquet file per shard"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    args = parser.parse_args(argv)
    write_shards(_build_last_stage(build_session(args.master), args.input), args.output)


def _build_last_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the upstream stages and return the last stage's DataFrame without writing it."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    main()
