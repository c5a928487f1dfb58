"""Predefined queries over the corpus operators. Each takes a Spark session and an input directory.

The directory contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``), ``benchmark.parquet``
(``item_id``, ``text``) and ``labels.parquet`` (``doc_id``, ``quality``, ``toxic``). Every query returns one
row per document. Supervised queries exclude one fold from training and flag it as ``held_out``, so that it
can be used to evaluate accuracy.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, regexp_replace, sha2, trim

from tiffin.llm.decontamination import mark_contamination
from tiffin.llm.language import fit_language_model, identify_languages
from tiffin.llm.licenses import fit_license_model, scan_licenses
from tiffin.llm.mixing import assign_cyclic_weights, plan_mix
from tiffin.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from tiffin.llm.quality import fit_quality_model, score_quality
from tiffin.llm.repetition import evaluate_repetition
from tiffin.llm.sharding import assign_shards
from tiffin.llm.substrings import remove_repeated_passages
from tiffin.llm.toxicity import fit_toxicity_model, score_toxicity


def read_table(spark: SparkSession, input_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, along with a digest of the matching item ids."""
    contamination = mark_contamination(
        _read_texts(spark, input_dir), read_table(spark, input_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, training on the language tags of two thirds of the documents."""
    docs = read_table(spark, input_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect the license families whose notices appear in each document."""
    docs = _read_texts(spark, input_dir)
    return scan_licenses(docs, fit_license_model(docs)).selectExpr(
        "doc_id",
        "license",
        "probability",
        "array_join(licenses, ',') AS licenses",
        "n_unconfirmed",
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on two thirds of the labels."""
    docs = _read_texts(spark, input_dir)
    held_out = _in_fold(1, of=3)
    labels = (
        read_table(spark, input_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    predictions = score_quality(docs, fit_quality_model(docs, labels))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on four fifths of the labels."""
    docs = _read_texts(spark, input_dir)
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, input_dir, "labels")
        .where(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    predictions = score_toxicity(docs, fit_toxicity_model(docs, labels))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the words sampled per document for a corpus-sized mix, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, input_dir, "documents")
    return plan_mix(docs, assign_cyclic_weights(docs)).report()


def document_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shard assignment of each document."""
    return assign_shards(_read_texts(spark, input_dir)).drop("text")


def repetition_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return evaluate_repetition(_read_texts(spark, input_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_covered_words", "longest_repeat"),
    )


def near_duplicate_components(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the near-duplicate group of each document, using four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, input_dir), SimilarityConfig(shingle_words=4)
    ).drop("text_hash")


def passages_removed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the words removed from each document as duplicates of passages in earlier documents.

    The result includes a digest of the remaining words joined by single spaces.
    """
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_texts(spark, input_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256"),
    )


def _read_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, given ``of`` folds in total. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
