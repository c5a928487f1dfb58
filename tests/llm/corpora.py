"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

LONG_TEXT_WORDS = 200_000

# Names that collide with the operators' output and intermediate columns, some differing only in case.
CONFLICTING_COLUMNS = (
    *(
        "n_words",
        "score",
        "Predicted",
        "kept",
        "size",
        "shard",
        "n_bytes",
        "license",
        "findings",
        "family",
    ),
    *(
        "ticket",
        "target",
        "weight",
        "epoch",
        "bucket",
        "slot",
        "node",
        "digest",
        "text_hash",
        "checksum",
        "stretches",
    ),
    *(
        "label",
        "row",
        "id",
        "_hits",
        "_plan",
        "_entry",
        "_bucket",
        "_Verdict",
        "_windows",
        "_score",
        "_range",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def create_documents(
    spark: SparkSession, texts: Iterable[str | None], ids=None, **columns: list
) -> DataFrame:
    """Create a documents DataFrame with three partitions, using sequential ids from 0 by default."""
    texts = list(texts)
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **columns}.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": ids, **string_columns})
    ).repartition(3)


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate rows and ids, and conflicting columns."""
    rows = [
        (1, None, "en", "a"),
        (2, "", None, None),
        (3, " \t\r\n ", "en", "a"),
        (4, generate_text(4, LONG_TEXT_WORDS), "en", "b"),
        (5, generate_text(5, 80), "de", None),
        (5, generate_text(5, 80), "de", None),
        (6, generate_text(5, 80), None, "b"),
        (6, generate_text(6, 80), "en", "a"),
        (None, generate_text(6, 80), "en", "a"),
    ]
    ids, texts, languages, sources = zip(*rows)
    docs = create_documents(spark, texts, ids, lang=languages, source=sources)
    return docs.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_by_id(df: DataFrame) -> dict[int | None, Row]:
    return {row.doc_id: row for row in df.collect()}


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_preserves_input(result: DataFrame, docs: DataFrame) -> None:
    """Assert that the result has unique column names and preserves all input rows and pass-through columns."""
    column_names = [name.lower() for name in result.columns]
    assert len(set(column_names)) == len(column_names)
    assert {name.lower() for name in docs.columns} <= set(column_names)
    passthrough_columns = [
        "doc_id",
        "source",
        "`a.b`",
        *(name for name in CONFLICTING_COLUMNS if name.startswith("_")),
    ]
    assert to_multiset(result.select(*passthrough_columns)) == to_multiset(
        docs.select(*passthrough_columns)
    )


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "labels"):
            conn.sql(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).fetchall()
