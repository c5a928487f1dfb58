import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    LONG_TEXT_WORDS,
    to_multiset,
    collect_by_id,
    create_documents,
    generate_text,
    run_sql,
)
from tiffin.llm import near_duplicates
from tiffin.llm.minhash import ShingleSets
from tiffin.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tiffin.llm.queries import near_duplicate_components
from tiffin.llm.sql import NEAR_DUPLICATE_COMPONENTS_SQL


def brute_force_components(texts: list[str]) -> list[int]:
    shingle_sets = [
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        for words in map(str.split, texts)
    ]
    component_ids = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return component_ids


def generate_near_duplicates() -> list[str]:
    """Generate chained edits with similarities above and below the threshold, plus texts with shared boilerplate."""
    rng = random.Random(3)
    texts = [generate_text(seed, 70) for seed in range(3)]
    for i in range(200):
        words = rng.choice(texts).split()
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [
        f"{generate_text(9, 60)} {generate_text(100 + size, size)}"
        for size in range(1, 40)
    ]
    rng.shuffle(texts)
    return texts


def collect_component_ids(groups_df) -> list[int]:
    return [row.component_id for _, row in sorted(collect_by_id(groups_df).items())]


def test_query_matches_sql(spark, sample_folder):
    expected = run_sql(NEAR_DUPLICATE_COMPONENTS_SQL, sample_folder)
    assert not all(is_kept for *_, is_kept in expected)
    assert to_multiset(near_duplicate_components(spark, sample_folder)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("size", [9, 900])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(size):
    word_lists = [
        [f"{pair_id}-{i}" for i in range(size + size // 9)] for pair_id in range(200)
    ]
    texts = [
        " ".join(part) for words in word_lists for part in (words[:size], words[-size:])
    ]
    signatures = ShingleSets.of_texts(pa.array(texts), 1).signatures(160)
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        0.8, abs=0.015
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=1, band_rows=0, block_shingles=1_500)],
    ids=["banded", "all in one bucket of many blocks"],
)
def test_groups_match_brute_force(spark, similarity):
    texts = generate_near_duplicates()
    assert collect_component_ids(
        find_near_duplicate_groups(create_documents(spark, texts), similarity)
    ) == brute_force_components(texts)


def test_variants_similar_only_to_original_need_no_blockwise_comparison(
    spark, monkeypatch
):
    remaining_counts = []
    original_remaining_links = near_duplicates._remaining_links

    def spy_remaining_links(members, *args):
        remaining_counts.append(members.count())
        return original_remaining_links(members, *args)

    monkeypatch.setattr(near_duplicates, "_remaining_links", spy_remaining_links)
    variants = [
        f"{generate_text(1 + i // 300, 104)} {generate_text(10 + i, 15)}"
        for i in range(600)
    ]
    component_ids = collect_component_ids(
        find_near_duplicate_groups(
            create_documents(spark, [*variants, generate_text(1, 104)])
        )
    )
    assert component_ids == [*[0] * 300, *range(300, 600), 0]
    assert remaining_counts == [0]


def test_threshold_is_inclusive_and_only_ascii_case_and_whitespace_are_normalized(
    spark,
):
    def generate_prefix(num_shingles: int, seed: int) -> str:
        return " ".join(generate_text(seed, 200).split()[: num_shingles + 4])

    texts = [
        generate_prefix(100, 1),
        generate_prefix(80, 1),
        generate_prefix(100, 2),
        generate_prefix(79, 2),
        "Two é",
        "two\n é",
        "two É",
        "two",
    ]
    assert collect_component_ids(
        find_near_duplicate_groups(create_documents(spark, texts))
    ) == [0, 0, 2, 3, 4, 4, 6, 7]


def test_handles_edge_case_rows(awkward):
    assert to_multiset(
        find_near_duplicate_groups(awkward).drop("text_hash")
    ) == to_multiset(
        [
            (1, 0, 1, True),
            (2, 0, 2, True),
            (3, 0, 3, True),
            (4, LONG_TEXT_WORDS - 4, 4, True),
        ]
        + [
            (5, 76, 5, True),
            (5, 76, 5, True),
            (6, 76, 5, False),
            (6, 76, 6, True),
            (None, 76, 6, False),
        ]
    )
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 3, 4, 5, 6]


def test_handles_empty_input(awkward):
    assert find_near_duplicate_groups(awkward.limit(0)).isEmpty()
