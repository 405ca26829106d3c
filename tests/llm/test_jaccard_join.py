import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from fareloom.llm import jaccard_join as join
from fareloom.llm import minhash, queries
from fareloom.llm.components import connected_components, min_component_ids
from fareloom.llm.minhash import SimilarityConfig
from fareloom.llm.tiles import assign_tiles, group_by_tile
from tests.compare import assert_same_rows, to_tuples
from tests.llm.texts import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    perturb_text,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.samples import df_from_columns


def shingles(text, n=5):
    words = split_words(text)
    return {
        tuple(words[start : start + n]) for start in range(max(len(words) - n + 1, 1))
    }


def brute_force(rows):
    docs = [(doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None]
    inverted_index = defaultdict(list)
    for i, (_, shingle_set) in enumerate(docs):
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    adjacency = []
    for _, shingle_set in docs:
        overlaps = Counter(
            i for shingle in shingle_set for i in inverted_index[shingle]
        )
        union_sizes = {
            i: len(shingle_set) + len(docs[i][1]) - n for i, n in overlaps.items()
        }
        adjacency.append([i for i in overlaps if 5 * overlaps[i] >= 4 * union_sizes[i]])
    class_ids, previous = [doc_id for doc_id, _ in docs], None
    while class_ids != previous:
        class_ids, previous = [
            min(class_ids[i] for i in neighbors) for neighbors in adjacency
        ], class_ids
    expected = [
        (docs[i][0], class_ids[i], len(neighbors) - 1)
        for i, neighbors in enumerate(adjacency)
    ]
    return expected + [(None, None, 0)] * (len(rows) - len(docs))


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force(stored(medium_data, "documents", "doc_id", "text"))
    assert_same_rows(queries.near_duplicate_classes(spark, medium_data), expected)


def test_handles_multi_tile_clusters_chains_exact_threshold_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(join, "LEAST_WEIGHT", join.BLOCK_SHINGLES // 30)
    cluster = [
        (n, perturb_text(generate_text(120, "crowd"), n % 4, n)) for n in range(150)
    ]
    cluster += cluster[1:4]
    chain = [
        (300 - n, " ".join(split_words(generate_text(300, "chain"))[8 * n :][:100]))
        for n in range(12)
    ]
    overlapping = [
        (400 + n, f"{generate_text(60, 'passage')} {generate_text(25, n)}")
        for n in range(80)
    ]
    # The first document has 100 shingles; the second shares 80 of them and the third 79.
    words = split_words(generate_text(104, "tie"))
    boundary = [
        (500, " ".join(words)),
        (501, "\n".join(words[:84])),
        (502, " ".join(words[-83:])),
    ]
    rows = [
        *cluster,
        *chain,
        *overlapping,
        *boundary,
        (600, "too short"),
        (601, "too\tshort"),
        *make_edge_case_rows(),
    ]
    actual = to_tuples(
        join.jaccard_join(with_conflicting_columns(make_documents_df(spark, rows)))
    )
    assert {(500, 500, 1), (501, 500, 1), (502, 502, 0), (300, 289, 1)} <= set(actual)
    assert_same_rows(actual, brute_force(rows))
    deduped_df = join.drop_near_duplicates(make_documents_df(spark, rows)).select(
        "doc_id"
    )
    assert_same_rows(
        deduped_df, [(doc_id,) for doc_id, class_id, _ in actual if doc_id == class_id]
    )


def test_large_group_with_few_ungrouped_rows_gets_about_one_tile_per_row(spark):
    members_df = spark.range(5000).selectExpr("id", "7L AS bucket", "1 AS weight")
    assignments_df = assign_tiles(
        members_df.selectExpr("*", "if(id < 3, NULL, 1) AS party"), ["id"], 100
    )
    assert assignments_df.count() == 4997 + 3 * 51
    assert (
        max(len(row.members) for row in group_by_tile(assignments_df).collect()) < 150
    )


def test_deduplication_keeps_one_document_per_class_and_preserves_columns(spark):
    text = generate_text(200, 1)
    rows = [
        (3, text),
        (2, perturb_text(text, 1, 0)),
        (4, text),
        (None, text),
        (5, generate_text(200, 2)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduped_df = join.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "kept"), [(2, "mine"), (None, "mine"), (5, "mine")]
    )


def test_handles_empty_input(spark):
    assert join.drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    # Shifting 90 shingles by 10 gives a Jaccard similarity of 0.8; shifting by 40 gives 0.38.
    texts = [
        split_words(generate_text(140, n))[shift:][:94]
        for n in range(300)
        for shift in (0, 10, 40)
    ]
    signatures = minhash.compute_signatures(
        minhash.shingle_sets(pa.array(map(" ".join, texts)), 5)
    )
    left = np.arange(0, 900, 3)
    band = np.zeros(300, int)
    assert (signatures[left] == signatures[left + 1]).mean() == pytest.approx(
        0.8, abs=0.01
    )
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 1, band, SimilarityConfig()
            )
        )
        == 300
    )
    assert (
        len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 2, band, SimilarityConfig()
            )
        )
        == 0
    )


@pytest.mark.parametrize("n", [20, 100])
def test_matches_needed_agrees_with_posterior(n):
    def posterior(m):
        grid = (np.arange(100_000) + 0.5) / 100_000
        density = grid**m * (1 - grid) ** (n - m)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = SimilarityConfig().matches_needed(n)
    assert (
        posterior(min_matches - 1)
        < SimilarityConfig().tolerance
        <= posterior(min_matches)
    )


@pytest.mark.parametrize("threshold", [0, 0.01, 1.5, math.nan])
def test_rejects_unsupported_threshold(threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=threshold)


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = np.random.default_rng(1).permutation(40)
    left = np.append(chain[1:], [99] * 49)
    right = np.append(chain[:-1], range(50, 99))
    expected_roots = [0] * 40 + list(range(40, 50)) + [50] * 50
    assert min_component_ids(np.arange(100), left, right).tolist() == expected_roots
    components_df = connected_components(
        df_from_columns(spark, a=left, b=right), "a", "b"
    )
    assert_same_rows(
        components_df,
        [(node, root) for node, root in enumerate(expected_roots) if node != root],
    )
