from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_clashing_columns_preserved,
    frame,
    collect_records,
    with_clashing_columns,
)
from threadtone.llm.arrays import normalise_rows
from threadtone.llm.embeddings import SearchConfig, with_similar_vectors
from threadtone.llm.quantiser import ProductQuantiser, dequantise_int8, quantise_int8

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal = normalise_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines[:, None] ** 2)


def brute_force_components(vectors):
    adjacency = normalise_rows(vectors) @ normalise_rows(vectors).T >= 0.9
    components = np.arange(len(vectors))
    while (
        components
        != (min_labels := np.where(adjacency, components, len(vectors)).min(axis=1))
    ).any():
        components = min_labels
    return adjacency.sum(axis=1) - 1, components


def search(spark, vectors, *options):
    vectors_df = frame(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    records = collect_records(with_similar_vectors(vectors_df, *options), "vec_id")
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in records)
    return np.array([(row["n_links"], row["component_id"]) for row in records]).T


def test_asymmetric_distances_match_decoded_vectors_and_pruning_keeps_true_pairs():
    rng = np.random.default_rng(13)
    vectors = normalise_rows(rng.standard_normal((1500, 20)))
    queries = rotate_vectors(rng, vectors[:200], np.full(200, 0.9))
    quantiser = ProductQuantiser.fit(vectors[500:], lists=1, cosine=0.9, recall=0.99)
    _, codes, errors = quantiser.encode(vectors)

    expected = np.square(quantiser.decode(0, codes)[:, None] - queries).sum(axis=2)
    assert np.allclose(
        quantiser.asymmetric_distances(queries, 0, codes), expected, atol=1e-4
    )
    candidate_mask = quantiser.may_reach(queries, 0, codes, errors, 0.9)
    assert candidate_mask.diagonal().all() and candidate_mask.mean() < 0.01


@pytest.mark.parametrize("length", [1, 2, 64, 1000])
def test_int8_quantisation_error_is_within_bound(length):
    vectors = normalise_rows(np.random.default_rng(16).standard_cauchy((500, length)))
    dequantised, error_bound = dequantise_int8(quantise_int8(vectors))
    assert (np.linalg.norm(dequantised - vectors, axis=1) <= error_bound).all()


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(14)
    originals = normalise_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, rng.uniform(0.89, 0.91, 2000))]
    )
    link_counts, _ = search(spark, vectors * rng.uniform(0.1, 10, (4000, 1)))
    expected, _ = brute_force_components(vectors)
    assert (
        link_counts <= expected
    ).all() and link_counts.sum() >= 0.95 * expected.sum() > 1000


def test_dense_cluster_duplicates_and_chain_match_brute_force_with_small_tiles(
    spark, as_if_large
):
    rng = np.random.default_rng(15)
    background = normalise_rows(rng.standard_normal((200, 24)))
    cluster = rotate_vectors(
        rng, np.tile(background[0], (150, 1)), rng.uniform(0.9, 1, 150)
    )
    chain = [background[1:2]]
    for _ in range(30):
        chain.append(rotate_vectors(rng, chain[-1], np.array([0.92])))
    vectors = rng.permutation(
        np.vstack([background, cluster, *chain, np.tile(cluster[:3], (9, 1))])
    )
    actual = search(
        spark, vectors, SearchConfig(recall=1, lists=4, tile_rows=40, cell_rows=15)
    )
    assert actual.tolist() == np.array(brute_force_components(vectors)).tolist()


def test_many_inverted_lists_per_shard_match_brute_force(spark):
    rng = np.random.default_rng(17)
    originals = normalise_rows(rng.standard_normal((300, 8)))
    near_duplicates = rotate_vectors(
        rng, np.tile(originals, (4, 1)), rng.uniform(0.88, 1, 1200)
    )
    vectors = rng.permutation(np.vstack([originals, near_duplicates]))
    actual = search(spark, vectors, SearchConfig(recall=1, lists=200))
    assert actual.tolist() == np.array(brute_force_components(vectors)).tolist()


@pytest.mark.parametrize("options", [SearchConfig(), SearchConfig(recall=0.99)])
def test_finds_all_links_in_large_near_duplicate_cluster(spark, options):
    rng = np.random.default_rng(18)
    background = normalise_rows(rng.standard_normal((4000, 64)))
    cluster = rotate_vectors(
        rng, np.tile(background[0], (2000, 1)), np.full(2000, 0.99)
    )
    vectors = rng.permutation(np.vstack([background, cluster]))
    assert np.array_equal(
        search(spark, vectors, options), brute_force_components(vectors)
    )


def test_finds_all_isolated_pairs_at_threshold(spark):
    rng = np.random.default_rng(19)
    originals = normalise_rows(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(rng, originals, np.full(2000, 0.900001))]
    )
    actual = search(spark, vectors, SearchConfig(sample_values=64 * 1000))
    assert np.array_equal(actual, brute_force_components(vectors))


@pytest.mark.parametrize("length", [1, 2, 3, 8])
@pytest.mark.parametrize("cosine", [-0.5, 0.9, 0.9999])
def test_probes_every_inverted_list_containing_a_neighbour(length, cosine):
    vectors = normalise_rows(np.random.default_rng(20).standard_normal((1500, length)))
    quantiser = ProductQuantiser.fit(vectors[:500], lists=60, cosine=cosine, recall=1)
    list_ids, _, _ = quantiser.encode(vectors)
    assert quantiser.probes(vectors, list_ids)[:, list_ids][
        vectors @ vectors.T >= cosine
    ].all()


def test_handles_edge_case_vectors_ids_and_clashing_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    input_rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    input_rows += [(1, [1e300, 1e300]), (2, [1e-300, 1e-300]), (3, [1, 1, 0])]
    input_rows += [(4, [-1, 0]), (4, [-1, 0]), (None, [1, 1.1]), (None, [0, -1])]
    vectors_df = with_clashing_columns(
        frame(spark, input_rows, VECTOR_SCHEMA), "kept", "content"
    )
    actual = collect_records(with_similar_vectors(vectors_df), "vec_id")
    assert Counter(
        (r["vec_id"], r["n_links"], r["component_id"], r["kept"]) for r in actual
    ) == {
        **{(n, 0, n, True): 1 for n in range(10, 22)},
        (1, 2, 1, True): 1,
        (2, 2, 1, False): 1,
        (None, 2, 1, False): 1,
        (3, 0, 3, True): 1,
        (4, 1, 4, True): 2,
        (None, 0, None, True): 1,
    }
    assert_clashing_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert with_similar_vectors(frame(spark, [], VECTOR_SCHEMA)).collect() == []


def test_rejects_threshold_outside_cosine_range():
    with pytest.raises(ValueError, match="cosine"):
        SearchConfig(threshold=1.5)
