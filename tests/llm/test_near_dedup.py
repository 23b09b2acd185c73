import random

import numpy as np
import pyarrow as pa
import pytest

from basketwise.llm import queries, queries_sql
from basketwise.llm.components import connected_components
from basketwise.llm.linking import link_groups
from basketwise.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    mark_near_duplicates,
)
from basketwise.llm.similarity_sketch import (
    EMPTY,
    ROUND_SHIFT,
    ShingleSets,
    compute_sketches,
)
from tests.comparing import assert_same_rows
from tests.llm.comparing import assert_matches_sql
from tests.llm.samples import create_documents_df, apply_random_edits, generate_text


def generate_numbered_words(prefix, start, end):
    return " ".join(f"{prefix}w{i}" for i in range(start, end))


def create_single_group_df(spark, size):
    return spark.range(size).selectExpr(
        "0L AS group",
        "id AS node",
        "1 / 1024 AS load",
        f"{size} AS group_size",
        f"{size} / 1024 AS group_load",
    )


def test_query_matches_brute_force(spark, corpus_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, corpus_dir),
        corpus_dir,
        queries_sql.NEAR_DUPLICATE_COMPONENTS,
    )


@pytest.mark.parametrize(
    "settings", [NearDedupSettings(tile_nodes=12), NearDedupSettings(chunk_nodes=4)]
)
def test_preserves_connectivity_when_groups_span_many_tiles(
    spark, tmp_path, no_broadcast, settings
):
    texts = [
        apply_random_edits(generate_text(0, 150), seed, seed % 7) for seed in range(150)
    ]
    texts += [
        apply_random_edits(texts[seed], 1000 + seed, 1) for seed in range(6, 150, 7)
    ]  # Similar only to an outlier
    texts += [
        generate_numbered_words("chain", start, start + 100)
        for start in range(0, 300, 10)
    ]
    texts += [
        generate_numbered_words(f"at{pair}", 0, end)
        for pair in range(20)
        for end in (79, 104)
    ]  # 75 of 100 shingles shared
    texts += [
        generate_numbered_words(f"below{pair}", 0, end)
        for pair in range(20)
        for end in (78, 104)
    ]
    random.Random(0).shuffle(texts)
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    marked_df = mark_near_duplicates(
        spark.read.parquet(f"{tmp_path}/documents.parquet"), settings
    )
    assert_matches_sql(marked_df, tmp_path, queries_sql.NEAR_DUPLICATE_COMPONENTS)


def test_large_near_duplicate_group_compares_each_node_with_about_one_chunk(spark):
    size = 20_000
    chunk_nodes = 128
    n_comparisons = spark.sparkContext.accumulator(0)

    def match_all_pairs(left, right):
        n_comparisons.add(len(left) * len(right))
        return np.ones((len(left), len(right)), bool)

    members_df = create_single_group_df(spark, size)
    links_df = link_groups(
        members_df,
        members_df.selectExpr("node", "X'00' AS payload"),
        match_all_pairs,
        chunk_nodes,
    )
    assert_same_rows(links_df, [(node, 0) for node in range(1, size)])
    assert 0 < n_comparisons.value < 2 * chunk_nodes * size


def test_links_outliers_to_their_only_match_with_bounded_tile_size(spark):
    main_cluster_size = 5000
    size = 5010
    chunk_nodes = 128

    def match_pairs(left, right):
        assert len(left) < 2 * chunk_nodes and len(right) < 2 * chunk_nodes
        left_ids = left.to_numpy()[:, None]
        right_ids = right.to_numpy()
        return (np.maximum(left_ids, right_ids) < main_cluster_size) | (
            abs(left_ids - right_ids) == main_cluster_size
        )

    members_df = create_single_group_df(spark, size)
    links_df = link_groups(
        members_df,
        members_df.selectExpr("node", "node AS payload"),
        match_pairs,
        chunk_nodes,
    )
    assert_same_rows(links_df, [(node, 0) for node in range(1, size)])


def test_dedup_keeps_one_row_per_component_and_all_rows_without_words(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs.filter("doc_id IS DISTINCT FROM 1"))
    assert deduped_df.dtypes == odd_docs.dtypes
    expected_ids = [2, 5, 6, 7, 8, 10, 11, 11, 12, None, None, -(2**63), 2**63 - 1]
    assert_same_rows(
        deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_single_shingle_fills_all_bins():
    bins = compute_sketches(
        ShingleSets.of(pa.array(["one", "", generate_text(0, 5000)]), 5), 64, seed=1
    )
    assert (bins[0] != EMPTY).all() and (bins[1] == EMPTY).all()
    assert (bins[0] >> ROUND_SHIFT).max() >= 64 and (bins[2] >> ROUND_SHIFT).max() == 0


def test_union_sketch_equals_elementwise_minimum_of_sketches():
    texts = [
        generate_numbered_words("", 0, 7),
        generate_numbered_words("", 3, 40),
        generate_numbered_words("", 0, 40),
    ]
    left_sketch, right_sketch, union_sketch = compute_sketches(
        ShingleSets.of(pa.array(texts), 5), 240, seed=1
    )
    assert (np.minimum(left_sketch, right_sketch) == union_sketch).all()


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_sketch_agreement_approximates_jaccard_similarity(union):
    texts = [
        generate_numbered_words(f"p{pair}", 0, 4 + size)
        for pair in range(200)
        for size in (union * 3 // 4, union)
    ]
    bins = compute_sketches(ShingleSets.of(pa.array(texts), 5), 240, seed=1)
    agreement = (bins[::2] == bins[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.75, abs=0.01)
    assert agreement.std() < 1.1 * (0.75 * 0.25 / 240) ** 0.5


def test_connected_components_converge_when_edges_span_multiple_tasks(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:], strict=False)] + [
        (n, 100) for n in range(101, 120)
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, root bigint"), links_per_task=20
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in range(1, 40)]
        + [(node, 100) for node in range(101, 120)],
    )
