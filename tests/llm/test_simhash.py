import random
import re
from itertools import combinations, pairwise

import pytest

from rankcast.llm.components import find_connected_components
from rankcast.llm.simhash import (
    SimHashSettings,
    find_similar_pairs,
    drop_near_duplicates,
    plan_grid_axes,
    group_near_duplicates,
)
from rankcast.sources.tables import create_small_dataframe
from tests.llm import plain
from tests.llm.corpora import (
    LARGE_TABLE_CONF,
    create_corpus_df,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_executed_plan, settings


def to_signed_int64(bits):
    return bits - 2**64 * (bits >> 63)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_components_match_all_pairs_reference(spark):
    rows = [
        (doc_id, apply_random_edits(generate_text(doc_id % 8, 500), doc_id, doc_id % 3))
        for doc_id in range(90)
    ] + make_edge_case_rows()
    fingerprints = [to_signed_int64(plain.simhash(text)) for _, text in rows]
    components = plain.components(
        range(len(rows)),
        lambda left, right: hamming_distance(fingerprints[left], fingerprints[right])
        <= 3,
    )
    component_ids = [
        min((rows[member][0] for member in components[index]), key=plain.rank)
        for index in range(len(rows))
    ]
    assert len(set(component_ids)) < len(set(fingerprints))
    doc_ids = [doc_id for doc_id, _ in rows]
    representative_ids = [
        component_ids[index]
        for index in {min(component) for component in components.values()}
    ]
    with settings(spark, LARGE_TABLE_CONF):
        assert_rows_equal(
            group_near_duplicates(create_corpus_df(spark, rows)).drop("text"),
            zip(doc_ids, fingerprints, component_ids),
        )
        assert_rows_equal(
            drop_near_duplicates(create_corpus_df(spark, rows)).select("doc_id"),
            zip(representative_ids),
        )


@pytest.mark.parametrize(
    ("max_distance", "segment_bits", "expected_points"),
    [(3, 2, 1), (3, 2, 10**10), (3, 8, 1), (0, 4, 1), (5, 4, 1)],
)
def test_finds_all_similar_pairs_when_grid_cells_are_split(
    spark, max_distance, segment_bits, expected_points
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(max_distance + 2)))
        for _ in range(900)
    ]
    fingerprints = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )
    simhash_settings = SimHashSettings(
        max_distance=max_distance, segment_bits=segment_bits, cell_points=3
    )
    pairs_df = find_similar_pairs(
        create_small_dataframe(spark, zip(fingerprints), "fingerprint long"),
        simhash_settings,
        expected_points,
    )
    expected = {
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert {tuple(sorted(pair)) for pair in pairs_df.collect()} == expected


def test_grid_axis_count_grows_with_corpus_size():
    assert [
        min(map(len, plan_grid_axes(SimHashSettings(), n_points)))
        for n_points in (10**6, 10**9, 10**11)
    ] == [16, 21, 24]


def test_finds_chain_and_star_components_across_partitions(spark):
    chain = random.Random(5).sample(range(1000, 1200), 200)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(-200, 200)),
        (7000, 7000),
    ]
    with settings(spark, LARGE_TABLE_CONF):
        components_df = find_connected_components(
            create_small_dataframe(spark, edges, "one long, other long").repartition(5),
            links_at_once=20,
        )
    expected_star_rows = [(node, -200) for node in [500, *range(-199, 200)]]
    assert_rows_equal(
        components_df, expected_star_rows + [(node, 1000) for node in range(1001, 1200)]
    )


def test_probes_and_retained_rows_are_not_broadcast(spark):
    fingerprints_df = create_small_dataframe(spark, zip(range(50)), "fingerprint long")
    assert not re.search(
        "BroadcastHashJoin.*Inner",
        get_executed_plan(find_similar_pairs(fingerprints_df, SimHashSettings(), 50)),
    )
    documents_df = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id % 5, 30)) for doc_id in range(20)]
    )
    assert "Broadcast" not in get_executed_plan(drop_near_duplicates(documents_df))


def test_component_ids_are_not_broadcast(spark):
    documents_df = create_corpus_df(
        spark, [(doc_id, generate_text(doc_id % 5, 30)) for doc_id in range(20)]
    )
    assert "Broadcast" not in get_executed_plan(group_near_duplicates(documents_df))
