"""Tests for SimHash fingerprints, pivot search and grouping, against a brute-force reference."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tallygrove.llm.components import connected_components
from tallygrove.llm.pivot_search import PivotIndex, find_near_duplicate_edges
from tallygrove.llm.simhash import SimHashDedup
from tallygrove.session import create_small_dataframe
from tests.llm.brute_force import (
    cluster_by_hamming_distance,
    compute_simhash,
    find_connected_components,
    to_int64,
)
from tests.llm.support import ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal

NEAR_DUPLICATES = [
    (i, f"{generate_text(55, 900)} {'more ' * (i % 3)}{i}") for i in range(50, 56)
]


def generate_skewed_fingerprints():
    """Generate many small fingerprint clusters and one that contains about half of all rows."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(100)]
    return {
        to_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
        for centre in centres * 4 + centres[:1] * 500
    }


@pytest.mark.parametrize(("radius", "max_cell"), [(3, 2048), (3, 100), (1, 40)])
def test_near_duplicate_clusters_match_brute_force_regardless_of_cell_size(
    spark, radius, max_cell
):
    fingerprints = generate_skewed_fingerprints()
    fingerprints_df = create_small_dataframe(
        spark, zip(fingerprints), "fingerprint bigint"
    )
    edges = find_near_duplicate_edges(
        fingerprints_df, PivotIndex(radius), max_cell
    ).collect()
    assert find_connected_components(
        fingerprints, edges
    ) == cluster_by_hamming_distance(fingerprints, radius)


def test_cell_can_span_multiple_arrow_batches():
    fingerprints = list(generate_skewed_fingerprints())
    table = pa.table({"cell": [7] * len(fingerprints), "fingerprint": fingerprints})
    edges = pa.Table.from_batches(
        PivotIndex().link_cells(table.to_batches(50))
    ).to_pydict()
    assert len(edges["a"]) < len(fingerprints)
    assert find_connected_components(
        fingerprints, zip(*edges.values(), strict=True)
    ) == cluster_by_hamming_distance(fingerprints)


def test_pivots_prune_nearly_all_distant_pairs():
    coordinates = PivotIndex().coordinates(
        np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    )
    assert (np.abs(np.diff(coordinates)).max(axis=0) <= 3).mean() < 0.001


def test_connected_components_of_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(300)),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (5, 4),
        (7, 7),
    ]
    rows = connected_components(
        create_small_dataframe(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(row.node for row in rows) == [*range(300), *range(1000, 1300)]
    assert len({row.component for row in rows}) == 2
    assert all((row.node < 300) == (row.component < 300) for row in rows)


def test_deduplication_groups_near_duplicates_and_keeps_lowest_doc_id(spark):
    rows = [*ROWS, *NEAR_DUPLICATES, (None, NEAR_DUPLICATES[0][1])]
    fingerprints = {text: compute_simhash(text) for _, text in rows}
    expected, canonical_rows = [], []
    for group in cluster_by_hamming_distance(fingerprints.values()):
        members = [row for row in rows if fingerprints[row[1]] in group]
        canonical_rows.append(
            min(members, key=lambda row: (row[0] is None, row[0] or 0))
        )
        expected += [
            (doc_id, fingerprints[text], canonical_rows[-1][0])
            for doc_id, text in members
        ]
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, canonical_id in expected
                if canonical_id == 50
            }
        )
        > 1
    )

    docs_df = create_documents_df(spark, rows)
    assert_rows_equal(SimHashDedup().groups(docs_df), expected)
    assert_rows_equal(
        SimHashDedup().drop_near_copies(docs_df),
        create_documents_df(spark, canonical_rows).collect(),
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(
        SimHashDedup().drop_near_copies(create_documents_df(spark, [])), []
    )
