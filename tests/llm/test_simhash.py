import random
import re

import numpy as np
import pytest
import xxhash

from loanloom.llm import jobs
from loanloom.llm.scratch import stored
from loanloom.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_pairs,
)
from loanloom.session import create_local_df, with_settings
from tests.helpers import get_executed_plan, collect_tuples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    make_distinct_documents,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows: list[tuple]) -> list[tuple]:
    """Return each row's id, fingerprint and component id (smallest reachable id) by brute force."""
    ids = np.array([doc_id for doc_id, _ in rows])
    fingerprints = np.array([reference_simhash(text) for _, text in rows], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    component_ids = ids
    while (
        (min_neighbour_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        < component_ids
    ).any():
        component_ids = min_neighbour_ids
    return sorted(zip(ids.tolist(), fingerprints.tolist(), component_ids.tolist()))


def test_job_matches_brute_force_components(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_groups(rows)
    ]
    assert collect_tuples(jobs.near_copies(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 32), (2, 2), (3, 4), (4, 8)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, 2**63, 0x5555555555555555]
    fingerprints += [rng.getrandbits(64) for _ in range(6)]
    for _ in range(400):
        flipped_bits = rng.sample(
            [0, 1, 2, 3, 30, 31, 32, 33, 60, 61, 62, 63], rng.randint(1, 3)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = np.unique(np.array(fingerprints, np.uint64))
    signed_fingerprints = fingerprints.view(np.int64)
    pair_indices = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance, 1)
    )
    fingerprints_df = create_local_df(
        spark, zip(signed_fingerprints.tolist()), "fingerprint bigint"
    )
    actual = find_near_pairs(fingerprints_df, distance, segment_bits).collect()
    assert set(map(frozenset, actual)) == set(
        map(frozenset, signed_fingerprints[pair_indices].tolist())
    )


@pytest.mark.parametrize("distance", [1, 2, 3])
def test_neighbouring_cells_are_not_broadcast_even_for_small_inputs(spark, distance):
    fingerprints_df = stored(spark.range(200).selectExpr("xxhash64(id) AS fingerprint"))
    assert "Broadcast" not in get_executed_plan(
        find_near_pairs(fingerprints_df, distance)
    )


def test_finds_components_without_broadcasting(spark):
    docs_df = make_distinct_documents(spark, 300)
    duplicates_df = docs_df.filter("doc_id < 20").selectExpr("doc_id + 300", "text")
    with with_settings(spark, {"spark.sql.maxBroadcastTableSize": "1"}):
        actual = collect_tuples(
            find_near_duplicates(docs_df.union(duplicates_df)), "doc_id", "component_id"
        )
    assert actual == [(doc_id, doc_id % 300) for doc_id in range(320)]


def test_handles_edge_cases_and_transitive_near_duplicates(spark):
    words = generate_text(1, 900).split()
    edited_texts = []
    for step in range(120):
        words[step * 7] = f"edit{step}"
        edited_texts.append(" ".join(words))
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "TWO\n Words",
                generate_text(2, 100_000),
                *edited_texts[::-1],
            ]
        )
    )
    rows += [rows[4], (4, "another text")] + [
        (500 + n, "a copy of a copy") for n in range(80)
    ]
    expected = reference_groups(rows)
    assert (
        max(
            (a[1] ^ b[1]).bit_count()
            for a in expected
            for b in expected
            if a[2] == b[2]
        )
        > 4
    )

    docs_df = with_conflicting_columns(documents(spark, [*rows, (None, "x")]))
    actual = collect_tuples(
        find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert (
        sorted(
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        )
        == expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == sorted(
        (doc_id,) for doc_id, _, component_id in set(expected) if doc_id == component_id
    )
