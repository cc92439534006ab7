"""SimHash near-duplicate detection."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from fleetwake.llm import simhash
from fleetwake.llm.queries import near_duplicate_groups
from fleetwake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm import plainly
from tests.llm.made_up import (
    EDGE_CASE_RECORDS,
    documents,
    generate_text,
    with_clashing_columns,
)
from tests.rows import frame


def reference_groups(records):
    fingerprints = [(doc_id, plainly.simhash(text)) for doc_id, text in records]
    components = plainly.find_connected_components({fp for _, fp in fingerprints}, 4)
    min_doc_ids = {
        group: min(
            (i for i, fp in fingerprints if fp in group and i is not None), default=None
        )
        for group in components
    }
    return sorted(
        (
            (i, fp, min_doc_ids[group])
            for i, fp in fingerprints
            for group in components
            if fp in group
        ),
        key=str,
    )


def test_query_matches_all_pairs_reference(spark, corpus_dir, corpus_texts):
    rows = near_duplicate_groups(spark, corpus_dir).collect()
    assert all(
        len(row.fingerprint) == 16 and row.fingerprint == row.fingerprint.lower()
        for row in rows
    )
    actual = [(row.doc_id, int(row.fingerprint, 16), row.component_id) for row in rows]
    assert sorted(actual, key=str) == reference_groups(corpus_texts.items())


def test_find_near_duplicates_handles_edge_cases(spark):
    records = [
        *EDGE_CASE_RECORDS,
        (1, "One  TWO"),
        (2, "one\ntwo"),
        (3, "É"),
        (4, "é"),
        (5, generate_text(904, 29_990)),
    ]
    rows = find_near_duplicates(
        with_clashing_columns(documents(spark, records))
    ).collect()
    assert sorted(
        ((i, fp % 2**64, component_id) for i, fp, component_id in rows), key=str
    ) == reference_groups(records)
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("max_distance", "tile_rows", "bucket_rows"),
    [(4, 2048, 128), (4, 8, 128), (3, 64, 1e-4)],
)
def test_links_chains_and_dense_clusters_regardless_of_tile_size(
    spark, monkeypatch, max_distance, tile_rows, bucket_rows
):
    monkeypatch.setattr(simhash, "_BUCKET_ROWS", bucket_rows)
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)] + [
        rng.getrandbits(22) for _ in range(250)
    ]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        )
    signed_fingerprints = {fp - 2**64 * (fp >> 63) for fp in fingerprints}

    source_df = frame(
        spark, [(fp,) for fp in signed_fingerprints], "fingerprint bigint"
    )
    components = defaultdict(
        frozenset, {fp: frozenset({fp}) for fp in signed_fingerprints}
    )
    for a, b in link_fingerprints(
        source_df, max_distance, tile_rows=tile_rows
    ).collect():
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    assert set(components.values()) == plainly.find_connected_components(
        signed_fingerprints, max_distance
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    records = [
        *EDGE_CASE_RECORDS,
        (7, generate_text(902, 90)),
        (8, generate_text(901, 90)),
        (None, generate_text(1, 50)),
        (None, generate_text(1, 50)),
    ]
    source_df = with_clashing_columns(documents(spark, records))
    deduplicated_df = drop_near_duplicates(source_df)
    assert deduplicated_df.columns == source_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [-3, -4, -4, -5, -(2**63), 8, None]
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning(_groupingexpression") == 1
        and "cast(document" not in plan
    )
