"""Test SimHash near-duplicate groups against a brute-force pairwise fingerprint comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from slopewise.llm import jobs
from slopewise.llm.components import connected_components
from slopewise.llm.golay import bit_patterns, fuzzy_keys, nearby_codewords
from slopewise.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    find_fingerprint_edges,
    near_duplicate_groups,
)
from slopewise.runtime import create_local_df
from tests.llm.corpus import (
    documents,
    reference_components,
    normalise_row_order,
    edge_case_documents,
    edge_case_rows,
    random_text,
    read_table_rows,
)


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def test_corpus_groups_match_brute_force(spark, medium_dir, tmp_path):
    texts = [row["text"] for row in read_table_rows(medium_dir, "documents")]
    texts += [f"{text} {random_text(n, n)}" for text in texts[:60] for n in range(1, 4)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = brute_force_near_pairs(fingerprints.values(), 2)
    components = reference_components(fingerprints.values(), edges)
    expected = [
        (
            doc_id,
            f"{fp:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in components[fp]
            ),
        )
        for doc_id, fp in fingerprints.items()
    ]
    assert len(edges) > 100
    assert sorted(jobs.near_duplicates(spark, str(tmp_path)).collect()) == expected


def test_word_decodes_to_one_or_six_golay_codewords():
    words = np.random.default_rng(0).integers(2**23, size=5_000)
    counts = [len(set(row)) for row in nearby_codewords(words).tolist()]
    assert set(counts) == {1, 6}
    assert counts.count(6) / len(counts) == pytest.approx(1771 / 2048, abs=0.02)


@pytest.mark.parametrize("distance", [2, 3])
def test_fingerprints_within_hamming_distance_share_a_key(distance):
    error_patterns = np.array(bit_patterns(64, distance), np.uint64).view(np.int64)
    for centre in np.random.default_rng(1).integers(-(2**63), 2**63, size=8):
        centre_keys = fuzzy_keys(np.array([centre]), distance)
        assert (
            np.isin(fuzzy_keys(centre ^ error_patterns, distance), centre_keys)
            .any(axis=1)
            .all()
        )


@pytest.mark.parametrize(
    "distance, bucket_rows", [(1, 1), (2, 1), (2, 8), (2, 1_000), (3, 40)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_rows):
    rng = random.Random(distance)
    centres = [rng.getrandbits(63) * rng.choice([-1, 1]) for _ in range(3)]
    bits = rng.sample(range(63), 24)
    fingerprints = {
        c ^ sum(1 << b for b in rng.sample(bits, rng.randrange(5)))
        for c in centres * 80
    }
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    settings = SimHashSettings(max_distance=distance, bucket_rows=bucket_rows)
    edges = find_fingerprint_edges(fingerprints_df, settings).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_connected_components_of_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(999, n) for n in range(999, 3_000)]
        + [(-1, -2)]
    )
    labels = dict(
        connected_components(
            create_local_df(spark, edges, "a bigint, b bigint")
        ).collect()
    )
    assert reference_components(labels, labels.items()) == reference_components(
        labels, edges
    )
    assert len(set(labels.values())) == 3


def test_deduplication_keeps_one_document_per_group(spark):
    text = random_text(1, 3_000)
    texts = [random_text(2, 50), text + " more", text, text.upper(), random_text(3, 50)]
    deduped_df = drop_near_duplicates(documents(spark, texts))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 1, 4]


def test_assigns_fingerprint_and_group_to_every_edge_case_row(spark):
    actual = near_duplicate_groups(edge_case_documents(spark)).collect()
    expected = [
        (doc_id, plain_fingerprint(text), doc_id if (text or "").strip() else 4)
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert normalise_row_order(
        (a, b % 2**64, c) for a, b, c in actual
    ) == normalise_row_order(expected)


def test_deduplicates_repeated_rows_and_blank_texts(spark):
    docs = edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs)
    expected = [row for n, row in enumerate(edge_case_rows()) if n not in (1, 4, 6, 7)]
    assert deduped_df.columns == docs.columns
    assert normalise_row_order(
        row[:5] for row in deduped_df.collect()
    ) == normalise_row_order(expected)


def test_empty_table_produces_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_rejects_unsupported_max_distance():
    with pytest.raises(ValueError):
        SimHashSettings(max_distance=9)
