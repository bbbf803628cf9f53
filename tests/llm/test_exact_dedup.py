import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from callyield.llm import exact_dedup, queries
from callyield.llm.exact_dedup import Snapshot, SnapshotIndex, exact_groups
from callyield.llm.fuse_filter import FuseFilter
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    collect_row_counts,
    make_documents_df,
    ascii_lower,
    make_edge_case_rows,
)

COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[ascii_lower(text)].append(doc_id)
    keep_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    normalized = [(row[0], ascii_lower(row[1])) for row in rows]
    return [
        (row_id, keep_ids[text], len(groups[text]), row_id == keep_ids[text])
        for row_id, text in normalized
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    digests = [
        hashlib.sha256(ascii_lower(row[1]).encode()).hexdigest() for row in sample_rows
    ]
    expected = [
        (*row, digest) for row, digest in zip(brute_force(sample_rows), digests)
    ]
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert collect_row_counts(result_df) == Counter(expected)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, sample_dir)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, rows):
    assert collect_row_counts(
        exact_groups(make_documents_df(spark, rows)), *COLUMNS
    ) == Counter(brute_force(rows))


def test_resolves_hash_collisions_by_content_across_snapshot_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BUCKET_BYTES", 4_000)
    rows = [(i, "hot" if i % 3 == 0 else f"Text {i * 7 % 50}") for i in range(300)]
    for batch in (rows[100:105], rows[105:], rows[:100]):
        index = SnapshotIndex(
            spark, str(tmp_path / "index"), digest=lambda text: text[-1:]
        )
        index.add(make_documents_df(spark, batch))
    assert len({snapshot.buckets for snapshot in index.snapshots()}) > 1
    assert collect_row_counts(index.groups(), *COLUMNS) == Counter(brute_force(rows))
    stored = [
        row.text
        for snapshot in index.snapshots()
        for row in snapshot.texts().collect()
        if row.stored
    ]
    assert sorted(stored) == sorted({ascii_lower(text) for _, text in rows})


def test_failed_batch_is_safe_to_retry_and_lookup_returns_only_matches(
    spark, tmp_path, monkeypatch
):
    index = SnapshotIndex(spark, str(tmp_path / "it's an index"))
    rows = [(1, "a"), (2, "A")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Snapshot, "write_filters", lambda self: 1 / 0)
        index.add(make_documents_df(spark, rows))
    snapshot = index.add(make_documents_df(spark, rows))
    assert collect_row_counts(index.groups(), *COLUMNS) == Counter(brute_force(rows))

    digests = [(exact_dedup.sha256(text),) for text in (b"a", b"b", b"c")]
    incoming_df = spark.createDataFrame(digests, "digest binary")
    assert collect_row_counts(snapshot.screen(incoming_df, 4)) == Counter(digests[:1])
    candidates_df = snapshot.candidates(incoming_df, 4)
    assert [row.text for row in candidates_df.collect()] == ["a"]
    assert not [
        table for table in spark.catalog.listTables() if "buckets" in table.name
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 100, 5_000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    hashes = np.random.default_rng(size).integers(-(2**63), 2**63, size + 10**5)
    keys, absent_keys = np.split(hashes, [size])
    fuse_filter = FuseFilter.from_bytes(FuseFilter.build(np.tile(keys, 2)).to_bytes())
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).sum() <= 10
    assert size < 5_000 or len(fuse_filter.cells) < 1.4 * size
