"""Tests for spelling variant grouping and connected components against brute-force references."""

import os
import random
import re
from itertools import combinations, pairwise

import pytest

from callyield.bank import SUBSCRIBED
from callyield.operators import lookup
from callyield.operators.components import connected_components
from callyield.operators.spellings import group_spelling_variants
from callyield.plans import segments
from tests.comparison import assert_rows_equal
from tests.plain_data import group_by, records, yes_count


def is_within_one_edit(left: str, right: str) -> bool:
    if left == right:
        return True
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) < 5 or len(longer) - len(shorter) > 1:
        return False
    prefix_len = len(os.path.commonprefix([shorter, longer]))
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def brute_force_groups(rows):
    rows_by_job = group_by((row for row in rows if row["job"] is not None), "job")
    normalized = {
        job: re.sub("[A-Z]", lambda match: match[0].lower(), job.strip(" "))
        for job in rows_by_job
    }
    edges = (
        pair
        for pair in combinations(rows_by_job, 2)
        if is_within_one_edit(normalized[pair[0]], normalized[pair[1]])
    )
    for group in find_connected_components(rows_by_job, edges):
        canonical_job = min(group, key=lambda job: (-len(rows_by_job[job]), job))
        positives = sum(yes_count(rows_by_job[job]) for job in group)
        yield from (
            (job, len(rows_by_job[job]), canonical_job, positives) for job in group
        )


def test_job_groups_match_brute_force(spark, data_dir):
    expected = brute_force_groups(records(data_dir))
    assert_rows_equal(segments.job_spelling_groups(spark, data_dir), expected)


def test_matches_one_edit_at_any_position_but_not_two_edits(spark):
    rng = random.Random(3)
    jobs = []
    for length in (4, 5, 31, 32, 33, 64, 65, 1088, 1089, 1090):
        for pos in (
            range(length + 1)
            if length < 100
            else (0, 31, 32, 33, 1056, length - 1, length)
        ):
            for inserted, removed in (("é", 0), ("😀", 1), ("", 1), ("xy", 2)):
                text = "".join(rng.choices("abcdefg🌾", k=length))
                jobs += [text, text[:pos] + inserted + text[pos + removed :]]
    jobs += ["swapped", "swappde", "ÉCOLE", "éCOLE ", "ÉÉole", "\tbaker", "\t\tbaker"]
    rows = [{"job": job, "deposit": rng.choice(["yes", "no"])} for job in jobs]
    groups_df = group_spelling_variants(spark.createDataFrame(rows), "job", SUBSCRIBED)
    assert_rows_equal(groups_df, brute_force_groups(rows))


@pytest.mark.parametrize("broadcast_bytes", [4_000, lookup.BROADCAST_BYTES])
def test_connected_components_of_long_chain_star_and_isolated_pairs(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    chain = list(pairwise(range(200)))
    star = [(-1, leaf) for leaf in range(1000, 1150)]
    edges = [
        *chain,
        *star,
        (2**63 - 1, -(2**63)),
        (5000, 5001),
        (5001, 5000),
        (5000, 5000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    components = group_by(components_df.collect(), "component").values()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = sorted(sorted(row.node for row in rows) for rows in components)
    assert actual == sorted(map(sorted, expected))
