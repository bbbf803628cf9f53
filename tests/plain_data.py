"""Test tables as plain Python rows, for brute-force reference implementations of the queries."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from functools import cache

import pandas as pd
import pyarrow.parquet as pq

from callyield.plans.sql_parts import MESSAGES
from tests.comparison import run_sql


@cache
def records(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/bank_records.parquet").to_pylist()


@cache
def messages(data_dir: str) -> list[dict]:
    """Load the captured messages with decoded fields and timezone-naive UTC timestamps."""
    return run_sql(f"WITH {MESSAGES} FROM messages", data_dir).to_pylist()


def filter_labelled(rows: Iterable[dict]) -> list[dict]:
    return [row for row in rows if row["deposit"] in ("yes", "no")]


def yes_count(rows: Iterable[dict]) -> int:
    return sum(row["deposit"] == "yes" for row in rows)


def group_by(
    rows: Iterable, key: str | Callable[..., Hashable]
) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def roc_area(scores: Iterable[float], labels: Iterable[bool]) -> float:
    """Compute ROC AUC with the Mann-Whitney rank-sum formula, counting ties as 0.5."""
    ranks = pd.Series(list(scores)).rank()
    is_positive = pd.Series(list(labels))
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return float((ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg))
