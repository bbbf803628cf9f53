"""Small synthetic corpora for the tests."""

import string
from collections import Counter
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "a b base_spans blob block carried component component_id content copies count digest first"
    " fingerprint hash ids keep_id kept key lane length line lines n n_dropped n_lines n_links node"
    " nth offset path piece row run score sequence_id size spans start target variant weight"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def prose(random: Random, words: int) -> str:
    syllables = "ba ke lo mi nu pra sté tö vu wen ya zor".split()
    word_syllables = (
        random.choices(syllables, k=random.randint(1, 3)) for _ in range(words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build ``(doc_id, text)`` rows with nulls, blanks, long texts, ties and duplicate rows/IDs."""
    rng = Random(0)
    shared_line = "A line that several documents share"
    long_text = "\n".join(prose(rng, 40) for _ in range(2_500))
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, "two words"),
        (7, "École İstanbul ΣΊΣΥΦΟΣ 😀 non\u00a0breaking\u2003space \x00 nul"),
        (8, "école İstanbul ΣΊΣΥΦΟΣ 😀 non\u00a0breaking\u2003space \x00 nul"),
        (9, long_text),
        (10, f"{long_text}\n{shared_line}"),
        (11, f"{shared_line}\n{shared_line}\nshort"),
        (11, f"{shared_line}\n{shared_line}\nshort"),
        (12, prose(rng, 30)),
        (12, f"{prose(rng, 30)}\n  {shared_line.upper()}\r"),
        (None, f"{shared_line}\n{prose(rng, 30)}"),
        (None, "one"),
        (None, None),
        (-(2**63), prose(rng, 20)),
        (2**63 - 1, "two words"),
    ]


def make_documents_df(
    spark: SparkSession, rows, add_conflicting_columns: bool = True
) -> DataFrame:
    """Build documents from ``(doc_id, text[, source])`` rows, with optional conflicting columns."""
    padded_rows = [
        (row[0], row[1], None, row[2] if len(row) > 2 else None, None) for row in rows
    ]
    docs = spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(3)
    return with_conflicting_columns(docs) if add_conflicting_columns else docs


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def find_connected_components(num_nodes: int, has_edge) -> list[set[int]]:
    """Return the connected component of each node, using brute-force pairwise comparison."""
    components = [{node} for node in range(num_nodes)]
    for a in range(num_nodes):
        for b in range(a):
            if components[a] is not components[b] and has_edge(a, b):
                components[a] |= components[b]
                for node in components[a]:
                    components[node] = components[a]
    return components


def min_non_null(ids) -> int | None:
    return min((value for value in ids if value is not None), default=None)
