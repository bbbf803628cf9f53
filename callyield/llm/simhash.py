"""Near-duplicate document detection with SimHash (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm import corpus
from callyield.llm.hamming import unpack_bits, find_close_pairs
from callyield.storage.scratch import materialize

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 65_535


def simhash_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within ``max_distance`` bits.

    Returns ``doc_id``, ``variant``, ``fingerprint`` (64 bits), ``component`` (a numeric group
    label) and ``component_id`` (the group's smallest ``doc_id``). Fingerprints are deduplicated
    before the Hamming distance search, so duplicates add no search cost.

    Returns one row per input row, including duplicates. Empty input gives empty output. Texts are
    never truncated. Null, empty and blank texts have fingerprint 0 and are matched as usual. Rows
    with a null id are grouped but never supply the ``component_id``, which is null if the group
    has only such rows. Other columns are ignored.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = F.arrow_udf(compute_fingerprints, "bigint")(
        corpus.sanitize_text().cast("binary")
    )
    texts_df = corpus.ensure_min_partitions(docs_df.select(corpus.long_id(), "text"))
    hashed_df = materialize(
        texts_df.select("doc_id", corpus.variant_hash(), fingerprint_col.alias("node"))
    )
    nodes_df = materialize(
        hashed_df.groupBy("node").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    edges_df = find_close_pairs(nodes_df.selectExpr("node AS code"), max_distance)
    components_df = corpus.assign_components(nodes_df.drop("copies"), edges_df).drop(
        "first_id"
    )
    duplicates_df = nodes_df.join(components_df, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    return (
        corpus.build_lookup(duplicates_df, ["node"], "copies")
        .join(hashed_df, "left")
        .selectExpr(
            "doc_id",
            "variant",
            "node AS fingerprint",
            "coalesce(component, node) AS component",
            "coalesce(component_id, first_id, doc_id) AS component_id",
        )
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row per :func:`simhash_groups` group, with all columns unchanged.

    Retains the smallest ``doc_id``, with nulls sorted last. Ties are broken by text hash.
    """
    by_component = simhash_groups(docs_df, shingle_words, max_distance).groupBy(
        "component"
    )
    first_row = F.min(F.struct(F.isnull("doc_id"), "doc_id", "variant"))
    canonical_df = by_component.agg(first_row.alias("kept")).selectExpr(
        "kept.doc_id", "kept.variant", "1 AS copies"
    )
    return corpus.repeat_rows(docs_df, canonical_df, corpus.variant_hash())


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").view("<i8")[0]
    )
