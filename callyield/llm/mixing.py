"""Mixing the sources of a corpus to target weights, by balanced sampling of whole documents."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil, isqrt
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callyield.llm import corpus, cube
from callyield.operators.ordered import (
    PrecedingAggregate,
    with_row_number,
    with_running_aggregates,
)
from callyield.storage.scratch import materialize

BLOCK_DOCS = 1_024
TOLERANCE = 0.001
WORD = r"[^\x20\x09-\x0D]+"

# Adds a ``weight`` column to a materialized DataFrame with one row per ``source``.
type Weights = Callable[[DataFrame], DataFrame]


def weights_by_name(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of zero."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = with_row_number(
            sources, [F.isnull("source"), "source"], "place", start=0
        )
        weight = F.get(
            F.lit(list(map(float, cycle))), (F.col("place") % len(cycle)).cast("int")
        )
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


@dataclass(frozen=True)
class Recipe:
    """Settings for a mix of ``volume`` times the corpus word count, split by source ``weights``.

    Each source is capped at ``max_repeats`` times its word count. Any shortfall is redistributed
    among the other sources, again by weight.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 1
    seed: int = 0


def plan_mix(
    docs: DataFrame, recipe: Recipe, docs_per_block: int = BLOCK_DOCS
) -> DataFrame:
    """Compute how many copies of each row to sample. ``docs`` must also have a ``source`` column.

    Returns ``doc_id``, ``variant``, ``source``, ``size`` (word count), ``source_size``, ``target``
    (the source's word count in the mix) and ``copies``: the source's sampling rate, rounded up or
    down so that its word and document counts both match their expected values. The cube method's
    flight phase runs on blocks of about ``docs_per_block`` documents, so a large source is spread
    over many tasks. Undecided documents are merged into new blocks and the flight phase repeats,
    until two documents per source remain for the landing phase. The sample depends only on the
    rows and the seed.

    Each input row is a document and gives one output row, including duplicates and rows with a
    null id; ties in size are broken by id. Texts are never truncated, and null or blank texts have
    size 0. Null counts as a source. A source with no words or no weight contributes nothing, and
    empty input gives empty output. Other columns are ignored.
    """
    if docs_per_block < 4:
        raise ValueError("block_docs must be at least 4")
    word_count = (
        F.regexp_count(corpus.sanitize_text(), F.lit(WORD)).cast("bigint").alias("size")
    )
    doc_sizes = materialize(
        docs.select(
            corpus.long_id(), corpus.variant_hash("source"), "source", word_count
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("docs")
        )
    )
    pending = corpus.build_lookup(
        _allocate_targets(sources, recipe), ["source"], "docs"
    ).join(doc_sizes)
    num_blocks = F.ceil(F.col("docs") / docs_per_block)
    pending = pending.withColumns(
        {
            "copies": F.zeroifnull(F.try_divide("target", "source_size")),
            "blocks": num_blocks,
            "block": F.pmod(
                F.xxhash64("doc_id", "variant", F.lit(recipe.seed)), num_blocks
            ),
        }
    )

    # Both the number of blocks merged into one per round and the number of documents each block
    # leaves undecided for the landing phase.
    fan_in = isqrt(docs_per_block)
    max_blocks = sources.agg(F.max(num_blocks)).first()[0] or 1
    decided = []
    while max_blocks > 1:
        flight_result = materialize(_sample_blocks(pending, recipe.seed, fan_in))
        decided.append(flight_result.filter("copies = floor(copies)"))
        pending = flight_result.filter("copies != floor(copies)").withColumns(
            {
                "blocks": F.ceil(F.col("blocks") / fan_in),
                "block": F.floor(F.col("block") / fan_in),
            }
        )
        max_blocks = ceil(max_blocks / fan_in)
    sampled = reduce(
        DataFrame.union, decided, _sample_blocks(pending, recipe.seed, fan_in)
    )
    return sampled.selectExpr(
        *doc_sizes.columns, "source_size", "target", "bigint(copies) AS copies"
    )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, as many times as :func:`plan_mix` specifies."""
    return corpus.repeat_rows(
        docs, plan_mix(docs, recipe), corpus.variant_hash("source")
    )


def _allocate_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Allocate a target word count to each source using the water-filling algorithm.

    Sources are sorted in the order they reach their caps. Treating each prefix as capped gives a
    candidate level (words per unit of weight) for the remaining sources. The correct level is the
    maximum of these candidates.
    """
    max_words = F.col("source_size") * float(recipe.max_repeats)
    weighted = materialize(recipe.weights(sources).withColumn("most", max_words))
    total_words, total_weight = weighted.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    running_totals = with_running_aggregates(
        weighted.filter("weight > 0"),
        [F.try_divide("most", "weight"), "source"],
        full_words=PrecedingAggregate(F.sum, "most"),
        full_weight=PrecedingAggregate(F.sum, "weight"),
    )
    candidate_levels = F.try_divide(
        recipe.volume * (total_words or 0) - F.zeroifnull("full_words"),
        (total_weight or 0) - F.zeroifnull("full_weight"),
    )
    words_per_weight = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least("most", F.col("weight") * words_per_weight).alias("target")
    return weighted.select("source", "source_size", "docs", target)


def _sample_blocks(pending: DataFrame, seed: int, max_undecided: int) -> DataFrame:
    """Run the flight phase on the fractional part of ``copies`` in each block.

    Sources with a single block also run the landing phase.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "descending") for name in ("size", "doc_id", "variant")]
        )
        first_row = block.slice(0, 1).to_pylist()[0]
        rng = Random(
            repr((seed, first_row["source"], first_row["blocks"], first_row["block"]))
        )
        probabilities, whole_copies = np.modf(block["copies"].to_numpy())
        units = block["size"].to_pylist(), probabilities.tolist()
        if first_row["blocks"] == 1:
            extra_copies = cube.draw_balanced_sample(
                *units, rng, TOLERANCE * first_row["target"]
            )
        else:
            extra_copies = cube.run_flight_phase(*units, rng, max_undecided)
        return block.set_column(
            block.column_names.index("copies"), "copies", [whole_copies + extra_copies]
        )

    return pending.groupBy("source", "block").applyInArrow(sample_block, pending.schema)
