"""Contact channel recommendation using a pooled model with per-channel residual effects."""

from collections.abc import Callable, Collection, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.models.logistic import LogisticModel, fit
from callyield.models.traits import Bands, Vocabulary, with_bands
from callyield.operators.lookup import BROADCAST_BYTES, estimate_row_bytes
from callyield.operators.metrics import Outcome, sum_measures
from callyield.operators.spellings import normalise_text
from callyield.storage.scratch import materialize

# Ridge penalty: shrinks each effect toward zero as if this many extra records showed no effect.
PRIOR_RECORDS = 25
# One-sided 95% confidence margin for an outcome with a standard deviation of about 0.4.
CAUTION = 1.645 * 0.4
MENU_BYTES = BROADCAST_BYTES
# Number of scores a task computes at a time, regardless of how many channels are broadcast.
SCORES_PER_BLOCK = 50_000

_BEST = "struct<score:double,channel:string>"
_Decoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def recommend_channel(
    df: DataFrame,
    key: str,
    channel: str,
    fields: Sequence[str],
    bands: Bands,
    outcome: Outcome,
    excluded_channels: Collection[str] = (),
) -> DataFrame:
    """Recommend the channel with the highest conversion score for each record.

    Channel names are matched ignoring case and surrounding whitespace. Every channel with a known
    outcome is a candidate unless it is in ``excluded_channels``. A score is the pooled probability
    plus the channel's effects, minus an uncertainty margin that guards against small-sample noise.
    ``current_score`` is the score of the channel actually used, and ``gain`` is the uplift from
    switching; both are null if that channel is not a candidate. The comparison controls for
    ``fields`` but cannot correct for other confounders that influenced channel assignment.
    """
    feature_cols = [name for name in fields if name != channel]
    df = df.withColumn("_channel", normalise_text(channel))
    is_training_row = (
        outcome.is_known
        & F.isnotnull("_channel")
        & ~F.col("_channel").isin(*excluded_channels)
    )
    pooled_model = fit(df.filter(is_training_row), feature_cols, outcome, bands)

    # The code after the last feature code represents the per-channel intercept.
    vocabulary = Vocabulary.of(feature_cols, pooled_model.terms)
    intercept_code = len(vocabulary.codes) + 1
    codes = F.array(*map(vocabulary.encoded, feature_cols), F.lit(intercept_code))
    encoded_df = with_bands(df, bands).withColumn("_codes", codes)
    train_df = encoded_df.filter(is_training_row).select(
        "_channel", "_codes", outcome.is_positive.alias("won")
    )
    unpack = _make_decoder(pooled_model, vocabulary)

    effects = materialize(
        _fit_channel_effects(train_df, unpack, intercept_code, len(feature_cols) + 1)
    )
    scored_df = _with_channel_scores(
        encoded_df.select(key, channel, "_channel", "_codes"), unpack, effects
    )
    return scored_df.selectExpr(
        key,
        channel,
        f"_best.channel AS best_{channel}",
        f"{_clip_probability('_best.score')} AS best_score",
        f"{_clip_probability('_current')} AS current_score",
        "best_score - current_score AS gain",
    )


def _make_decoder(pooled_model: LogisticModel, vocabulary: Vocabulary) -> _Decoder:
    """Build a function mapping ``_codes`` to a code matrix (one row per record) and pooled probabilities.

    Tasks run nested functions, which are pickled by value, so executors do not need this package.
    """
    terms = [
        *(pooled_model.terms[feature] for feature in vocabulary.codes),
        pooled_model.intercept,
    ]
    coefficients = np.array([0.0, *(term.coefficient for term in terms)])
    codes_per_row = len(vocabulary.fields) + 1

    def unpack(code_lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        codes = code_lists.flatten().to_numpy().reshape(-1, codes_per_row)
        return codes, 1 / (1 + np.exp(-coefficients[codes].sum(axis=1)))

    return unpack


def _with_channel_scores(
    encoded_df: DataFrame, unpack: _Decoder, effects: DataFrame
) -> DataFrame:
    """Add each record's ``_best`` score and channel, and the ``_current`` score of its actual channel.

    Effects are broadcast in chunks of about ``MENU_BYTES``, with one pass over the records per chunk.
    """
    num_chunks = (
        effects.agg(F.sum(estimate_row_bytes(effects))).first()[0] or 0
    ) // MENU_BYTES + 1
    score_updates = {
        "_best": F.greatest("_best", "_offer.best"),
        "_current": F.coalesce("_current", "_offer.current"),
    }
    null_col = F.lit(None)
    scored_df = encoded_df.withColumns(
        {"_best": null_col.cast(_BEST), "_current": null_col.cast("double")}
    )
    for chunk_idx in range(num_chunks):
        chunk = effects.filter(
            F.pmod(F.xxhash64("channel"), F.lit(num_chunks)) == chunk_idx
        ).toArrow()
        if not chunk.num_rows:
            continue
        if chunk_idx:
            scored_df = materialize(scored_df)
        chunk_scores = _offer(encoded_df.sparkSession, chunk, unpack)
        scored_df = (
            scored_df.withColumn("_offer", chunk_scores)
            .withColumns(score_updates)
            .drop("_offer")
        )
    return scored_df


def _offer(spark: SparkSession, menu: pa.Table, unpack: _Decoder) -> Column:
    """Return each record's ``best`` channel and ``current`` score for one chunk of effects (``menu``).

    Ties go to the channel whose name sorts last.
    """
    menu = menu.sort_by([("channel", "descending")])
    effects_by_code = np.stack(menu["effects"].to_numpy(), axis=1)
    effects_bc = spark.sparkContext.broadcast(
        (menu["channel"].combine_chunks(), effects_by_code)
    )
    rows_per_block = max(1, SCORES_PER_BLOCK // menu.num_rows)

    @F.arrow_udf(f"struct<best:{_BEST},current:double>")
    def score_channels(current_channels: pa.Array, code_lists: pa.Array) -> pa.Array:
        names, effects = effects_bc.value
        codes, pooled_probs = unpack(code_lists)
        current_idx = (
            pc.index_in(current_channels, names.cast(current_channels.type))
            .fill_null(-1)
            .to_numpy()
        )
        best_idx, (best_scores, current_scores) = np.zeros(
            len(current_idx), int
        ), np.zeros((2, len(current_idx)))
        for start in range(0, len(current_idx), rows_per_block):
            block = slice(start, start + rows_per_block)
            term_effects = (effects.take(code, axis=0) for code in codes[block].T)
            scores = sum(term_effects, pooled_probs[block, None])
            best_idx[block], rows = scores.argmax(axis=1), np.arange(len(scores))
            best_scores[block], current_scores[block] = (
                scores[rows, best_idx[block]],
                scores[rows, current_idx[block]],
            )
        best = pa.StructArray.from_arrays(
            [best_scores, names.take(best_idx)], ["score", "channel"]
        )
        current_scores = pa.array(current_scores, mask=current_idx < 0)
        return pa.StructArray.from_arrays([best, current_scores], ["best", "current"])

    return score_channels("_channel", "_codes")


def _fit_channel_effects(
    train_df: DataFrame, unpack: _Decoder, intercept_code: int, num_terms: int
) -> DataFrame:
    """Fit a ridge regression on each channel's residuals, using sums aggregated per code pair."""
    ridge_penalty = PRIOR_RECORDS
    margin_scale = CAUTION

    def solve_ridge(pair_sums: pa.Table) -> pa.Table:
        first = pair_sums["first"].to_numpy()
        second = pair_sums["second"].to_numpy()
        gram_matrix, residuals = np.zeros((2, intercept_code + 1, intercept_code + 1))
        gram_matrix[first, second] = gram_matrix[second, first] = pair_sums[
            "n"
        ].to_numpy()
        residuals[first, second] = pair_sums["residual"].to_numpy()
        effects = np.linalg.solve(
            gram_matrix + ridge_penalty * np.eye(intercept_code + 1),
            residuals.diagonal(),
        )
        num_records = int(gram_matrix[intercept_code, intercept_code])
        effects[intercept_code] -= margin_scale * np.sqrt(
            num_terms / (num_records + ridge_penalty)
        )
        channel = pair_sums["_channel"][:1]
        return pa.table(
            {"channel": channel, "n_records": [num_records], "effects": [effects]}
        )

    return (
        _compute_pair_sums(train_df, unpack)
        .groupBy("_channel", "first", "second")
        .agg(*sum_measures("n", "residual"))
        .groupBy("_channel")
        .applyInArrow(
            solve_ridge, "channel string, n_records bigint, effects array<double>"
        )
    )


def _compute_pair_sums(train_df: DataFrame, unpack: _Decoder) -> DataFrame:
    """Compute code co-occurrence counts ``n`` and each code's ``residual`` sum, per batch and channel.

    Pairs are counted with a matrix product to avoid exploding each record into one row per pair.
    """

    def sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, pooled_probs = unpack(batch["_codes"])
            residuals = batch["won"].to_numpy(zero_copy_only=False) - pooled_probs
            channels = batch["_channel"].dictionary_encode()
            channel_ids = channels.indices.to_numpy()
            rows_by_channel = np.split(
                channel_ids.argsort(kind="stable"), np.bincount(channel_ids).cumsum()
            )[:-1]
            for name, rows in zip(channels.dictionary, rows_by_channel, strict=True):
                is_present = np.bincount(codes[rows].ravel()) > 0
                is_present[0] = True
                present_codes = np.flatnonzero(is_present)
                code_to_column = is_present.cumsum() - 1
                design_matrix = np.zeros((len(rows), len(present_codes)))
                np.put_along_axis(design_matrix, code_to_column[codes[rows]], 1, axis=1)
                design_matrix[:, 0] = 0
                gram_matrix = np.triu(design_matrix.T @ design_matrix)
                first, second = gram_matrix.nonzero()
                yield pa.record_batch(
                    {
                        "_channel": pa.repeat(name, len(first)),
                        "first": present_codes[first],
                        "second": present_codes[second],
                        "n": gram_matrix[first, second].astype(np.int64),
                        "residual": (residuals[rows] @ design_matrix)[first]
                        * (first == second),
                    }
                )

    schema = "_channel string, first bigint, second bigint, n bigint, residual double"
    return train_df.mapInArrow(sum_pairs, schema)


def _clip_probability(score_expr: str) -> str:
    return f"nvl2({score_expr}, least(greatest({score_expr}, 0D), 1D), NULL)"
