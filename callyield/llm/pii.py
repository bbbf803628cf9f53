"""PII detection: high-recall patterns generate candidate spans, and boosted trees classify them."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callyield.llm import corpus
from callyield.llm.batches import slice_batches, slice_texts
from callyield.llm.fitting import BoostedTrees, fit_logistic, sigmoid
from callyield.llm.pii_candidates import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    base_spans,
    extract_features,
    candidate_spans,
)
from callyield.llm.pii_examples import generate_synthetic_examples
from callyield.llm.spans import ARROW_SPANS_TYPE, SPANS_TYPE

MAX_CANDIDATES = 20_000
SYNTHETIC_EXAMPLE_COUNT = 6_000
TARGET_PRECISION = 0.98
CANDIDATE_BATCH_SIZE = 10_000


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees, a logistic calibration of their margins, and a threshold per PII kind."""

    trees: BoostedTrees
    calibration: np.ndarray
    thresholds: Mapping[str, float]

    def accepted(
        self, candidates: Sequence[tuple[str, Span]]
    ) -> Iterator[tuple[int, float]]:
        """Yield the index and probability of each ``(text, span)`` meeting its kind's threshold."""
        features = np.array(
            [extract_features(*candidate) for candidate in candidates], np.float32
        )
        probabilities = sigmoid(
            _with_intercept(self.trees.margins(features)) @ self.calibration
        )
        thresholds = [self.thresholds[kind] for _, (_, _, kind) in candidates]
        return (
            (i, probabilities[i]) for i in np.flatnonzero(probabilities >= thresholds)
        )


def fit_pii_model(
    examples: DataFrame,
    max_candidates: int = MAX_CANDIDATES,
    precision: float = TARGET_PRECISION,
) -> PiiModel:
    """Train a model on rows of ``text`` and ground-truth ``spans``.

    At most ``max_candidates`` candidates are used, sampled by hash. The trees are trained on the
    candidates from two thirds of the texts. The rest are held out to calibrate the probabilities
    and to select, for each kind, the lowest threshold of at least 0.5 that reaches ``precision``.
    """
    text_hash = F.xxhash64("text").alias("lot")
    schema = "lot bigint, start int, kind string, features array<float>, label boolean"
    candidates = examples.select(text_hash, corpus.sanitize_text(), "spans").mapInArrow(
        _label_candidates, schema
    )
    sample = candidates.orderBy("lot", "start", "kind").limit(max_candidates).toArrow()
    held_out = sample["lot"].to_numpy() % 3 == 0
    if held_out.all():
        raise ValueError("the examples hold too few candidates to learn from")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(len(sample), -1)
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()[held_out]

    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    margins = _with_intercept(trees.margins(features[held_out]))
    held_out_labels = labels[held_out]
    calibration = fit_logistic(
        margins, held_out_labels, prior=np.array([0.0, 1.0]), pull=1.0
    )
    probabilities = sigmoid(margins @ calibration)
    thresholds = {
        kind: lowest_threshold(
            probabilities[kinds == kind], held_out_labels[kinds == kind], precision
        )
        for kind in KINDS
    }
    return PiiModel(trees, calibration, thresholds)


def fit_synthetic_model(spark: SparkSession) -> PiiModel:
    """Train a model for common PII formats on synthetic sentences."""
    return fit_pii_model(generate_synthetic_examples(spark, SYNTHETIC_EXAMPLE_COUNT))


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add ``base_spans`` and ``spans`` columns to ``docs``, in one pass without a shuffle.

    Base spans are well-formed emails, IPv4 addresses, card numbers and international phone
    numbers. ``spans`` contains all of them, plus each candidate that the model accepts unless it
    overlaps a base span or a higher-probability candidate; ties go to the earlier span. Pass the
    spans to :func:`callyield.llm.spans.redact_spans` to redact them.

    Returns one row per input row, including duplicates, so empty input gives empty output. Texts
    are never truncated; null and empty texts have no spans. Other columns pass through unless an
    output column replaces them.
    """

    def detect(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_detect_spans(part, model) for part in slice_texts(texts)]
        )

    detections = F.arrow_udf(
        detect, f"struct<base: {SPANS_TYPE}, every: {SPANS_TYPE}>"
    )(corpus.sanitize_text())
    annotated = docs.withColumn("spans", detections)
    return annotated.withColumns(
        {"base_spans": F.col("spans.base"), "spans": F.col("spans.every")}
    )


def lowest_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold, from 0.5 in 0.01 steps, that reaches ``precision``, else 1.0."""
    for threshold in np.arange(50, 100) / 100:
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0


def _detect_spans(texts: pa.Array, model: PiiModel) -> pa.Array:
    row_indices = pc.indices_nonzero(pc.match_substring_regex(texts, PREFILTER_PATTERN))
    matched_texts = dict(
        zip(row_indices.to_pylist(), texts.take(row_indices).to_pylist())
    )
    base = [[] for _ in range(len(texts))]
    scored_spans = [[] for _ in range(len(texts))]
    for row, text in matched_texts.items():
        base[row] += base_spans(text)
    candidates = (
        (row, span)
        for row, text in matched_texts.items()
        for span in candidate_spans(text)
    )
    for batch in batched(candidates, CANDIDATE_BATCH_SIZE):
        for i, probability in model.accepted(
            [(matched_texts[row], span) for row, span in batch]
        ):
            scored_spans[batch[i][0]].append((-probability, batch[i][1]))
    all_spans = [_resolve_overlaps(*row_spans) for row_spans in zip(base, scored_spans)]
    return pa.StructArray.from_arrays(
        [_as_arrow(base), _as_arrow(all_spans)], ["base", "every"]
    )


def _resolve_overlaps(
    base: list[Span], scored_spans: list[tuple[float, Span]]
) -> list[Span]:
    if not scored_spans:
        return base
    selected = list(base)
    covered_offsets = {offset for start, end, _ in base for offset in range(start, end)}
    for _, (start, end, kind) in sorted(scored_spans):
        if covered_offsets.isdisjoint(range(start, end)):
            covered_offsets.update(range(start, end))
            selected.append((start, end, kind))
    return selected


def _as_arrow(spans_by_row: list[list[Span]]) -> pa.Array:
    ranked = (
        [(start, KINDS.index(kind), end, kind) for start, end, kind in spans]
        for spans in spans_by_row
    )
    return pa.array(map(sorted, ranked), ARROW_SPANS_TYPE)


def _label_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's features and whether it overlaps a ground-truth span of its kind."""
    key_fields = {"lot": pa.int64(), "start": pa.int32(), "kind": pa.string()}
    row_type = pa.struct(
        key_fields | {"features": pa.list_(pa.float32()), "label": pa.bool_()}
    )
    for batch in slice_batches(batches):
        rows = []
        for text_hash, text, true_spans in zip(*batch.to_pydict().values()):
            for start, end, kind in candidate_spans(text):
                overlapping = (
                    span
                    for span in true_spans or []
                    if span["start"] < end and start < span["end"]
                )
                features = list(map(float, extract_features(text, (start, end, kind))))
                rows.append(
                    (
                        text_hash,
                        start,
                        kind,
                        features,
                        any(span["kind"] == kind for span in overlapping),
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _with_intercept(margins: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(margins)), margins])
