"""Text spans detected by a scanner, represented as ``array<struct<start, rank, end, kind>>``.

Offsets are zero-based code point indices, and ``end`` is exclusive. ``rank`` is the index of the
kind in its scanner's list, so sorting the structs orders them by start and then by kind.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start: int, rank: int, end: int, kind: string>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "rank": pa.int32(),
            "end": pa.int32(),
            "kind": pa.string(),
        }
    )
)


def as_text(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def count_by_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[kind]``. Overlapping spans are merged and use the first span's kind."""

    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists)
        return pa.array(
            (_redact(text.as_py(), row_spans.as_py()) for text, row_spans in pairs),
            pa.string(),
        )

    return F.arrow_udf(redact_batch, "string")(text, F.sort_array(spans))


def _redact(text: str | None, spans: list[dict] | None) -> str | None:
    if not text or not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
