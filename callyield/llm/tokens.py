"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

from callyield.llm import corpus
from callyield.llm.batches import slice_batches
from callyield.llm.encoder import Encoder, merge_ranks

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TEXT_BATCH_BYTES = 8 * 1024 * 1024
ID_BYTES = 4

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_ARROW_PIECE_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def token_pieces(
    docs_df: DataFrame,
    max_length: int,
    eos_token_id: int,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents into rows of ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    ``ids`` holds little-endian 32-bit token ids, and ``eos_token_id`` is appended to each document.
    Only documents longer than ``max_length`` ids are split; every piece is full length except
    possibly the first. ``tokenizer_file`` is a ``tokenizers`` library file, located by default in
    the TOKENIZER_DIR directory. It is read on the driver.

    Texts are never truncated; a null or empty text encodes to just ``eos_token_id``. Every row is
    treated as a document, including duplicates and rows with a null id. Other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_json = path.read_text(encoding="utf-8")
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer_json, merge_ranks(tokenizer_json))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(*tokenizer_bc.value)
        eos_bytes = eos_token_id.to_bytes(ID_BYTES, "little")
        for batch in slice_batches(batches, limit=TEXT_BATCH_BYTES):
            encoded = encoder.encode(batch["text"])
            for sub_batch in slice_batches([batch]):
                pieces = [
                    (doc_id, *piece)
                    for doc_id, ids in zip(sub_batch["doc_id"].to_pylist(), encoded)
                    for piece in _split_into_pieces(
                        ids.tobytes() + eos_bytes, max_length
                    )
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(pieces, _ARROW_PIECE_TYPE)
                )

    texts_df = corpus.ensure_min_partitions(
        docs_df.select(corpus.long_id(), corpus.sanitize_text())
    )
    return texts_df.mapInArrow(tokenize_batches, _PIECES_SCHEMA)


def _split_into_pieces(
    ids: bytes, max_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    num_tokens = len(ids) // ID_BYTES
    end_offsets = range(
        num_tokens % max_length or max_length, num_tokens + 1, max_length
    )
    for piece_idx, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
        yield piece_idx, start, end - start, ids[ID_BYTES * start : ID_BYTES * end]
