"""Encode texts with a ``tokenizers`` definition, once per distinct word when that is equivalent."""

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from callyield.llm.batches import slice_texts

WORD_BATCH_BYTES = 64 * 1024

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
# Byte-level vocabularies map these unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]

_PLAIN_WORD = r"^ \pL+[[:punct:]]?$"
_PLAIN_PARTS = r" [^ [:punct:]]+|[[:punct:]]"
_PLAIN_BYTES = 100


def merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Return the token ranks of a byte-level BPE that splits at every space before a word.

    Return None for any other tokenizer, or if the token IDs do not follow the merge order.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    unsupported = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(model.get(option) for option in unsupported)
        or any(
            tok["lstrip"] or tok["rstrip"] or " " in tok["content"]
            for tok in added_tokens
        )
        or not all(
            tok["content"].startswith("<") and tok["content"][1:]
            for tok in added_tokens
        )
    ):
        return None
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    if merged_tokens != sorted(set(merged_tokens), key=model["vocab"].get):
        return None
    byte_decoder = dict(enumerate(_UNPRINTABLE, 0x100))
    tokens = [*(tok for tok in model["vocab"] if len(tok) == 1), *merged_tokens]
    return {
        tok.translate(byte_decoder).encode("latin-1"): model["vocab"][tok]
        for tok in tokens
    }


class Encoder:
    """Encodes Arrow string arrays. Without ``ranks``, each text is tokenized as a whole.

    Given ranks from :func:`merge_ranks`, texts are split into words and each distinct word is
    encoded once. Plain words do not need the full tokenizer pipeline, so tiktoken encodes them.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = ranks is not None
        if self.by_word:
            self.merger = tiktoken.Encoding(
                "plain", pat_str=_PLAIN_PARTS, mergeable_ranks=ranks, special_tokens={}
            )
            self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self.token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token IDs of each text as a little-endian uint32 array."""
        words, offsets = (
            _split_words(texts) if self.by_word else (texts, range(len(texts) + 1))
        )
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary)
        for start, end in zip(offsets, offsets[1:]):
            yield ids_by_word.take(dict_encoded.indices[start:end]).values.to_numpy()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if not self.by_word:
            return _id_lists(words, self._tokenize)
        is_short = pc.less(pc.binary_length(words), _PLAIN_BYTES)
        is_plain = pc.and_(is_short, pc.match_substring_regex(words, _PLAIN_WORD))
        fallback_ids = _id_lists(words.filter(pc.invert(is_plain)), self._tokenize)
        all_ids = pa.concat_arrays(
            [fallback_ids, _id_lists(words.filter(is_plain), self._merge)]
        )
        return all_ids.take(pc.sort_indices(pc.sort_indices(is_plain)))

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.array(encoding.word_ids, np.int64)

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self.merger.encode_to_numpy("".join(words.to_numpy(zero_copy_only=False)))
        word_ends = pc.binary_length(words).to_numpy().cumsum()
        return ids, np.searchsorted(word_ends, self.token_bytes[ids].cumsum())


def _id_lists(
    words: pa.Array, encode_fn: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
) -> pa.Array:
    """Return a list of token IDs per word. ``encode_fn`` returns flat IDs and their word indices."""
    ids, counts = [np.empty(0, "<u4")], [[0]]
    for batch in slice_texts(words, WORD_BATCH_BYTES):
        batch_ids, word_indices = encode_fn(batch)
        ids.append(batch_ids)
        counts.append(np.bincount(word_indices, minlength=len(batch)))
    return pa.LargeListArray.from_arrays(
        np.concatenate(counts).cumsum(), np.concatenate(ids)
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at every space before a word, returning the words and per-text word offsets."""
    texts = pa.concat_arrays([texts]).cast(pa.large_string())
    _, offsets_buf, data_buf = texts.buffers()
    text_offsets = np.frombuffer(offsets_buf, np.int64, len(texts) + 1)
    data = np.frombuffer(data_buf, np.uint8, text_offsets[-1])
    is_word_start = np.isin(np.arange(256), _WHITESPACE_LEAD_BYTES, invert=True)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == ord(" ")) & is_word_start[data[1:]]
    is_split[text_offsets - 1] = False
    is_split[text_offsets] = True
    splits = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buf
    )
    return words, np.searchsorted(splits, text_offsets)
