"""Score abusive language in text using lexicon matches weighted by their context."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callyield.llm.lexicon import Matcher

QUOTE_WINDOW = 12
CUE_WINDOW = 4
# Match weights for edit distances 0, 1 and 2, followed by the context multipliers.
EDIT_WEIGHTS = (1.0, 0.7, 0.4)
QUOTED, REPORTED, AIMED = 0.2, 0.5, 1.5

# Cue words for reported speech and for addressing the reader directly.
REPORTING_CUES = (
    "according alleged called calling claimed described dijo dit écrit escribió llamó nannte quote"
    " quoted said sagte says schrieb term traité word wrote".split()
)
SECOND_PERSON_CUES = (
    "dich dir eres toi tú u ur usted vous you you're your yourself".split()
)
# Map leetspeak digits and symbols back to the letters they replace.
LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

_WORD = re.compile(r"[^\W_]+")
_EDGE_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[]^_{|}~«»‘’“”„…¡¿"
_OPENS_QUOTE = r"""^[(\[]?["'«‘“„]"""
_CLOSES_QUOTE = r"""["'»’”“][)\].,;:!?]*$"""


@dataclass(frozen=True)
class Lexicon:
    """Abusive ``terms`` and an allowlist of ``harmless`` words that resemble them."""

    terms: frozenset[str]
    harmless: frozenset[str] = frozenset()


class AbuseScorer:
    """Scores Arrow arrays of texts, matching each distinct token only once per array."""

    def __init__(self, lexicon: Lexicon):
        self.harmless = lexicon.harmless
        self.matcher = Matcher(lexicon.terms)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total match weight and the word count of each text."""
        tokenized = pc.ascii_split_whitespace(texts)
        counts = tokenized.value_lengths().to_numpy()
        encoded = tokenized.flatten().dictionary_encode()
        vocab = pc.utf8_lower(encoded.dictionary)
        token_ids = encoded.indices.to_numpy()
        vocab_tokens = vocab.to_numpy(zero_copy_only=False)
        weights = np.fromiter(
            map(self._weight, vocab_tokens), np.float64, len(vocab_tokens)
        )

        hits = np.flatnonzero((weights > 0)[token_ids])
        ends = np.cumsum(counts)
        row_ids = np.searchsorted(ends, hits, side="right")
        factors = _context_factors(
            vocab, token_ids, hits, (ends - counts)[row_ids], ends[row_ids]
        )
        return (
            np.bincount(row_ids, weights[token_ids[hits]] * factors, len(texts)),
            counts,
        )

    def _weight(self, token: str) -> float:
        if token.isalpha():
            return self._word_weight(token)
        decoded = token.strip(_EDGE_PUNCTUATION).translate(LEETSPEAK_MAP)
        return max(
            self._word_weight(decoded),
            sum(map(self._word_weight, _WORD.findall(token))),
        )

    def _word_weight(self, word: str) -> float:
        distance = self.matcher.edits(word)
        return (
            0.0 if distance is None or word in self.harmless else EDIT_WEIGHTS[distance]
        )


def _context_factors(
    vocab: pa.Array,
    token_ids: np.ndarray,
    hits: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Return a multiplier per hit: lower in short quotes or reported speech, higher near "you"."""

    def find_positions(vocab_mask: pa.Array) -> np.ndarray:
        positions = np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[token_ids])
        return np.concatenate([[-1], positions, [len(token_ids)]])

    def last_at_or_before(positions: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return positions[np.searchsorted(positions, limits, side="right") - 1]

    def is_before(positions: np.ndarray, window: int) -> np.ndarray:
        return last_at_or_before(positions, hits) >= np.maximum(starts, hits - window)

    def is_after(positions: np.ndarray, window: int) -> np.ndarray:
        return positions[np.searchsorted(positions, hits)] < np.minimum(
            ends, hits + window + 1
        )

    openers = find_positions(pc.match_substring_regex(vocab, _OPENS_QUOTE))
    closers = find_positions(pc.match_substring_regex(vocab, _CLOSES_QUOTE))
    in_open_quote = last_at_or_before(openers, hits) > last_at_or_before(
        closers, hits - 1
    )
    is_quoted = (
        in_open_quote
        & is_before(openers, QUOTE_WINDOW)
        & is_after(closers, QUOTE_WINDOW)
    )
    is_reported = is_before(
        find_positions(pc.is_in(vocab, pa.array(REPORTING_CUES))), CUE_WINDOW
    )
    second_person = find_positions(pc.is_in(vocab, pa.array(SECOND_PERSON_CUES)))
    is_targeted = is_before(second_person, CUE_WINDOW) | is_after(
        second_person, CUE_WINDOW
    )
    return np.select(
        [is_quoted, is_targeted, is_reported], [QUOTED, AIMED, REPORTED], 1.0
    )
