"""Scoring documents for abusive language, with a lexicon that is learned from labelled ones."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callyield.llm import corpus, minhash
from callyield.llm.abuse import AbuseScorer, Lexicon
from callyield.llm.batches import slice_batches, slice_texts
from callyield.llm.fitting import fit_logistic, sigmoid
from callyield.llm.lexicon import Matcher
from callyield.storage.scratch import materialize, short_lived_scratch

THRESHOLD = 0.7
MAX_EXAMPLES = 30_000
MAX_ALLOWLIST_SIZE = 50_000
MAX_TERM_LENGTH = 40
FOLDS = 4
MIN_TOXIC_DOCS = 2
MIN_LOG_RATIO = 6.0
# Without examples, one hit makes a sentence toxic, and a page needs several.
PRIOR_WEIGHTS = np.array([-4.0, 2.0, 2.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, and logistic weights for the amount and the density of its hits in a text."""

    lexicon: Lexicon
    weights: np.ndarray

    @classmethod
    def from_terms(cls, terms: Iterable[str], harmless: Iterable[str] = ()):
        """A model of the caller's own word lists, for use without labels."""
        lists = (frozenset(map(str.lower, words)) for words in (terms, harmless))
        return cls(Lexicon(*lists), PRIOR_WEIGHTS)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Learn from at most ``max_examples`` of the ``labels`` ``(doc_id, toxic)``, chosen by hash.

    The lexicon holds every telling word, and at most ``MAX_HARMLESS`` look-alikes, the commonest.
    The weights are cross-fitted: each example is read with a lexicon learned from the other folds,
    so they reflect how the lexicon does on texts that it has not seen.

    Labels without a value or a document are passed over. Equal texts are one example, toxic if
    any label says so. Near copies with the same label count once together, for each word that any
    of them holds. Without toxic examples nothing is toxic.
    """
    known = labels.select(corpus.long_id(), F.col("toxic").cast("boolean")).dropna()
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id")).limit(max_examples))
    texts = docs.select(corpus.long_id(), corpus.sanitize_text()).join(chosen, "doc_id")
    examples = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with short_lived_scratch(docs.sparkSession):
        examples = materialize(
            examples.withColumn("example", F.monotonically_increasing_id())
        )
        examples = examples.join(
            F.broadcast(_group_near_duplicates(examples)), "example"
        )
        *without_fold, lexicon = _build_fold_lexicons(examples)
        readings = _compute_out_of_fold_hits(examples, without_fold).toArrow()
    readings = readings.sort_by([(name, "ascending") for name in readings.column_names])
    hits, words, toxic, copies = (column.to_numpy() for column in readings.columns)
    features = _build_features(hits, words)
    weights = fit_logistic(features, toxic, PRIOR_WEIGHTS, pull=1.0, shares=1 / copies)
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1, which depends on the ``text`` alone.

    Every input row gives one row, and an empty table gives none; equal texts get equal scores.
    Texts of any length are read whole, and null or empty ones score like any without a hit. Other
    columns pass through, except an earlier ``score``. There is no shuffle.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        meter = AbuseScorer(model.lexicon)
        for texts in batches:
            for part in slice_texts(texts):
                margins = (_build_features(*meter.read(part)) * model.weights).sum(
                    axis=1
                )
                yield pa.array(sigmoid(margins))

    # Marked so, the function is not copied into a later filter and run a second time.
    once = F.arrow_udf(score, "double").asNondeterministic()
    return docs.withColumn("score", once(corpus.sanitize_text()))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """The rows that score below ``threshold``, unchanged and with all their columns."""
    scored = score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") < threshold).select("row.*")


def _build_features(hits: np.ndarray, words: np.ndarray) -> np.ndarray:
    per_hundred_words = 100 * hits / (words + 10)
    return np.column_stack(
        [np.ones(len(hits)), np.log1p(hits), np.log1p(per_hundred_words)]
    )


def _group_near_duplicates(examples: DataFrame) -> DataFrame:
    """Each example's ``family`` of near copies with its label, their number and their ``fold``.

    Near copies share a fold, so that none is read with a lexicon learned from another.
    """

    def signatures(texts: pa.Array) -> pa.Array:
        return pa.array(
            [minhash.signature(text.as_py()) for text in texts], pa.binary()
        )

    signature = F.arrow_udf(signatures, "binary")(F.col("text").cast("binary")).alias(
        "signature"
    )
    fold = F.pmod(F.hash("text"), F.lit(FOLDS)).alias("fold")
    rows = examples.select("example", "toxic", fold, signature).toArrow()
    rows = rows.sort_by([("signature", "ascending"), ("fold", "ascending")])
    first = minhash.find_canonical_indices(rows["signature"].to_pylist())
    family = 2 * first + rows["toxic"].to_numpy()
    found = {"family": family, "copies": np.bincount(family)[family]}
    table = pa.table(
        {"example": rows["example"], "fold": rows["fold"].take(first), **found}
    )
    return examples.sparkSession.createDataFrame(table)


def _build_fold_lexicons(examples: DataFrame) -> list[Lexicon]:
    """A lexicon for each view of the examples: without each fold in turn, and last with all."""
    views = range(FOLDS + 1)
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), 0)
    examples = examples.withColumn("words", words)
    tallies = [
        F.array(*(F.count_if(side & (F.col("fold") != view)) for view in views)).alias(
            name
        )
        for name, side in (("bad", F.col("toxic")), ("good", ~F.col("toxic")))
    ]
    totals = examples.select("family", "fold", "toxic").distinct().agg(*tallies).first()
    word = F.explode_outer(F.array_distinct("words")).alias("word")
    sightings = examples.select("family", "copies", "fold", "toxic", word)
    sightings = sightings.filter(F.length("word") <= MAX_TERM_LENGTH)
    # Only near copies can repeat a sighting, so the others are spared that shuffle.
    sightings = sightings.filter("copies = 1").union(
        sightings.filter("copies > 1").distinct()
    )
    counts = materialize(sightings.groupBy("word").agg(*tallies))

    telling = [
        _is_toxic_indicator(view, totals.bad[view], totals.good[view]) for view in views
    ]
    judged = counts.select("word", F.array(*telling).alias("views"))
    rows = judged.filter(F.array_contains("views", True)).collect()
    terms = [frozenset(row.word for row in rows if row.views[view]) for view in views]

    alike = _filter_similar_words(
        counts.filter(F.col("good")[FOLDS] > 0), frozenset().union(*terms)
    )
    alike = (
        alike.orderBy(F.desc(F.col("good")[FOLDS]), "word")
        .limit(MAX_ALLOWLIST_SIZE)
        .collect()
    )
    return [
        Lexicon(
            own,
            frozenset(row.word for row in alike if row.good[view] > row.bad[view])
            - own,
        )
        for view, own in enumerate(terms)
    ]


def _is_toxic_indicator(view: int, toxic_docs: int, clean_docs: int) -> Column:
    """Whether a word is mostly in toxic examples, and more often than chance would put it there."""
    bad = F.col("bad")[view]
    good = F.col("good")[view]
    usual = (toxic_docs + 1) / (toxic_docs + clean_docs + 2)
    share = (bad + 1e-9) / (bad + good + 2e-9)
    log_ratio = bad * F.log(share / usual) + good * F.log((1 - share) / (1 - usual))
    return (
        (bad >= MIN_TOXIC_DOCS)
        & (share > (2 + usual) / 3)
        & (log_ratio >= MIN_LOG_RATIO)
    )


def _filter_similar_words(counts: DataFrame, terms: frozenset[str]) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            edits = pa.array(map(matcher.edits, batch["word"].to_pylist()), pa.int8())
            yield batch.filter(pc.is_valid(edits))

    return counts.mapInArrow(keep, counts.schema)


def _compute_out_of_fold_hits(
    examples: DataFrame, lexicons: Sequence[Lexicon]
) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meters = list(map(AbuseScorer, lexicons))
        for batch in slice_batches(batches):
            for fold, meter in enumerate(meters):
                own = batch.filter(pc.equal(batch["fold"], fold))
                hits, words = (
                    each.astype(np.float64) for each in meter.read(own["text"])
                )
                carried = {name: own[name] for name in ("toxic", "copies")}
                yield pa.record_batch({"hits": hits, "words": words, **carried})

    return examples.mapInArrow(
        read, "hits double, words double, toxic boolean, copies bigint"
    )
