"""Detect toxic passages as maximum-scoring segments of word log-odds.

Words are scored by toxic versus clean log-odds under Dirichlet priors (Monroe, Colaresi and Quinn, 2008).
One linear scan finds all maximal segments (Ruzzo and Tompa, 1999). In clean text of n words, the best score follows
the extreme value distribution P(best >= x) = 1 - exp(-K n exp(-lambda x)) (Karlin and Altschul, 1990), which gives each
passage a p-value adjusted for document length.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.batches import per_text, text_slices
from tickwright.llm.corpus import deduplicate_by_id, uniform, with_fields
from tickwright.llm.frequencies import BUCKET_BITS, bucket_index
from tickwright.llm.words import Words, WordSplitter
from tickwright.sources.scratch import materialize, materialized

MAX_EXAMPLES = 200_000
MAX_LEXICON = 200_000
# The prior probability that a word is toxic, and the Dirichlet prior on the toxic/clean split of the documents that
# contain such a word. All other words are assumed to follow the base rate across all words.
TOXIC_WORD_FRACTION = 0.001
TOXIC_WORD_PRIOR = (3.0, 0.5)
MIN_LOG_ODDS = 0.3
MIN_WORD_PENALTY = 0.005
SIGNIFICANCE = 0.05
SEGMENTS_SCHEMA = (
    "n_words long, segments array<struct<start long, end long, points double>>"
)

ClassCounts = tuple[int, int]


class Segment(NamedTuple):
    """A run of scores from `first` to `last` inclusive, with the cumulative sum before and after it."""

    first: int
    last: int
    before: float
    after: float
    # Index of the nearest earlier segment with a lower starting sum. Following these pointers keeps the scan linear.
    lower: int


def maximal_segments(scores: list[float]) -> list[Segment]:
    """Return all maximal scoring subsequences, in order."""
    segments: list[Segment] = []
    total = 0.0
    for position, score in enumerate(scores):
        first = position
        before = total
        total = total + score
        if score <= 0:
            continue
        lower = len(segments) - 1
        while True:
            while lower >= 0 and segments[lower].before >= before:
                lower = segments[lower].lower
            if lower < 0 or segments[lower].after >= total:
                break
            merged = segments[lower]
            del segments[lower:]
            first = merged.first
            before = merged.before
            lower = merged.lower
        segments.append(Segment(first, position, before, total, lower))
    return segments


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes and log-odds of the words associated with toxicity, and the penalty for all other words.

    `strong_points` is the log-odds of a toxic word under the prior. Segments scoring below it are considered weak.
    """

    hashes: np.ndarray
    log_odds: np.ndarray
    penalty: float
    occupied_cells: np.ndarray
    strong_points: float

    @classmethod
    def from_counts(
        cls,
        hashes: np.ndarray,
        toxic: np.ndarray,
        clean: np.ndarray,
        totals: ClassCounts,
    ) -> "Lexicon":
        """Build a lexicon from each word's toxic and clean document frequencies, and their totals over all words."""
        base_rate = _toxic_share(totals)
        log_odds = _posterior_log_odds(toxic, clean, base_rate)
        selected = log_odds >= MIN_LOG_ODDS
        toxic_oov, clean_oov = (
            1 - n[selected].sum() / (total + 1)
            for n, total in zip((toxic, clean), totals)
        )
        occupied = np.zeros(1 << BUCKET_BITS, bool)
        occupied[bucket_index(hashes[selected])] = True
        penalty = max(np.log(clean_oov / toxic_oov), MIN_WORD_PENALTY)
        strong_threshold = math.log(
            TOXIC_WORD_PRIOR[0] / TOXIC_WORD_PRIOR[1] * (1 - base_rate) / base_rate
        )
        return cls(
            hashes[selected], log_odds[selected], penalty, occupied, strong_threshold
        )

    def segments(self, words: Words) -> list[tuple[int, list]]:
        """Return each text's word count and its maximal segments as (start, end, points).

        Each run of out-of-vocabulary words between two lexicon matches is collapsed into one negative score.
        """
        hits = np.flatnonzero(self.occupied_cells[bucket_index(words.hashes)])
        entries = np.minimum(
            self.hashes.searchsorted(words.hashes[hits]), len(self.hashes) - 1
        )
        in_lexicon = self.hashes[entries] == words.hashes[hits]
        hits = hits[in_lexicon]
        scores = np.column_stack(
            [
                (1 - np.diff(hits, prepend=-1)) * self.penalty,
                self.log_odds[entries[in_lexicon]],
            ]
        )
        results = []
        for text_idx, (start, stop) in enumerate(
            pairwise(hits.searchsorted(words.bounds))
        ):
            text_hits = hits[start:stop]
            spans = [
                (
                    *words.span(
                        text_idx, text_hits[seg.first // 2], text_hits[seg.last // 2]
                    ),
                    seg.after - seg.before,
                )
                for seg in maximal_segments(scores[start:stop].ravel().tolist())
            ]
            results.append((words.bounds[text_idx + 1] - words.bounds[text_idx], spans))
        return results


def _toxic_share(totals: ClassCounts) -> float:
    return (totals[0] + 1) / (sum(totals) + 2)


def _log_beta(a: np.ndarray | float, b: np.ndarray | float) -> np.ndarray:
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    return log_gamma(a) + log_gamma(b) - log_gamma(a + b)


def _posterior_log_odds(
    toxic: np.ndarray, clean: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each word's log-odds ratio for toxicity, shrinking rare words that may appear toxic only by chance."""
    posterior = toxic + TOXIC_WORD_PRIOR[0], clean + TOXIC_WORD_PRIOR[1]
    log_bayes_factor = (
        _log_beta(*posterior)
        - _log_beta(*TOXIC_WORD_PRIOR)
        - toxic * np.log(base_rate)
        - clean * np.log(1 - base_rate)
    )
    p_toxic_word = _logistic(log_bayes_factor + np.log(TOXIC_WORD_FRACTION))
    p_toxic_doc = (
        p_toxic_word * posterior[0] / sum(posterior) + (1 - p_toxic_word) * base_rate
    )
    return np.log(p_toxic_doc / (1 - p_toxic_doc) * (1 - base_rate) / base_rate)


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


@dataclass(frozen=True)
class ExtremeValueModel:
    """Null model in which clean text has `rate` * exp(-`decay` * x) segments per word that score at least x.

    Scores below `strong_points` use `weak_rate` instead of `rate`.
    """

    decay: float
    rate: float
    weak_rate: float
    strong_points: float

    def surprise(self, score: Column, n_words: Column) -> Column:
        """Return the negative log probability that clean text of this length has a segment scoring at least `score`."""
        rate = F.when(score >= self.strong_points, self.rate).otherwise(self.weak_rate)
        log_expected = F.log(n_words * rate) - score * self.decay
        return F.when(log_expected < -30, -log_expected).otherwise(
            -F.log(-F.expm1(-F.exp(log_expected)))
        )

    def evidence(self, segments: Column, n_words: Column) -> Column:
        """Combine the p-values of a text's segments with Fisher's method, and return the statistic on a log scale."""
        total = F.aggregate(
            segments,
            F.lit(0.0),
            lambda acc, segment: acc + self.surprise(segment["points"], n_words),
        )
        return F.log1p(total)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, a null model of its segment scores, and a logistic calibration from evidence to probability."""

    lexicon: Lexicon
    chance: ExtremeValueModel
    slope: float
    intercept: float
    splitter: WordSplitter = field(default_factory=WordSplitter)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to `max_examples` rows of `text` and `toxic`. Deduplicating by MinHash removes most near duplicates."""
    labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max(F.col("toxic").cast("int") == 1).alias("toxic"))
    downsampled = labels.filter(uniform("doc_id") * labels.count() < 2 * max_examples)
    sample = downsampled.orderBy(uniform("doc_id"), "doc_id").limit(max_examples)
    splitter = WordSplitter()

    def compute_minhash(texts: pa.Array) -> list[tuple]:
        return [
            (shingles.view(np.int64).min(initial=2**63 - 1),)
            for shingles in splitter.split(texts).shingles(5)
        ]

    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    hashed = with_fields(
        texts.join(F.broadcast(sample), "doc_id"),
        per_text(compute_minhash, "shingle long", "text"),
    )
    deduplicated = materialize(
        hashed.groupBy("shingle", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("shingle")
    )
    return texts.join(F.broadcast(deduplicated), "doc_id").select("text", "toxic")


def _word_counts(examples: DataFrame) -> DataFrame:
    """Count the `toxic` and `clean` examples that contain each `word`."""
    splitter = WordSplitter()

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = splitter.split(batch["text"])
            hashes, word_ids = np.unique(words.hashes, return_inverse=True)
            pairs = np.sort(
                np.repeat(np.arange(len(batch)), np.diff(words.bounds)) * len(hashes)
                + word_ids
            )
            text_ids, word_ids = np.divmod(
                pairs[np.diff(pairs, prepend=-1) != 0], max(len(hashes), 1)
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
            toxic, clean = (
                np.bincount(word_ids[mask], minlength=len(hashes))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"word": hashes.view(np.int64), "toxic": toxic, "clean": clean}
            )

    partial_counts = examples.mapInArrow(
        count_batches, "word long, toxic long, clean long"
    )
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _build_lexicons(
    examples: DataFrame, max_lexicon: int
) -> tuple[Lexicon, Lexicon, Lexicon]:
    """Build the full lexicon and the leave-one-out lexicons for scoring toxic and clean examples."""
    with materialized(_word_counts(examples)) as counts:
        totals = tuple(
            total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
        )
        doc_freq = F.col("toxic") + F.col("clean")
        association = (F.col("toxic") - doc_freq * _toxic_share(totals)) / F.sqrt(
            doc_freq
        )
        top_words = counts.filter((F.col("toxic") > 1) & (association > 0)).orderBy(
            association.desc(), "word"
        )
        top_words = top_words.limit(max_lexicon).toArrow()
    hashes = top_words["word"].to_numpy().view(np.uint64)
    order = hashes.argsort()
    hashes = hashes[order]
    toxic = top_words["toxic"].to_numpy()[order]
    clean = top_words["clean"].to_numpy()[order]
    return (
        Lexicon.from_counts(hashes, toxic, clean, totals),
        Lexicon.from_counts(hashes, toxic - 1, clean, totals),
        Lexicon.from_counts(hashes, toxic, np.maximum(clean - 1, 0), totals),
    )


def _fit_extreme_values(
    clean_examples: DataFrame, lexicon: Lexicon
) -> ExtremeValueModel:
    """Fit a constant segment rate with exponential scores. Add-one smoothing handles samples with no segments.

    True log-odds have a decay of 1 and a rate of at most the per-word penalty. Weak segments use that rate as a floor,
    because they come from rare words that may be missing from the clean sample. Strong segments use the observed rate,
    so that isolated insults still count in a long text.
    """
    total_score = F.aggregate(
        "segments", F.lit(0.0), lambda acc, segment: acc + segment["points"]
    )
    sums = clean_examples.agg(
        F.sum("n_words"), F.sum(F.size("segments")), F.sum(total_score)
    ).first()
    n_words, n_segments, score_sum = ((value or 0) + 1 for value in sums)
    rate = n_segments / n_words
    return ExtremeValueModel(
        min(n_segments / score_sum, 1.0),
        rate,
        max(rate, lexicon.penalty),
        lexicon.strong_points,
    )


def _fit_logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with a small ridge penalty, returning (slope >= 0, intercept)."""
    features = np.column_stack([evidence, np.ones(len(evidence))])
    ridge = 0.05
    prior = np.array([1.0, -1.0])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = _logistic(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + ridge * (
            coefficients - prior
        )
        hessian = (
            features.T * (probabilities * (1 - probabilities))
        ) @ features + ridge * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1.0, np.abs(step).max())
    return max(float(coefficients[0]), 0.0), float(coefficients[1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_lexicon: int = MAX_LEXICON,
) -> ToxicityModel:
    """Train a model of up to `max_lexicon` words on the full text of up to `max_examples` labeled documents.

    Calibration uses leave-one-out scores. `toxic` labels other than 0 and 1 are ignored, and a document with both is
    treated as toxic. Null and duplicate ids are handled by `deduplicate_by_id`. If there are no toxic examples, every
    text scores below 0.5.
    """
    examples = _sample_examples(docs, labels, max_examples)
    lexicon, toxic_loo_lexicon, clean_loo_lexicon = _build_lexicons(
        examples, max_lexicon
    )
    splitter = WordSplitter()

    def scan_leave_one_out(texts: pa.Array, toxic: pa.Array) -> list[tuple]:
        words = splitter.split(texts)
        result_pairs = zip(
            clean_loo_lexicon.segments(words), toxic_loo_lexicon.segments(words)
        )
        return [
            pair[is_toxic] for pair, is_toxic in zip(result_pairs, toxic.to_pylist())
        ]

    with materialized(
        with_fields(
            examples, per_text(scan_leave_one_out, SEGMENTS_SCHEMA, "text", "toxic")
        ).drop("text")
    ) as scanned:
        null_model = _fit_extreme_values(scanned.filter(~F.col("toxic")), lexicon)
        scored = scanned.select(
            null_model.evidence(F.col("segments"), F.col("n_words")), "toxic"
        ).toArrow()
    return ToxicityModel(
        lexicon,
        null_model,
        *_fit_logistic(*(column.to_numpy() for column in scored.columns)),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Add `score`, the probability that the full `text` is toxic, and its toxic `passages`.

    Passages are the maximal segments whose `p_value` is at most `significance`. Each has a score (`points`) and a
    half-open code point range [`start`, `end`). A null or empty text has no passages and gets the lowest score.

    All rows are returned, including duplicates, and no shuffle is required. Other columns pass through without being
    read, and existing columns with the output names are replaced.
    """
    scan = per_text(
        lambda texts: model.lexicon.segments(model.splitter.split(texts)),
        SEGMENTS_SCHEMA,
        "text",
    )
    segments = F.col("passages.segments")
    n_words = F.col("passages.n_words")
    logit = model.chance.evidence(segments, n_words) * model.slope + model.intercept

    def with_p_value(segment: Column) -> Column:
        return segment.withField(
            "p_value", F.exp(-model.chance.surprise(segment["points"], n_words))
        )

    candidates = F.transform(segments, with_p_value)
    scored = docs.withColumn("passages", scan).withColumn(
        "score", 1 / (1 + F.exp(-logit))
    )
    return scored.withColumn(
        "passages",
        F.filter(candidates, lambda segment: segment["p_value"] <= significance),
    )
