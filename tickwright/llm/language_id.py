"""Language identification by averaged embeddings of hashed subwords and a linear softmax (Joulin et al., EACL 2017)."""

from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.batches import per_text, text_ranges
from tickwright.llm.corpus import uniform, with_fields
from tickwright.llm.words import build_case_folding_table, code_points

UNDETERMINED = "und"
LONGEST_SUBWORD = 4
BUCKET_BITS = 18
DIMENSIONS = 16
MAX_EXAMPLES = 8_000
MAX_LANGUAGES = 1_000
EXCERPT_CHARS = 600
MIN_CONFIDENCE = 0.6

BATCH_SIZE = 32
LEARNING_RATE = 8.0
STEPS_PER_LANGUAGE = 400
# Window sizes in characters for training and calibration, so that short texts are classified as well as long ones.
WINDOWS = (8, 16, 32, 64, 128)
CALIBRATION_SHARE = 8
GATHERED_ROWS = 1 << 14


class SubwordHasher:
    """Hashes the character n-grams within each word, treating its leading and trailing boundaries as characters."""

    @cached_property
    def _letters(self) -> np.ndarray:
        return build_case_folding_table(keep_digits=False)

    def buckets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's subword hash buckets in text order. A text without letters has none."""
        codes, offsets = code_points(texts, self._letters)
        count = len(codes)
        codes = np.append(codes, np.zeros(LONGEST_SUBWORD, np.uint32))
        is_letter = codes != 0
        buckets = np.empty((count, LONGEST_SUBWORD), np.int32)
        hashes = np.ones(count, np.uint32)
        in_word = np.empty(buckets.shape, bool)
        in_word[:, 0], in_word[:, 1] = (
            is_letter[:count],
            is_letter[:count] | is_letter[1 : count + 1],
        )
        for last in range(LONGEST_SUBWORD):
            hashes = (hashes ^ (hashes >> 15) ^ codes[last : count + last]) * np.uint32(
                0x9E3779B1
            )
            buckets[:, last] = hashes >> (32 - BUCKET_BITS)
            if last > 1:
                in_word[:, last] = (
                    in_word[:, last - 1] & is_letter[last - 1 : count + last - 1]
                )
        return [
            buckets[start:stop][in_word[start:stop]]
            for start, stop in pairwise(offsets - 1)
        ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Learned weights and the calibration parameters that convert logits to probabilities.

    Averaging embeddings discards text length, so the logits of a text with n subwords are scaled by
    `sharpness` * n / (n + `half_trust`). Subwords unseen in training have a zero embedding, so an unknown script gives
    uniform probabilities. `min_margin` rejects long texts in unknown languages, where scaling would amplify a small
    random margin.
    """

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_trust: float = 0.0
    min_margin: float = 0.0
    subwords: SubwordHasher = field(default_factory=SubwordHasher)

    def logits(self, text_buckets: list[np.ndarray]) -> np.ndarray:
        """Compute mean-centred logits from each text's subword buckets."""
        sums = np.zeros((len(text_buckets), DIMENSIONS))
        ones = np.ones(GATHERED_ROWS, np.float32)
        for total, buckets in zip(sums, text_buckets):
            for start in range(0, len(buckets), GATHERED_ROWS):
                vectors = self.embeddings.take(
                    buckets[start : start + GATHERED_ROWS], axis=0
                )
                total += ones[: len(vectors)] @ vectors / len(buckets)
        logits = sums @ self.weights
        return logits - logits.mean(axis=1, keepdims=True)

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of each language."""
        return _softmax(
            logits
            * (self.sharpness * lengths / np.maximum(lengths + self.half_trust, 1))[
                :, None
            ]
        )

    def predict(
        self, texts: pa.Array, min_confidence: float
    ) -> list[tuple[str, float, bool]]:
        """Return each text's most likely language, its probability, and whether the text is rejected."""
        text_buckets = self.subwords.buckets(texts)
        lengths = np.array([len(buckets) for buckets in text_buckets])
        if not self.languages:
            return [(UNDETERMINED, 0.0, not length) for length in lengths]
        logits = self.logits(text_buckets)
        confidence = self.probabilities(logits, lengths).max(axis=1)
        is_rejected = (confidence < min_confidence) | (
            logits.max(axis=1) < self.min_margin
        )
        return [
            (
                (self.languages[label], score, rejected)
                if length
                else (UNDETERMINED, 0.0, True)
            )
            for length, label, score, rejected in zip(
                lengths, logits.argmax(axis=1), confidence, is_rejected.tolist()
            )
        ]


def _sample_excerpts(
    docs: DataFrame, max_examples: int, excerpt_chars: int
) -> pa.Table:
    """Sample distinct excerpts with their `lang`, roughly balanced across languages and ordered by hash."""
    counts = docs.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    counts = dict(
        counts.orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()
    )
    rates = [
        F.lit(item)
        for lang, count in counts.items()
        for item in (lang, max_examples / len(counts) / count)
    ]
    sample_rate = F.create_map(*rates)[F.col("lang")] if counts else F.lit(0.0)
    start = F.floor(
        uniform("text", "lang") * F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    ).cast("int")
    excerpts = docs.filter(F.col("text").isNotNull() & (uniform("text") < sample_rate))
    excerpts = excerpts.select(
        "lang", F.substring("text", start + 1, excerpt_chars).alias("text")
    ).distinct()
    return (
        excerpts.orderBy(uniform("text"), "text", "lang").limit(max_examples).toArrow()
    )


def _slice_window(
    buckets: np.ndarray, n_chars: int, start_fraction: float
) -> np.ndarray:
    length = n_chars * LONGEST_SUBWORD
    start = int(start_fraction * max(len(buckets) - length + 1, 0))
    return buckets[start : start + length]


def _fit_sgd(
    languages: list[str],
    examples: list[tuple[np.ndarray, int]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Minimize cross-entropy on random windows using minibatch SGD, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((1 << BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, DIMENSIONS**-0.5, (DIMENSIONS, len(languages))).astype(
        np.float32
    )
    steps = STEPS_PER_LANGUAGE * len(languages)
    for step in range(steps):
        batch = [examples[row] for row in rng.integers(len(examples), size=BATCH_SIZE)]
        windows = [
            _slice_window(buckets, WINDOWS[step % len(WINDOWS)], rng.random())
            for buckets, _ in batch
        ]
        lengths = np.array([len(window) for window in windows])
        active_buckets, columns = np.unique(
            np.concatenate(windows), return_inverse=True
        )
        frequencies = np.zeros((BATCH_SIZE, len(active_buckets)), np.float32)
        rows = np.repeat(np.arange(BATCH_SIZE), lengths)
        np.add.at(
            frequencies.ravel(),
            rows * len(active_buckets) + columns,
            (1 / lengths[rows]).astype(np.float32),
        )

        hidden = frequencies @ embeddings[active_buckets]
        errors = _softmax(hidden @ weights)
        errors[np.arange(BATCH_SIZE), [label for _, label in batch]] -= 1
        decay = 1 - step / steps
        embeddings[active_buckets] -= (
            decay * LEARNING_RATE * (frequencies.T @ (errors @ weights.T))
        )
        # Use a smaller step for the output layer: every example updates it, but only a few update any one embedding.
        weights -= decay * LEARNING_RATE / BATCH_SIZE**2 * (hidden.T @ errors)
    return LanguageModel(languages, embeddings, weights)


def _calibrate(
    model: LanguageModel,
    examples: list[tuple[np.ndarray, int]],
    rng: np.random.Generator,
) -> LanguageModel:
    """Fit the temperature on held-out windows of all lengths.

    Also sets `min_margin` to a quarter of the lowest per-language median margin.
    """
    windows = [
        _slice_window(buckets, n_chars, rng.random())
        for n_chars in (2, 4, *WINDOWS)
        for buckets, _ in examples
    ]
    labels = np.resize([label for _, label in examples], len(windows))
    logits = model.logits(windows)
    lengths = np.array([len(window) for window in windows])
    # Label smoothing keeps the temperature finite when no window is misclassified.
    targets = np.eye(len(model.languages))[labels] + 1 / (
        len(windows) * len(model.languages)
    )

    def loss(candidate: LanguageModel) -> float:
        return -(
            targets * np.log(candidate.probabilities(logits, lengths) + 1e-300)
        ).sum()

    margins = model.logits([buckets for buckets, _ in examples]).max(axis=1)
    lowest_median = min(
        np.median(margins[labels[: len(margins)] == label]) for label in set(labels)
    )
    grid = product(np.geomspace(0.25, 8, 16), (0, 8, 16, 32, 64, 128, 256))
    return min(
        (
            replace(model, sharpness=a, half_trust=b, min_margin=lowest_median / 4)
            for a, b in grid
        ),
        key=loss,
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    excerpt_chars: int = EXCERPT_CHARS,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on `text` for the `MAX_LANGUAGES` most frequent values of `lang`.

    Samples at most `max_examples` excerpts of `excerpt_chars` characters at pseudorandom offsets. An eighth of each
    language's excerpts is held out for calibration. Rows with no language or no letters are ignored, and duplicate
    excerpts count once. Training is deterministic for the same rows and seed, regardless of partitioning.
    """
    sample = _sample_excerpts(docs.select("lang", "text"), max_examples, excerpt_chars)
    hasher = SubwordHasher()
    texts = sample["text"].combine_chunks()
    text_buckets = [
        buckets
        for chunk in text_ranges(texts)
        for buckets in hasher.buckets(texts[chunk])
    ]
    by_language: dict[str, list[np.ndarray]] = {}
    for lang, buckets in zip(sample["lang"].to_pylist(), text_buckets):
        if len(buckets):
            by_language.setdefault(lang, []).append(buckets)

    languages = sorted(by_language)
    training = []
    calibration = []
    for label, lang in enumerate(languages):
        for i, buckets in enumerate(by_language[lang], start=1):
            (training if i % CALIBRATION_SHARE else calibration).append(
                (buckets, label)
            )
    rng = np.random.default_rng(seed)
    model = _fit_sgd(languages, training, rng)
    return _calibrate(model, calibration, rng) if calibration else model


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add `lang_pred`, its calibrated probability `score`, and `rejected`, based only on each row's full `text`.

    A text is rejected if its score is below `min_confidence` or it resembles no trained language. A text that is null
    or has no letters is labelled `und` with score 0 and rejected. A model with no languages labels every text `und` and
    rejects only those without letters. Ties resolve to the first language in the model's order.

    All rows are returned, including duplicates, without a shuffle. Other columns pass through unread, and existing
    columns with the same names as the output columns are overwritten.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return with_fields(
        docs,
        per_text(lambda texts: model.predict(texts, min_confidence), schema, "text"),
    )
