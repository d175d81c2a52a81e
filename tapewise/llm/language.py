"""Language identification by lowest cross-entropy under per-language character n-gram models.

Spark counts n-grams in a bounded sample and fits one Kneser-Ney model per language. An eighth of the
sample is held out to calibrate the scores and the threshold for rejecting texts that fit no language.
Prediction reads only the text column and needs no shuffle.
"""

import math
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    length,
    lit,
    median,
    percentile,
    xxhash64,
)

from tapewise.llm.batches import (
    apply_to_texts,
    get_bytes_and_offsets,
    split_bytes,
    text_slices,
)
from tapewise.llm.documents import sanitize_text
from tapewise.llm.kneser_ney import NgramLevel, Windows, estimate, compute_probabilities
from tapewise.operators.scanning import Batches
from tapewise.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
SLICE_BYTES = 2 * 2**20

CALIBRATION_FOLDS = 8
SHARPNESS_GRID = [2.0 ** (power / 2) for power in range(-8, 9)]

# Text length at which the variance of cross-entropy is twice that of a very long text.
SHORT_TEXT_CHARS = 1000

# Fixed-point unit for summing surprisal, so that a text's sum does not depend on the other texts in its batch.
BITS_UNIT = 2.0**-24

LEVEL_TYPES = {
    "grams": np.uint64,
    "shares": np.float32,
    "contexts": np.uint64,
    "left": np.float32,
}


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language n-gram models and their calibration parameters.

    ``sharpness`` is the inverse softmax temperature, ``usual_bits`` the median cross-entropy per language,
    and ``max_excess`` the rejection threshold.
    """

    models: dict[str, list[NgramLevel]]
    order: int
    sharpness: float = 1.0
    usual_bits: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace the columns ``lang_pred``, ``score`` (0 to 1), ``bits`` (cross-entropy) and ``rejected``.

        A text is rejected if its cross-entropy is unusually high for the predicted language. Ties are broken
        by language name. If the text has no letters or no models were trained, the result is ``und`` with
        score 0, rejected. Rows are scored independently, including duplicates.
        """
        prediction = apply_to_texts(
            self._verdicts,
            sanitize_text(),
            "lang_pred string, score double, bits double, rejected boolean",
            SLICE_BYTES,
        )
        return docs.withColumns(
            {
                name: prediction[name]
                for name in ("lang_pred", "score", "bits", "rejected")
            }
        )

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits per character for each text and language, and each text's character count."""
        windows = Windows.of(texts, self.order)
        surprisals = np.rint(
            -np.log2(
                compute_probabilities(list(self.models.values()), windows.distinct)
            )
            / BITS_UNIT
        )
        bits = [
            windows.mean_per_text(surprisal.astype(np.int64)) * BITS_UNIT
            for surprisal in surprisals
        ]
        return np.reshape(bits, (len(bits), len(texts))).T, np.diff(windows.offsets)

    def _verdicts(self, texts: pa.Array) -> pa.Array:
        bits, lengths = (
            self.cross_entropies(texts)
            if self.models
            else (np.zeros((len(texts), 1)), np.zeros(len(texts)))
        )
        languages = list(self.models) or [UNDETERMINED]
        best_index = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        is_blank = lengths == 0
        baseline_bits = np.array(
            [self.usual_bits.get(lang, math.inf) for lang in languages]
        )[best_index]
        columns = {
            "lang_pred": pc.if_else(
                is_blank, UNDETERMINED, pa.array(languages).take(best_index)
            ),
            "score": np.where(
                is_blank,
                0.0,
                np.exp(_log_probabilities(bits, lengths, self.sharpness).max(axis=1)),
            ),
            "bits": pa.array(min_bits, mask=is_blank),
            "rejected": is_blank
            | (
                (min_bits - baseline_bits) / _length_scale_factor(lengths)
                > self.max_excess
            ),
        }
        return pa.record_batch(columns).to_struct_array()

    def trials(self, batches: Batches) -> Batches:
        """Yield each text's cross-entropy under its labelled language, and its log loss at each sharpness."""
        for docs in (
            batch[part]
            for batch in batches
            for part in text_slices(batch["text"], SLICE_BYTES)
        ):
            bits, lengths = self.cross_entropies(docs["text"])
            targets = (
                np.arange(len(docs)),
                pc.index_in(docs["lang"], pa.array(list(self.models))).to_numpy(),
            )
            losses = np.transpose(
                [
                    -_log_probabilities(bits, lengths, sharpness)[targets]
                    for sharpness in SHARPNESS_GRID
                ]
            )
            columns = {
                "lang": docs["lang"],
                "bits": bits[targets],
                "spread": _length_scale_factor(lengths),
                "losses": list(losses),
            }
            yield pa.record_batch(columns)


def train_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_chars: int = 8_000_000,
    rejected_share: float = 0.005,
) -> LanguageIdentifier:
    """Train an identifier on the rows with a non-null ``lang`` and at least one letter in ``text``.

    The sample has about ``sample_chars`` characters, split evenly across languages, which also bounds
    the model size. It is selected by text hash and deduplicated. The rejection threshold is set so that
    ``rejected_share`` of the holdout texts exceed it; no threshold is set if the holdout is too small.
    """
    sample = materialize(_sample_per_language(labelled, sample_chars))
    partial_counts = sample.filter("NOT held_back").mapInArrow(
        partial(_count_ngrams, order), "lang string, gram binary, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    array_fields = ", ".join(f"`{name}` binary" for name in LEVEL_TYPES)
    levels = counts.groupBy("lang").applyInArrow(
        _estimate_model, f"lang string, level long, {array_fields}"
    )

    models = {}
    for lang, _, *buffers in sorted(levels.collect()):
        models.setdefault(lang, []).append(
            NgramLevel(*map(np.frombuffer, buffers, LEVEL_TYPES.values()))
        )
    return _calibrate(
        LanguageIdentifier(models, order), sample.filter("held_back"), rejected_share
    )


def _calibrate(
    identifier: LanguageIdentifier, holdout: DataFrame, rejected_share: float
) -> LanguageIdentifier:
    schema = "lang string, bits double, spread double, losses array<double>"
    metrics = materialize(holdout.mapInArrow(identifier.trials, schema))
    median_bits = dict(metrics.groupBy("lang").agg(median("bits")).collect())
    if not median_bits:
        return identifier
    baseline_bits = create_map(
        *(lit(item) for pair in median_bits.items() for item in pair)
    )[col("lang")]
    threshold_expr = percentile(
        (col("bits") - baseline_bits) / col("spread"), 1 - rejected_share
    )
    losses = (F.sum(col("losses")[i]) for i in range(len(SHARPNESS_GRID)))
    num_texts, threshold, *losses = metrics.agg(
        count("*"), threshold_expr, *losses
    ).first()
    # Penalise each doubling of sharpness; otherwise perfect holdout accuracy would push all scores to 1.
    sharpness = SHARPNESS_GRID[np.argmin(np.add(losses, np.log2(SHARPNESS_GRID)))]
    max_excess = threshold if num_texts * rejected_share >= 1 else math.inf
    return replace(
        identifier, sharpness=sharpness, usual_bits=median_bits, max_excess=max_excess
    )


def _log_probabilities(
    bits: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return the log-softmax over languages. Logits scale with sqrt(length) because adjacent n-grams overlap."""
    logits = -sharpness * np.sqrt(lengths)[:, None] * bits
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def _length_scale_factor(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(1 + SHORT_TEXT_CHARS / np.maximum(lengths, 1))


def _sample_per_language(labelled: DataFrame, sample_chars: int) -> DataFrame:
    """Return a stratified sample of distinct ``lang`` and ``text`` pairs with a ``held_back`` flag.

    The text with the lowest hash in each language is always included and never held out.
    """
    texts = labelled.select(col("lang").cast("string"), sanitize_text().alias("text"))
    texts = texts.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).withColumn("draw", _hash_to_uniform(0))
    lang_stats = texts.groupBy("lang").agg(
        F.sum(length("text")).alias("chars"), F.min("draw").alias("first_draw")
    )
    lang_stats = materialize(lang_stats)
    if (num_languages := lang_stats.count()) > MAX_LANGUAGES:
        raise ValueError(f"the lang column names more than {MAX_LANGUAGES} languages")
    is_first = col("draw") == col("first_draw")
    is_sampled = col("draw") * col("chars") < sample_chars / max(num_languages, 1)
    sample = texts.join(broadcast(lang_stats), "lang").filter(is_first | is_sampled)
    return sample.select(
        "lang",
        "text",
        (~is_first & (_hash_to_uniform(1) < 1 / CALIBRATION_FOLDS)).alias("held_back"),
    ).distinct()


def _hash_to_uniform(salt: int) -> Column:
    """Hash the salted ``text`` column to a deterministic, uniform value from 0 to 1."""
    return xxhash64(lit(salt), "text") / 2.0**64 + 0.5


def _count_ngrams(order: int, batches: Batches) -> Batches:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for windows in (
                Windows.of(texts[part], order)
                for part in text_slices(texts, SLICE_BYTES)
            ):
                ngrams = split_bytes(
                    windows.distinct.ravel(),
                    order * np.arange(len(windows.distinct) + 1),
                )
                counts = np.bincount(windows.numbers)
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _estimate_model(counts: pa.Table) -> pa.Table:
    ngrams = (
        get_bytes_and_offsets(counts["gram"].combine_chunks())[0]
        .view(np.uint32)
        .reshape(len(counts), -1)
    )
    levels = estimate(ngrams, counts["n"].to_numpy())
    arrays = {
        name: [getattr(level, name).tobytes() for level in levels]
        for name in LEVEL_TYPES
    }
    return pa.table(
        {
            "lang": pa.repeat(counts["lang"][0], len(levels)),
            "level": range(len(levels)),
            **arrays,
        }
    )
