"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character 4-grams of all labelled texts and derives the smoothing statistics. The models are shipped
to tasks as sorted hash arrays. Each text is assigned the language with the lowest cross-entropy, and is rejected if
that value is closer to the model's cross-entropy on another language than on its own.

A 4-gram is packed into 64 bits with its first character in the low bits, so a right shift gives the next lower order.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumecast.llm.arrays import (
    sliding_uint64,
    iter_chunks,
    mix64,
    chunk_slices,
    sum_by_row,
)
from plumecast.llm.corpus import (
    stored,
    use_small_batches,
    sanitized_text,
    with_struct_fields,
)
from plumecast.llm.tokens import SPACE, Alphabet
from plumecast.operators.skew import join_lookup
from plumecast.sources.files import scratch_scope

UNDETERMINED = "und"
ORDER = 4
SYMBOL_BITS = 16
SCORING_CHUNK_SIZE = 1 << 20

# Below this text length, cross-entropy varies more from sampling noise than from topic.
STABLE_ENTROPY_CHARS = 200
# Floor on the per-character standard deviation in bits, since a small holdout set can underestimate it.
MIN_DEVIATION = 1.0
EXCESS_STEP = 1 / 16
# A language within this many bits per character is treated as a variety and does not tighten the threshold further.
MIN_GAP = 2.0

PREDICTION_SCHEMA = "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, n_symbols BIGINT, rejected BOOLEAN"


@dataclass(frozen=True)
class HashArray:
    """A key-to-float lookup table that uses binary search over sorted key hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = mix64(keys)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(keys), default)
        hashes = mix64(keys)
        positions = np.searchsorted(self.hashes[:-1], hashes)
        return np.where(
            self.hashes[positions] == hashes, self.values[positions], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """One language's model: discounted probabilities (``shares``) and backoff weights (``leftovers``) per order.

    ``usual_bits`` is the mean cross-entropy of in-language text, and ``tolerance`` the excess allowed before rejection.
    """

    lang: str
    shares: Sequence[HashArray]
    leftovers: Sequence[HashArray]
    usual_bits: float = np.inf
    tolerance: float = 0.0

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), start=1
        ):
            keys = ngrams >> (SYMBOL_BITS * (ORDER - order))
            probability = (
                discounted_probs.get(keys, 0.0)
                + backoff_weights.get(keys & _context_mask(order), 1.0) * probability
            )
        return -np.log2(probability)


def train_models(
    labelled: DataFrame,
    false_rejections: float | None = None,
    max_grams: int = 1_000_000,
) -> list[CharacterModel]:
    """Train one model per language on rows with both ``text`` and ``lang``, and calibrate its rejection threshold.

    Calibration scores a 10% holdout with models trained on the rest; duplicate texts land in the same split. Each
    threshold is set halfway to the nearest other language, and a language with no holdout text accepts everything. To
    also reject outliers within known languages, pass the maximum false rejection rate as ``false_rejections``.

    ``max_grams`` caps the n-grams per order across all models, which bounds the data collected and sent to tasks. Only
    orders over the cap are pruned, lowest relative frequency first; the pruned mass backs off to the next lower order.
    """
    use_small_batches(labelled.sparkSession)
    texts = labelled.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    texts = texts.withColumn("held", F.pmod(F.xxhash64("text"), F.lit(10)) == 0)
    with scratch_scope(labelled.sparkSession):
        ngrams = _kneser_ney_ngrams(texts, max_grams).toArrow()
        calibration_models = _build_models(ngrams.filter(~pc.field("complete")))
        holdout = texts.filter("held")
        limits = (
            _gap_limits(holdout, calibration_models)
            if false_rejections is None
            else _rate_limits(holdout, calibration_models, false_rejections)
        )
    return [
        replace(model, **limits.get(model.lang, {}))
        for model in _build_models(ngrams.filter(pc.field("complete")))
    ]


def identify_language(docs: DataFrame, models: Sequence[CharacterModel]) -> DataFrame:
    """Add language prediction columns to every row, based only on its text.

    ``lang_pred`` is the language with the lowest ``cross_entropy`` (bits per symbol over ``n_symbols`` letters and
    word boundaries), with ties broken by name. ``score`` is its posterior among the known languages. ``rejected``
    marks texts above that language's threshold. Null texts and texts without letters are ``und``, score 0 and are
    rejected. If ``models`` is empty, all other texts are also ``und`` but are not rejected.
    """
    return with_struct_fields(docs, _predict_language(models))


def keep_known_languages(
    docs: DataFrame, models: Sequence[CharacterModel]
) -> DataFrame:
    """Drop rejected rows and set ``lang`` to the predicted language."""
    predictions = with_struct_fields(
        docs.select(F.struct("*").alias("original"), "text"), _predict_language(models)
    )
    relabelled = F.col("original").withField("lang", F.col("lang_pred"))
    return (
        predictions.filter("NOT rejected")
        .select(relabelled.alias("row"))
        .select("row.*")
    )


def _context_mask(order: int) -> int:
    return (1 << (SYMBOL_BITS * (order - 1))) - 1


def _extract_ngrams(
    texts: pa.Array, alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Extract the n-gram ending at each normalized character. Each text is left-padded with zeros and then a space."""
    symbols, bounds, _ = alphabet.fold(texts)
    padded = np.concatenate(
        [np.array([0] * (ORDER - 2) + [SPACE], np.uint16), symbols.astype(np.uint16)]
    )
    ngrams = sliding_uint64(padded)[: len(symbols)].copy()
    starts = bounds[:-1][bounds[:-1] < bounds[1:]]
    for offset in range(ORDER - 2):
        ngrams[starts + offset] &= ~np.uint64(_context_mask(ORDER - 1 - offset))
    return ngrams, bounds


def _count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    alphabet = Alphabet(str.isalpha)
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "held"], use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, is_holdout, texts in zip(
            groups["lang"], groups["held"], groups["text_list"]
        ):
            ngrams = [
                _extract_ngrams(texts.values[rows], alphabet)[0].view(np.int64)
                for rows in chunk_slices(texts.values)
            ]
            keys, counts = pc.value_counts(pa.chunked_array(ngrams)).flatten()
            columns = {
                "lang": pa.repeat(lang, len(counts)),
                "held": pa.repeat(is_holdout, len(counts)),
                "gram": keys,
                "n": counts,
            }
            yield pa.record_batch(columns)


def _kneser_ney_ngrams(texts: DataFrame, max_grams: int) -> DataFrame:
    """Compute each n-gram's discounted probability given its context, for both the full and the calibration models.

    Lower orders use continuation counts: the number of distinct characters that precede the n-gram.
    """
    model_keys = ["lang", "complete", "size"]
    counts = texts.mapInArrow(
        _count_ngrams, "lang STRING, held BOOLEAN, gram BIGINT, n BIGINT"
    )
    weights = stored(
        counts.groupBy("lang", "held", "gram")
        .agg(F.sum("n").alias("n"))
        .withColumn(
            "complete", F.expr("explode(if(held, array(true), array(true, false)))")
        )
        .withColumn("size", F.expr(f"explode(sequence(1, {ORDER}))"))
        .withColumn(
            "longer",
            F.expr(
                f"shiftrightunsigned(gram, {SYMBOL_BITS} * greatest({ORDER - 1} - size, 0))"
            ),
        )
        .withColumn(
            "gram",
            F.expr(f"shiftrightunsigned(gram, {SYMBOL_BITS} * ({ORDER} - size))"),
        )
        .groupBy(*model_keys, "gram")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"if(size = {ORDER}, sum(n), count(DISTINCT longer)) AS weight"),
        )
        .withColumn(
            "context", F.expr(f"gram & (shiftleft(1L, {SYMBOL_BITS} * (size - 1)) - 1)")
        )
        .withColumn(
            "context_weight",
            F.sum("weight").over(Window.partitionBy(*model_keys, "context")),
        )
    )
    ney_discount = "try_divide(count_if(weight = 1), count_if(weight = 1) + 2 * count_if(weight = 2))"
    totals = stored(
        weights.groupBy(model_keys).agg(
            F.sum("n").alias("n_all"),
            F.expr(f"least(greatest({ney_discount}, 0.5D), 0.9D) AS discount"),
        )
    )
    ngrams = join_lookup(weights, totals, model_keys).withColumn(
        "frequency", F.col("n") / F.col("n_all")
    )
    pruning_keys = ["complete", "size"]
    cutoffs = (
        ngrams.groupBy(*pruning_keys, "frequency")
        .count()
        .withColumn(
            "n_kept",
            F.sum("count").over(
                Window.partitionBy(pruning_keys).orderBy(F.desc("frequency"))
            ),
        )
        .filter(F.col("n_kept") <= max_grams)
        .groupBy(pruning_keys)
        .agg(F.min("frequency").alias("lowest"))
    )
    return (
        ngrams.join(F.broadcast(cutoffs), pruning_keys)
        .filter("frequency >= lowest")
        .select(
            *model_keys, "gram", F.expr("(weight - discount) / context_weight AS share")
        )
    )


def _build_models(ngrams: pa.Table) -> list[CharacterModel]:
    models = []
    for lang in sorted(pc.unique(ngrams["lang"]).to_pylist()):
        lang_ngrams = ngrams.filter(pc.field("lang") == lang).sort_by("gram")
        discounted_probs, backoff_weights = [], []
        for order in range(1, ORDER + 1):
            rows = lang_ngrams.filter(pc.field("size") == order)
            keys = rows["gram"].to_numpy().view(np.uint64)
            probs = rows["share"].to_numpy()
            contexts, context_ids = np.unique(
                keys & _context_mask(order), return_inverse=True
            )
            discounted_probs.append(HashArray.of(keys, probs))
            backoff_weights.append(
                HashArray.of(
                    contexts, np.maximum(1 - np.bincount(context_ids, probs), 1e-15)
                )
            )
        models.append(CharacterModel(lang, discounted_probs, backoff_weights))
    return models


def _entropy_deviation_scale[T: (Column, np.ndarray)](n_symbols: T) -> T:
    """Return the standard deviation of cross-entropy for texts of this length, up to a constant factor."""
    return (1 / n_symbols + 1 / STABLE_ENTROPY_CHARS) ** 0.5


def _text_bits(
    texts: pa.Array, models: Sequence[CharacterModel], alphabet: Alphabet
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's negative log-likelihood in bits under each model, and its symbol count."""
    ngrams, bounds = _extract_ngrams(texts, alphabet)
    encoded = pc.dictionary_encode(ngrams)
    unique_ngrams = encoded.dictionary.to_numpy()
    ngram_ids = encoded.indices.to_numpy().astype(np.intp)
    bits = np.zeros((len(texts), max(len(models), 1)))
    for model_idx, model in enumerate(models):
        bits[:, model_idx] = sum_by_row(
            model.bits(unique_ngrams).take(ngram_ids), bounds
        )
    return bits, np.diff(bounds)


def _gap_limits(
    holdout: DataFrame, models: Sequence[CharacterModel]
) -> dict[str, dict]:
    """Set each model's long-text threshold midway between its cross-entropy on its own and the nearest other language.

    Its own texts reversed count as another language, so a single-language setup still gets a threshold. Both endpoints
    are means, so more data makes them more precise without shifting them.
    """

    def sum_cross_entropies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        alphabet = Alphabet(str.isalpha)
        for batch in iter_chunks(batches, "text", SCORING_CHUNK_SIZE):
            bits, n_symbols = _text_bits(batch["text"], models, alphabet)
            reversed_bits, _ = _text_bits(
                pc.utf8_reverse(batch["text"]), models, alphabet
            )
            best = np.where(n_symbols > 0, bits.argmin(axis=1), -1)
            for lang_idx in np.unique(best[best >= 0]):
                mask = best == lang_idx
                totals = (
                    np.column_stack([bits[mask], reversed_bits[mask, lang_idx]])
                    / n_symbols[mask, None]
                ).sum(axis=0)
                pairs = {
                    "model": np.int64([*range(len(models)), lang_idx]),
                    "written": np.int64([lang_idx] * len(models) + [-1]),
                }
                yield pa.record_batch(
                    {**pairs, "total": totals, "n": np.full(len(totals), mask.sum())}
                )

    if not models:
        return {}
    means = (
        holdout.mapInArrow(
            sum_cross_entropies, "model BIGINT, written BIGINT, total DOUBLE, n BIGINT"
        )
        .groupBy("model", "written")
        .agg(F.expr("round(sum(total) / sum(n), 3) AS bits"))
        .groupBy("model")
        .agg(
            F.expr("min(bits) FILTER (WHERE written = model)"),
            F.expr("min(bits) FILTER (WHERE written != model)"),
        )
    )
    return {
        models[model_idx].lang: {
            "usual_bits": baseline_bits,
            "tolerance": max(other_bits - baseline_bits, MIN_GAP)
            / 2
            / _entropy_deviation_scale(np.inf),
        }
        for model_idx, baseline_bits, other_bits in means.collect()
        if baseline_bits is not None
    }


def _rate_limits(
    holdout: DataFrame, models: Sequence[CharacterModel], false_rejections: float
) -> dict[str, dict]:
    """Set each threshold to the tighter of two distribution-free bounds: the conformal quantile of the excess
    cross-entropy, which needs about ``1 / false_rejections`` texts, and Cantelli's inequality.
    """
    predictions = identify_language(holdout, models).filter("cross_entropy IS NOT NULL")
    scored = stored(predictions.select("lang_pred", "cross_entropy", "n_symbols"))
    baselines = stored(
        scored.groupBy("lang_pred").agg(
            F.round(F.avg("cross_entropy"), 3).alias("usual_bits")
        )
    )
    excess = (F.col("cross_entropy") - F.col("usual_bits")) / _entropy_deviation_scale(
        F.col("n_symbols")
    )
    histograms = (
        join_lookup(scored, baselines, ["lang_pred"])
        .groupBy(
            "lang_pred",
            "usual_bits",
            (F.ceil(excess / EXCESS_STEP) * EXCESS_STEP).alias("excess"),
        )
        .count()
        .groupBy("lang_pred", "usual_bits")
        .agg(F.sort_array(F.collect_list(F.array("excess", "count"))))
    )
    limits = {}
    for lang, baseline_bits, histogram in histograms.collect():
        excesses, counts = np.array(histogram).T
        mean = np.average(excesses, weights=counts)
        stddev = max(
            np.sqrt(np.average((excesses - mean) ** 2, weights=counts)), MIN_DEVIATION
        )
        cantelli = mean + stddev * np.sqrt(1 / false_rejections - 1)
        conformal = excesses[
            np.cumsum(counts) >= (1 - false_rejections) * (counts.sum() + 1)
        ]
        limits[lang] = {
            "usual_bits": baseline_bits,
            "tolerance": float(min([cantelli, *conformal])),
        }
    return limits


def _predict_language(models: Sequence[CharacterModel]) -> Column:
    alphabet = Alphabet(str.isalpha)
    langs = np.array([model.lang for model in models] or [UNDETERMINED], object)
    baseline_bits, tolerance = np.array(
        [(model.usual_bits, model.tolerance) for model in models] or [(np.inf, 0)]
    ).T

    def predict_chunk(texts: pa.Array) -> pa.StructArray:
        bits, n_symbols = _text_bits(texts, models, alphabet)
        is_scorable = (n_symbols > 0) & bool(models)
        length = np.maximum(n_symbols, 1)
        best = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        threshold = baseline_bits[best] + tolerance[best] * _entropy_deviation_scale(
            length
        )
        predictions = {
            "lang_pred": pa.array(
                np.where(is_scorable, langs[best], UNDETERMINED), pa.string()
            ),
            "score": is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            "cross_entropy": pa.array(min_bits / length, mask=~is_scorable),
            "n_symbols": n_symbols,
            "rejected": (n_symbols == 0) | (min_bits / length > threshold),
        }
        return pa.record_batch(predictions).to_struct_array()

    @F.arrow_udf(PREDICTION_SCHEMA)
    def language_verdict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_chunk(texts[rows])
                for rows in chunk_slices(texts, SCORING_CHUNK_SIZE)
            ]
        )

    # Mark the UDF nondeterministic so that filtering on the prediction does not make Spark evaluate it twice.
    return language_verdict.asNondeterministic()(sanitized_text())
