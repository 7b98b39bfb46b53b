"""Word-based language identification with n-gram backoff (based on Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary (OOV) word is
scored by the mean log frequency of its longest known character n-grams. The highest-scoring language is predicted.

A language is predicted even for gibberish or a language absent from the training data. The fit metric detects these
cases: such text has far fewer familiar words than expected for new text in the predicted language. A language trained
on little data has low expected vocabulary coverage, so it rejects few texts.
"""

from array import array
from collections.abc import Collection, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.corpus import DOCUMENT_COLUMNS, text_or_empty
from shoptally.llm.shuffles import materialize
from shoptally.llm.tasks import apply_text_udf
from shoptally.operators.ordered import OrderedGroups, running_sum

UNDETERMINED = "und"
SAMPLE_BYTES = 16 * 2**20
MAX_LANGUAGES = 10_000

# Longer letter sequences, as in scripts without spaces, are split into multiple words.
_WORD = r"\p{L}[\p{L}\p{M}]{0,39}"
_WHOLE_WORD = 0
# A feature unseen in a language gets the lowest frequency observable in any language, divided by this factor.
_OOV_PENALTY = 10
# Pseudocount of familiar words that smooths the fit, so a few rare words can't get a short text rejected.
_CREDITED_WORDS = 4
_SCORE_CACHE_SIZE = 2_000_000
_WORD_BATCH_SIZE = 8192

FeatureWeights = tuple[tuple[int, float], ...]


class LanguageModel(NamedTuple):
    """Per-language feature weights, with words in ``features[0]`` and character n-grams in ``features[n]``.

    Each feature maps to (index into ``languages``, weight) pairs. The weight is the feature's log frequency minus that
    of an unseen feature. ``coverage`` is each language's expected fraction of in-vocabulary words in new text,
    estimated as the fraction of the sample's words that occur in it more than once (Good, 1953).
    """

    languages: list[str]
    features: list[dict[str, FeatureWeights]]
    coverage: Sequence[float] = ()


def fit_language_model(
    labelled: DataFrame,
    sample_bytes: int = SAMPLE_BYTES,
    max_ngram: int = 5,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on ``text`` and ``lang`` from a seeded sample of rows, keeping every word and n-gram in it.

    Distinct, untruncated texts are sampled until each language reaches an equal share of ``sample_bytes``, which bounds
    the model size. Rows with a null ``lang`` or no letters are ignored. If no rows remain, the model has no languages.
    """
    sample, languages = _sample_training_data(labelled, sample_bytes, seed)
    words = sample.select(
        "lang",
        F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)).alias("word"),
    )
    features = (
        words.groupBy("lang", "word")
        .count()
        .select("lang", "count", F.inline(_features(max_ngram)))
    )
    counts = materialize(
        features.groupBy("lang", "n", "feature").agg(F.sum("count").alias("count")),
        "language-counts",
    )
    totals = counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
    norms = totals.join(totals.groupBy("n").agg(F.max("total").alias("largest")), "n")
    weight = F.log(F.col("count") / F.col("total") * F.col("largest") * _OOV_PENALTY)
    table = (
        counts.join(F.broadcast(norms), ["lang", "n"])
        .select("n", "feature", "lang", weight.alias("gain"))
        .toArrow()
    )

    model = LanguageModel(
        languages, [{} for _ in range(max_ngram + 1)], _coverage(counts, languages)
    )
    language_ids = {language: i for i, language in enumerate(languages)}
    interned = {}
    for batch in table.to_batches():
        for n, feature, language, weight in zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        ):
            weights = (
                *model.features[n].get(feature, ()),
                (language_ids[language], weight),
            )
            model.features[n][feature] = interned.setdefault(weights, weights)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``fit`` columns, computed solely from the full ``text``. Requires no shuffle.

    ``score`` is the language's posterior probability times the fraction of words with at least one known feature.
    ``fit``, also between 0 and 1, is the ratio of familiar words to the number expected for that language. An OOV
    word's familiarity is the fraction of its maximum-length n-grams that are in the model.

    Null text and text without letters yield ``und`` with a score and fit of 0, as does all text if the model has no
    languages. Ties resolve to the first language in code point order. All rows, including duplicates, and all other
    columns are preserved. Existing columns with the same names as the three outputs are replaced.
    """
    scorer = _Scorer(
        model.languages,
        model.coverage,
        docs.sparkSession.sparkContext.broadcast(model.features),
    )
    prediction = apply_text_udf(
        scorer.identify,
        text_or_empty(),
        "struct<lang_pred: string, score: double, fit: double>",
    )
    output_columns = ("lang_pred", "score", "fit")
    scored = docs.drop(*output_columns).withColumn("lang_pred", prediction)
    return scored.withColumns(
        {name: F.col("lang_pred")[name] for name in output_columns}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    min_fit: float = 0.5,
) -> DataFrame:
    """Return ``DOCUMENT_COLUMNS`` of rows meeting ``min_score`` and ``min_fit`` in one of ``languages`` (default: any).

    If the model has no languages it cannot score text, so only rows without letters are dropped.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    if not model.languages:
        return docs.filter(F.col("text").rlike(_WORD))
    is_allowed = F.col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    meets_thresholds = (F.col("score") >= min_score) & (F.col("fit") >= min_fit)
    return (
        identify_language(docs, model)
        .filter(is_allowed & meets_thresholds)
        .select(*DOCUMENT_COLUMNS)
    )


def _sample_training_data(
    labelled: DataFrame, sample_bytes: int, seed: int
) -> tuple[DataFrame, list[str]]:
    texts = labelled.select("lang", "text").filter(
        F.isnotnull("lang") & F.col("text").rlike(_WORD)
    )
    texts = texts.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    hashes = materialize(
        texts.select("lang", "draw", F.octet_length("text").alias("size")).distinct(),
        "language-draws",
    )
    languages = sorted(
        row.lang
        for row in hashes.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so it can't be a column of languages"
        )

    cumulative = OrderedGroups(hashes, ["lang"], ["draw"]).with_columns(
        end=running_sum(F.col("size"))
    )
    within_budget = cumulative.filter(
        F.col("end") - F.col("size") < sample_bytes / max(len(languages), 1)
    )
    cutoffs = within_budget.groupBy("lang").agg(F.max("draw").alias("last_draw"))
    sample = texts.join(F.broadcast(cutoffs), "lang").filter("draw <= last_draw")
    return sample.select("lang", "text").distinct(), languages


def _coverage(counts: DataFrame, languages: list[str]) -> list[float]:
    coverage = 1 - F.count_if(F.col("count") == 1) / F.sum("count")
    coverage_by_language = dict(
        counts.filter(F.col("n") == _WHOLE_WORD).groupBy("lang").agg(coverage).collect()
    )
    return [coverage_by_language.get(language, 0.0) for language in languages]


def _features(max_ngram: int) -> Column:
    """Build an array of ``word`` and its character n-grams, padding with spaces to mark the word boundaries."""
    padded = F.concat(F.lit(" "), "word", F.lit(" "))

    def make_feature(n: int, text: Column) -> Column:
        return F.struct(F.lit(n).alias("n"), text.alias("feature"))

    def extract_ngrams(n: int) -> Column:
        ngrams = F.regexp_extract_all(
            padded if n > 1 else "word", F.lit(f"(?=(.{{{n}}}))."), 1
        )
        return F.transform(ngrams, lambda ngram: make_feature(n, ngram))

    return F.concat(
        F.array(make_feature(_WHOLE_WORD, F.col("word"))),
        *map(extract_ngrams, range(1, max_ngram + 1)),
    )


class _Scorer(dict):
    """Language scorer with a bounded per-task cache of word scores.

    Each value holds packed doubles: one score per language, followed by the evidence flag and the familiarity.
    """

    def __init__(
        self, languages: list[str], coverage: Sequence[float], features: Broadcast
    ):
        super().__init__()
        self._languages = languages
        self._coverage = coverage
        self._features = features
        self._words = regex.compile(_WORD)

    def identify(self, text: bytes) -> tuple[str, float, float]:
        words = self._words.findall(text.decode(errors="replace").lower())
        if not words or not self._languages:
            return UNDETERMINED, 0.0, 0.0
        word_scores = map(self.__getitem__, words)
        totals = np.zeros(len(self._languages) + 2)
        while packed := b"".join(islice(word_scores, _WORD_BATCH_SIZE)):
            totals += np.frombuffer(packed).reshape(-1, len(totals)).sum(axis=0)
        language_scores, (scored_count, familiar_count) = (
            totals[:-2],
            totals[-2:].tolist(),
        )
        best_idx = language_scores.argmax()
        posterior = 1 / np.exp(language_scores - language_scores[best_idx]).sum()
        fit = (familiar_count + _CREDITED_WORDS) / (
            self._coverage[best_idx] * len(words) + _CREDITED_WORDS
        )
        return (
            self._languages[best_idx],
            posterior * scored_count / len(words),
            min(fit, 1.0),
        )

    def __missing__(self, word: str) -> bytes:
        matches, familiarity = self._longest_known(word)
        scores = [0.0] * len(self._languages) + [bool(matches), familiarity]
        for weights in matches:
            for language_id, weight in weights:
                scores[language_id] += weight / len(matches)
        if len(self) * len(scores) >= _SCORE_CACHE_SIZE:
            self.clear()
        self[word] = packed = array("d", scores).tobytes()
        return packed

    def _longest_known(self, word: str) -> tuple[list[FeatureWeights], float]:
        """Return the word's feature weights and familiarity, backing off to its longest known n-grams."""
        features = self._features.value
        padded = f" {word} "
        if weights := features[_WHOLE_WORD].get(word):
            return [weights], 1.0
        max_ngram = len(features) - 1
        for n in range(max_ngram, 0, -1):
            get_weights, ngram_count = features[n].get, len(padded) - n + 1
            if matches := [
                weights
                for i in range(ngram_count)
                if (weights := get_weights(padded[i : i + n]))
            ]:
                return matches, len(matches) / ngram_count if n == max_ngram else 0.0
        return [], 0.0
