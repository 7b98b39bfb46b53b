"""Secret detection using regex rules and randomness tests, implemented with built-in DataFrame functions only.

Each long token is assigned the narrowest encoding that matches it. Three tests check whether its characters could be
independent uniform draws from that alphabet: chi-squared for uniformity, a runs test, and serial correlation.
Fisher's method combines their p-values. A token is reported as a secret unless the randomness hypothesis is rejected.

Dismissing a real key as non-random is the costly error, so the false discovery rate (FDR) is controlled for those
rejections, using the Benjamini-Hochberg (1995) procedure over the whole corpus, stratified by encoding and length
class. The tests gain power with length, so the allowed FDR is halved each time the length doubles.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.corpus import text_or_empty
from shoptally.llm.expressions import let, regex_match_spans, total
from shoptally.llm.shuffles import materialize

# Rule kind -> (regex, capture group containing the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"

# Encoding -> (token regex, alphabet), from narrowest to widest. Plain words match none of the narrow encodings.
ENCODINGS = {
    "hex": (r"(?=.*[a-f])[0-9a-f]+", digits + "abcdef"),
    "upper_hex": (r"(?=.*[A-F])[0-9A-F]+", digits + "ABCDEF"),
    "base32": (r"(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase),
    "base36": (r"(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase),
    "upper_base36": (r"(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase),
    "base62": (r"[0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase),
    "base64": (r"[+/0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase + "+/"),
    "base64url": (r"[-_0-9A-Za-z]+", digits + ascii_uppercase + ascii_lowercase + "-_"),
}

MIN_TOKEN_LENGTH = 20

_TOKEN = rf"[A-Za-z0-9+/_-]{{{MIN_TOKEN_LENGTH},}}"
# Vendor prefix of a key, such as sk_live_.
_TOKEN_PREFIX = rf"^(?:[a-z]{{2,8}}[_-]){{1,3}}(?=.{{{MIN_TOKEN_LENGTH}}})"
_CLASS_RUN = r"[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"
_MIN_EXPECTED_PER_BIN = 5
# P-values are binned on a log scale, which bounds the histogram size regardless of corpus size.
_STEPS_PER_NAT = 16
_MAX_STEP = 60 * _STEPS_PER_NAT


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return ``doc_id`` and the ``secrets`` detected in ``text`` for each row of ``docs``. Other columns are ignored.

    Each secret has a ``kind``, and a ``start`` and an exclusive ``end`` in code points. Secrets of kind ``random`` come
    from the randomness tests and also have an ``encoding`` and a ``p_value``. Secrets are sorted by start, then by kind
    in ``RULES`` order, with ``random`` last. Null and empty texts have no secrets, long texts are scanned in full, and
    ids may be null. Duplicate rows are preserved. Empty input returns an empty result.
    """
    text = text_or_empty()
    tokens = F.filter(
        F.transform(regex_match_spans(text, _TOKEN), _score_token),
        lambda token: token.encoding.isNotNull(),
    )
    rule_secrets = F.concat(*(_rule_matches(text, kind) for kind in RULES))
    scanned_docs = materialize(
        docs.select("doc_id", rule_secrets.alias("ruled"), tokens.alias("tokens")),
        "tokens",
    )
    thresholds = _compute_fdr_thresholds(
        scanned_docs.select(F.inline("tokens")), false_discovery_rate
    )

    def is_random(token: Column) -> Column:
        return F.coalesce(
            token.step < F.try_element_at(thresholds, token.stratum), F.lit(True)
        )

    random_secrets = F.transform(
        F.filter("tokens", is_random),
        lambda token: _secret_struct(token, RANDOM, token.encoding, token.p),
    )
    sorted_secrets = F.transform(
        F.sort_array(F.concat("ruled", random_secrets)),
        lambda secret: secret.dropFields("order"),
    )
    return scanned_docs.select("doc_id", sorted_secrets.alias("secrets"))


def _secret_struct(
    span: Column,
    kind: str,
    encoding: Column | None = None,
    p_value: Column | None = None,
) -> Column:
    return F.struct(
        span["start"].alias("start"),
        F.lit([*RULES, RANDOM].index(kind)).alias("order"),
        span["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(encoding).cast("string").alias("encoding"),
        F.lit(p_value).cast("double").alias("p_value"),
    )


def _rule_matches(text: Column, kind: str) -> Column:
    pattern, group, min_length = RULES[kind]
    valid_matches = F.filter(
        regex_match_spans(text, pattern),
        lambda found: F.length(F.regexp_extract(found.match, pattern, group))
        >= min_length,
    )
    return F.transform(valid_matches, lambda found: _secret_struct(found, kind))


def _score_token(found: Column) -> Column:
    def build_token_struct(token: Column, encoding: Column, log_p: Column) -> Column:
        length_class = F.floor(F.log2(F.length(token) / MIN_TOKEN_LENGTH))
        return F.struct(
            found["start"].alias("start"),
            found["end"].alias("end"),
            encoding["name"].alias("encoding"),
            length_class.alias("length_class"),
            F.concat_ws(":", encoding["name"], length_class).alias("stratum"),
            F.exp(log_p).alias("p"),
            F.least(F.floor(-log_p * _STEPS_PER_NAT), F.lit(_MAX_STEP)).alias("step"),
        )

    def run_randomness_tests(token: Column) -> Column:
        return let(
            _detect_encoding(token),
            lambda encoding: let(
                _randomness_log_p_value(token, encoding),
                lambda log_p: build_token_struct(token, encoding, log_p),
            ),
        )

    return let(F.regexp_replace(found.match, _TOKEN_PREFIX, ""), run_randomness_tests)


def _detect_encoding(token: Column) -> Column:
    """Return the first matching encoding, with the probabilities that two and three random characters share a class."""

    def build_encoding_struct(name: str, alphabet: str) -> Column:
        class_counts = [
            sum(map(is_in_class, alphabet))
            for is_in_class in (str.isdigit, str.isupper, str.islower)
        ]
        class_probs = [
            count / len(alphabet)
            for count in (*class_counts, len(alphabet) - sum(class_counts))
        ]
        return F.struct(
            F.lit(name).alias("name"),
            F.lit(alphabet).alias("alphabet"),
            F.lit(len(alphabet)).alias("size"),
            F.lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            F.lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )

    return F.coalesce(
        *(
            F.when(token.rlike(f"^{pattern}$"), build_encoding_struct(name, alphabet))
            for name, (pattern, alphabet) in ENCODINGS.items()
        )
    )


def _randomness_log_p_value(token: Column, encoding: Column) -> Column:
    """Return the log of the combined p-value under the null hypothesis that the token is random."""

    def sum_negative_log_p(values: Column) -> Column:
        return -(
            _log_upper_tail(_uniformity_score(values, encoding["size"]))
            + _log_two_tailed_p_value(_runs_score(token, encoding))
            + _log_two_tailed_p_value(
                _serial_correlation_score(values, encoding["size"])
            )
        )

    values = F.transform(
        F.split(token, ""), lambda char: F.instr(encoding.alphabet, char) - 1
    )
    # Fisher's method: the upper tail of chi-squared with six degrees of freedom, evaluated at -2 * sum(log p).
    return let(let(values, sum_negative_log_p), lambda x: F.log(1 + x + x * x / 2) - x)


def _uniformity_score(values: Column, alphabet_size: Column) -> Column:
    """Return the chi-squared statistic as a z-score (Wilson-Hilferty), using as many bins as the length allows."""

    def compute_z_score(n_bins: Column) -> Column:
        def compute_bin_term(index: Column) -> Column:
            low, high = (
                F.ceil(edge * alphabet_size / n_bins) for edge in (index, index + 1)
            )
            expected = F.size(values) * ((high - low) / alphabet_size)
            observed = F.size(
                F.filter(values, lambda value: (value >= low) & (value < high))
            )
            return F.pow(observed - expected, 2) / expected

        chi_squared = total(
            F.transform(F.sequence(F.lit(0), n_bins - 1), compute_bin_term)
        )
        variance = 2 / (9 * (n_bins - 1))
        return (F.cbrt(chi_squared / (n_bins - 1)) - 1 + variance) / F.sqrt(variance)

    return let(
        F.least(
            F.floor(F.size(values) / _MIN_EXPECTED_PER_BIN),
            F.coalesce(alphabet_size, F.lit(2)),
        ),
        compute_z_score,
    )


def _runs_score(token: Column, encoding: Column) -> Column:
    """Return the runs test z-score over character classes (digit, uppercase, lowercase and other)."""
    n_pairs = F.length(token) - 1
    p_same_class = encoding.two_alike
    variance = (
        n_pairs * p_same_class * (1 - p_same_class)
        + (n_pairs - 1) * (encoding.three_alike - p_same_class * p_same_class) * 2
    )
    return (
        F.regexp_count(token, F.lit(_CLASS_RUN)) - 1 - n_pairs * (1 - p_same_class)
    ) / F.sqrt(variance)


def _serial_correlation_score(values: Column, alphabet_size: Column) -> Column:
    """Return the lag-1 autocorrelation of ``values`` as a z-score."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    n_pairs = F.size(values) - 1
    products = F.zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda a, b: (a - mean) * (b - mean),
    )
    return total(products) / variance / F.sqrt(n_pairs)


def _log_two_tailed_p_value(z_score: Column) -> Column:
    """Return the log of the two-tailed normal p-value, accurate to 0.3% for any z (Börjesson and Sundberg, 1979)."""
    return let(
        F.abs(z_score),
        lambda z: -z * z / 2
        - F.log((0.661 * z + 0.339 * F.sqrt(z * z + 5.51)) * math.sqrt(math.pi / 2)),
    )


def _log_upper_tail(z_score: Column) -> Column:
    def compute_log_p(z: Column) -> Column:
        return let(
            _log_two_tailed_p_value(z) - math.log(2),
            lambda log_tail: F.when(z >= 0, log_tail).otherwise(
                F.log1p(-F.exp(log_tail))
            ),
        )

    return let(z_score, compute_log_p)


def _compute_fdr_thresholds(tokens: DataFrame, false_discovery_rate: float) -> Column:
    """Map each stratum to the minimum ``step`` at which randomness is rejected (at most a few hundred entries)."""
    histogram = tokens.groupBy("stratum", "length_class", "step").count()
    stratum_window = Window.partitionBy("stratum")
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy(F.desc("step"))
    ) / F.sum("count").over(stratum_window)
    critical_value = (
        false_discovery_rate / F.pow(2.0, "length_class") * cumulative_fraction
    )
    significant_bins = histogram.withColumn(
        "cleared", F.exp(-F.col("step") / _STEPS_PER_NAT) <= critical_value
    ).filter("cleared")
    thresholds = significant_bins.groupBy("stratum").agg(F.min("step")).collect()
    return F.create_map(*(F.lit(value) for row in thresholds for value in row)).cast(
        "map<string, bigint>"
    )
