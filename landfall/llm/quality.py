"""Quality filtering with thresholds per language and source, using only built-in Spark functions.

Metrics are computed once per text. Quantile sketches estimate their quartiles for each language and
source, and texts far outside the interquartile range (IQR) are rejected as outliers. Unlike a
percentile cutoff, this drops nothing from a group that is entirely clean.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import corpus, quantile_sketch
from landfall.llm.corpus import evaluate_once, stored
from landfall.runtime import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = "[#*$%&|<>]+"
_QUARTILES = {"lower": 0.25, "upper": 0.75}


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects texts with an unusually high value of a metric.

    ``measure`` is a SQL expression over the counts from :func:`compute_text_metrics`.
    ``min_spread`` is a floor on the IQR, needed when the quartiles are close together, such as when
    the metric is 0 for most texts. A ``two_sided`` rule also rejects unusually low values.
    """

    name: str
    measure: str
    min_spread: float
    two_sided: bool = False


RULES = (
    QualityRule("word_length", "try_divide(word_chars, n_words)", 0.8, two_sided=True),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.04),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.08),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.15),
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the rules over each row's full text. Null is treated as empty.

    ``word_chars`` counts the code points in words and ``n_capitals`` those from A to Z. ``n_lines``
    counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any 5-gram that occurs more than once.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id, _ = corpus.id_and_text()

    def count_ascii(pattern: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, pattern, "")
        )

    tokenized = docs.select(
        doc_id,
        *corpus.document_key(),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        F.array_remove(F.split(_normalize_whitespace(text), " "), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        count_ascii(_SYMBOL_PATTERN).alias("n_symbols"),
        count_ascii("[A-Z]+").alias("n_capitals"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_capitals": F.col("n_capitals"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
    }
    metrics = tokenized.withColumns(
        {name: count.cast("long") for name, count in counts.items()}
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    return metrics.drop("words", "lines").withColumn("base_failed", base_failed)


def build_metric_sketches(
    metrics: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Build a quantile sketch per language, source and rule from texts that pass the base rules.

    Sketches from multiple deliveries can be stored, unioned and passed to :func:`derive_limits`.
    """
    values = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.expr(rule.measure).cast("double").alias("value"),
        )
        for rule in rules
    )
    rule_values = metrics.filter("NOT base_failed").select(
        "lang", "source", F.inline(F.array(*values))
    )
    return quantile_sketch.sketch(rule_values, ["lang", "source", "rule"], "value")


def derive_limits(
    sketches: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return a ``limits`` map from rule to lower and upper bound per (lang, source) ``group``.

    The bounds are ``iqr_multiplier`` times the IQR beyond the quartiles. A group with fewer than
    ``min_group_size`` texts falls back to the quartiles of its language, then of the whole corpus.
    """
    sketches = sketches.withColumns(
        {"group": F.struct("lang", "source"), "language": F.struct("lang")}
    )

    def estimate_quartiles(
        output_col: str, keys: list[str], min_count: int
    ) -> DataFrame:
        estimates = quantile_sketch.estimate_quantiles(sketches, keys, _QUARTILES)
        reliable_quartiles = F.when(F.col("count") >= min_count, F.struct(*_QUARTILES))
        return estimates.select(*keys, reliable_quartiles.alias(output_col))

    quartiles_by_level = (
        estimate_quartiles("of_group", ["group", "language", "rule"], min_group_size)
        .join(
            estimate_quartiles("of_language", ["language", "rule"], min_group_size),
            ["language", "rule"],
        )
        .join(estimate_quartiles("of_corpus", ["rule"], 0), "rule")
    )
    quartiles = F.coalesce("of_group", "of_language", "of_corpus")
    min_spreads = F.create_map(
        *(F.lit(item) for rule in rules for item in (rule.name, rule.min_spread))
    )
    margin = iqr_multiplier * F.greatest(
        quartiles["upper"] - quartiles["lower"], min_spreads[F.col("rule")]
    )
    limits = F.struct(
        (quartiles["lower"] - margin).alias("least"),
        (quartiles["upper"] + margin).alias("most"),
    )
    limits_by_rule = F.map_from_entries(F.collect_list(F.struct("rule", limits)))
    return quartiles_by_level.groupBy("group").agg(limits_by_rule.alias("limits"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return each row's counts, ``base_failed``, ``failed_rules`` and ``kept`` flag.

    A text fails the base rules if it is null, has fewer than ten words, or has over 20% of its
    words in repeated n-grams. A null lang or source is treated as a regular grouping value.
    Duplicate rows are each counted and returned. Limits are inclusive.
    """
    metrics = stored(compute_text_metrics(docs))
    sketches = stored(build_metric_sketches(metrics, rules))
    limits = broadcast_if_small(
        stored(derive_limits(sketches, rules, iqr_multiplier, min_group_size))
    )

    def flag_violation(rule: QualityRule) -> Column:
        value = F.expr(rule.measure)
        bounds = F.col("limits")[rule.name]
        too_low = F.lit(rule.two_sided) & (value < bounds["least"])
        return F.when(too_low | (value > bounds["most"]), rule.name)

    return (
        metrics.withColumn("group", F.struct("lang", "source"))
        .join(limits, "group", "left")
        .withColumn(
            "failed_rules", F.array_compact(F.array(*map(flag_violation, rules)))
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .drop("group", "limits")
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return passing rows unmodified. Rows with the same id and text are dropped if any fails."""
    rejected_keys = corpus.materialize_result(
        docs.sparkSession,
        lambda: evaluate_quality(docs, rules)
        .filter("NOT kept")
        .select(*corpus.DOCUMENT_KEY_COLUMNS),
    )
    return (
        corpus.wrap_rows(docs)
        .join(rejected_keys, corpus.DOCUMENT_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _normalize_whitespace(text: Column) -> Column:
    """Replace whitespace with spaces, as a literal split is several times faster than a regex."""
    for char in "\t\n\v\f\r":
        text = F.replace(text, F.lit(char), F.lit(" "))
    return text


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams by sorting the n-gram hashes within each row.

    Most texts have no repeated n-grams and skip the sort.
    """

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_ngram = F.get(sorted_ngrams, i - 1)
            next_ngram = F.get(sorted_ngrams, i + 1)
            return (prev_ngram["hash"] == ngram["hash"]) | (
                next_ngram["hash"] == ngram["hash"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeats(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
        )
        n_repeated = evaluate_once(
            evaluate_once(F.sort_array(ngrams), find_repeat_starts), count_covered_words
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), n_repeated
        ).otherwise(0)

    def hash_ngrams(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(word_hashes) - REPEAT_WINDOW + 1)
        return F.transform(
            starts, lambda start: F.xxhash64(F.slice(word_hashes, start, REPEAT_WINDOW))
        )

    hashes = evaluate_once(
        F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, evaluate_once(hashes, count_repeats)
    ).otherwise(0)
