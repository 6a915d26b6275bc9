"""Quality rules with adaptive thresholds per language and source.

Typical values vary: German words are long, and programming forums contain many symbols. Each ratio
is therefore sketched per language and source, and a document is rejected if it is an outlier within
its group. Limits are derived from the median and quartiles rather than a fixed percentile, so a
clean group loses no documents and filtering still works when nearly half of a group is low quality.

Distances are computed on square roots to stabilize the variance of counts. Most documents have no
symbols or duplicate lines, so quartiles alone would give zero spread for those ratios. To avoid
this, the contribution of a single occurrence is also sketched, and its median is part of the spread.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    greatest,
    hypot,
    least,
    lit,
    map_from_arrays,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallyhouse.llm import sketches
from tallyhouse.llm.arrays import expand_struct
from tallyhouse.llm.measures import NGRAM_SIZE, compute_text_counts
from tallyhouse.llm.tables import (
    hint_shuffle_join,
    doc_key,
    materialize,
    sanitized_text,
)
from tallyhouse.operators.joins import broadcast_if_small, skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
BASE_FAILED_SQL = (
    f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
)
QUARTILES = {"lower": 0.25, "median": 0.5, "upper": 0.75}


class QualityRule(NamedTuple):
    """An upper and optional lower bound on the ratio of two ``compute_text_counts`` fields.

    ``step`` is the amount that one additional occurrence adds to the numerator.
    """

    name: str
    numerator: str
    denominator: str
    has_floor: bool = False
    step: int = 1

    def ratio(self) -> Column:
        """Return the ratio, or null for text with no words."""
        return try_divide(self.numerator, self.denominator)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", has_floor=True),
    QualityRule("symbol_share", "n_symbols", "word_chars"),
    QualityRule("capital_share", "n_capitals", "word_chars"),
    QualityRule("non_letter_share", "n_non_letters", "word_chars"),
    QualityRule("dup_lines_per_word", "n_dup_lines", "n_words"),
    QualityRule("repeat_word_share", "n_repeat_words", "n_words", step=NGRAM_SIZE),
)


def evaluate_quality_rules(
    docs: DataFrame, tolerance: float = 6.0, prior_size: int = 20
) -> DataFrame:
    """Evaluate the quality rules for each row of ``doc_id, text, lang, source``.

    Returns ``doc_id``, the ``compute_text_counts`` fields, ``base_failed`` (fewer than 50 words, or
    more than half of them in repeats), ``broken_rules`` and ``kept``. A rule is violated when its
    ratio is more than ``tolerance`` spreads from the median of the group's documents that pass the
    base check; limits are inclusive. Each group's sketch is smoothed with ``prior_size``
    pseudo-observations from its language, and each language's with as many from the corpus, so
    smaller groups shrink more toward the parent distribution.

    A null language or source forms its own group. Null or empty text has no words and fails the
    base check, and long text is never truncated. Duplicate rows are each counted and returned.
    Extra columns are ignored, and empty input returns no rows.
    """
    return (
        _apply_quality_rules(docs, tolerance, prior_size)
        .select("doc.doc_id", "*")
        .drop("doc", "group")
    )


def drop_low_quality(
    docs: DataFrame, tolerance: float = 6.0, prior_size: int = 20
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality_rules``, with all their columns."""
    rejected = hint_shuffle_join(
        _apply_quality_rules(docs, tolerance, prior_size).filter("NOT kept")
    )
    join_condition = (doc_key(docs) == rejected["doc"]) & (
        _group_key(docs) == rejected["group"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def build_ratio_sketches(text_counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``group`` and ``series``.

    There is one series for each rule's ratio and one for the reciprocal of each denominator.
    Sketches from multiple batches can be unioned.
    """
    series = {rule.name: rule.ratio() for rule in RULES}
    series |= {rule.denominator: try_divide(lit(1), rule.denominator) for rule in RULES}
    values = map_from_arrays(lit(list(series)), array(*series.values()))
    unpivoted = text_counts.select("group", explode(values).alias("series", "value"))
    return sketches.build_sketch(unpivoted, ["group", "series"], col("value"))


def compute_adaptive_limits(
    ratio_sketches: DataFrame, tolerance: float, prior_size: int
) -> DataFrame:
    """Convert ``build_ratio_sketches`` output to ``group, limits``, with two limits per rule."""
    groups = materialize(ratio_sketches.withColumn("language", struct("group.lang")))
    corpus = sketches.merge(groups, ["series"])
    languages = materialize(
        _blend_with_parent_sketches(groups, ["language", "series"], corpus, prior_size)
    )
    blended = _blend_with_parent_sketches(
        groups, ["group", "language", "series"], languages, prior_size
    )
    quartiles = sketches.estimate_quantiles(blended, ["group", "series"], QUARTILES)
    limits = struct(*(_rule_limits(rule, tolerance).alias(rule.name) for rule in RULES))
    return quartiles.groupBy("group").agg(limits.alias("limits"))


def _blend_with_parent_sketches(
    child: DataFrame, keys: Sequence[str], parent: DataFrame, prior_size: int
) -> DataFrame:
    """Merge sketches by ``keys``, adding evenly spaced quantiles of the parent at ``keys[1:]``."""
    levels = {f"level_{n}": (n + 0.5) / prior_size for n in range(prior_size)}
    values = array(*levels).cast("array<double>").alias("values")
    parent_quantiles = sketches.estimate_quantiles(parent, keys[1:], levels).select(
        *keys[1:], values
    )
    priors = skew_join(child.select(*keys).distinct(), parent_quantiles, keys[1:])
    prior_sketches = sketches.build_sketch(
        priors.withColumn("value", explode("values")), keys, col("value")
    )
    return sketches.merge(
        child.select(*prior_sketches.columns).union(prior_sketches), keys
    )


def _apply_quality_rules(
    docs: DataFrame, tolerance: float, prior_size: int
) -> DataFrame:
    key_cols = doc_key(docs).alias("doc"), _group_key(docs).alias("group")
    text_counts = materialize(
        docs.select(*key_cols, expand_struct(compute_text_counts(sanitized_text(docs))))
    )
    flagged = text_counts.withColumn("base_failed", expr(BASE_FAILED_SQL))
    ratio_sketches = build_ratio_sketches(flagged.filter("NOT base_failed"))
    limits = broadcast_if_small(
        materialize(compute_adaptive_limits(ratio_sketches, tolerance, prior_size))
    )

    def name_if_violated(rule: QualityRule) -> Column:
        bounds = col("limits")[rule.name]
        return when(
            ~rule.ratio().between(bounds["low"], bounds["high"]), lit(rule.name)
        )

    evaluated = skew_join(flagged, limits, ["group"], "left").select(
        *flagged.columns,
        array_compact(array(*map(name_if_violated, RULES))).alias("broken_rules"),
    )
    return evaluated.withColumn(
        "kept", expr("NOT base_failed AND size(broken_rules) = 0")
    )


def _group_key(docs: DataFrame) -> Column:
    return struct(
        *(docs[name].cast("string").alias(name) for name in ("lang", "source"))
    )


def _rule_limits(rule: QualityRule, tolerance: float) -> Column:
    def sqrt_quantile(series: str, level: str) -> Column:
        return sqrt(F.max(when(col("series") == series, col(level))))

    lower, median, upper = (sqrt_quantile(rule.name, level) for level in QUARTILES)
    step = rule.step**0.5 * sqrt_quantile(rule.denominator, "median")
    # Outliers skew one quartile, so estimate the spread from the one closer to the median.
    spread = hypot(2 * least(median - lower, upper - median), step)
    low = (
        greatest(median - tolerance * spread, lit(0.0)) if rule.has_floor else lit(0.0)
    )
    return struct(
        (low**2).alias("low"), ((median + tolerance * spread) ** 2).alias("high")
    )
