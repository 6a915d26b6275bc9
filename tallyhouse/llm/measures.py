"""Column expressions for text statistics: counts and the ratios derived from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import index_range, let, total

WHITESPACE_CHARS = r"\x20\x09-\x0D"
SYMBOLS = r"#*$%&|<>"
NGRAM_SIZE = 3

# Maps each ratio name to its (numerator, denominator) count columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def compute_text_counts(text: Column) -> Column:
    """Return a struct of counts for an entire non-null text. Words are split on ASCII whitespace.

    ``word_chars``, ``n_symbols``, ``n_capitals`` and ``n_non_letters`` count code points in words.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier
    line. ``n_repeat_words`` counts the words covered by any repeated word trigram, including its
    first occurrence. ``n_stutters`` counts the words that equal the previous word.
    """

    def tokenize(text: Column) -> Column:
        return struct(
            regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0).alias("words"),
            F.filter(
                split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
            ).alias("lines"),
            # Text is mostly lowercase letters, so strip them once and count the rarer character
            # classes in the short remainder.
            regexp_replace(text, rf"[\p{{Ll}}{WHITESPACE_CHARS}]+", "").alias("marks"),
        )

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]

        def count_chars_excluding(pattern: str) -> Column:
            return length(regexp_replace(tokenized["marks"], pattern, ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars_excluding(f"[^{SYMBOLS}]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(
                let(words, _hash_ngrams), _count_words_in_repeated_ngrams
            ),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
            "n_lines": size(lines),
            "n_capitals": count_chars_excluding(r"\P{Lu}+"),
            "n_non_letters": count_chars_excluding(r"[\p{L}\p{M}]+"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(let(text, tokenize), build_counts)


def ratio(name: str) -> Column:
    """Compute one of the ``RATIOS`` from ``compute_text_counts`` columns; null if there are no words."""
    return try_divide(*RATIOS[name])


def _hash_ngrams(words: Column) -> Column:
    return transform(
        index_range(size(words) - NGRAM_SIZE + 1),
        lambda start: xxhash64(
            *(words[start + offset] for offset in range(NGRAM_SIZE))
        ),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["hash"] for offset in (-1, 1)
            )
            return (ngram["hash"] == prev_hash) | (ngram["hash"] == next_hash)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(NGRAM_SIZE))

        return total(transform(starts, count_new_words))

    indexed_ngrams = transform(
        windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed_ngrams), find_repeated_starts), count_covered_words)
    )
