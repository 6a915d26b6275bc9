"""Find and remove benchmark passages in training documents.

The benchmark's word n-grams are broadcast as a hash table, and documents are scanned map-side. Each
n-gram of a document is hashed and looked up, and matches are verified by comparing the words
themselves. Only documents with matches are shuffled during this search.

Words are sequences of ASCII letters, digits and any non-ASCII characters. Only A-Z are lowercased.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tallyhouse.llm.arrays import (
    slices_between_spans,
    extent,
    expand_struct,
    index_range,
    let,
    group_overlapping_spans,
    total,
)
from tallyhouse.llm.tables import doc_key, materialize, sanitized_text, unpack_with_text
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import broadcast_if_small

# Listed individually: Java regex uses a lookup table for single characters but tests ranges in turn.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WORD_PATTERN = f"[^{SEPARATORS}]+"
# Hash table overhead per word or item id, excluding its characters.
ENTRY_BYTES = 24


@dataclass(frozen=True)
class Decontaminator:
    """Matches documents against a ``benchmark`` of ``item_id, text`` rows.

    Null or empty text has no words and never matches. Duplicate items count once. An item with a
    null id still matches but is omitted from ``item_ids``. Duplicate documents get identical
    results, and text is never truncated. Extra columns are ignored, an empty benchmark matches
    nothing, and empty input returns no rows.

    Attributes:
        benchmark: The test items.
        window: N-gram length in words. A shorter item is treated as a single n-gram.
        min_percent: Minimum percentage of matched words for a document to be contaminated.
        broadcast_bytes: Target size of one broadcast. A larger benchmark is hash-partitioned into
            parts of this size, and the documents are scanned once per part.
    """

    benchmark: DataFrame
    window: int = 13
    min_percent: float = 5
    broadcast_bytes: int = 128 << 20

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_words, n_hit, item_ids, spans, contaminated`` for each document.

        A word is matched if it lies within any occurrence of a benchmark n-gram. ``spans`` are the
        zero-based, end-exclusive ranges of matched words.
        """
        n_words = (
            regexp_count(sanitized_text(docs), lit(WORD_PATTERN))
            .cast("long")
            .alias("n_words")
        )
        matches_df = self._hits(docs).drop("n_words")
        joined_df = docs.select(doc_key(docs).alias("doc"), n_words).join(
            matches_df, "doc", "left"
        )
        return joined_df.selectExpr(
            "doc.doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(spans, array()) AS spans",
            "coalesce(contaminated, false) AS contaminated",
        )

    def drop_documents(self, docs: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, unchanged."""
        contaminated_df = broadcast_if_small(
            materialize(self._hits(docs).filter("contaminated").select("doc"))
        )
        return docs.join(
            contaminated_df, doc_key(docs) == contaminated_df["doc"], "left_anti"
        )

    def cut_passages(self, docs: DataFrame) -> DataFrame:
        """Return all rows of ``docs`` with matched words and their trailing separators removed."""
        row_struct = struct("*").alias("row")
        keyed_df = docs.select(
            doc_key(docs).alias("doc"), row_struct, sanitized_text(docs).alias("text")
        )
        spans = col("spans")
        words = regexp_extract_all("text", lit(f"{WORD_PATTERN}[{SEPARATORS}]*"), 0)
        unmatched_words = flatten(
            let(words, lambda words: slices_between_spans(words, spans))
        )
        cleaned_text = concat_ws(
            "", regexp_extract("text", f"^[{SEPARATORS}]*", 0), unmatched_words
        )
        text = when(spans.isNull(), col("row.text")).otherwise(cleaned_text)
        return unpack_with_text(keyed_df.join(self._hits(docs), "doc", "left"), text)

    def _hits(self, docs: DataFrame) -> DataFrame:
        """Return match details for the documents that contain at least one benchmark n-gram."""
        ngrams_df = materialize(self._test_windows())
        text_bytes = octet_length(concat_ws("", "test_words"))
        n_entries = size("test_words") + size("item_ids")
        total_bytes, ngram_sizes = ngrams_df.agg(
            F.sum(text_bytes + ENTRY_BYTES * n_entries), collect_set(size("test_words"))
        ).first()
        n_parts = (total_bytes or 0) // self.broadcast_bytes + 1
        match_dfs = [
            materialize(
                _find_ngram_matches(
                    docs,
                    ngrams_df.filter(pmod("hash", lit(n_parts)) == part),
                    sorted(ngram_sizes),
                )
            )
            for part in range(n_parts)
        ]

        def merge_arrays(col_name: str) -> Column:
            return sort_array(flatten(collect_list(col_name)))

        def compute_coverage(spans: Column) -> Column:
            n_hit = total(transform(spans, lambda span: span["end"] - span["start"]))
            return struct(spans.alias("spans"), n_hit.alias("n_hit"))

        # Each n-gram belongs to one part, so item ids can repeat across scans but hits cannot.
        hits = merge_arrays("hits").alias("hits")
        item_ids = array_distinct(merge_arrays("item_ids")).alias("item_ids")
        matches_df = (
            union_by_name(*match_dfs).groupBy("doc", "n_words").agg(hits, item_ids)
        )
        spans = transform(group_overlapping_spans(col("hits")), extent)
        coverage_df = matches_df.select(
            "doc", "n_words", "item_ids", expand_struct(let(spans, compute_coverage))
        )
        is_contaminated = 100 * col("n_hit") >= self.min_percent * col("n_words")
        return coverage_df.withColumn("contaminated", is_contaminated)

    def _test_windows(self) -> DataFrame:
        """Return each distinct benchmark n-gram with its hash and the items that contain it."""

        def build_ngrams(words: Column) -> Column:
            n_ngrams = greatest(
                size(words) - self.window + 1, least(size(words), lit(1))
            )
            return transform(
                index_range(n_ngrams), lambda i: F.slice(words, i + 1, self.window)
            )

        ngram = explode(
            let(_tokenize(sanitized_text(self.benchmark)), build_ngrams)
        ).alias("test_words")
        grouped = self.benchmark.select("item_id", ngram).groupBy("test_words")
        ngrams_df = grouped.agg(collect_set("item_id").alias("item_ids"))
        return ngrams_df.withColumn("hash", xxhash64(_hash_words(col("test_words"))))


def _tokenize(text: Column) -> Column:
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _find_ngram_matches(
    docs: DataFrame, ngrams_df: DataFrame, ngram_sizes: list[int]
) -> DataFrame:
    """Scan documents with a sliding window of each n-gram size and collect verified matches."""

    def with_hashes(words: Column) -> Column:
        return struct(words.alias("words"), _hash_words(words).alias("hashes"))

    token_cols = expand_struct(let(_tokenize(sanitized_text(docs)), with_hashes))
    positions_df = (
        docs.select(doc_key(docs).alias("doc"), token_cols)
        .withColumn("width", explode(lit(ngram_sizes).cast("array<int>")))
        .withColumn("start", explode(index_range(size("words") - col("width") + 1)))
    )
    hashes_match = expr("xxhash64(slice(hashes, start + 1, width)) = hash")
    # A plain equality would make the words part of the join key and copy them at every position.
    words_match = expr(
        "array_contains(array(test_words), slice(words, start + 1, width))"
    )
    matches_df = positions_df.join(
        broadcast(ngrams_df), hashes_match & words_match
    ).selectExpr(
        "doc",
        "bigint(size(words)) AS n_words",
        "start",
        "start + width AS end",
        "item_ids",
    )
    return matches_df.groupBy("doc", "n_words").agg(
        collect_set(struct("start", "end")).alias("hits"),
        flatten(collect_set("item_ids")).alias("item_ids"),
    )
