"""Predefined queries for the corpus operators, each a function of ``(spark, data_dir)``.

Each query applies an operator with default parameters to a full table and reports on every row.
Large outputs such as text and token IDs are hashed so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from tallyhouse.llm import pii, warc
from tallyhouse.llm.boilerplate import MainTextExtractor
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.licenses import load_built_in_catalogue, scan_licenses
from tallyhouse.llm.near_duplicates import JaccardJoin
from tallyhouse.llm.packing import pack_sequences
from tallyhouse.llm.quality_ranker import build_preference_pairs, score_quality
from tallyhouse.llm.quality_rules import evaluate_quality_rules
from tallyhouse.llm.repeats import remove_repeats
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.llm.whitening import quantise_embedding, scaled_deviation, whiten
from tallyhouse.session import new_scratch_path


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the ``certain`` spans."""
    docs = read_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(docs, pii.default_model(spark))
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return detections.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark passages and the matching items."""
    decontaminator = Decontaminator(read_table(spark, data_dir, "benchmark"))
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return decontaminator.report(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its number of neighbours."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 200-byte substrings."""
    return remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences and licence notices that match all or part of each document."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), load_built_in_catalogue(spark)
    )
    return scanned.withColumn("licenses", array_join("licenses", ","))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's learned quality score, holding out 25% of labels for evaluation."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    preferences = build_preference_pairs(
        read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(read_table(spark, data_dir, "documents"), preferences).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's boilerplate."""
    extracted = MainTextExtractor().extract(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_blocks",
        "n_marked_blocks",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and quality rule results for its language and source."""
    return evaluate_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the 2,048-token training sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantised embedding's first four whitened components, fitted on distinct vectors."""
    embeddings = read_table(spark, data_dir, "embeddings")
    quantised = embeddings.select(
        "vec_id", quantise_embedding("embedding").alias("embedding")
    )
    result = whiten(quantised, components=4, count_copies=False)
    n_distinct = result.distinct.count()
    explained = lit(result.model.explained.tolist()).cast("array<double>")
    rows = result.rows(scaled_deviation(result.distinct, n_distinct).alias("deviation"))
    return rows.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(n_distinct).cast("long").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        explained[col("pos")].alias("explained"),
        lit(result.identity_error()).alias("identity_error"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and return each page's index entry and capture history."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    histories = warc.capture_histories(warc.capture_runs(spark, archive_dir))
    return warc.resolve_revisits(histories).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_no",
        "changed",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each chunk's token IDs with a checksum."""
    return pack_sequences(
        tokenize_documents(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
