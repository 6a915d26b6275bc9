"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
the ``documents`` and ``benchmark`` tables. All stages except the last return documents. Quality
filtering runs first to reduce the input to the similarity join. Redaction modifies the text, so it
runs after the stages that match on text.

Every stage processes texts of any length without truncation and returns an empty table for empty
input. Extra columns, regardless of name, pass through unchanged until packing drops them.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER [--work FOLDER]
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tallyhouse.llm import pii
from tallyhouse.llm.decontamination import Decontaminator
from tallyhouse.llm.near_duplicates import JaccardJoin
from tallyhouse.llm.packing import pack_sequences, sequences
from tallyhouse.llm.quality_rules import drop_low_quality
from tallyhouse.llm.tables import read_table, materialize
from tallyhouse.llm.tokens import tokenize_documents
from tallyhouse.session import build_session, new_scratch_path
from tallyhouse.sources.files import Location


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, thresholds are
    inclusive, and duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster, as do duplicate rows. Null ids sort last, and ties
    on id are broken by a hash of the text.
    """
    return JaccardJoin().keep_one_per_class(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages.

    Null and empty texts have no words and are kept. Duplicate rows are either all kept or all
    dropped. Rows with a shared or null id are evaluated independently on their own text.
    """
    return Decontaminator(read_table(spark, sf_dir, "benchmark")).drop_documents(docs)


def pii_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders such as ``[EMAIL]``. No document is dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically. When spans
    overlap, the first one determines the placeholder.
    """
    return pii.redact(docs, pii.default_model(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence.

    A null or empty text yields one chunk containing only the end token. Duplicate rows and null ids
    get their own positions, and chunks of equal length are ordered by a hash of the id.
    """
    return pack_sequences(
        tokenize_documents(docs).withColumn("ids_crc32", crc32("ids"))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("pii_redaction", pii_redaction),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output under ``work_dir``.

    ``work_dir`` defaults to a new path in the shared scratch directory. Passing the directory of an
    interrupted run on the same input resumes from the first incomplete stage.
    """
    checkpoint_dir = work_dir or new_scratch_path(spark)
    df = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        attempt_paths = [
            f"{checkpoint_dir}/{attempt}"
            for attempt in Location(spark, checkpoint_dir).names(f"{name}-")
        ]
        if completed_paths := [
            path for path in attempt_paths if Location(spark, path).is_complete()
        ]:
            df = spark.read.parquet(completed_paths[0])
        else:
            path = f"{checkpoint_dir}/{name}-{uuid.uuid4().hex}"
            df = materialize(stage_fn(spark, df, sf_dir), path)
            Location(spark, path).mark_complete()
    return df


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    parser.add_argument(
        "--work", help="shared folder for the stages; name it again to resume"
    )
    args = parser.parse_args()
    sequences(run(build_session(), args.input, args.work)).write.parquet(args.output)


if __name__ == "__main__":
    main()
