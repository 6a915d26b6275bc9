"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "doc id row group spans found readable kept count data owner path family samples n_words score "
    "length piece offset sequence_id salt digest unit place hash start words x a.b"
).split()
SYLLABLES = "an be ce do el fa gu hi jo ka lu mé ni ö pa ri so tu".split()


def generate_text(seed, num_words=80):
    """Generate sentences of random words, with a few sentences per line."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[n : n + 10]).capitalize() + "." for n in range(0, num_words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_rows():
    """Return rows with null, empty, blank and very long texts, null and reused IDs, and a duplicate row."""
    return [
        (9001, None, None, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, "\U0001f600 \x00 \N{NO-BREAK SPACE}ß İ"),
        (9005, generate_text("long", 40_000)),
        (None, generate_text("no id")),
        (None, generate_text("no id either"), None, "forum"),
        (9006, generate_text("repeated")),
        (9006, generate_text("repeated")),
        (9007, generate_text("one use of the id")),
        (9007, generate_text("another use of the id"), "xx", None),
    ]


def create_documents_df(spark, rows, clashing=False):
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or ""))))
        for row in padded_rows
    ]
    arrow_table = pa.Table.from_pylist(records, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else ():
        arrow_table = arrow_table.append_column(
            name, pa.array([name] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def table(spark, schema, rows):
    """Create a DataFrame from tuples and a mapping of column names to Arrow types."""
    records = [dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(schema)))


def benchmark(spark, rows):
    return table(spark, {"item_id": pa.int64(), "text": pa.string()}, rows)
