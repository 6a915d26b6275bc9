"""Detect licences by the digest of their canonical text.

Copies of a licence vary in case, punctuation, line breaks, comment markers, copyright holder and
spelling. Canonicalization removes these differences, so detection is a hash join against the
digests of a catalogue. Matching is exact: changing one word makes it a different licence, which
does not match.
"""

import json
import re
from collections.abc import Callable
from importlib import resources
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_set,
    concat,
    concat_ws,
    crc32,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    regexp_replace,
    repeat,
    replace,
    sha2,
    split,
    struct,
    substring,
    transform,
    try_element_at,
)

from tallyhouse.functions.text import lower_case
from tallyhouse.llm.arrays import let, exclusive_scan
from tallyhouse.llm.tables import doc_key, materialize, sanitized_text
from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import broadcast_if_small, skew_join

_COMMENT_MARKERS_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
# A copyright statement extends to the end of its line unless licence terms follow it: words that
# start a grant or a denial, or another sentence that is too long to be a name.
_LICENSE_TERMS_PATTERN = (
    r"\b(?:not?|permission|redistributions?|(?:licen[cs]ed|released|distributed|available) under"
    r"|spdx|this (?:file|program|project|software|source|work))\b|(?<=\. )(?:[^\s.]++ ){8}"
)
COPYRIGHT_PATTERN = (
    rf"(?md)^{_COMMENT_MARKERS_PATTERN}(?:copyright:? *(?:\(c\)|©|[0-9<\[{{])|\(c\) *[0-9]|©).*?(?=$|{_LICENSE_TERMS_PATTERN})"
    rf"(?:\n{_COMMENT_MARKERS_PATTERN}all rights reserved{_COMMENT_MARKERS_PATTERN}$)?"
)
# Canonicalized phrases that surround the copyright holder's name in the BSD and ISC licences.
HOLDER_DELIMITERS = (
    ("neither the name of", "nor the names of"),
    ("software is provided by", "as is and any"),
    ("in no event shal", "be liable for any"),
)
MAX_HOLDER_LENGTH = 100
# Equivalent spellings. Documents and the catalogue get the same replacements, so a fragment such
# as the "enc" in "licence" and "offence" is enough, and the result need not be a real word.
SPELLING_VARIANTS = {
    "&": "and",
    "artefact": "artifact",
    "centre": "center",
    "enc": "ens",
    "gement": "gment",
    "https": "http",
    "iz": "is",
    "ll": "l",
    "logue": "log",
    "merchantibility": "merchantability",
    "our": "or",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "version": "v",
    "whilst": "while",
    "yz": "ys",
}

# Licence aliases used in notices, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "GNU AGPL v3",
        "AGPLv3",
    ],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International"],
    "CC-BY-NC-SA-4.0": [
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"
    ],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "ISC": [],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "Unlicense": [],
}
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
ALL_RIGHTS_RESERVED_ENTRY = ("LicenseRef-All-Rights-Reserved", "All rights reserved.")
# In long licences, this line is followed by a how-to-apply appendix that copies often omit.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
PREFIX_BYTES = 12
# Limit on a catalogue's distinct (prefix, length) pairs, which are embedded in the query plan.
MAX_PREFIXES = 100_000


def scan_licenses(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document against a ``catalogue`` with columns ``license, text``.

    Returns ``doc_id``, the ``digest`` of the canonical text, ``is_license`` (whether the entire
    text is in the catalogue) and the sorted ``licenses`` matched by the entire text or any span of
    consecutive lines. A text listed under several licences matches all of them. Texts that are
    null, empty or have no letters or digits match nothing, and texts of any length are scanned in
    full. Duplicate rows are reported once, extra columns are ignored, and empty input produces
    empty output.
    """
    canonical = replace(canonicalize_lines(sanitized_text(catalogue)), lit("\n"))
    entries = catalogue.select("license", explode(array(canonical)).alias("unit"))
    entries = materialize(entries.filter("unit != '' AND license IS NOT NULL"))
    by_digest = entries.groupBy(_digest(col("unit")).alias("digest"))
    license_lookup = broadcast_if_small(
        materialize(by_digest.agg(collect_set("license").alias("matched")))
    )

    # Compute the key first: selecting it with the explode would rehash the text for every digest.
    keyed_docs = docs.select(
        doc_key(docs).alias("doc"), sanitized_text(docs).alias("text")
    )
    lines = array_remove(split(canonicalize_lines(col("text")), "\n"), "")
    candidate_digests = let(lines, _make_candidate_digester(entries))
    digests = keyed_docs.select(
        "doc", posexplode(candidate_digests).alias("place", "digest")
    )
    matches = skew_join(digests, license_lookup, ["digest"], "left")
    matches = matches.filter("place = 0 OR size(matched) > 0")
    per_document = matches.groupBy("doc").agg(
        expr("max(digest) FILTER (WHERE place = 0) AS digest"),
        expr("any(place = 0 AND matched IS NOT NULL) AS is_license"),
        expr("sort_array(array_distinct(flatten(collect_set(matched)))) AS licenses"),
    )
    return per_document.select("doc.doc_id", "digest", "is_license", "licenses")


def canonicalize_lines(text: Column) -> Column:
    """Normalize case and spelling, drop copyright holders, and keep letters, digits and newlines."""
    text = regexp_replace(lower_case(text), COPYRIGHT_PATTERN, "")
    for variant, standard in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(standard))
    text = regexp_replace(replace(text, lit(" ")), r"[^a-z\n\p{L}\p{N}]+", "")
    for delimiters in HOLDER_DELIMITERS:
        before, after = (phrase.replace(" ", r"\n*+") for phrase in delimiters)
        text = regexp_replace(
            text, rf"(?s)({before}).{{1,{MAX_HOLDER_LENGTH}}}?({after})", "$1$2"
        )
    return text


def load_built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Load a catalogue of common licence texts, their headers and standard one-line notices."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    texts = [
        (re.sub(r"(\.full)?\.txt$", "", file.name), file.read_text("utf-8"))
        for file in files
    ]
    parts = [(spdx, *text.partition(END_OF_TERMS)) for spdx, text in texts]
    texts += [
        (spdx, terms + end_marker) for spdx, terms, end_marker, _ in parts if end_marker
    ]
    names = [
        (spdx, name)
        for spdx, aliases in LICENSE_NAMES.items()
        for name in (spdx, *aliases)
    ]
    notices = [
        f"{subject} {grant} {name_template}"
        for subject in NOTICE_SUBJECTS
        for grant in GRANT_PHRASES
        for name_template in ("%2$s", "the %2$s", "the %2$s License", "a %2$s License")
    ]
    titles = ("", "%1$s License", "The %1$s License", "The %1$s License (%1$s)")
    return union_by_name(
        _expand_templates(spark, texts, [f"{title}\n%2$s" for title in titles]),
        _expand_templates(spark, names, ["SPDX-License-Identifier: %1$s", *notices]),
        _expand_templates(spark, [ALL_RIGHTS_RESERVED_ENTRY], ["%2$s"]),
    )


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalogue from a directory with one file per licence, such as ``GPL-3.0.txt``."""
    license_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    return spark.read.text(path, wholetext=True).select(
        license_id, col("value").alias("text")
    )


def _expand_templates(
    spark: SparkSession, entries: list[tuple[str, str]], templates: list[str]
) -> DataFrame:
    """Format every template with each (licence, text) pair as its first and second arguments."""
    pairs = from_json(lit(json.dumps(entries)), "array<array<string>>")
    pairs_df = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    return pairs_df.withColumn("form", explode(lit(templates))).selectExpr(
        "pair[0] AS license", "format_string(form, pair[0], pair[1]) AS text"
    )


def _digest(text: Column) -> Column:
    return sha2(text, 256)


def _make_candidate_digester(entries: DataFrame) -> Callable[[Column], Column]:
    """Build a function from non-empty lines to digests: the full text first, then candidate spans.

    A span of lines can equal an entry only if it has the same prefix and byte length. Each start
    line is therefore tested against the few lengths known for its prefix, rather than against
    every later line.
    """
    min_length = entries.agg(F.min(octet_length("unit"))).first()[0]
    prefix_length = min(min_length or PREFIX_BYTES, PREFIX_BYTES)

    def hash_prefix(data: Column, start: Column) -> Column:
        return crc32(substring(data, start + 1, prefix_length))

    signatures = entries.select(
        hash_prefix(col("unit").cast("binary"), lit(0)), octet_length("unit")
    )
    pairs = sorted(signatures.distinct().take(MAX_PREFIXES + 1))
    if len(pairs) > MAX_PREFIXES:
        raise ValueError(
            f"the catalogue has over {MAX_PREFIXES} kinds of text; scan for it in parts"
        )
    by_prefix = [
        (prefix_hash, [size for _, size in group])
        for prefix_hash, group in groupby(pairs, itemgetter(0))
    ]
    sizes_json = lit(
        json.dumps(
            [{"head": prefix_hash, "sizes": sizes} for prefix_hash, sizes in by_prefix]
        )
    )
    sizes_by_prefix = map_from_entries(
        from_json(sizes_json, "array<struct<head long, sizes array<int>>>")
    )

    def digest_candidates(indexed_text: Column) -> Column:
        data = indexed_text["data"]
        line_ends = indexed_text["line_ends"]

        def digest_spans_at(start: Column) -> Column:
            line_aligned_sizes = F.filter(
                try_element_at(sizes_by_prefix, hash_prefix(data, start)),
                lambda size: substring(line_ends, start + size, 1) == lit(b"$"),
            )
            return transform(
                line_aligned_sizes,
                lambda size: _digest(substring(data, start + 1, size)),
            )

        span_digests = flatten(
            array_compact(transform(indexed_text["starts"], digest_spans_at))
        )
        return array_distinct(concat(array(_digest(data)), span_digests))

    def compute_digests(lines: Column) -> Column:
        # Use byte offsets, because a character-based substring scans from the start of the string.
        lengths = transform(lines, lambda line: octet_length(line))
        line_end_masks = transform(
            lengths, lambda n: concat(repeat(lit("."), n - 1), lit("$"))
        )
        indexed_text = struct(
            concat_ws("", lines).cast("binary").alias("data"),
            concat_ws("", line_end_masks).cast("binary").alias("line_ends"),
            exclusive_scan(lengths, lambda a, b: a + b).alias("starts"),
        )
        return let(indexed_text, digest_candidates)

    return compute_digests
