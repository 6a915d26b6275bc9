"""Select PII spans from scored candidates and redact them from the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    flatten,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm.arrays import (
    slices_between_spans,
    extent,
    let,
    group_overlapping_spans,
)
from tallyhouse.llm.pii.candidates import (
    PII_KINDS,
    find_candidates,
    extract_features,
    has_format_or_context_match,
)
from tallyhouse.llm.pii.model import SpanModel
from tallyhouse.llm.tables import sanitized_text, unpack_with_text


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Detect PII and return ``doc_id, spans`` for each row.

    Each span has ``kind, start, end, certain, chance``, and spans are sorted by start. Offsets are
    in code points and the end is exclusive. Well-formed email addresses, IPv4 addresses, card
    numbers and international phone numbers are ``certain`` and always kept, even if they overlap.
    Any other candidate must meet its threshold and is dropped if it is nested in a selected span.
    Ties between spans with the same offsets are broken by format or context match, then by higher
    probability, then by generator order.

    Null or empty text has no spans, long text is never truncated, and duplicate rows get identical
    results. Extra columns are ignored, and empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "spans"
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``, keeping all rows and columns.

    Overlapping spans share the placeholder of the first span. Text without spans is unchanged.
    """

    def replace_spans(groups: Column) -> Column:
        def slice_around_spans(extents: Column) -> Column:
            return let(
                split("readable", ""),
                lambda chars: slices_between_spans(chars, extents),
            )

        def append_placeholder(chars: Column, group: Column) -> Column:
            placeholder = concat(lit("["), upper(group[0]["kind"]), lit("]"))
            return concat_ws("", chars, placeholder)

        segments = let(transform(groups, extent), slice_around_spans)
        return concat_ws("", zip_with(segments, groups, append_placeholder))

    redacted = when(
        size("spans") > 0, let(group_overlapping_spans(col("spans")), replace_spans)
    )
    return unpack_with_text(_with_spans(docs, model), coalesce(redacted, "row.text"))


def _with_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return each input as a ``row`` struct, with sanitized ``readable`` text and its ``spans``."""

    def with_features(candidate: Column) -> Column:
        fields = (
            candidate[name].alias(name)
            for name in ("start", "generator", "end", "certain")
        )
        has_match = has_format_or_context_match(candidate).alias("typical")
        return struct(*fields, has_match, extract_features(candidate).alias("x"))

    def meets_threshold(span: Column) -> Column:
        return span["chance"] >= lit(list(model.thresholds))[span["generator"]]

    def with_kind(span: Column) -> Column:
        fields = (
            span[name].alias(name) for name in ("start", "end", "certain", "chance")
        )
        return struct(lit(list(PII_KINDS))[span["generator"]].alias("kind"), *fields)

    rows = docs.select(struct("*").alias("row"), sanitized_text(docs).alias("readable"))
    candidates = rows.withColumn(
        "found", transform(find_candidates(col("readable")), with_features)
    )
    scored = expr(
        f"""transform(found, c -> named_struct(
            'start', c.start, 'generator', c.generator, 'end', c.end, 'certain', c.certain,
            'typical', c.typical, 'chance', IF(c.certain, 1, {model.chance_sql("c.x")})))"""
    )
    groups = group_overlapping_spans(sort_array(F.filter(scored, meets_threshold)))
    spans = transform(flatten(transform(groups, _drop_nested_spans)), with_kind)
    return candidates.select("row", "readable", explode(array(spans)).alias("spans"))


def _drop_nested_spans(group: Column) -> Column:
    """Keep the spans in an overlap group that are certain or not nested in a higher-priority span."""

    def priority(span: Column) -> Column:
        # The probability estimates whether a span is PII; it is not trained to distinguish kinds.
        length = span["end"] - span["start"]
        sort_keys = (
            length,
            span["certain"],
            span["typical"],
            span["chance"],
            -span["generator"],
        )
        return array(*(key.cast("double") for key in sort_keys))

    def should_keep(span: Column) -> Column:
        def supersedes(other: Column) -> Column:
            encloses = (other["start"] <= span["start"]) & (span["end"] <= other["end"])
            return encloses & (priority(other) > priority(span))

        return span["certain"] | ~exists(group, supersedes)

    return F.filter(group, should_keep)
