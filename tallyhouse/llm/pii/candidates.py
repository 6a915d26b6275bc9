"""Candidate PII span generation and feature extraction for the span classifier.

The patterns use possessive quantifiers and lookbehinds throughout, so they run in linear time and
constant stack space, even on a megabyte of digits or letters.
"""

from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    concat,
    conv,
    flatten,
    isnotnull,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    split,
    struct,
    substr,
    transform,
    when,
)

from tallyhouse.llm.arrays import let, exclusive_scan, total

CONTEXT_CHARS = 32
TRIGGER_CHARS = "[@:=]"
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
OBFUSCATED_AT = r"(?: ?[\[({] ?(?i:at) ?[\])}] ?| (?i:at) | @ )"
OBFUSCATED_DOT = r"(?: ?[\[({] ?(?i:dot) ?[\])}] ?| (?i:dot) |\.)"
SSN_FORMAT = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}$"

# Keywords that indicate the type of the following value, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "phone": "phone|tel|t[ée]l[ée]phone|tel[ée]fono?|call|mobile|m[óo]vil|handy|fax|whatsapp",
    "card": "card|karte|kreditkarte|carte|tarjeta|visa|mastercard|amex",
    "identity": "ssn|social security|passport|ausweis|passeport|pasaporte|tax id|dni",
    "birth": "born|birth|birthday|dob|geboren|geburtsdatum|naissance|nacimiento|nacid[oa]",
    "secret": "key|token|bearer|secret|password|passwort|schl[üu]ssel|clave|credentials?",
    "harmless": "order|invoice|isbn|version|build|commit|sha[0-9]*|md5|checksum|total|price|page"
    "|sku|ref|tracking|published|rechnung|commande|factura",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return when(length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    has_valid_checksum = aggregate(split(rotated, ""), lit(0), update_mod97) == 1
    return when(
        compact.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$"), has_valid_checksum
    ).otherwise(False)


class CandidateGenerator(NamedTuple):
    """Generates candidate spans from the leftmost matches of a regex.

    If a ``certain`` validator is set, it alone accepts or rejects each match; otherwise the model
    scores the matches. ``clue`` is a much cheaper prefilter regex: texts that do not match it are
    skipped, so it must match every text that ``pattern`` matches.
    """

    kind: str
    pattern: str
    certain: Callable[[Column], Column] | None = None
    clue: str = "[0-9]"


GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{EMAIL_LOCAL_CHAR})){EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        clue=TRIGGER_CHARS,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
    CandidateGenerator("loose_phone", r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,4}\b"),
    CandidateGenerator(
        "loose_card", r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,3}+[0-9]{4}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-]?)[0-9]{2,8}(?:[ .-][0-9]{2,4}){0,3}\b",
    ),
    CandidateGenerator(
        "national_id", r"(?<![\w.-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b"
    ),
    CandidateGenerator(
        "birth_date", r"(?<![\w.-])[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}\b"
    ),
    CandidateGenerator(
        "iban", r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "ipv6",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}(?!\w)",
        clue=TRIGGER_CHARS,
    ),
    CandidateGenerator(
        "spelled_email",
        rf"(?<!{EMAIL_LOCAL_CHAR}){EMAIL_LOCAL_CHAR}++{OBFUSCATED_AT}[\w-]++(?:{OBFUSCATED_DOT}[\w-]++)++",
        clue=r"[\[({@]| (?i:at) [\w-]++(?:\.[\w-]| (?i:dot) )",
    ),
    CandidateGenerator(
        "key",
        r"(?<![\w+/-])(?=[A-Z]?+[a-z]*+[0-9A-Z_-])[\w+/-]{20,}+={0,2}",
        # The character required by the lookahead has at least half of the key on one side.
        clue=r"[0-9A-Z_-](?:[\w+/-]{10}|(?<=[\w+/-]{11}))",
    ),
    CandidateGenerator(
        "password",
        r"""(?<=[=: "'])(?=[^\s"'=:]{6})(?<=[=:] ?["']?)"""
        r"""(?<=(?i:passwor[dt]|passwd|pwd|secret|token|key)["']? ?[=:] ?["']?)[^\s"']++""",
        clue=TRIGGER_CHARS,
    ),
)
PII_KINDS = tuple(generator.kind for generator in GENERATORS)


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text.

    Each candidate is a struct of ``start, end`` (in code points), ``generator`` (an index into
    ``GENERATORS``), ``certain``, the matched ``value`` and its ``before`` and ``after`` context.
    """

    def run_generators(text: Column) -> Column:
        matches_by_prefilter = defaultdict(list)
        for generator_index, generator in enumerate(GENERATORS):
            matches_by_prefilter[generator.clue].append(
                _find_matches(text, generator_index)
            )
        searches = (
            when(text.rlike(prefilter), array(*matches))
            for prefilter, matches in matches_by_prefilter.items()
        )
        all_matches = flatten(array_compact(array(*searches)))
        return flatten(transform(array_compact(all_matches), _add_match_offsets))

    return let(text, run_generators)


def extract_features(candidate: Column) -> Column:
    """Build a feature vector from a candidate's generator, format and context."""
    value, before, after = (candidate[name] for name in ("value", "before", "after"))

    def char_ratio(char_class: str) -> Column:
        return length(regexp_replace(value, f"[^{char_class}]+", "")) / length(value)

    generator_features = [
        candidate["generator"] == index for index in range(len(GENERATORS))
    ]
    format_features = [
        length(value),
        length(_extract_digits(value)),
        *map(char_ratio, ("0-9", "A-Z", "a-z", "0-9a-fA-F")),
        regexp_count(value, lit("[^A-Za-z0-9]+")),
        _is_card(value),
        _is_iban(value),
        value.rlike(r"[(\[{]| (?i:dot) "),
        value.rlike(r"^0[1-9][0-9]*+[ ./-]"),
        value.rlike(r"^\(?[2-9][0-9]{2}(?:\) ?|[.-])[0-9]{3}[.-][0-9]{4}$"),
        value.rlike(SSN_FORMAT),
        value.rlike(r"^(?:[A-Z]{4}[A-Z0-9]{16}$|[a-z]{2,4}[_-]|AIza|eyJ)"),
        value.rlike(r"^[$<{%*]|\(|^(.)\1++$"),
    ]
    context_features = [
        before.rlike(r"[\w/.#-]$"),
        after.rlike(r"^(?:[\w/@]|[.:,-]\w)"),
        *(_has_context_keyword(before, category) for category in CONTEXT_KEYWORDS),
    ]
    return array(
        *(
            feature.cast("double")
            for feature in generator_features + format_features + context_features
        )
    )


def has_format_or_context_match(candidate: Column) -> Column:
    """Check whether a candidate's format or a preceding keyword supports its PII type."""
    value = candidate["value"]
    before = candidate["before"]
    checks_by_kind = {
        "loose_card": _is_card(value) | _has_context_keyword(before, "card"),
        "local_phone": _has_context_keyword(before, "phone"),
        "national_id": value.rlike(SSN_FORMAT)
        | _has_context_keyword(before, "identity"),
        "birth_date": _has_context_keyword(before, "birth"),
    }
    cases = (
        when(candidate["generator"] == PII_KINDS.index(kind), checks_by_kind[kind])
        for kind in checks_by_kind
    )
    return coalesce(*cases, lit(False))


def _has_context_keyword(before: Column, category: str) -> Column:
    return before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{CONTEXT_KEYWORDS[category]})(?!\p{{L}})"
    )


def _find_matches(text: Column, generator_index: int) -> Column:
    """Return one generator's matches and the gaps around them, or null if nothing matches."""
    pattern = GENERATORS[generator_index].pattern
    matches = struct(
        lit(generator_index).alias("generator"),
        regexp_extract_all(text, lit(pattern), 0).alias("values"),
        split(text, pattern).alias("gaps"),
    )
    return when(text.rlike(pattern), matches)


def _add_match_offsets(found: Column) -> Column:
    """Derive offsets from match and gap lengths, since regex extraction returns no positions."""
    generator_index = found["generator"]
    values = found["values"]
    gaps = found["gaps"]

    def build_candidate(gap_offset: Column, match_index: Column) -> Column:
        value = values[match_index]
        gap = gaps[match_index]
        start = gap_offset + length(gap)
        validations = [
            when(generator_index == index, generator.certain(value))
            for index, generator in enumerate(GENERATORS)
            if generator.certain
        ]
        return struct(
            start.alias("start"),
            generator_index.alias("generator"),
            (start + length(value)).alias("end"),
            coalesce(*validations).alias("certain"),
            value.alias("value"),
            right(gap, lit(CONTEXT_CHARS)).alias("before"),
            left(gaps[match_index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    segment_lengths = transform(
        values, lambda value, i: length(gaps[i]) + length(value)
    )
    candidates = transform(
        exclusive_scan(segment_lengths, lambda a, b: a + b), build_candidate
    )
    not_rejected = F.filter(candidates, lambda c: ~c["certain"].eqNullSafe(False))
    return transform(
        not_rejected, lambda c: c.withField("certain", c["certain"].isNotNull())
    )
