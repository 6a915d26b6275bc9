"""Synthetic training data for the default model, built from PII and hard-negative templates."""

import json
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    from_json,
    length,
    lit,
    pmod,
    size,
    split,
    substring,
    transform,
    try_element_at,
)

# Each wildcard in a pattern is replaced with a random character from its alphabet.
WILDCARDS = {
    "#": string.digits,
    "!": "23456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": string.digits + "abcdef",
    "?": string.ascii_letters + string.digits,
}
TEXT_PREFIXES = (
    "",
    "Hello, ",
    "Bitte beachten: ",
    "voir aussi ",
    "as noted in the ",
    "Gracias.\n",
)
TEXT_SUFFIXES = (
    "",
    " and more",
    " und so weiter",
    "\nThanks",
    " pour la suite",
    " (see above)",
)
NEUTRAL_PREFIXES = ("", "with ", "oder ")


class ExampleTemplate(NamedTuple):
    """Template for a value generated from one of ``patterns`` and prefixed by one of ``lead_ins``."""

    personal: bool
    patterns: tuple[str, ...]
    lead_ins: tuple[str, ...] = NEUTRAL_PREFIXES


PHONE_PREFIXES = ("phone: ", "call me on ", "Tel. ", "téléphone ", "móvil ", "fax ")
NON_PII_PREFIXES = (
    "order ",
    "invoice no. ",
    "tracking ",
    "Rechnung ",
    "commande ",
    "ref ",
    "total ",
)
SECRET_PREFIXES = (
    "password=",
    "password: ",
    "pwd=",
    "token = ",
    "api_key: ",
    "secret=",
)
DATE_PATTERNS = ("19##-0!-1#", "1#.0!.19##", "0!/2#/19##", "200#-1!-0!", "!/!/##")
VERSION_PATTERNS = ("!.#.#", "!.##.###", "1#.0.19###.!###", "!.#.#.9##")
BARE_NUMBER_PATTERNS = ("!#########", "!## ### ####", "!########", "!##-####")
# Published test numbers from the card networks and the IBAN registry, all with valid checksums.
TEST_CARDS = ("4111.1111.1111.1111", "5555/5555/5555/4444", "4242 - 4242 - 4242 - 4242")
TEST_IBANS = (
    "DE89 3704 0044 0532 0130 00",
    "GB29NWBK60161331926819",
    "NL91 ABNA 0417 1643 00",
)

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        True,
        ("(!##) ###-####", "!##-###-####", "!##.###.####"),
        PHONE_PREFIXES + NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        True,
        ("0!# #######", "0! ## ## ## ##", "0!##/#######"),
        PHONE_PREFIXES + NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(True, BARE_NUMBER_PATTERNS, PHONE_PREFIXES),
    ExampleTemplate(True, ("+!# ### ####", "+!## ## ###"), PHONE_PREFIXES),
    ExampleTemplate(
        True,
        ("+1 (###) ###-####", "+!# ### #######", "+!#-###-###-###"),
        PHONE_PREFIXES + NEUTRAL_PREFIXES,
    ),
    ExampleTemplate(
        True, ("!##-##-####",), ("SSN ", "social security no. ", *NEUTRAL_PREFIXES)
    ),
    ExampleTemplate(
        True,
        ("!########", "!## ## ####"),
        ("SSN: ", "passport ", "tax id ", "Ausweis "),
    ),
    ExampleTemplate(
        True,
        DATE_PATTERNS,
        ("born ", "date of birth: ", "DOB ", "geboren am ", "nacido el "),
    ),
    ExampleTemplate(
        True, TEST_CARDS, ("card ", "Visa: ", "tarjeta ", *NEUTRAL_PREFIXES)
    ),
    ExampleTemplate(
        True,
        ("!### #### #### ####", "!###############"),
        ("card no. ", "Karte ", "carte "),
    ),
    ExampleTemplate(True, TEST_IBANS, ("IBAN: ", *NEUTRAL_PREFIXES)),
    ExampleTemplate(
        True,
        ("2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%", "2001:db8::%%%%:%%%", "2001:db8:%%::%"),
    ),
    ExampleTemplate(
        True,
        (
            "~~~~~ [at] ~~~~~~ [dot] com",
            "~~~.~~~~(at)~~~~~~.org",
            "~~~~ at ~~~ dot net",
        ),
    ),
    ExampleTemplate(
        True, ("AKIA" + "^" * 16, "ASIA" + "^" * 16), ("key ", *NEUTRAL_PREFIXES)
    ),
    ExampleTemplate(
        True,
        ("ghp_" + "?" * 36, "sk-" + "?" * 32, "AIza" + "?" * 35),
        ("key ", *NEUTRAL_PREFIXES),
    ),
    ExampleTemplate(
        True,
        ("%" * 32, "%" * 40, "?" * 24, "?" * 40),
        ("Bearer ", "API key ", *SECRET_PREFIXES),
    ),
    ExampleTemplate(
        True, ("~~~~~~##", "?" * 10, "%" * 12, "%" * 18, "~~~~#~~~@#"), SECRET_PREFIXES
    ),
    ExampleTemplate(False, BARE_NUMBER_PATTERNS, NON_PII_PREFIXES + NEUTRAL_PREFIXES),
    ExampleTemplate(
        False,
        ("!###############", "!###-####-####-####", "!##-###-####"),
        NON_PII_PREFIXES,
    ),
    ExampleTemplate(
        False, ("19## 19## 20## 20##", "19##-20##", "!# ### ###", "!#", "!###", "!#.##")
    ),
    ExampleTemplate(
        False, ("978-#-###-#####-#", "#-###-#####-#", "978##########"), ("ISBN ", "")
    ),
    ExampleTemplate(
        False, DATE_PATTERNS, ("published ", "on ", "am ", "depuis le ", "")
    ),
    ExampleTemplate(False, VERSION_PATTERNS, ("version ", "build ", "")),
    ExampleTemplate(False, ("+!#.#", "+!.##", "+! ###")),
    ExampleTemplate(False, ("1#:0#:3#", "0#:1#:2#:##", "1:!:!", "a:b:c")),
    ExampleTemplate(
        False, ("AB## ^^^^ ^^^^ ^^^^", "XK##^^^^^^^^^^^^"), ("SKU ", *NEUTRAL_PREFIXES)
    ),
    ExampleTemplate(
        False, ("look at ~~~~~~.com", "online at www.~~~~~.org", "starts at !.##")
    ),
    ExampleTemplate(
        False,
        ("%" * 32, "%" * 40, "%" * 64),
        ("commit ", "sha256 ", "md5: ", *NEUTRAL_PREFIXES),
    ),
    ExampleTemplate(
        False,
        ("%%%%%%%%-%%%%-4%%%-a%%%-%%%%%%%%%%%%", "/~~~~/~~~~~~~/20##/~~~~~~-~~~~~"),
    ),
    ExampleTemplate(
        False,
        ("~~~_~~~~~~~_~~~~~_~~~~~~", "~~~~~~C~~~~~~~~F~~~~~~~", "~~~~~~~~~~~~~~~~~~~#"),
    ),
    ExampleTemplate(
        False,
        ("MAXIMUM_NUMBER_OF_RETRIES", "INTERNATIONALISATION", "GESCHWINDIGKEITSGRENZE"),
    ),
    ExampleTemplate(
        False,
        ("********", "${~~~~~~}", "<~~~~-~~~~~>", "xxxxxxxx", "~~~_~~~~~()"),
        SECRET_PREFIXES,
    ),
    ExampleTemplate(
        False, ("required", "string", "~~~~~~~"), ("password: ", "key: ", "token: ")
    ),
)


def generate_labelled_examples(spark: SparkSession, count: int = 8000) -> DataFrame:
    """Generate ``count`` deterministic rows of ``text, spans``."""

    def choose(options: Column, salt: str) -> Column:
        return options[pmod(F.hash("id", lit(salt)), size(options))]

    def fill_wildcard(char: Column, index: Column) -> Column:
        alphabet = try_element_at(alphabets, char)
        position = pmod(F.hash("id", index), length(alphabet)) + 1
        return coalesce(substring(alphabet, position, 1), char)

    alphabets = create_map(
        *(lit(part) for entry in WILDCARDS.items() for part in entry)
    )
    templates = from_json(
        lit(json.dumps([template._asdict() for template in EXAMPLE_TEMPLATES])),
        "array<struct<personal: boolean, patterns: array<string>, lead_ins: array<string>>>",
    )
    pattern = choose(col("family.patterns"), "pattern")
    value_prefix = choose(col("family.lead_ins"), "lead-in")
    sampled_templates = spark.range(count).withColumn(
        "family", choose(templates, "family")
    )
    parts = sampled_templates.select(
        "family.personal",
        concat(choose(lit(list(TEXT_PREFIXES)), "opening"), value_prefix).alias(
            "before"
        ),
        concat_ws("", transform(split(pattern, ""), fill_wildcard)).alias("value"),
        choose(lit(list(TEXT_SUFFIXES)), "closing").alias("after"),
    )
    span = "named_struct('start', length(before), 'end', length(before || value))"
    return parts.selectExpr(
        "before || value || after AS text",
        f"IF(personal, array({span}), array()) AS spans",
    )
