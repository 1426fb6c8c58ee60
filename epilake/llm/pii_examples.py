"""Annotated training sentences for when no labelled corpus exists. All values are synthetic."""

from __future__ import annotations

import string
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.expressions import indices
from epilake.llm.pii_candidates import is_iban

# Each wildcard in a format expands to one random character. Question marks denote check digits.
_WILDCARDS = {
    "#": string.digits,
    "%": "2345678",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "&": string.digits + "abcdef",
    "*": string.ascii_letters + string.digits,
}

_PREFIXES = [
    "",
    "As agreed, ",
    "Hello again.\n",
    "See the list below: ",
    "It was late and ",
]
_SUFFIXES = ["", ".", " and nothing else.", ", thank you.", "\nNext line", " if needed"]
_NEUTRAL_CONTEXTS = "|and |then there is |here: |with |it says "


class ExampleTemplate(NamedTuple):
    """Template for a PII kind, or for negatives if ``kind`` is None. Options are pipe-delimited."""

    kind: str | None
    introductions: str
    formats: str


_CARD_FORMATS = (
    "4##############?|5### #### #### ###?|4###-####-####-###?|37## ###### ####?"
)
_PHONE_FORMATS = (
    "(%##) %##-####|%##-%##-####|%##.%##.####|+1 (%##) %##-####|+44 %## %## ####"
)
_PLAIN_PHONE_FORMATS = "%##%######|0%# #######|0% ## ## ## ##|%## %## ####"
_DATE_FORMATS = "19%#-0%-1#|1#/0%/19%#|2%.0%.200#"

EXAMPLE_TEMPLATES = (
    ExampleTemplate(
        "email",
        f"{_NEUTRAL_CONTEXTS}|mail |write to ",
        "~~~~~.~~~@~~~~~~.org|~~~##@~~~~#.~~~~~.com",
    ),
    ExampleTemplate(
        "email",
        f"{_NEUTRAL_CONTEXTS}|contact |e-mail: ",
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~.de|~~~~~~ at ~~~~~ dot org|~~~~ @ ~~~~.net",
    ),
    ExampleTemplate(
        None,
        f"{_NEUTRAL_CONTEXTS}|read more |contact details are ",
        "~~~~~~ at ~~~~~~~.com",
    ),
    ExampleTemplate(
        "ip", f"{_NEUTRAL_CONTEXTS}|client |IP ", "%#.1##.%#.1##|2001:&&&&:&&&::&&&&"
    ),
    ExampleTemplate(
        "ip", f"{_NEUTRAL_CONTEXTS}|login from ", "2&&&:&&&:&&&&:&&&&:&&:&&&&:&&&&:&&&"
    ),
    ExampleTemplate(
        None, f"{_NEUTRAL_CONTEXTS}|logged at ", "1#:3#:4#|%##.%.9##.####|~~~::&&&::&&"
    ),
    ExampleTemplate(
        "card",
        f"{_NEUTRAL_CONTEXTS}|card |Visa ",
        f"{_CARD_FORMATS}|4###.####.####.###?",
    ),
    ExampleTemplate(
        "card", "card number |credit card: ", "4###############|5### #### #### ####"
    ),
    ExampleTemplate(
        None,
        _NEUTRAL_CONTEXTS,
        "4##############!|5### #### #### ###!|1############|9###############",
    ),
    ExampleTemplate(
        None,
        "order |tracking number |ISBN ",
        "################|978##########|####-####",
    ),
    ExampleTemplate("phone", f"{_NEUTRAL_CONTEXTS}|call |phone: ", _PHONE_FORMATS),
    ExampleTemplate("phone", "call me on |Tel. |mobile |fax ", _PLAIN_PHONE_FORMATS),
    ExampleTemplate(
        None, f"{_NEUTRAL_CONTEXTS}|invoice ", "%##%######|%########|0#.##|0# ##"
    ),
    ExampleTemplate(
        None,
        "part |serial number |ticket |order ",
        "%##-%##-####|%1#-%#-%###|%##.%##.####",
    ),
    ExampleTemplate("national_id", f"{_NEUTRAL_CONTEXTS}|SSN ", "%1#-%#-%###"),
    ExampleTemplate(
        "national_id", "SSN: |social security number ", "%1#%#%###|%1# %# %###"
    ),
    ExampleTemplate(
        "iban",
        f"{_NEUTRAL_CONTEXTS}|IBAN ",
        "DE?? #### #### #### #### ##|GB??^^^^##############",
    ),
    ExampleTemplate(
        None, f"{_NEUTRAL_CONTEXTS}|SKU ", "XR00^^^^########|AB01 #### #### ####"
    ),
    ExampleTemplate(
        "birth_date", "born on |date of birth: |DOB |geboren am ", _DATE_FORMATS
    ),
    ExampleTemplate(None, f"{_NEUTRAL_CONTEXTS}|published |due on ", _DATE_FORMATS),
    ExampleTemplate(
        "secret", "password=|pwd: |secret = '|api_key=", "~~~#***#|~#&&&&&&&&&&&&&&&&"
    ),
    ExampleTemplate(
        "secret", 'token = "|token: |"secret": "', f"a#{'&' * 38}|~#{'*' * 26}"
    ),
    ExampleTemplate(
        "secret",
        f"{_NEUTRAL_CONTEXTS}|key ",
        f"AKIA{'^' * 16}|ghp_{'*' * 36}|sk-{'*' * 40}",
    ),
    ExampleTemplate(
        None,
        "password: |token = |secret: ",
        "required|<hidden>|${TOKEN}|~~~~_~~~~~()|~~~~~~~",
    ),
    ExampleTemplate(
        None,
        f"{_NEUTRAL_CONTEXTS}|commit |checksum ",
        f"{'&' * 40}|sk-~~~~~-~~~~~~~-~~~~~~~~",
    ),
    ExampleTemplate(
        None,
        f"{_NEUTRAL_CONTEXTS}|version |total |call after ",
        "#.#.#|##|####|## ###|######|19##-20##",
    ),
)


def generate_synthetic_examples(
    spark: SparkSession, rows_per_pattern: int = 8
) -> DataFrame:
    """Generate ``doc_id``, ``text`` and ``spans`` rows for each introduction and format pair."""
    patterns = [
        {"kind": template.kind, "introduction": introduction, "format": value_format}
        for template in EXAMPLE_TEMPLATES
        for introduction in template.introductions.split("|")
        for value_format in template.formats.split("|")
    ]
    examples_df = (
        spark.createDataFrame(pa.Table.from_pylist(patterns))
        .withColumn("copy", F.explode(indices(F.lit(rows_per_pattern))))
        .withColumn("doc_id", F.xxhash64("kind", "introduction", "format", "copy"))
        .withColumn("value", _fill_wildcards(F.col("format")))
        .withColumn("value", _with_check_digits(F.col("value")))
        .withColumn("before", F.concat(_choose_by_hash(_PREFIXES), "introduction"))
    )
    start = F.length("before").cast("long")
    span = F.struct(
        "kind", start.alias("start"), (start + F.length("value")).alias("end")
    )
    return examples_df.select(
        "doc_id",
        F.concat("before", "value", _choose_by_hash(_SUFFIXES)).alias("text"),
        F.array_compact(F.array(F.when(F.col("kind").isNotNull(), span))).alias(
            "spans"
        ),
    )


def _choose_by_hash(choices: list[str]) -> Column:
    return F.lit(choices)[F.pmod(F.hash("doc_id", F.lit(choices)), F.lit(len(choices)))]


def _fill_wildcards(value_format: Column) -> Column:
    alphabets = F.map_from_arrays(
        F.lit(list(_WILDCARDS)), F.lit(list(_WILDCARDS.values()))
    )

    def sample_character(character: Column, index: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, character), character)
        return F.substr(
            alphabet, F.pmod(F.hash("doc_id", index), F.length(alphabet)) + 1, F.lit(1)
        )

    return F.array_join(F.transform(F.split(value_format, ""), sample_character), "")


def _with_check_digits(value: Column) -> Column:
    """Replace ``??`` with IBAN check digits, ``?`` with a Luhn digit, ``!`` with an invalid one."""

    def enumerate_candidates(placeholder: str, width: int) -> Column:
        numbers = F.lit([f"{number:0{width}}" for number in range(10**width)])
        return F.transform(
            numbers, lambda digits: F.replace(value, F.lit(placeholder), digits)
        )

    def passes_luhn(number: Column) -> Column:
        return F.call_function("luhn_check", F.regexp_replace(number, "[^0-9]", ""))

    return (
        F.when(
            value.contains("??"), F.filter(enumerate_candidates("??", 2), is_iban)[0]
        )
        .when(
            value.contains("?"), F.filter(enumerate_candidates("?", 1), passes_luhn)[0]
        )
        .when(
            value.contains("!"),
            F.filter(enumerate_candidates("!", 1), lambda x: ~passes_luhn(x))[0],
        )
        .otherwise(value)
    )
