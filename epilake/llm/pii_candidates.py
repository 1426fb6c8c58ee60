"""Generate candidate PII spans and the features used to classify them.

The generators favour recall: their spans overlap, and many are false positives. All patterns run in
linear time and constant stack space, regardless of how long a run of digits or letters is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from epilake.llm.expressions import bind

CONTEXT_CHARACTERS = 40

# Values are truncated to this length for features. No value with a valid check digit is longer.
_FORMAT_CHARACTERS = 80

# Context keywords that precede each PII kind. The key order defines the sort order of kinds.
CONTEXT_PATTERNS = {
    "email": "mail|contact|write|reach|correo|courriel",
    "ip": r"\bip|host|client|addr|login|logged|connect",
    "card": "card|visa|amex|credit|debit|karte|carte|tarjeta",
    "phone": r"phone|\bt[eé]l|call|mobil|fax|cell|whatsapp",
    "national_id": r"\bssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "birth_date": r"\bborn|birth|\bdob\b|gebo|geburt|naissance|nacimiento",
    "secret": "pass|pwd|secret|token|key|bearer",
}
PII_KINDS = tuple(CONTEXT_PATTERNS)

# Context keywords indicating that the following number or code is not PII.
NON_PII_CONTEXT_PATTERN = (
    r"order|invoice|serial|isbn|\bsku|tracking|ticket|version|build|release|commit|checksum"
    r"|\bpart\b|\bref\b|section|total|published"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always_true(_: Column) -> Column:
    return F.lit(True)


def is_ip_address(value: Column) -> Column:
    octet_pattern = r"^0*+(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"
    return F.forall(F.split(value, r"\."), lambda octet: octet.rlike(octet_pattern))


def is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(14, 19) & F.call_function(
        "luhn_check", _extract_digits(value)
    )


def is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


def is_iban(value: Column) -> Column:
    """Validate an IBAN: move the first four characters last, map A-Z to 10-35, check mod 97 is 1."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).try_cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _is_ipv6_address(value: Column) -> Column:
    num_groups = F.regexp_count(value, F.lit("[0-9A-Fa-f]+"))
    return F.when(value.contains("::"), num_groups.between(3, 7)).otherwise(
        num_groups == 8
    )


def _is_social_security_number(value: Column) -> Column:
    return ~_extract_digits(value).rlike("^(000|666|9|...00|.....0000)")


def _has_letters_and_digits(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]")


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates a candidate per match of ``pattern``. Texts without ``trigger`` cannot match.

    ``check`` validates format rules that the pattern does not cover. A ``base`` generator's match
    that passes it is always redacted; for all other matches the result is just a feature. ``lead``
    matches a prefix that is excluded from the span.
    """

    kind: str
    pattern: str
    trigger: str
    check: Callable[[Column], Column] = _always_true
    base: bool = False
    lead: str = ""


_OBFUSCATED_AT_PATTERN = r"(?: ?[\[({](?i:at)[\])}] ?| (?:at|AT|@) )"
_OBFUSCATED_DOT_PATTERN = r"(?: ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        base=True,
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", is_ip_address, base=True
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", is_card_number, base=True
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", "[0-9]", is_phone_number, base=True
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT_PATTERN}[\w-]++(?:{_OBFUSCATED_DOT_PATTERN}[A-Za-z][\w-]++)++",
        r"[\[({@]|(?:at|AT) [\w-]++(?:\.\w| dot | DOT )",
        lambda value: value.rlike(r"(?i)[\[({@]| dot "),
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        ":",
        _is_ipv6_address,
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?![0-9])",
        "[0-9]",
        lambda value: F.call_function("luhn_check", _extract_digits(value)),
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?"
        r"[0-9]{4}|0[0-9]{1,4}(?:[ ./-][0-9]{2,8}){1,4})(?![0-9])",
        "[0-9]",
        is_phone_number,
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![\w-])",
        "[0-9]",
        _is_social_security_number,
    ),
    CandidateGenerator(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?!\w)",
        "[0-9]",
        is_iban,
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![\w./-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]"
        r"|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])",
        "[0-9]",
    ),
    CandidateGenerator(
        "secret",
        r"[^\s\"',;]{6,}+",
        "[:=]",
        _has_letters_and_digits,
        lead=r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']? ?[:=] ?[\"']?",
    ),
    CandidateGenerator(
        "secret",
        r"(?<![\w-])(?:AKIA[A-Z0-9]{16}|ghp_\w{30,}+|sk-[\w-]{20,}+|xox[abp]-[\w-]{20,}+)",
        "AKIA|[_-]",
    ),
)


def generate_candidates(texts_df: DataFrame) -> DataFrame:
    """Return the candidate spans for each distinct ``row_key`` and ``text``.

    A candidate has ``kind``, ``start`` and ``end`` (in code points, end exclusive), a ``base`` flag
    and its ``features``. Only matches and their context are shuffled.
    """
    # Deduplicate the triggers so that one shared by several generators is evaluated only once.
    triggers = list(
        dict.fromkeys(generator.trigger for generator in CANDIDATE_GENERATORS)
    )

    def extract_all_matches(trigger_flags: Column) -> Column:
        match_arrays = [
            F.when(
                trigger_flags[triggers.index(generator.trigger)],
                _extract_matches(generator_id, generator),
            )
            for generator_id, generator in enumerate(CANDIDATE_GENERATORS)
        ]
        return F.flatten(F.array_compact(F.array(*match_arrays)))

    matches = bind(
        F.array(*(F.col("text").rlike(trigger) for trigger in triggers)),
        extract_all_matches,
    )
    matches_df = texts_df.select("row_key", F.inline(matches)).distinct()
    cumulative_window = Window.partitionBy("row_key", "generator").orderBy("ordinal")
    value = F.col("value")
    candidates_df = matches_df.withColumns(
        {
            "end": F.sum("advance").over(cumulative_window),
            "kind": _select_by_generator(lambda generator: F.lit(generator.kind)),
            "valid": _select_by_generator(lambda generator: generator.check(value)),
        }
    )
    return candidates_df.select(
        "row_key",
        "kind",
        (F.col("end") - F.length(value)).alias("start"),
        "end",
        (
            F.col("valid")
            & _select_by_generator(lambda generator: F.lit(generator.base))
        ).alias("base"),
        F.array(*(feature.cast("int") for feature in _build_features())).alias(
            "features"
        ),
    )


def _extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
    """Extract matches, deriving their context and relative offsets from the gaps between them."""
    pattern = generator.lead + generator.pattern
    context_width = F.lit(CONTEXT_CHARACTERS)

    def build_match_struct(match: Column, index: Column, gaps: Column) -> Column:
        prefix = (
            F.regexp_extract(match, f"^{generator.lead}", 0)
            if generator.lead
            else F.lit("")
        )
        return F.struct(
            F.lit(generator_id).alias("generator"),
            index.alias("ordinal"),
            (F.length(gaps[index]) + F.length(match)).alias("advance"),
            F.substr(match, F.length(prefix) + 1).alias("value"),
            F.right(F.concat(gaps[index], prefix), context_width).alias("before"),
            F.left(gaps[index + 1], context_width).alias("after"),
        )

    def build_match_array(matches: Column) -> Column:
        return bind(
            F.split("text", pattern),
            lambda gaps: F.transform(
                matches, lambda match, index: build_match_struct(match, index, gaps)
            ),
        )

    raw_matches = F.regexp_extract_all("text", F.lit(pattern), 0)
    return bind(
        raw_matches,
        lambda matches: F.when(F.size(matches) > 0, build_match_array(matches)),
    )


def _select_by_generator(value: Callable[[CandidateGenerator], Column]) -> Column:
    generator_id = F.col("generator")
    return F.coalesce(
        *(
            F.when(generator_id == i, value(generator))
            for i, generator in enumerate(CANDIDATE_GENERATORS)
        )
    )


def _build_features() -> list[Column]:
    value = F.left("value", F.lit(_FORMAT_CHARACTERS))
    before, after = F.lower("before"), F.col("after")
    char_classes = ["[0-9]", "[a-z]", "[A-Z]", " ", "-", r"\.", r"[()]"]
    has_keyword = F.coalesce(
        *(
            F.when(F.col("kind") == kind, before.rlike(CONTEXT_PATTERNS[kind]))
            for kind in PII_KINDS
        )
    )
    return [
        *(
            F.col("generator") == generator_id
            for generator_id in range(len(CANDIDATE_GENERATORS))
        ),
        F.col("valid"),
        F.length(value),
        *(F.regexp_count(value, F.lit(char_class)) for char_class in char_classes),
        value.rlike("^[3-6]"),
        has_keyword,
        before.rlike(NON_PII_CONTEXT_PATTERN),
        before.rlike(r"[\w+]$|[0-9][.-]$"),
        after.rlike(r"^(\w|[.-][0-9])"),
    ]
