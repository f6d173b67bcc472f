"""PII patterns: deterministic rules, looser candidate generators, and candidate features.

Java's regex engine recurses on repeated groups and retries within runs that failed to match. The possessive
quantifiers and lookbehinds here keep matching linear on any input without changing the results.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.llm.columns import bind_once

PII_KINDS = ("email", "ip", "card", "phone")

# Every pattern below requires one of these characters, so texts without them are skipped after one cheap scan.
PII_PREFILTER_PATTERN = r"[0-9@:\])]"

_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Context keywords that precede contact or payment details, and those that precede non-PII numbers.
_PII_CUES = "amex call card cell client contact fax host ip mail mastercard mobile paid phone tel telefon visa"
_NON_PII_CUES = "build code id invoice isbn item order part ref release serial sku ticket timestamp total tracking version"
_UNITS = "bytes eur kg km ms people units usd views"


class DeterministicRule(NamedTuple):
    """A rule that treats matches of ``pattern`` as PII, regardless of context, if they pass the ``holds`` predicate."""

    kind: str
    pattern: str
    holds: Callable[[Column], Column]
    keyword: str = ""


class CandidateGenerator(NamedTuple):
    """A ``pattern`` whose matches are PII candidates. Every match contains the literal ``keyword``."""

    kind: str
    pattern: str
    keyword: str = ""


def passes_luhn(value: Column) -> Column:
    """Return whether the digits in ``value`` pass the Luhn checksum."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    return (
        F.aggregate(
            F.transform(reversed_digits, weight_digit), F.lit(0), lambda acc, x: acc + x
        )
        % 10
        == 0
    )


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _is_ipv4(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET_PATTERN}(?:\[?\.\]?{_OCTET_PATTERN}){{3}}$")


DETERMINISTIC_RULES = (
    DeterministicRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "@",
    ),
    DeterministicRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4),
    DeterministicRule(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        lambda value: _count_matches(value, "[0-9]").between(16, 19)
        & passes_luhn(value),
    ),
    DeterministicRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_matches(value, "[0-9]").between(8, 15),
        "+",
    ),
)

_EMAIL_LOCAL_PART_PATTERN = r"(?<![\p{L}\w.%+-])[\p{L}\w.%+-]{1,64}+"
_DOMAIN_PATTERN = (
    r"[\p{L}\w-]{1,63}+(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\w-]{1,63}+){1,8}+"
)

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email", f"{_EMAIL_LOCAL_PART_PATTERN} ?@ ?{_DOMAIN_PATTERN}", "@"
    ),
    CandidateGenerator(
        "email", rf"{_EMAIL_LOCAL_PART_PATTERN} ?\[at\] ?{_DOMAIN_PATTERN}", "[at]"
    ),
    CandidateGenerator(
        "email", rf"{_EMAIL_LOCAL_PART_PATTERN} ?\(at\) ?{_DOMAIN_PATTERN}", "(at)"
    ),
    CandidateGenerator("ip", r"\d(?<!\d\d)\d{0,2}(?:(?:\.|\[\.\])\d{1,3}){3}(?!\d)"),
    CandidateGenerator(
        "ip", r"(?<![\w:])\p{XDigit}{1,4}(?:::?\p{XDigit}{1,4}){2,7}(?!\w)", ":"
    ),
    CandidateGenerator("card", r"\d(?<!\d\d)\d{12,18}(?!\d)"),
    CandidateGenerator(
        "card", r"\d(?<!\d\d)\d{3}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})(?!\d)"
    ),
    CandidateGenerator(
        "phone",
        r"(?=[+(\d])(?<!\d)(?:(?:\+\d{1,3}|1)[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidateGenerator(
        "phone", r"(?=[+(\d])(?<!\d)[+(]?\d(?:[ ()./-]{0,2}\d){6,14}(?!\d)"
    ),
)

CONTEXT_CHARACTERS = 32


def extract_candidate_features(
    generator_id: Column, value: Column, before: Column, after: Column
) -> Column:
    """Return a numeric feature array describing a candidate's format and surrounding text."""

    def build_features(run_lengths: Column) -> Column:
        format_features = [
            *(generator_id == i for i in range(len(CANDIDATE_GENERATORS))),
            F.length(value),
            *(
                _count_matches(value, pattern)
                for pattern in (
                    r"\d",
                    r"\p{L}",
                    r"\.",
                    "-",
                    " ",
                    "/",
                    ":",
                    "::",
                    r"\(",
                    r"\)",
                )
            ),
            *(
                F.size(run_lengths),
                F.array_max(run_lengths),
                F.array_min(run_lengths),
                F.get(run_lengths, 0),
                F.get(F.reverse(run_lengths), 0),
            ),
            F.ascii(value),
            passes_luhn(value),
            _is_ipv4(value),
            value.rlike(
                r"^(?:(?:19|20)\d\d[ ./-]++(?:[01]?\d[./-]|(?:19|20)\d\d)|\d\d?[./-]\d\d?[./-](?:19|20)\d\d)"
            ),
            value.rlike(r"\p{L}{2}$"),
        ]
        context_features = [
            before.rlike(r"[\p{L}_]\z"),
            after.rlike(r"^[\p{L}_]"),
            before.rlike(r"\w[./-]\z"),
            after.rlike(r"^[./:-]\w"),
            before.rlike(r"""[#=$"]\z"""),
            *(
                before.rlike(
                    rf"(?i)\b{_build_alternation_pattern(cues)}\b(?:\W+\w+)?\W*\z"
                )
                for cues in (_PII_CUES, _NON_PII_CUES)
            ),
            after.rlike(rf"(?i)^ ?{_build_alternation_pattern(_UNITS)}\b"),
        ]
        return F.array(
            *(
                F.nvl(feature.cast("double"), F.lit(0.0))
                for feature in format_features + context_features
            )
        )

    return bind_once(
        F.transform(
            F.regexp_extract_all(value, F.lit(r"\d+"), 0),
            lambda digit_run: F.length(digit_run),
        ),
        build_features,
    )


def _build_alternation_pattern(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"
