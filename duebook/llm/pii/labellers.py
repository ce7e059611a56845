"""Candidate span patterns, and the regex, gazetteer and context labellers that vote on their matches.

All patterns run in linear time and without recursion: quantifiers are possessive or bounded, and no pattern
retries from the middle of a character run that it has just failed to match.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    substring_index,
    transform,
    when,
)

from duebook.llm.pii import gazetteers

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret", "address", "name")


class CandidatePattern(NamedTuple):
    """A regex ``pattern`` for candidate spans of one ``kind``, run on texts that pass the prefilter named by ``sign``.

    A match of a ``base`` pattern that passes :func:`is_valid_match` is treated as PII regardless of labeller votes.
    """

    kind: str
    sign: str
    pattern: str
    base: bool = False


_STREET_TYPE_PATTERN = "|".join(map(str.capitalize, gazetteers.STREET_TYPES))
_GIVEN_NAME_PATTERN = "|".join(map(str.capitalize, gazetteers.GIVEN_NAMES))
_NAME_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,20}+"
# Match the last two words of a capitalised run, plus an optional given name before them, since any word can open a sentence.
_FULL_NAME_PATTERN = rf"(?:(?:{_GIVEN_NAME_PATTERN}) )?{_NAME_WORD_PATTERN} (?:\p{{Lu}}\. )?{_NAME_WORD_PATTERN}(?! {_NAME_WORD_PATTERN})"
_LOCAL_PART_CHARS = "[A-Za-z0-9._%+-]"

CANDIDATE_PATTERNS = (
    CandidatePattern(
        "email",
        "at",
        rf"(?:\G|(?<!{_LOCAL_PART_CHARS})){_LOCAL_PART_CHARS}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidatePattern("ip", "digit", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", True),
    CandidatePattern("card", "digit", r"[0-9](?:[ -]?[0-9])++", True),
    CandidatePattern("phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidatePattern(
        "email",
        "spelt",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
    ),
    CandidatePattern(
        "ip",
        "digit",
        r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+(?![\w:])",
    ),
    CandidatePattern(
        "card",
        "digit",
        r"\d(?<!\d\d)\d{3}[ -]?(?:\d{4}[ -]?\d{4}[ -]?\d{4}|\d{6}[ -]?\d{4,5})(?!\d)",
    ),
    CandidatePattern(
        "phone",
        "digit",
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d(?<!\d\d)\d\d[ .-])\d{3}[ .-]\d{4}(?!\d)",
    ),
    CandidatePattern(
        "phone", "digit", r"0(?<![\d.-]0)[1-9]\d{0,3}+(?:[ ./-]\d{2,8}+){1,4}+"
    ),
    CandidatePattern("national_id", "digit", r"\d(?<![\d-]\d)\d\d-\d\d-\d{4}(?![\d-])"),
    CandidatePattern(
        "iban", "digit", r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?\d{1,3}+)?"
    ),
    CandidatePattern(
        "secret", "assignment", r"(?<=[:=]|[:=][ \"']|[:=] [\"'])[^\s\"':=,;]{8,}+"
    ),
    CandidatePattern(
        "secret",
        "any",
        r"(?<![\w-])(?=[\w-]{20})[a-z_-]*+[A-Z0-9][a-z_-]*+[A-Z0-9][\w-]*+",
    ),
    CandidatePattern(
        "address",
        "digit",
        rf"\d(?<!\d\d)\d{{0,4}}+ (?:{_NAME_WORD_PATTERN} ){{1,3}}(?:{_STREET_TYPE_PATTERN})\b",
    ),
    CandidatePattern(
        "name", "any", rf"(?={_NAME_WORD_PATTERN} \p{{Lu}}){_FULL_NAME_PATTERN}"
    ),
)


def build_prefilters(text: Column) -> dict[str, Column]:
    """Build cheap predicates that let most texts skip most regex patterns."""
    return {
        "any": lit(True),
        "at": text.contains("@"),
        "spelt": text.contains("at]") | text.contains("at)"),
        "assignment": text.contains("=") | text.contains(":"),
        "digit": text.rlike("[0-9]"),
    }


def is_valid_match(kind: Column, value: Column) -> Column:
    """Return whether a base pattern match passes validation for its kind."""
    digit_count = length(_extract_digits(value))
    return _select_by_kind(
        kind,
        email=lit(True),
        ip=value.rlike(r"^(?:0*(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.|$)){4}$"),
        card=digit_count.between(16, 19) & _passes_luhn(value),
        phone=digit_count.between(8, 15),
    )


def votes(
    kind: Column, value: Column, before: Column, after: Column
) -> dict[str, Column]:
    """Return each labeller's vote on a span given its surrounding context: 1 for PII, -1 for not PII, 0 to abstain."""
    value_lower = lower(value)
    before_lower = lower(before)
    raw_votes = {
        "format": _select_by_kind(
            kind,
            email=value.rlike(r"[\W][A-Za-z]{2,}$"),
            ip=is_valid_match(kind, value) | value.rlike(r"::|^(?:\w+:){7}"),
            card=length(_extract_digits(value)).between(14, 19) & _passes_luhn(value),
            phone=_vote(
                value.rlike(r"^[+(]|^\d{3}([.-])\d{3}\1"), ~is_valid_match(kind, value)
            ),
            national_id=~value.rlike(r"^(?:000|666|9)|-00-|0000$"),
            iban=_passes_mod_97(value),
            secret=_vote(
                lit(False), ~value.rlike(r"\d|[A-Z]{8}") | value.startswith("//")
            ),
            address=lit(True),
        ),
        "repetition": _vote(
            lit(False), value_lower.rlike(r"^(\w)(?:\W?\1)++$|^(\S++) \2$")
        ),
        "gazetteer": _select_by_kind(
            kind,
            email=_vote(
                value_lower.rlike(
                    rf"\W{_regex_alternation(gazetteers.MAIL_PROVIDERS)}\W"
                ),
                value_lower.rlike(
                    rf"^{_regex_alternation(gazetteers.ROLE_MAILBOXES)}\W"
                ),
            ),
            card=_vote(
                lit(False),
                ~value_lower.rlike(f"^{_regex_alternation(gazetteers.CARD_PREFIXES)}"),
            ),
            iban=_vote(
                lit(False),
                ~value_lower.rlike(f"^{_regex_alternation(gazetteers.IBAN_COUNTRIES)}"),
            ),
            secret=_vote(
                value_lower.rlike(
                    f"^{_regex_alternation(gazetteers.KEY_PREFIXES)}.{{12}}"
                ),
                value_lower.rlike(
                    rf"^\W*+{_regex_alternation(gazetteers.PLACEHOLDERS)}"
                ),
            ),
            name=_vote(
                substring_index(value_lower, " ", 1).isin(gazetteers.GIVEN_NAMES)
                | substring_index(value_lower, " ", -1).isin(gazetteers.FAMILY_NAMES),
                value_lower.rlike(
                    f"(?:^| ){_regex_alternation(gazetteers.NON_PERSON_WORDS)}(?: |$)"
                ),
            ),
        ),
        "cue": _vote(
            _select_by_kind(
                kind,
                **{
                    name: _has_preceding_keyword(before_lower, keywords, name)
                    for name, keywords in gazetteers.CONTEXT_KEYWORDS.items()
                },
            ),
            before_lower.rlike(
                rf"(?U)\b{_regex_alternation(gazetteers.NEGATIVE_CONTEXT_KEYWORDS)}(?: no| number| id)?\W{{1,4}}$"
            ),
        ),
        "boundary": _vote(
            lit(False), before.rlike(r"[\p{L}\d]\z") | after.rlike(r"^[\p{L}\d]")
        ),
    }
    return {
        name: coalesce(2 * vote.cast("int") - 1, lit(0))
        for name, vote in raw_votes.items()
    }


def _has_preceding_keyword(
    left_context: Column, keywords: Iterable[str], kind: str
) -> Column:
    """Return whether a keyword precedes the span: directly for loosely matched kinds, otherwise within three words."""
    gap_pattern = (
        r"(?: is)?" if kind in ("secret", "name") else r"(?:\W{1,3}\p{L}+){0,3}"
    )
    return left_context.rlike(
        rf"(?U)(?<!\p{{L}}){_regex_alternation(keywords)}{gap_pattern}\W{{1,5}}$"
    )


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return when(is_negative, False).when(is_positive, True)


def _select_by_kind(kind: Column, /, **cases: Column) -> Column:
    return coalesce(*(when(kind == name, value) for name, value in cases.items()))


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words))})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _passes_luhn(value: Column) -> Column:
    reversed_digits = regexp_extract_all(
        reverse(right(_extract_digits(value), lit(19))), lit("."), 0
    )
    terms = transform(reversed_digits, lambda digit, i: digit.cast("int") * (1 + i % 2))
    return (
        aggregate(
            terms, lit(0), lambda acc, term: acc + term % 10 + (term > 9).cast("int")
        )
        % 10
        == 0
    )


def _passes_mod_97(value: Column) -> Column:
    rotated = regexp_extract_all(
        concat(value.substr(5, 40), value.substr(1, 4)), lit("[A-Z0-9]"), 0
    )
    numbers = transform(rotated, lambda char: conv(char, 36, 10).cast("int"))
    return (
        aggregate(
            numbers,
            lit(0),
            lambda remainder, n: (remainder * when(n < 10, 10).otherwise(100) + n) % 97,
        )
        == 1
    )
