"""PII candidate span extraction, and the regex, gazetteer and context labeling functions that vote on each span.

All logic uses built-in column expressions. Patterns are possessive or match only from the start of a character
run, so they take linear time and cannot overflow the stack on text of any length.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    conv,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from shelfline.llm.columns import let, prefix_scan, text_or_empty

CONTEXT_CHARS = 40

# Prior accuracy of each labeler, in the same order as the votes array.
LABELERS = {
    "format": 0.85,
    "boundary": 0.95,
    "gazetteer": 0.85,
    "placeholder": 0.95,
    "cue": 0.85,
    "counter_cue": 0.95,
}

# Gazetteers, written as regex alternations.
_GIVEN_NAMES = (
    "Ahmed|Aisha|Alice|Ali|Amira|Andrea|Anna|Antonio|Carlos|Carmen|Charles|Claire|Daniel|David|Elena|Elizabeth|Emily|"
    "Emma|Fatima|Francisco|George|Hans|Hassan|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Joseph|Juan|Julia|"
    "Karim|Klaus|Laura|Layla|Linda|Lucas|Luis|Mahmoud|Maria|María|Marie|Mary|Michael|Miguel|Mohamed|Mona|Nicolas|"
    "Olivia|Omar|Patricia|Paul|Peter|Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|William|Youssef"
)
_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Square|Street"
_MAIL_ENDINGS = "com|net|org|edu|gov|io|de|eg|es|fr|uk"
_CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|65"
_CALLING_CODES = "1|20|3[0-9]|4[0-9]|5[1-8]|6[1-6]|7|8[1246]|9[0-7]"
_IBAN_COUNTRIES = "AE|AT|BE|CH|DE|EG|ES|FR|GB|IE|IT|NL|PL|PT|SA|SE"
_KEY_PREFIXES = (
    "AKIA|ASIA|AIza|gh[opsu]_|github_pat_|glpat-|gsk_|sk-|sk_live_|xox[abp]-"
)
_PLACEHOLDERS = r"J(?:ohn|ane) Doe|changeme|(?:your|example|dummy).*|[x*]+|[0 .()+-]+|123-45-6789|127\.0\.0\.1"

# Context keywords.
_TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora"
_SECRET_NAMES = "password|passwd|pwd|secret|token|api[_-]?key"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telefon|teléfono|téléphone|whatsapp"
_MAIL_CUES = "contact|e-?mail|mail|write to"
_COUNTER_CUES = "build|checksum|commit|hash|invoice|isbn|md5|order|revision|sha-?[0-9]*|sku|uuid|version"

# Matches a word from its first digit, symbol or uppercase letter onward, plus any capitalized words that follow.
_NOTABLE_WORD_PATTERN = r"[-0-9@=:_+(\[\p{Lu}]\S*+(?: \p{Lu}\S*+)*+"

_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,20}+"
_AT = r" ?[\[(](?i:at)[\])] ?"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?|\.)"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def validate_digits(digits: Column) -> Column:
        checksum = aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), validate_digits)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _looks_random(value: Column) -> Column:
    return when(
        (length(value) >= 16) & (regexp_count(value, lit("[0-9][A-Za-z]")) >= 3), True
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` extracts candidates. ``hint`` is a prefilter: ``pattern`` runs only if ``hint`` matches within the
    few words selected by ``_NOTABLE_WORD_PATTERN``. ``well_formed`` validates a value's format, returning true,
    false, or null if inconclusive. ``known`` is the gazetteer pattern and ``cues`` are context keywords that precede
    a value. A well-formed span of a ``base`` kind is always classified as PII.
    """

    name: str
    hint: str
    pattern: str
    cues: str
    well_formed: Callable[[Column], Column] = lambda value: lit(True)
    known: str = "(?!)"
    base: bool = False


PII_KINDS = (
    PiiKind(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cues=_MAIL_CUES,
        known=rf"(?i)\.(?:{_MAIL_ENDINGS})$",
        base=True,
    ),
    PiiKind(
        "ip",
        hint=r"[0-9]\.[0-9]++\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        cues="address|client|host|ip|server",
        well_formed=lambda value: value.rlike(
            rf"^(?>{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}$"
        ),
        base=True,
    ),
    PiiKind(
        "card",
        hint="[0-9]",
        pattern="[0-9](?:[ -]?[0-9])++",
        cues="amex|card|carte|karte|mastercard|tarjeta|visa",
        well_formed=_passes_luhn,
        known=f"^(?:{_CARD_ISSUERS})",
        base=True,
    ),
    PiiKind(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        cues=_PHONE_CUES,
        well_formed=lambda value: length(_extract_digits(value)).between(10, 15),
        known=rf"^\+(?:{_CALLING_CODES})",
        base=True,
    ),
    # Card and phone numbers adjacent to other numbers, where the greedy patterns above overmatch.
    PiiKind(
        "account",
        hint="[0-9]{4}",
        pattern="(?<![0-9A-Za-z])(?:[0-9]{14,19}+|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
        cues="account|card",
        well_formed=_passes_luhn,
        known=f"^(?:{_CARD_ISSUERS})",
    ),
    PiiKind(
        "tel",
        hint="[0-9][.-][0-9]{4}",
        pattern=r"(?<![0-9])(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        cues=_PHONE_CUES,
    ),
    PiiKind(
        "ssn",
        hint="[0-9]-[0-9]{2}-",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        cues="social security|ssn",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    ),
    PiiKind(
        "iban",
        hint="[A-Z]{2}[0-9]{2}",
        pattern=r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)",
        cues="account|iban|konto",
        well_formed=_passes_mod_97,
        known=f"^(?:{_IBAN_COUNTRIES})",
    ),
    PiiKind(
        "birthdate",
        hint="[0-9]{4}-[0-9]|[./][0-9]{4}",
        pattern="(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![0-9])",
        cues="birth|birthday|born|dob|geboren|nacid[ao]|née? le",
        well_formed=lambda value: when(~value.rlike("(?:19|20)[0-9]{2}"), False),
    ),
    PiiKind(
        "address",
        hint=r"[0-9] \p{Lu}",
        pattern=rf"[0-9](?<![\w.-].)[0-9]{{0,4}}+(?: {_NAME_PATTERN}){{2,4}}+",
        cues="address|deliver to|lives? at|resides? at",
        well_formed=lambda value: lit(None).cast("boolean"),
        known=rf" (?:{_STREET_TYPES})\b",
    ),
    PiiKind(
        "secret",
        hint=f"[0-9=:_-]|{_KEY_PREFIXES}",
        pattern=(
            rf"(?<![\w-])(?=[\w-]{{16}})(?:(?:{_KEY_PREFIXES})|(?=[\w-]*?[A-Za-z])(?=[\w-]*?[0-9]))[\w-]++"
            rf"""|(?=[^\s"'=:])(?<=[=: "'])(?<=[=:].?.?)"""
            rf"""(?<=(?i:{_SECRET_NAMES})["']? ?[=:] ?["']?)[^\s"',;]{{6,}}+"""
        ),
        cues=f"bearer|key|{_SECRET_NAMES}",
        well_formed=_looks_random,
        known=f"^(?:{_KEY_PREFIXES})",
    ),
    PiiKind(
        "mailbox",
        hint=r"[\[(](?i:at)[\])]",
        pattern=rf"(?<![\w.+-])[\w.+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++",
        cues=_MAIL_CUES,
        known=rf"(?i)\b(?:{_MAIL_ENDINGS})$",
    ),
    PiiKind(
        "person",
        hint=rf"\p{{Ll}} \p{{Lu}}|(?:{_TITLES})\. ",
        pattern=(
            rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_TITLES}|Dear)\b)(?!{_NAME_PATTERN} (?:{_GIVEN_NAMES}) \p{{Lu}})"
            rf"(?:{_NAME_PATTERN} {_NAME_PATTERN}|(?<=\b(?:{_TITLES})\.? ){_NAME_PATTERN})(?!\p{{L}})"
        ),
        cues=f"{_TITLES}|dear|name is|regards|signed|sincerely",
        well_formed=lambda value: lit(None).cast("boolean"),
        known=f"^(?:{_GIVEN_NAMES}) ",
    ),
)


@cache
def candidates() -> Column:
    """Return all candidate spans in the ``text`` column as an array of structs.

    Matches are leftmost and non-overlapping within each kind. Each struct holds the ``kind`` (an index into
    ``PII_KINDS``), the matched ``value``, the ``before`` and ``after`` context, the offsets ``end`` (code points) and
    ``byte_end`` (UTF-8 bytes), a ``certain`` flag, and ``votes``: 1, -1 or 0 (abstain) from each labeler.
    """
    text = text_or_empty()

    def find_prefiltered_spans(notable_words: Column) -> Column:
        spans_by_kind = (
            when(
                notable_words.rlike(kind.hint), _find_candidate_spans(text, kind)
            ).otherwise(array())
            for kind in PII_KINDS
        )
        return concat(*spans_by_kind)

    return let(
        array_join(regexp_extract_all(text, lit(_NOTABLE_WORD_PATTERN), 0), "\n"),
        find_prefiltered_spans,
    )


def _find_candidate_spans(text: Column, kind: PiiKind) -> Column:
    """Find the candidate spans for one kind of PII.

    Spark's regex extraction returns no offsets, so they are computed from the cumulative lengths of the matches and
    the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def pack_lengths(value: Column, index: Column) -> Column:
            """Pack code point length (high 32 bits) and byte length (low 32 bits) so one prefix sum covers both."""
            segment = concat(gaps[index], value)
            return shiftleft(length(segment).cast("long"), 32) + octet_length(segment)

        def build_span(packed_end: Column, index: Column) -> Column:
            return struct(
                lit(PII_KINDS.index(kind)).alias("kind"),
                matches[index].alias("value"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
                shiftright(packed_end, 32).alias("end"),
                packed_end.bitwiseAND(0xFFFFFFFF).alias("byte_end"),
            )

        return transform(
            prefix_scan(transform(matches, pack_lengths), operator.add), build_span
        )

    def build_labeled_spans(matches: Column) -> Column:
        spans = let(split(text, kind.pattern), lambda gaps: build_spans(matches, gaps))
        return when(
            size(matches) > 0, transform(spans, lambda span: _with_votes(span, kind))
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_labeled_spans)


def _with_votes(span: Column, kind: PiiKind) -> Column:
    value = span["value"]
    before = span["before"]
    after = span["after"]

    def is_preceded_by(cues: str) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W{{1,3}}(?:at|is|me|no|number|on|us)){{0,2}}\W{{0,5}}\z"
        )

    def apply_labelers(well_formed: Column) -> Column:
        votes_by_labeler = {
            "format": when(well_formed, 1).when(~well_formed, -1),
            "boundary": when(
                before.rlike(r"[0-9][.,/-]\z") | after.rlike("^[.,/-][0-9]"), -1
            ),
            "gazetteer": when(
                ~well_formed.eqNullSafe(False) & value.rlike(kind.known), 1
            ),
            "placeholder": when(value.rlike(f"(?i)^(?:{_PLACEHOLDERS})$"), -1),
            "cue": when(is_preceded_by(kind.cues), 1),
            "counter_cue": when(is_preceded_by(_COUNTER_CUES), -1),
        }
        votes = array(*(votes_by_labeler[labeler].otherwise(0) for labeler in LABELERS))
        return span.withField(
            "certain", well_formed if kind.base else lit(False)
        ).withField("votes", votes)

    return let(kind.well_formed(value), apply_labelers)
