"""Recognizers for candidate PII spans, and the weak labeling functions that vote on them.

A vote is a boolean column: true for PII, false for not PII, and null to abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "ssn", "name", "address", "secret")

# Gazetteers: common personal names, street types, and words that indicate a non-person name.
GIVEN_NAMES = """
    Ahmed Alice Anna Antonio Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Fatima
    Hans James Jane Jean Jennifer John Jose Joseph Juan Julia Karen Klaus Laura Linda Maria Marie
    Mark Mary Michael Mohammed Olivia Patricia Paul Peter Pierre Priya Richard Robert Sarah Sophie
    Susan Thomas Wei William
""".split()
SURNAMES = """
    Anderson Bernard Brown Chen Davis Dubois Fischer Garcia Gonzalez Johnson Jones Khan Kim Kumar
    Lee Lopez Martin Martinez Meyer Miller Müller Nguyen Patel Rodriguez Schmidt Singh Smith Taylor
    Wang Weber Williams Wilson
""".split()
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)
INSTITUTION_WORDS = """
    Airport Bank Bridge City College Commons Company Corporation County Foundation Hospital Inc
    Institute License Ltd Museum Park Public River School States University
""".split()

# Common prefixes of card numbers, phone numbers and access keys.
ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[47]|35|6011|62|65"
DIALLING_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
KEY_PREFIXES = "AKIA|ASIA|AIza|ghp_|glpat-|sk-|sk_live_|xox[abp]-"

# Mailboxes, networks and area codes that do not identify a person.
ROLE_MAILBOXES = "admin|contact|info|no-?reply|postmaster|sales|support|webmaster"
PRIVATE_NETWORKS = r"0|10|127|169\.254|172\.(?:1[6-9]|2[0-9]|3[01])|192\.168"
TOLL_FREE_CODES = "800|833|844|855|866|877|888"

# Context words indicating that the following number or code is not PII.
NEGATIVE_CONTEXT_CUES = (
    "build|chapter|checksum|commit|hash|invoice|isbn|order|part|serial|sku|version"
)

Labeler = Callable[[Column], Column]


@dataclass(frozen=True)
class Recognizer:
    """Proposes the leftmost, non-overlapping matches of ``pattern`` as spans of a ``kind``.

    ``hint`` is a cheaper prefilter: texts that do not match it are skipped. For a base recognizer
    the ``regex`` labeler alone decides, but its spans are still used to estimate the accuracy of
    the other labelers.
    """

    kind: str
    pattern: str
    hint: str
    regex: Labeler
    gazetteer: Labeler
    cues: str
    is_base: bool = False

    def context(self, left_context: Column) -> Column:
        """Vote based on cue words among the three words preceding a span."""
        cue_template = r"(?i)\b(?:{})\b\W*+(?:\w++\W++){{0,2}}\z"
        return _make_labeler(
            cue_template.format(self.cues), cue_template.format(NEGATIVE_CONTEXT_CUES)
        )(left_context)


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits has a valid Luhn check digit."""
    weighted = F.transform(
        F.split(F.reverse(digits), ""),
        lambda digit, index: digit.cast("int") * (index % 2 + 1),
    )
    checksum = F.aggregate(
        weighted, F.lit(0), lambda acc, n: acc + n % 10 + (n > 9).cast("int")
    )
    return checksum % 10 == 0


def _make_labeler(in_favour: str | None = None, against: str | None = None) -> Labeler:
    def labeler(value: Column) -> Column:
        def matches(pattern: str | None) -> Column:
            return value.rlike(pattern) if pattern else F.lit(False)

        return F.when(matches(against), False).when(matches(in_favour), True)

    return labeler


def _keyword_pattern(*word_lists: list[str]) -> str:
    return rf"(?<!\p{{L}})(?:{'|'.join(word for words in word_lists for word in words)})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.when(F.length(digits).between(13, 19), passes_luhn(digits)).otherwise(
        False
    )


def _is_ip(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


# Possessive quantifiers and lookbehinds do not change what the base patterns match. They keep
# matching time linear and prevent stack overflows on very long runs of letters or digits.
_MAILBOX = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"
_CAPITALISED = r"\p{Lu}\p{Ll}++"
_SPELLED_AT = r" ?[\[(]at[\])] ?"
_SPELLED_DOT = r" ?[\[(]dot[\])] ?"
_SALUTATIONS = "Call|Contact|Dear|Dr|Frau|Hello|Herr|Hi|Miss|Mr|Mrs|Ms|Prof|Signed"
_EMAIL_CUES = "contact|e-?mail|reach|write"
_PHONE_CUES = "call|cell|fax|mobile|phone|tel|telephone"

RECOGNIZERS = (
    Recognizer(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@{_LABEL}(?:\.{_LABEL})++",
        hint="@",
        regex=lambda value: F.lit(True),
        gazetteer=_make_labeler(
            r"(?i)\.(?:com|edu|net|org|[a-z]{2})$", f"(?i)^(?:{ROLE_MAILBOXES})@"
        ),
        cues=_EMAIL_CUES,
        is_base=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        regex=_is_ip,
        gazetteer=_make_labeler(against=rf"^(?:{PRIVATE_NETWORKS})\."),
        cues="address|client|from|host|ip",
        is_base=True,
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9])++",
        hint="[0-9]",
        regex=_is_card,
        gazetteer=lambda value: _extract_digits(value).rlike(
            f"^(?=.{{15,16}}$)(?:{ISSUER_PREFIXES})"
        ),
        cues="amex|card|credit|debit|mastercard|visa",
        is_base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint="[0-9]",
        regex=lambda value: F.length(_extract_digits(value)).between(9, 15),
        gazetteer=_make_labeler(rf"^\+(?:{DIALLING_CODES})", r"^\+0"),
        cues=_PHONE_CUES,
        is_base=True,
    ),
    Recognizer(
        "email",
        rf"(?<!{_MAILBOX}){_MAILBOX}++{_SPELLED_AT}{_LABEL}(?:(?:\.|{_SPELLED_DOT}){_LABEL})++",
        hint=r"at[\])]",
        regex=lambda value: F.lit(True),
        gazetteer=_make_labeler(
            r"\b(?:com|edu|net|org)$", rf"(?i)^(?:{ROLE_MAILBOXES})\b"
        ),
        cues=_EMAIL_CUES,
    ),
    Recognizer(
        "phone",
        r"(?<![0-9])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        hint="[0-9]",
        regex=_make_labeler(r"^(?:\([2-9]|[2-9]..-...-)", r"^\(?[01]"),
        gazetteer=_make_labeler(against=rf"^\(?(?:{TOLL_FREE_CODES})"),
        cues=_PHONE_CUES,
    ),
    Recognizer(
        "ssn",
        "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="[0-9]",
        regex=lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000$"),
        gazetteer=_make_labeler(),
        cues="security|ssn|taxpayer",
    ),
    Recognizer(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_SALUTATIONS}) ){_CAPITALISED}(?: {_CAPITALISED})++",
        hint=" ",
        regex=_make_labeler(against=r"^(\S++) \1\b|^(?:\S++ ){4}"),
        gazetteer=_make_labeler(
            _keyword_pattern(GIVEN_NAMES, SURNAMES),
            _keyword_pattern(INSTITUTION_WORDS, STREET_TYPES),
        ),
        cues=f"{_SALUTATIONS}|name|patient",
    ),
    Recognizer(
        "address",
        rf"(?<![0-9.-])[0-9]{{1,5}}+(?: {_CAPITALISED}){{2,4}}",
        hint="[0-9]",
        regex=_make_labeler(against=r" (\S++) \1\b"),
        gazetteer=lambda value: value.rlike(_keyword_pattern(STREET_TYPES)),
        cues="address|deliver|live|lives|resides|ship",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{16,}+",
        hint="[0-9]",
        regex=_make_labeler(against=r"(.)\1{7}|(?:-[a-z]++){3}"),
        gazetteer=_make_labeler(f"^(?:{KEY_PREFIXES})"),
        cues="api_key|bearer|key|passwd|password|secret|token",
    ),
)
