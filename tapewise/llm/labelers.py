"""Candidate PII spans and the weak supervision labeling functions that vote on them.

Candidate patterns favour recall. A labeler returns 1 for PII, -1 for non-PII, and 0 to abstain.
Every pattern runs in linear time on any input.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from tapewise.llm import gazetteers

CONTEXT_CHARS = 40
CONTEXT_WORDS = 4

WORD_PATTERN = re.compile(r"[^\W\d_]+")
CAPITAL = "[A-ZÀ-ÖØ-Þ]"
SMALL = "[a-zß-öø-ÿ]"
CAPITALISED_WORD = f"{CAPITAL}{SMALL}+"


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidates in texts that match the ``needs`` prefilter. The labelers use the other fields:
    the expected format (``form``), a validator (``is_valid``), a gazetteer lookup (``is_known``) and the
    keywords that may precede a match (``cues``).
    """

    name: str
    needs: str
    pattern: str
    form: str
    cues: str
    is_valid: Callable[[str], bool] | None = None
    is_known: Callable[[str], bool] | None = None

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the span of each match, ignoring matches that end in the ``skip`` group."""
        return (
            match.span()
            for match in re.finditer(self.pattern, text)
            if match.lastgroup != "skip"
        )


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _words(value: str) -> list[str]:
    return WORD_PATTERN.findall(value.lower())


def _is_card_number(value: str) -> bool:
    """Return whether the value has 13 to 19 digits and passes the Luhn check."""
    digits = _extract_digits(value)[::-1]
    weighted = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(weighted) % 10 == 0


def _is_ipv4_address(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_social_security_number(value: str) -> bool:
    return not re.match("000|666|9|...-00|.*-0000", value)


def _has_known_domain(value: str) -> bool:
    return not gazetteers.TOP_LEVEL_DOMAINS.isdisjoint(_words(value)[-1:])


def _has_known_name(value: str) -> bool:
    *given_names, family_name = _words(value)
    has_given_name = not gazetteers.GIVEN_NAMES.isdisjoint(given_names)
    return (
        family_name in gazetteers.FAMILY_NAMES
        or given_names[0] in gazetteers.TITLES
        or has_given_name
    )


EMAIL_CUES = "contact correo courriel email kontakt mail write"
PHONE_CUES = "call cell fax handy mobile móvil phone portable tel telefon telephone teléfono téléphone"

# Valid matches of these kinds are always reported, regardless of labeler votes.
BASE_KINDS = (
    PiiKind(
        "email",
        needs="@",
        pattern=r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++|(?P<skip>))",
        form=r"\w.*@.*\.[A-Za-z]{2,}",
        cues=EMAIL_CUES,
        is_known=_has_known_domain,
    ),
    PiiKind(
        "ip",
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        form=r"[1-9]\d{1,2}(\.\d{1,3}){3}",
        cues="address adresse client dirección host ip login server",
        is_valid=_is_ipv4_address,
    ),
    PiiKind(
        "card",
        needs="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9]){12,}+",
        form=r"\d{4}([ -]?\d{4}){3}|\d{4}[ -]?\d{6}[ -]?\d{5}",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        is_valid=_is_card_number,
        is_known=lambda value: value.startswith(gazetteers.CARD_PREFIXES),
    ),
    PiiKind(
        "phone",
        needs="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        form=r"\+[1-9]\d{0,2} ?(\(\d{1,4}\))?([ .-]?\d){6,12}",
        cues=PHONE_CUES,
        is_valid=_is_phone,
    ),
)

EXTENDED_KINDS = (
    PiiKind(
        "email",
        needs=r"[\[(]at[\])]",
        pattern=r"[\w.%+-]++(?: ?[\[(]at[\])] ?[\w-]+(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]+)++|(?P<skip>))",
        form=r"\w.*[A-Za-z]{2}",
        cues=EMAIL_CUES,
        is_known=_has_known_domain,
    ),
    PiiKind(
        "phone",
        needs="[0-9]",
        pattern=r"[(0-9](?<![0-9+].)[0-9]{1,5}\)?(?:[ ./-][0-9]{2,8}){1,4}+(?![0-9])",
        form=r"(\(\d{3}\) |\d{3}[.-])\d{3}[.-]\d{4}|0\d([ .]\d\d){4}|0\d{2,4}[ /]\d{3,4} ?\d{3,4}",
        cues=PHONE_CUES,
        is_valid=_is_phone,
    ),
    PiiKind(
        "ssn",
        needs="[0-9]",
        pattern=r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        form=".*",
        cues="security social ssn taxpayer",
        is_valid=_is_social_security_number,
    ),
    PiiKind(
        "iban",
        needs="[0-9]",
        pattern=r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        form=".{15,}",
        cues="account bank compte cuenta iban konto",
        is_valid=_is_iban,
        is_known=lambda value: value[:2].lower() in gazetteers.IBAN_COUNTRIES,
    ),
    PiiKind(
        "street",
        needs="[0-9]",
        pattern=rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {CAPITALISED_WORD}){{1,3}} (?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive)\b",
        form=r"[1-9]\d* \w+( \w+)? \w{3,}",
        cues="address at live lived lives resides ship",
    ),
    PiiKind(
        "name",
        needs="",
        pattern=rf"{CAPITAL}(?<!\w.){SMALL}++(?:(?:(?<=Mr|Ms|Dr|Sr)|(?<=Mrs|Sra))\.)?(?: {CAPITALISED_WORD}+)++",
        form=rf"(?i)({'|'.join(sorted(gazetteers.TITLES))})\.?( \w+){{1,3}}",
        cues="am appelle author contact dear heiße llamo name named nom nombre patient regards signed",
        is_known=_has_known_name,
    ),
)

KINDS = (*BASE_KINDS, *EXTENDED_KINDS)
KIND_NAMES = list(dict.fromkeys(kind.name for kind in KINDS))

# Matches every text that contains a candidate.
PREFILTER_PATTERN = (
    rf"[0-9@]|[\[(]at[\])]|({CAPITALISED_WORD}|(Mrs?|Ms|Dr|Sra?)\.) {CAPITALISED_WORD}"
)


@dataclass(frozen=True)
class Candidate:
    kind: PiiKind
    text: str
    start: int
    end: int

    @property
    def value(self) -> str:
        return self.text[self.start : self.end]

    @property
    def is_base(self) -> bool:
        return self.kind in BASE_KINDS and passes_check(self) >= 0

    def words_before(self) -> list[str]:
        return _words(self.text[max(self.start - CONTEXT_CHARS, 0) : self.start])[
            -CONTEXT_WORDS:
        ]


def find_candidates(text: str) -> Iterator[Candidate]:
    prefilter_hits = {
        prefilter
        for prefilter in {kind.needs for kind in KINDS}
        if re.search(prefilter, text)
    }
    return (
        Candidate(kind, text, *span)
        for kind in KINDS
        if kind.needs in prefilter_hits
        for span in kind.find(text)
    )


def has_usual_form(candidate: Candidate) -> int:
    """Regex labeler: check the expected format. Abstains on non-matching names, since titles are optional."""
    return (
        1
        if re.fullmatch(candidate.kind.form, candidate.value)
        else -(candidate.kind.name != "name")
    )


def passes_check(candidate: Candidate) -> int:
    """Regex labeler: validate the checksum, range or digit count of the match."""
    return _vote(candidate.kind.is_valid, candidate.value)


def holds_known_value(candidate: Candidate) -> int:
    """Gazetteer labeler: check for a known name, domain, card network or country."""
    return _vote(candidate.kind.is_known, candidate.value)


def holds_common_word(candidate: Candidate) -> int:
    """Gazetteer labeler: vote against names with only one distinct word, or a common word among the last two."""
    words = _words(candidate.value) if candidate.kind.name == "name" else []
    return -(len(set(words)) == 1 or not gazetteers.COMMON_WORDS.isdisjoint(words[-2:]))


def follows_cue(candidate: Candidate) -> int:
    """Context labeler: vote for candidates preceded by a cue word for their kind."""
    return int(
        not set(candidate.kind.cues.split()).isdisjoint(candidate.words_before())
    )


def follows_impersonal_cue(candidate: Candidate) -> int:
    """Context labeler: vote against candidates preceded by a non-PII cue, such as order numbers and versions."""
    return -(not gazetteers.NON_PII_CUES.isdisjoint(candidate.words_before()[-2:]))


def is_inside_token(candidate: Candidate) -> int:
    """Context labeler: vote against spans adjacent to an alphanumeric character."""
    text = candidate.text
    start = candidate.start
    end = candidate.end
    return -(text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum())


LABELERS = (
    has_usual_form,
    passes_check,
    holds_known_value,
    holds_common_word,
    follows_cue,
    follows_impersonal_cue,
    is_inside_token,
)


def _vote(predicate: Callable[[str], bool] | None, value: str) -> int:
    return 0 if predicate is None else 1 if predicate(value) else -1
