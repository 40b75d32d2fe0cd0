"""PII candidate patterns and their weak-supervision labeling functions, as Spark SQL expressions over a match ``_m``.

The patterns favour recall, so candidates include false positives. Four labelers then vote 1 (PII), -1 (not PII) or
0 (abstain), based on the candidate's format, gazetteer lookups, left context and right context. Possessive quantifiers
and lookarounds keep matching linear-time and avoid stack overflows on very long runs, without changing the matches.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from cratekeep.functions.sql import literal, is_in

LABELERS = ("form", "gazetteer", "before", "after")


def _split_words(words: str) -> tuple[str, ...]:
    return tuple(words.split())


@dataclass(frozen=True)
class Gazetteers:
    """Word lists used by the labelers. The defaults are short; pass longer ones for your languages and regions."""

    given_names: Sequence[str] = _split_words(
        """Ahmed Ali Alice Ana Anna Carlos Carmen Claire Daniel David Elena Elizabeth Emily Emma Fatima Hans Hiroshi
        Ivan James Jane Jean Jennifer John José Juan Julia Klaus Laura Linda Luis Maria María Marie Mary Michael
        Mohammed Olga Omar Paul Peter Pierre Priya Rahul Robert Sarah Sophie Susan Thomas Wei William Yuki"""
    )
    surnames: Sequence[str] = _split_words(
        """Bernard Brown Chen Davis Dubois Dupont Fischer Garcia García González Johnson Jones Khan Kim Kumar Lee Li
        López Martin Martínez Meyer Miller Müller Nguyen Patel Rodríguez Rossi Sato Schmidt Schneider Silva Singh Smith
        Taylor Wang Weber Williams Wilson Zhang"""
    )
    # Words that mark a capitalised phrase as a non-person entity: a location, organisation or title of a work.
    thing_words: Sequence[str] = _split_words(
        """Academy Act Agency Airport Association Bank Bay Bridge Castle Cathedral Center Church City Club College
        Company Council County Cup Department Festival Foundation Group Hospital Hotel Inc Institute Island Journal
        Kingdom Lake League Library License Ltd Mountain Museum Office Park Party Policy Press Report Republic River
        School Service Society States Station Theatre Tower University Valley War"""
    )
    # Street name suffixes (English) and prefixes (French, Italian, Portuguese and Spanish).
    street_types: Sequence[str] = _split_words(
        """Ave Avenida Avenue Blvd Boulevard Calle Chemin Court Drive Lane Paseo Piazza Place Plaza Quai Rd Road Rua Rue
        Square St Street Terrace Via Way"""
    )
    domains: Sequence[str] = _split_words(
        "au ca ch com de edu es eu fr gov info io it net nl org uk"
    )
    calling_codes: Sequence[str] = _split_words(
        "1 7 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 81 86 91"
    )
    iban_countries: Sequence[str] = _split_words(
        "AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"
    )
    card_issuers: Sequence[str] = _split_words("4 34 37 51 52 53 54 55 65 6011")


# Context cues, as regex alternations, for person names, phone numbers, and non-PII numbers and quantities.
TITLES = "Mr|Mrs|Ms|Dr|Prof|Dear|Herr|Frau|Monsieur|Madame|Señor|Señora|Contact|Signed"
PHONE_CUES = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
NON_PII_CUES = "version|release|released|build|order|invoice|isbn|serial|sku|part|ticket|chapter|section|page|model"
UNITS = "bytes|copies|dollars|euros|items|kg|km|people|points|times|units|users|views|visitors|votes"

# Prefixes of non-identifying IP addresses: unspecified, private, loopback, link-local and broadcast.
RESERVED_IP_PREFIXES = (
    r"0\.|10\.|127\.|169\.254\.|192\.168\.|255\.|::|f[c-f][0-9a-f]{2}:"
)

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"

_CAPITALISED = r"\p{Lu}\p{Ll}++"
_DIGITS = "regexp_replace(_m.value, '[^0-9]', '')"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_DOT = r"(?: ?[\[(](?i:dot)[\])] ?| (?i:dot) |\.)"
_GERMAN_STREET = "straße|strasse|weg|platz|allee|gasse"

_LUHN_CHECK = f"""aggregate(
    transform(split(reverse({_DIGITS}), ''), (_d, _i) -> int(_d) * (1 + _i % 2)), 0,
    (_sum, _d) -> _sum + if(_d > 9, _d - 9, _d)) % 10 = 0"""

_IBAN_CHECK = """aggregate(
    transform(split(replace(concat(substring(_m.value, 5), left(_m.value, 4)), ' '), ''), _c -> int(conv(_c, 36, 10))),
    0, (_rest, _n) -> (_rest * if(_n > 9, 100, 10) + _n) % 97) = 1"""


@dataclass(frozen=True)
class PiiKind:
    """A kind of PII, with a SQL vote expression for each of the LABELERS.

    Candidates are matches of ``pattern`` in texts that pass the cheap prefilter ``needs``. For a ``base`` kind,
    a candidate with a valid format counts as PII regardless of the other labelers' votes.
    """

    name: str
    pattern: str
    form: str
    before: str
    gazetteer: str = "0"
    after: str = "0"
    needs: str = "_has_digit"
    base: bool = False

    @property
    def votes(self) -> str:
        return f"array({', '.join(getattr(self, labeler) for labeler in LABELERS)})"


def build_pii_kinds(gazetteers: Gazetteers) -> list[PiiKind]:
    """Return all PII kinds, with the base kinds first."""
    return [
        *_build_base_kinds(gazetteers),
        *_build_contact_kinds(gazetteers),
        *_build_identity_kinds(gazetteers),
    ]


def _build_base_kinds(gazetteers: Gazetteers) -> list[PiiKind]:
    return [
        PiiKind(
            "email",
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
            needs="contains(text, '@')",
            form="1",
            gazetteer=_binary_vote(
                _rlike(rf"(?i)\.{_regex_alternation(gazetteers.domains)}$")
            ),
            before=_left_context_vote(
                "email|mail|mailto|contact|write|correo|courriel"
            ),
            base=True,
        ),
        PiiKind(
            "ip",
            r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
            form=_binary_vote(_rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$")),
            gazetteer=_binary_vote(f"NOT {_rlike(f'^(?:{RESERVED_IP_PREFIXES})')}"),
            before=_left_context_vote("ip|address|host|client|login"),
            base=True,
        ),
        PiiKind(
            "card",
            r"[0-9](?:[ -]?[0-9]){12,}+",
            form=_binary_vote(f"if(length({_DIGITS}) <= 19, {_LUHN_CHECK}, false)"),
            gazetteer=_vote_or_abstain(
                "false",
                f"NOT {_rlike(rf'^(?={_regex_alternation(gazetteers.card_issuers)})(?:[0-9][ -]?){{15,16}}$')}",
            ),
            before=_left_context_vote("card|visa|mastercard|amex|karte|carte|tarjeta"),
            after=_right_context_vote("cvc|cvv|exp|expires"),
            base=True,
        ),
        PiiKind(
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            form=_binary_vote(f"length({_DIGITS}) IN (9, 10, 11, 12, 13, 14, 15)"),
            gazetteer=_binary_vote(
                _rlike(
                    rf"^\+{_regex_alternation(gazetteers.calling_codes)}(?:[^0-9]*+[0-9]){{6,14}}$"
                )
            ),
            before=_left_context_vote(PHONE_CUES),
            after=_right_context_vote("ext|extension"),
            base=True,
        ),
    ]


def _build_contact_kinds(gazetteers: Gazetteers) -> list[PiiKind]:
    street_type = _regex_alternation(gazetteers.street_types)
    hextets = rf"{_HEXTET}(?::{_HEXTET})"
    north_american = r"\(?[2-9][0-9]{2}\W+[2-9][0-9]{2}\W[0-9]{4}"
    trunk_prefixed = r"\(?0[1-9](?:\W*[0-9]){8,10}"
    date_or_amount = r"[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}|[1-9][0-9]{0,2}(?:[ .][0-9]{3})+|[0-9]+\.[0-9]+"
    particles = r"(?: \p{Ll}{2,3}){0,2}"
    number_first = rf"[0-9]{{1,5}}+,? (?:(?i:{street_type}){particles}|{_CAPITALISED})(?: {_CAPITALISED}){{1,2}}"
    number_last = rf"(?:{street_type}{particles} {_CAPITALISED},?|{_CAPITALISED}(?<={_GERMAN_STREET})) [0-9]{{1,4}}\b"
    return [
        PiiKind(
            "masked_email",
            rf"(?<![\w.+-])[\w.+-]++(?: ?[\[(](?i:at)[\])] ?| (?i:at) )[\w-]++(?:{_DOT}[\w-]++){{1,4}}",
            needs=f"text RLIKE {literal(r'(?i)at[\])]| dot ')}",
            form=_vote_or_abstain(_rlike(r"(?i)[\[(]at[\])]"), _rlike(r"(?i) at \S+$")),
            gazetteer=_binary_vote(
                _rlike(rf"(?i)\W{_regex_alternation(gazetteers.domains)}$")
            ),
            before=_left_context_vote("email|mail|contact|write|reach|correo|courriel"),
        ),
        PiiKind(
            "ipv6",
            rf"(?<![\w:])(?:[0-9A-Fa-f]{{0,4}}+:){{2,7}}{_HEXTET}(?![\w:])",
            needs="_has_digit AND contains(text, ':')",
            form=_binary_vote(
                _rlike(rf"^(?=.*[0-9])(?:{hextets}{{7}}|{hextets}*::{hextets}*)$")
            ),
            gazetteer=_vote_or_abstain(
                _rlike("(?i)^[23][0-9a-f]{3}:"),
                _rlike(f"(?i)^(?:{RESERVED_IP_PREFIXES})"),
            ),
            before=_left_context_vote("ip|ipv6|address|host|client|login"),
        ),
        PiiKind(
            "local_phone",
            r"(?=[(0-9])(?<![\w+()/.-])(?<![0-9)][ ,:])(?:\([0-9]{2,5}\) ?)?[0-9](?:[ ./-]?[0-9]){6,11}+(?![ -]?\d|\w)",
            form=_vote_or_abstain(
                _rlike(f"^(?:{north_american}|{trunk_prefixed})$"),
                _rlike(f"^(?:{date_or_amount})$"),
            ),
            before=_left_context_vote(PHONE_CUES),
            after=_right_context_vote("ext|extension|evenings|daytime"),
        ),
        PiiKind(
            "address",
            rf"(?=[0-9\p{{Lu}}])(?<![\p{{L}}0-9.-])(?:{number_first}|{number_last})",
            form=_vote_or_abstain(
                _rlike(f"(?:{_GERMAN_STREET}) [0-9]"),
                _rlike(rf"^(?:19|20)[0-9]{{2}}\b|^[0-9]+ (?:{MONTHS})\b"),
            ),
            gazetteer=_vote_or_abstain(
                _rlike(rf"(?i)(?:^| ){street_type}(?: |$)"),
                _has_word(gazetteers.thing_words, last=True),
            ),
            before=_left_context_vote(
                "address|lives|living|resides|deliver|wohnt|habite|vive"
            ),
            after=_right_context_vote("apartment|apt|flat|floor|suite"),
        ),
    ]


def _build_identity_kinds(gazetteers: Gazetteers) -> list[PiiKind]:
    first_word = rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?= \p{{Lu}})(?<!\b(?:{TITLES}))"
    has_known_name = f"{_has_word(gazetteers.given_names)} OR {_has_word(gazetteers.surnames, last=True)}"
    return [
        PiiKind(
            "national_id",
            r"(?<![0-9+-])(?<![0-9] )[0-9]{3}([ -])[0-9]{2}\1[0-9]{4}(?![0-9-])",
            form=_binary_vote(
                _rlike(r"^(?!000|666|9)[0-9]{3}.(?!00)[0-9]{2}.(?!0000)")
            ),
            before=_left_context_vote("ssn|security|taxpayer"),
        ),
        PiiKind(
            "iban",
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
            form=_binary_vote(_IBAN_CHECK),
            gazetteer=_vote_or_abstain(
                _rlike("^" + _regex_alternation(gazetteers.iban_countries)), "false"
            ),
            before=_left_context_vote("iban|account|konto|compte|cuenta"),
        ),
        PiiKind(
            "birth_date",
            r"(?=[0-9A-Z])(?<![\w.])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|(?:[0-9]{1,2}[./][0-9]{1,2}[./]"
            rf"|[0-9]{{1,2}} (?:{MONTHS}) |(?:{MONTHS}) [0-9]{{1,2}}, )[0-9]{{4}})(?![0-9])",
            form=_vote_or_abstain("false", f"NOT {_rlike('(?:19|20)[0-9]{2}')}"),
            before=_left_context_vote(
                "born|birth|birthday|dob|geboren|né|née|nacido|nacida",
                "published|released|updated|due",
            ),
            after=_right_context_vote("aged|date of birth", r"at \d+"),
        ),
        PiiKind(
            "name",
            rf"{first_word}(?: \p{{Lu}}\.)?(?: {_CAPITALISED}){{1,2}}",
            needs="true",
            form=_vote_or_abstain(
                _rlike(r" \p{Lu}\. |\p{L}{3}(?:berg|escu|ez|mann|ov|ova|ski|son)$"),
                _rlike(r"^(?:An|New|Saint|St|The|This) |(?:^| )(\S+) \1(?: |$)"),
            ),
            gazetteer=_vote_or_abstain(
                has_known_name,
                _has_word([*gazetteers.thing_words, *gazetteers.street_types]),
            ),
            before=_left_context_vote(
                f"{TITLES}|name|name is|named|patient|customer",
                "at|in|near|the",
                reach=0,
            ),
            after=_right_context_vote(
                "aged|died|said|says|was admitted|was born|who|wrote",
                "is located|was built|which",
            ),
        ),
    ]


def _rlike(pattern: str, match_field: str = "value") -> str:
    return f"(_m.{match_field} RLIKE {literal(pattern)})"


def _regex_alternation(words: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, words)) or '(?!)'})"


def _has_word(words: Sequence[str], last: bool = False) -> str:
    """Test if any candidate word (or just the last) is in ``words``. Spark uses a set lookup, so lists may be long."""
    if last:
        return is_in("substring_index(_m.value, ' ', -1)", words)
    return f"exists(split(_m.value, ' '), _word -> {is_in('_word', words)})"


def _vote_or_abstain(positive_condition: str, negative_condition: str) -> str:
    return f"CASE WHEN {negative_condition} THEN -1 WHEN {positive_condition} THEN 1 ELSE 0 END"


def _binary_vote(condition: str) -> str:
    return f"if({condition}, 1, -1)"


def _left_context_vote(
    cues: str, negative_cues: str = NON_PII_CUES, reach: int = 3
) -> str:
    """Vote 1 if a cue precedes the candidate with at most ``reach`` words between, or -1 just after a negative cue."""

    def preceded_by(cue_pattern: str, max_gap: int) -> str:
        return _rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cue_pattern})(?:\P{{L}}++\p{{L}}++){{0,{max_gap}}}\P{{L}}*+\z",
            "before",
        )

    return _vote_or_abstain(
        preceded_by(cues, reach), preceded_by(negative_cues, min(reach, 1))
    )


def _right_context_vote(cues: str, negative_cues: str = UNITS) -> str:
    return _vote_or_abstain(
        *(
            _rlike(rf"(?iu)\A[ ,(]*+(?:{cue_pattern})(?!\p{{L}})", "after")
            for cue_pattern in (cues, negative_cues)
        )
    )


# Classifier features in addition to the votes: the previous word, the next word, and the candidate's shape and suffix.
# The labelers need not cover these values; the classifier learns their weights from the candidates that get votes.
CANDIDATE_FEATURES = (
    f"regexp_extract(_m.before, {literal(r'(\p{L}++)[ ,:(]*+\z')})",
    f"regexp_extract(_m.after, {literal(r'\A[ ,)]*+(\p{L}++)')})",
    f"regexp_replace(regexp_replace(left(_m.value, 24), '[0-9]', '0'), {literal(r'\p{L}++')}, 'a')",
    "regexp_replace(right(_m.value, 4), '[0-9]', '0')",
)
