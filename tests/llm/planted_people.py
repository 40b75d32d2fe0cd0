"""Labeled sentences that each contain one PII value or one hard negative. All names, addresses and numbers are synthetic."""

import random
from collections.abc import Callable
from typing import NamedTuple

from cratekeep.llm.labelers import MONTHS, Gazetteers
from tests.llm.corpora import generate_text


class PiiCase(NamedTuple):
    kind: str
    is_personal: bool
    text: str
    start: int
    end: int


def _build_value_generators(
    rng: random.Random,
) -> dict[str, tuple[list[Callable], list[Callable]]]:
    """Return the value generators for each PII kind, as (positives, hard negatives)."""
    choice, gazetteers = rng.choice, Gazetteers()

    def from_pattern(pattern: str) -> Callable[[], str]:
        """Return a function that fills in placeholders: # digit, % digit 2-9, ^ hex digit, ~ word, * capitalised word."""
        placeholders = {
            "#": lambda: choice("0123456789"),
            "%": lambda: choice("23456789"),
            "^": lambda: choice("0123456789abcdef"),
            "~": lambda: generate_text(rng, 1).replace("é", "e"),
            "*": lambda: generate_text(rng, 1).title(),
        }
        return lambda: "".join(
            placeholders[char]() if char in placeholders else char for char in pattern
        )

    def generate_iban() -> str:
        account = from_pattern("#" * 18)()
        return f"DE{98 - int(f'{account}131400') % 97:02d}{account}"

    def from_patterns(*patterns: str) -> list[Callable]:
        return [from_pattern(pattern) for pattern in patterns]

    random_word, random_day = from_pattern("*"), from_pattern("1#")
    dates = [
        *from_patterns("19##-0%-1#", "1#.0%.19##"),
        lambda: f"{random_day()} {choice(MONTHS.split('|'))} 1984",
    ]
    person_names = [
        lambda: f"{choice(gazetteers.given_names)} {random_word()}",
        lambda: f"{random_word()} {choice(gazetteers.surnames)}",
    ]
    non_person_names = [
        lambda: f"{choice([random_word(), *gazetteers.surnames[:2]])} {choice(gazetteers.thing_words)}",
        lambda: f"Paul {random_word()}",
    ]
    return {
        "masked_email": (
            from_patterns("~ [at] ~ [dot] org", "~(at)~.de", "~ at ~ dot com"),
            from_patterns("~ at ~ dot ~"),
        ),
        "ipv6": (
            from_patterns("2001:^^^:^^^^:^:^^:^^^^:^^^:^", "2a0#:^^^^::^^^"),
            from_patterns("1#:3#:4#", "0#:^^:^^:^^:^^:^^"),
        ),
        "local_phone": (
            from_patterns(
                "(%##) %##-####", "07### ######", "0% ## ## ## ##", "%##%######"
            ),
            from_patterns("% ### ###", "%#.######", "%#######", "%##-%##-####"),
        ),
        "address": (
            from_patterns(
                "%# * Street", "% rue de *", "*straße %", "Calle * %", "%# * *"
            ),
            from_patterns("%# * Report", "%# * *"),
        ),
        "national_id": (
            from_patterns("1##-%#-%###", "4## %# %###"),
            from_patterns("9##-##-####", "1##-%#-%###"),
        ),
        "iban": (
            [generate_iban],
            from_patterns("XZ## #### #### ####", "RA################"),
        ),
        "birth_date": (dates, [*dates, from_pattern("17##-0%-1#")]),
        "name": (
            [*person_names, *from_patterns("* *", "* *ski", "* K. *")],
            [*non_person_names, non_person_names[0], *from_patterns("* *", "New *")],
        ),
    }


# Positive and hard-negative templates for each PII kind. Many contain no keyword that a labeler matches on.
_SENTENCE_TEMPLATES = {
    "masked_email": ("write to {} soon|questions go to {} instead", "we {} quickly"),
    "ipv6": (
        "client {} logged in|a request came from {} overnight",
        "the clock showed {} exactly|adapter {} is up",
    ),
    "local_phone": (
        "call {} tonight|my phone is {} now|ring {} tonight|ring {} evenings|dial {} anytime",
        "order {} has shipped|we counted {} visitors|roughly {} remained|invoice {} has arrived",
    ),
    "address": (
        "she lives at {} now|he moved into {} recently|he moved into {}, apartment two|drop by {} anytime",
        "see page {} below|it lists {} below|section {} applies",
    ),
    "national_id": (
        "SSN: {} on file|her number {} was stolen",
        "part {} is in stock|serial {} failed",
    ),
    "iban": ("pay into {} by Friday|account {} is hers", "parcel {} is on its way"),
    "birth_date": (
        "he was born on {} abroad|dob: {} confirmed|birthday {} noted|arrived {}, aged one",
        "it was published on {} online|updated {} again|meeting {} at 10|the war ended {} finally",
    ),
    "name": (
        "Dear {}, welcome|{} said so|we thanked {} warmly|patient {} recovered|nurse {} smiled|nurse {} wrote back",
        "we stayed near {} overnight|the {} was built early|they toured {} yesterday|they toured {}, which burned",
    ),
}

# Templates without context cues, used for both classes.
_NEUTRAL_TEMPLATES = "it was {} then|{}"


def generate_pii_cases(seed: int, cases_per_class: int) -> list[PiiCase]:
    rng, cases = random.Random(seed), []
    for kind, generators_by_class in _build_value_generators(rng).items():
        for is_personal, generators, templates in zip(
            (True, False), generators_by_class, _SENTENCE_TEMPLATES[kind]
        ):
            for _ in range(cases_per_class):
                template = rng.choice(
                    (_NEUTRAL_TEMPLATES if rng.random() < 0.05 else templates).split(
                        "|"
                    )
                )
                value = rng.choice(generators)()
                start = template.index("{}")
                cases.append(
                    PiiCase(
                        kind,
                        is_personal,
                        template.format(value),
                        start,
                        start + len(value),
                    )
                )
    return cases
