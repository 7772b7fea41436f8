"""Generate labelled spans for an unlabelled corpus by injecting synthetic PII into its text.

The values cover more formats than the regex patterns do and are mixed with non-PII numbers as
negative examples, so a tagger learns both what the patterns miss and what to ignore.
"""

import re
from collections.abc import Mapping, Sequence
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits

from flightfold.llm.pii_patterns import Span, extract_digits, luhn_sum, pattern_spans

# Templates by PII kind. Placeholders: # is a digit, N a digit 2-9, B a number 0-255, H a hex digit,
# U an uppercase letter, W a random word, and T a top-level domain.
_PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.##@W#.W.T",
        "W_W@W-W.T",
        "W [at] W [dot] T",
        "W.W[at]W[dot]T",
        "W(at)W.T",
        "W## (at) W (dot) T",
        "W.W [at] W.T",
        "W @ W.T",
    ),
    "ip": (
        "B.B.B.B",
        "B[.]B[.]B[.]B",
        "HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH:HHHH",
        "2HHH:HHH:HHHH::HHHH:HHH:HHHH",
        "fe80::HHHH:HHHH:HHHH:HH",
    ),
    "card": (
        "N###############",
        "N### #### #### ####",
        "N###-####-####-####",
        "N###.####.####.####",
        "N### ###### #####",
    ),
    "phone": (
        "+# (N##) N##-####",
        "+N# ## #### ####",
        "+N###########",
        "(N##) N##-####",
        "N##-N##-####",
        "N##.N##.####",
        "0N# #### ####",
        "0N ## ## ## ##",
        "0N##/#######",
        "1-N##-N##-####",
        "0N#-####-####",
        "N## N## ####",
        "(0N#) #### ####",
        "0N.##.##.##.##",
    ),
}
_NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#####",
    "#.#",
    "#.#.",
    "#.##.#",
    "v#.#.##",
    "##%",
    "$##.##",
    "#,###,###",
    "###.##",
    "20##-0#-1#",
    "1#/0#/20##",
    "1#.0#.20##",
    "1#:##",
    "1#:##:##",
    "20##-0#-2# 1#:##:##",
    "19##-20##",
    "(20##)",
    "[##]",
    "###-###",
    "978-#-###-#####-#",
    "@W",
    "N######",
    "1#########",
    "# ## ### ##",
    "HHHHHHHHHHHHHHHHHHHH",
    "W=HHHHHHHHHHHH",
    "U#",
    "W",
    "UUUU#UU##UUU",
    "W.T",
    "https://W.W.T/W/####",
    "W.W",
    "W_W",
    "(W)",
    "[W]",
    "at W",
    "W W W",
)
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "io")


def _fill_template(template: str, rng: Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        match placeholder[0]:
            case "B":
                return str(rng.randrange(256) >> rng.choice((0, 0, 0, 4)))
            case "W":
                return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        choices = {
            "#": digits,
            "N": digits[2:],
            "H": digits + "abcdef",
            "U": ascii_uppercase,
        }
        return rng.choice(choices.get(placeholder[0], _TOP_LEVEL_DOMAINS))

    return re.sub("[#NBHUWT]", fill_placeholder, template)


def _generate_fake_value(kind: str, template: str, rng: Random) -> str:
    value = _fill_template(template, rng)
    if kind == "card":
        return value[:-1] + str(-luhn_sum(extract_digits(value[:-1] + "0")) % 10)
    return value


def generate_synthetic_examples(
    texts: Sequence[str],
    count: int = 600,
    seed: int = 0,
    spellings: Mapping[str, Sequence[str]] = _PII_TEMPLATES,
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` labelled examples mixing words from ``texts`` with PII and non-PII values.

    Any real PII that the patterns match in ``texts`` is removed first.
    """
    rng, words = Random(seed), []
    for text in texts:
        for span in pattern_spans(text):
            text = text[: span.start] + " " * (span.end - span.start) + text[span.end :]
        words += [word[:40] for word in text.split()]
    words += [_fill_template("W", rng) for _ in range(len(words) // 10 + 200)]

    def generate_example() -> tuple[str, list[Span]]:
        text, spans = "", []
        while len(text) < 1000:
            start = rng.randrange(len(words))
            text += " ".join(words[start : start + rng.choice((1, 2, 3, 4, 6, 14))])
            text += rng.choice((" ", " ", " ", " ", ": ", "\n", ' "', " <"))
            if rng.random() < 0.5:
                kind = rng.choice(list(spellings))
                value = _generate_fake_value(kind, rng.choice(spellings[kind]), rng)
                spans.append(Span(kind, len(text), len(text) + len(value)))
            else:
                value = _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
            text += value + rng.choice(
                (" ", " ", " ", ". ", ", ", "\n", ".\n", '" ', "> ")
            )
        return text, spans

    return [generate_example() for _ in range(count)]
