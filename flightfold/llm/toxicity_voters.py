"""Cheap labelling functions for toxicity. They can be noisy because a label model weights them."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from flightfold.llm.terms import Terms, whole_word_terms


@dataclass(frozen=True)
class Lexicon:
    """Fires if the fraction of a text's words matching the sorted ``terms`` exceeds ``share``."""

    name: str
    terms: np.ndarray
    share: float = 0.0

    @classmethod
    def of(cls, name: str, words: str, share: float = 0.0) -> "Lexicon":
        return cls(name, whole_word_terms(words), share)

    def shares(self, terms: Terms) -> np.ndarray:
        text_idx, _, counts = terms.counts(self.terms)
        return np.bincount(text_idx, counts, len(terms.n_words)) / np.maximum(
            terms.n_words, 1
        )

    def votes(self, _: Sequence[str], terms: Terms) -> np.ndarray:
        return self.shares(terms) > self.share


@dataclass(frozen=True)
class RegexLabellingFunction:
    """Fires if the regular expression matches anywhere in a text."""

    name: str
    expression: str

    def votes(self, texts: Sequence[str], _: Terms) -> np.ndarray:
        return np.array([*map(re.compile(self.expression).search, texts)], bool)


LabellingFunction = Lexicon | RegexLabellingFunction

# Common abusive terms and hostile writing patterns in English.
_INSULTS = """
    buffoon clown clowns coward cretin dimwit fool fools idiot idiots imbecile jerk liar loser
    losers moron morons scumbag
"""
_CONTEMPT = "brainless disgusting dumb idiotic ignorant pathetic stupid ugly useless vile worthless"
DEFAULT_LABELLING_FUNCTIONS = (
    Lexicon.of("insults", _INSULTS),
    Lexicon.of("contempt", _CONTEMPT),
    Lexicon.of(
        "dehumanising", "filth garbage parasite parasites scum subhuman trash vermin"
    ),
    Lexicon.of(
        "profanity", "asshole bastard bitch bullshit crap fuck fucked fucking shit"
    ),
    Lexicon.of("dense abuse", f"{_INSULTS} {_CONTEMPT}", share=0.005),
    RegexLabellingFunction(
        "name calling",
        r"ou(?<=\b[Yy]ou)(?:'re| are) (?:such|nothing but|a complete|a total)",
    ),
    RegexLabellingFunction(
        "threat", r" you\b(?:(?<=\bkill you)|(?<=\bhurt you)|(?<=\bhate you))"
    ),
    RegexLabellingFunction("dismissal", r"hut(?<=\b[Ss]hut) (?:up|your mouth)\b"),
    RegexLabellingFunction("masked word", r"\*(?<=[A-Za-z]\*)[*#@$%]{0,4}+[a-z]"),
    RegexLabellingFunction("shouting", r"!(?:!!|(?<=[A-Z]{4}!))"),
)
