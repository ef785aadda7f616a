"""A weighted grammar for abusive clauses, composed of five small finite-state transducers.

Each accepting path labels exactly one word of a clause as an attack and weights it by context, so
a clause's weight is the sum over its attacks. For example, if "idiot" has weight 1:

    idiot                      1      you are not an idiot       0.3
    you are an idiot           2      she said you are an idiot  0.6
    I will kill you            3      I will kill the process    0

The cue words are English. Insults can be in any language, since they are learned from labels.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Mapping
from enum import Enum, auto
from functools import cache, reduce
from typing import NamedTuple

from ahocorasick import Automaton

from ledgercheck.llm.transducers import Arc, Transducer

# A stem is either a word prefix or a whole word followed by this marker.
WORD_END = " "
STEM_LENGTHS = range(4, 9)

# Seed lexicon for when labels are scarce: words that are insults in almost any context.
COMMON_INSULTS = """
    asshole assholes bastard bastards bitch cretin cretins dickhead dimwit dumbass halfwit idiot
    idiotic idiots imbecile imbeciles jackass lowlife moron moronic morons nitwit scumbag scumbags
    shithead stupid wanker
""".split()


class Symbol(Enum):
    WORD = auto()
    SLUR = auto()
    BOOSTER = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    UNQUOTE = auto()
    INSULT = auto()
    THREAT = auto()


_CUE_WORDS = {
    Symbol.BOOSTER: "absolute bloody complete damn fucking such total utter",
    Symbol.VIOLENCE: "behead hurt kill lynch murder punch shoot slaughter stab strangle torture",
    Symbol.INTENT: "'ll going gonna must shall should wanna want will",
    Symbol.TARGET: "her him them you your yourself yourselves",
    Symbol.NEGATION: "'t hardly neither never no nobody nor not",
    Symbol.REPORT: "alleged called claimed claims quoted reported said says shouted told wrote",
}
_CUES = {word: symbol for symbol, words in _CUE_WORDS.items() for word in words.split()}
_ATTACKS = (Symbol.INSULT, Symbol.THREAT)

_TOKEN = re.compile(
    r"""(?P<QUOTE>["“«](?=\w))|(?P<UNQUOTE>["”»])|'(?:t|ll)\b|[^\W\d_]+"""
)
_CLAUSE_END = re.compile(r"[.!?;\n]+| but ")


class Clause(NamedTuple):
    start: int
    end: int
    weight: float


class AbuseGrammar:
    """Scores the clauses of a text, given a weight for each insult stem."""

    def __init__(self, insults: Mapping[str, float]):
        self.insults = dict(insults)
        self._triggers = Automaton()
        for stem in (*insults, *_CUE_WORDS[Symbol.VIOLENCE].split()):
            self._triggers.add_word(stem.rstrip(WORD_END), len(stem.rstrip(WORD_END)))
        self._triggers.make_automaton()

    def abusive_clauses(self, text: str) -> list[Clause]:
        """Return the clauses with a positive weight, with offsets in code points."""
        # The dotted capital I is the only letter that would shift offsets when lowercased.
        text = text.replace("İ", "I").replace("’", "'").lower()
        # Skip clauses where no word starts with a trigger stem, as they have no accepting path.
        starts = (
            end_index + 1 - length for end_index, length in self._triggers.iter(text)
        )
        starts = [start for start in starts if not text[start - 1 : start].isalpha()]
        if not starts:
            return []
        boundaries = [
            0,
            *(match.end() for match in _CLAUSE_END.finditer(text)),
            len(text),
        ]
        clause_indices = sorted({bisect(boundaries, start) for start in starts})
        spans = (boundaries[index - 1 : index + 1] for index in clause_indices)
        clauses = (
            Clause(start, end, self._weigh(text[start:end])) for start, end in spans
        )
        return [clause for clause in clauses if clause.weight]

    def _weigh(self, clause: str) -> float:
        return _build_grammar().weigh(map(self._readings, _TOKEN.finditer(clause)))

    def _readings(self, token: re.Match) -> dict[Symbol, float]:
        cue = Symbol[token.lastgroup] if token.lastgroup else _CUES.get(token[0])
        if cue is Symbol.VIOLENCE:
            return {cue: 1, Symbol.WORD: 1}
        if cue:
            return {cue: 1}
        word = token[0] + WORD_END
        weight = max(
            self.insults.get(word[:length], 0) for length in (*STEM_LENGTHS, None)
        )
        return {Symbol.SLUR: weight, Symbol.WORD: 1} if weight else {Symbol.WORD: 1}


@cache
def _build_grammar() -> Transducer:
    insult = _build_cue_transducer(
        Symbol.BOOSTER, 2, {Symbol.SLUR: Symbol.INSULT}, near=1.25
    )
    threat = _build_cue_transducer(
        Symbol.INTENT, 3, {Symbol.VIOLENCE: Symbol.THREAT}, near=1.5, far=0.5
    )
    negation = _build_cue_transducer(
        Symbol.NEGATION, 3, dict(zip(_ATTACKS, _ATTACKS)), near=0.15
    )
    return reduce(
        Transducer.compose,
        [
            insult,
            threat,
            _build_target_transducer(),
            negation,
            _build_reported_speech_transducer(),
        ],
    )


def _build_cue_transducer(
    cue: Symbol,
    window_size: int,
    rewrites: Mapping[Symbol, Symbol],
    near: float,
    far: float = 1,
) -> Transducer:
    """Build a transducer that rewrites symbols, weighting them by distance from the cue.

    The weight is ``near`` up to ``window_size`` words after the cue, and ``far`` otherwise.
    """

    def transition(remaining: int, symbol: Symbol):
        weight = (near if remaining else far) if symbol in rewrites else 1
        remaining = window_size if symbol is cue else max(remaining - 1, 0)
        yield Arc(rewrites.get(symbol, symbol), weight, remaining)

    return Transducer(Symbol, 0, transition)


def _build_target_transducer(
    window_size: int = 5, targeted_weight: float = 2
) -> Transducer:
    """Build a transducer that accepts exactly one attack.

    An insult is upweighted after a target word; a threat must be immediately followed by one.
    """

    def transition(state: int | str, symbol: Symbol):
        if state == "attacked":
            if symbol not in _ATTACKS:
                yield Arc(symbol, 1, state)
        elif state == "threatened":
            if symbol is Symbol.TARGET:
                yield Arc(symbol, targeted_weight, "attacked")
        elif symbol is Symbol.INSULT:
            yield Arc(symbol, targeted_weight if state else 1, "attacked")
        elif symbol is Symbol.THREAT:
            yield Arc(symbol, 1, "threatened")
        else:
            yield Arc(
                symbol, 1, window_size if symbol is Symbol.TARGET else max(state - 1, 0)
            )

    return Transducer(Symbol, 0, transition, lambda state: state == "attacked")


def _build_reported_speech_transducer(reported_weight: float = 0.3) -> Transducer:
    """Build a transducer that downweights attacks inside quotes or after a reporting verb."""
    state_by_symbol = {Symbol.REPORT: True, Symbol.QUOTE: True, Symbol.UNQUOTE: False}

    def transition(is_reported: bool, symbol: Symbol):
        weight = reported_weight if is_reported and symbol in _ATTACKS else 1
        yield Arc(symbol, weight, state_by_symbol.get(symbol, is_reported))

    return Transducer(Symbol, False, transition)
