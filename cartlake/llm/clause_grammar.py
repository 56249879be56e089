"""Weighted finite-state grammar for detecting abusive clauses.

Five cascaded transducers process the token kinds of a clause, each consuming the output of the
previous one. They tag and weight the symbols they emit, and weights multiply across stages. The
cascade is compiled into one transition table that outputs patterns such as "negated insult aimed".
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

from cartlake.llm.batches import BoundedCache, split_into_chunks

TOKEN_KINDS = range(16)
WORD, FILLER, PAUSE, END, QUOTE, AND, BUT, ONLY = TOKEN_KINDS[:8]
SPEAKER, REPORT, NEGATION, INTENT, TARGET, INSULT, HARM, HARMED = TOKEN_KINDS[8:]

# English cue words by token kind. Fillers do not count toward scope distances.
CUE_WORDS = {
    FILLER: "a an the am is are was were be such so very really total complete absolute to",
    AND: "and then",
    BUT: "but",
    ONLY: "only just merely",
    SPEAKER: "i we",
    REPORT: "said says wrote writes called calls claimed claims told quoted shouted reported",
    NEGATION: "not no never nobody neither nor isn't aren't wasn't weren't don't doesn't didn't "
    "won't wouldn't can't cannot",
    INTENT: "will shall gonna going should must i'll we'll deserve deserves",
    TARGET: "you you're your yourself u he she him her he's she's they them they're",
    HARM: "kill murder stab strangle shoot hurt punch torture lynch rape",
    HARMED: "killed murdered stabbed strangled shot punched tortured lynched raped",
}
INSULTS = frozenset(
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiotic idiots imbecile "
    "jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin "
    "worthless".split()
)

# Multiplier that each mark applies to the weight of a match.
WEIGHT_FACTORS = {
    "reported": 0.2,
    "negated": 0.1,
    "insult": 2.0,
    "threat": 1.5,
    "aimed": 3.0,
}
SCOPE_WORDS = 3
STEM_LENGTHS = range(4, 9)

CLAUSE_END = re.compile(r"[.!?;\n]+")
TOKEN = re.compile(rf"\w+(?:'\w+)?|{CLAUSE_END.pattern}|,")
TRIGGER = re.compile(b"[%b]" % re.escape(bytes([INSULT, HARM, HARMED])))
# A quotation must open where a word could start and close on the same line. Other quotation marks
# are ignored.
QUOTATION = re.compile(r"""["“„«](?<![^\s(\[:].)([^"“”„«»\n]*+)["“”»]""")
# Sentinel token that delimits a quotation. It cannot occur in lowercased text.
QUOTE_TOKEN = "_QUOTE"


class Symbol(NamedTuple):
    kind: int
    marks: tuple[str, ...] = ()
    weight: float = 1.0

    def marked(self, mark: str, condition: object = True) -> "Symbol":
        if not condition:
            return self
        return Symbol(
            self.kind, (*self.marks, mark), self.weight * WEIGHT_FACTORS[mark]
        )


class Transducer(NamedTuple):
    """Finite-state transducer whose `step` maps (state, symbol) to (next state, output symbol)."""

    start: Hashable
    step: Callable[[Hashable, Symbol], tuple[Hashable, Symbol | None]]


def compose(first: Transducer, second: Transducer) -> Transducer:
    def step(states: tuple, symbol: Symbol) -> tuple:
        first_state, intermediate = first.step(states[0], symbol)
        second_state, output = second.step(states[1], intermediate)
        return (first_state, second_state), output

    return Transducer((first.start, second.start), step)


def _remaining_scope(words_left: int, symbol: Symbol, cue_kind: int) -> int:
    """Return the number of words left in a cue's scope after consuming `symbol`."""
    if symbol.kind == cue_kind:
        return SCOPE_WORDS
    if symbol.kind in (PAUSE, END, BUT):
        return 0
    return (
        words_left if symbol.kind in (FILLER, ONLY, QUOTE) else max(words_left - 1, 0)
    )


def _step_reported_speech(state: str, symbol: Symbol) -> tuple:
    """Mark reported speech. Indirect speech excludes "I said" and ends at "but" or ", and"."""
    default_state, transitions = {
        "direct": ("direct", {QUOTE: "quoted", SPEAKER: "own", REPORT: "indirect"}),
        "own": ("direct", {QUOTE: "quoted"}),
        "indirect": ("indirect", {QUOTE: "quoted", PAUSE: "paused", BUT: "direct"}),
        "paused": ("indirect", {QUOTE: "quoted", AND: "direct", BUT: "direct"}),
        "quoted": ("quoted", {QUOTE: "direct"}),
    }[state]
    output = symbol.marked("reported", state not in ("direct", "own"))
    return transitions.get(symbol.kind, default_state), output


def _step_negation(words_left: int, symbol: Symbol) -> tuple:
    """Mark symbols in the scope of a negation. "not only" and "no you" do not negate."""
    if words_left == SCOPE_WORDS and symbol.kind in (ONLY, TARGET):
        return 0, symbol
    return _remaining_scope(words_left, symbol, NEGATION), symbol.marked(
        "negated", words_left
    )


def _step_insult(state: None, symbol: Symbol) -> tuple:
    return state, symbol.marked("insult", symbol.kind == INSULT)


def _step_threat(state: tuple, symbol: Symbol) -> tuple:
    """Mark harm verbs in the scope of an intent cue as threats.

    A non-negated intent also applies to the verb after a later "and".
    """
    words_left, has_intent = state
    output = symbol.marked("threat", words_left and symbol.kind in (HARM, HARMED))
    if symbol.kind in (INTENT, NEGATION):
        has_intent = symbol.kind == INTENT and "negated" not in symbol.marks
    resumed_scope = int(has_intent and symbol.kind == AND)
    return (
        max(_remaining_scope(words_left, symbol, INTENT), resumed_scope),
        has_intent,
    ), output


def _step_target(state: tuple, symbol: Symbol) -> tuple:
    """Emit only insults and threats, marking those that have a target as "aimed".

    Output is delayed by one symbol because the target may precede or directly follow the attack.
    A pronoun before an active harm verb is its subject, not its target.
    """
    words_left, pending_attack, was_targeted = state
    output = pending_attack and pending_attack.marked(
        "aimed", was_targeted or symbol.kind == TARGET
    )
    attack = symbol if {"insult", "threat"} & set(symbol.marks) else None
    is_targeted = bool(attack and words_left and symbol.kind != HARM)
    return (_remaining_scope(words_left, symbol, TARGET), attack, is_targeted), output


def _compile(transducer: Transducer) -> tuple[list[list[tuple]], dict[str, float]]:
    """Return the transition table for all reachable states and the weight of each pattern.

    Each arc in the table is a (next state, pattern or None) tuple.
    """
    states = [transducer.start]
    state_ids = {transducer.start: 0}
    arcs = []
    weights = {}
    for state in states:
        arcs.append([])
        for kind in TOKEN_KINDS:
            next_state, output = transducer.step(state, Symbol(kind))
            if next_state not in state_ids:
                state_ids[next_state] = len(states)
                states.append(next_state)
            pattern = output and " ".join(output.marks)
            if output:
                weights[pattern] = output.weight
            arcs[-1].append((state_ids[next_state], pattern))
    return arcs, dict(sorted(weights.items()))


CASCADE = (
    Transducer("direct", _step_reported_speech),
    Transducer(0, _step_negation),
    Transducer(None, _step_insult),
    Transducer((0, False), _step_threat),
    Transducer((0, None, False), _step_target),
)
ARCS, PATTERN_WEIGHTS = _compile(reduce(compose, CASCADE))


def _inline_quotation(quotation: re.Match) -> str:
    """Rewrite a quotation so that all its sentences stay within the enclosing clause."""
    return f" {QUOTE_TOKEN} {CLAUSE_END.sub(',', quotation[1])} {QUOTE_TOKEN} "


def tokenize_clauses(text: str) -> Iterator[list[str]]:
    """Tokenize text into words and punctuation, in chunks aligned to clause boundaries."""
    text = QUOTATION.sub(_inline_quotation, text.lower().replace("’", "'"))
    return map(TOKEN.findall, split_into_chunks(text, CLAUSE_END))


def terms(word: str) -> list[str]:
    """Return a word's lexicon lookup keys: the word itself and its shorter stems as "stem*"."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)),
    ]


def _classify_token(
    cues: Mapping[str, int], lexicon: Mapping[str, float], token: str
) -> int:
    if token in cues:
        return cues[token]
    if token[0].isalnum() or token[0] == "_":
        return WORD if lexicon.keys().isdisjoint(terms(token)) else INSULT
    return PAUSE if token == "," else END


class ClauseMatcher:
    """Matches text against the grammar, using a lexicon of insults with strengths up to 1."""

    def __init__(self, lexicon: Mapping[str, float]):
        cues = {
            word: kind for kind, words in CUE_WORDS.items() for word in words.split()
        }
        self._lexicon = dict(lexicon)
        self._kinds = BoundedCache(
            partial(_classify_token, cues | {QUOTE_TOKEN: QUOTE}, self._lexicon)
        )

    def _strength(self, kind: int, word: str) -> float:
        return (
            max(self._lexicon.get(term, 0.0) for term in terms(word))
            if kind == INSULT
            else 1.0
        )

    def __call__(self, text: str) -> tuple[int, dict[str, float]]:
        """Return the token count and the total match strength of each matched pattern.

        Only clauses containing an insult or a harm verb can match, so all others are skipped.
        """
        n_tokens, scores = 0, {}
        for tokens in tokenize_clauses(text):
            n_tokens += len(tokens)
            kinds = bytes(map(self._kinds.__getitem__, tokens)) + bytes([END])
            clause_end = 0
            while trigger := TRIGGER.search(kinds, clause_end):
                state = 0
                clause_end = kinds.index(END, trigger.start()) + 1
                for i in range(kinds.rfind(END, 0, trigger.start()) + 1, clause_end):
                    state, pattern = ARCS[state][kinds[i]]
                    if pattern:
                        strength = self._strength(kinds[i - 1], tokens[i - 1])
                        scores[pattern] = scores.get(pattern, 0.0) + strength
        return n_tokens, scores
