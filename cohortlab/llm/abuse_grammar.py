"""Pattern grammar for abusive clauses, composed of five small finite-state transducers (FSTs) over word roles.

Reported speech and negation down-weight the insults and harmful verbs in their scope. The target FST tags
insults aimed at the reader. The insult and threat FSTs then have one accepting path per match in a clause,
emitting ``MATCH`` at the matched word.

A scope ends after a few words, or earlier at a comma or conjunction, so "no, you are an idiot" is not negated.
"""

from __future__ import annotations

from collections.abc import Iterator

from cohortlab.llm.transducers import Arc, Transducer

ROLES = range(14)
(
    WORD,
    INSULT,
    HARM,
    INTENT,
    TARGET,
    POSSESSIVE,
    KIN,
    SELF,
    NEGATION,
    REPORT,
    PAUSE,
    CONTRAST,
) = ROLES[:-2]
# These two roles are only emitted by transducers; no input word maps to them.
AIMED_INSULT, MATCH = ROLES[-2:]

# Lexicon for each role in English, German, French and Spanish, lowercased and without apostrophes.
ROLE_WORDS = {
    INSULT: (
        "asshole bastard bitch cretin dumb dumbass fool idiot imbecile jerk moron scumbag stupid",
        "arschloch dummkopf trottel",
        "abruti connard crétin imbécile",
        "estúpido gilipollas idiota imbécil",
    ),
    HARM: (
        "hurt kill murder punch shoot stab strangle",
        "erschieße erschießen töte töten umbringen",
        "étrangler frapper tuer",
        "apuñalar golpear matar mataré mato",
    ),
    INTENT: (
        "go going gonna ill shall will",
        "werde werden",
        "allons vais",
        "vamos voy",
    ),
    TARGET: (
        "you youre yourself",
        "bist dich dir euch",
        "te toi tu vous",
        "eres tú usted",
    ),
    POSSESSIVE: ("your", "dein deine deinen", "ta tes ton votre", "tus"),
    KIN: (
        "children daughter family father husband kids mother son wife",
        "familie frau kinder mutter vater",
        "enfants famille femme mère père",
        "hijas hijos padres",
    ),
    SELF: ("i ive we weve", "ich wir", "jai je nous", "nosotros yo"),
    NEGATION: (
        "aint arent cannot cant dont isnt never no nobody not wasnt wont wouldnt",
        "kein keine nicht nie niemals",
        "jamais pas",
        "jamás nunca",
    ),
    REPORT: (
        "called claimed quoted said says shouted told wrote yelled",
        "nannte sagte schrieb",
        "disait dit écrit traité",
        "dijo escribió llamó",
    ),
    PAUSE: (
        ", :",
        "and because or otherwise",
        "oder sonst und weil",
        "et ou sinon",
        "o porque y",
    ),
    CONTRAST: ("but however", "aber doch sondern", "mais pourtant", "pero sino"),
}

# Multipliers applied to a word's weight in each context.
NEGATED = 0.02
REPORTED = 0.05
AIMED = 2.0
THREATENED = 1.0
ANNOUNCED = 5.0

# Maximum number of words between a cue and the word it modifies.
_SCOPE_WORDS = 3
_ABUSE_ROLES = (INSULT, HARM)


def build_abuse_grammar() -> Transducer:
    """Compose the five FSTs into a single transducer."""
    return (
        _build_reported_speech_fst()
        .then(_build_negation_fst())
        .then(_build_target_fst())
        .then(_build_insult_fst().union(_build_threat_fst()))
    )


def _build_reported_speech_fst() -> Transducer:
    """Build the FST that down-weights abuse after a reporting verb, up to a contrast word such as "but".

    First-person reports are exempt. Outside reported speech, the state is the remaining scope of an "I" or "we".
    """
    reported = "reported"

    def step(state: int | str, role: int) -> Iterator[Arc]:
        if state == reported:
            yield role, REPORTED if role in _ABUSE_ROLES else 1.0, (
                0 if role == CONTRAST else reported
            )
        else:
            yield role, 1.0, (
                reported
                if role == REPORT and not state
                else _advance_scope(state, role, SELF, reach=1)
            )

    return Transducer.build(ROLES, [0], step)


def _build_negation_fst() -> Transducer:
    """Build the FST that down-weights negated abuse.

    The state holds the remaining negation scope and whether the previous word was negated abuse. If it was,
    the scope extends to the next list item, as in "not stupid or dumb".
    """

    def step(state: tuple[int, bool], role: int) -> Iterator[Arc]:
        scope, prev_negated = state
        is_negated = scope > 0 and role in _ABUSE_ROLES
        next_scope = (
            1
            if prev_negated and role == PAUSE
            else _advance_scope(scope, role, NEGATION)
        )
        yield role, NEGATED if is_negated else 1.0, (next_scope, is_negated)

    return Transducer.build(ROLES, [(0, False)], step)


def _build_target_fst() -> Transducer:
    """Build the FST that tags insults aimed at the reader.

    The state is the remaining scope of a second-person cue. A pause caps it at one word, as in "you, fool".
    """

    def step(scope: int, role: int) -> Iterator[Arc]:
        next_scope = (
            min(scope, 1) if role == PAUSE else _advance_scope(scope, role, TARGET)
        )
        yield AIMED_INSULT if scope and role == INSULT else role, 1.0, next_scope

    return Transducer.build(ROLES, [0], step)


def _build_insult_fst() -> Transducer:
    """Build the FST that matches a single insult anywhere in a clause."""

    def step(is_matched: bool, role: int) -> Iterator[Arc]:
        yield WORD, 1.0, is_matched
        if not is_matched and role in (INSULT, AIMED_INSULT):
            yield MATCH, AIMED if role == AIMED_INSULT else 1.0, True

    return Transducer.build(ROLES, [False], step, bool)


def _build_threat_fst() -> Transducer:
    """Build the FST that matches threats.

    A threat is a harmful verb directly followed by a reference to the reader or their family, or closely
    preceded by both a second-person cue and an intent cue.
    """
    awaiting_victim = "awaiting victim"
    awaiting_kin = "awaiting kin"
    matched = "matched"
    transitions = {
        (awaiting_victim, TARGET): matched,
        (awaiting_victim, POSSESSIVE): awaiting_kin,
    }
    transitions[awaiting_kin, KIN] = matched

    def step(state: tuple[int, int] | str, role: int) -> Iterator[Arc]:
        if state == matched or (state, role) in transitions:
            yield WORD, 1.0, transitions.get((state, role), matched)
        elif state not in (awaiting_victim, awaiting_kin):
            intent, target = state
            yield WORD, 1.0, (
                _advance_scope(intent, role, INTENT),
                _advance_scope(target, role, TARGET),
            )
            if role == HARM:
                yield MATCH, ANNOUNCED if intent else THREATENED, (
                    matched if intent and target else awaiting_victim
                )

    return Transducer.build(ROLES, [(0, 0)], step, lambda state: state == matched)


def _advance_scope(scope: int, role: int, cue: int, reach: int = _SCOPE_WORDS) -> int:
    """Return the number of words left in the scope of ``cue`` after consuming a word with the given ``role``."""
    if role == cue:
        return reach + 1
    return 0 if role in (PAUSE, CONTRAST) else max(scope - 1, 0)
