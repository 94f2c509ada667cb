"""Estimate the number of guesses needed to crack a password by matching common patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (USENIX Security 2016).
Words, dates, repeats and keyboard walks are matched at every position, unmatched characters fall
back to brute force, and dynamic programming selects the minimum-cost segmentation. Costs are
log10 guesses, so they are additive. Running time is linear in the length of the value.
"""

import json
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain
from math import inf, log10
from pathlib import Path
from typing import NamedTuple

# Passwords that attackers try before any dictionary.
COMMON_PASSWORDS = (
    "password admin welcome letmein iloveyou monkey dragon login master sunshine princess football "
    "baseball shadow superman secret root abc"
).split()

# US keyboard rows as (unshifted keys, shifted keys, indent in key widths).
KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 1.75),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.25),
)

# Common leetspeak characters and the letters they replace.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# An alphabet is part of the brute-force search space if the value contains any of its characters.
ALPHABETS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.punctuation + " ",
)
OTHER_ALPHABET_SIZE = 100

MIN_MATCH_LENGTH = 3
MAX_REPEAT_UNIT_LENGTH = 32
YEARS = 200

# Added for each segment after the first: the cost of guessing which of the five patterns it uses.
SEGMENT_PENALTY = log10(5)

_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0?[1-9]|1[0-2])"
_YEAR = "(?:19|20)?[0-9]{2}"
_DATE = re.compile(
    rf"{_DAY}([-./_]?){_MONTH}\1{_YEAR}|{_MONTH}([-./_]?){_DAY}\2{_YEAR}"
    rf"|{_YEAR}([-./_]?){_MONTH}\3{_DAY}"
)
_DATE_LIKE = re.compile("(?=([0-9][-./_0-9]{5,9}))")
_FULL_YEAR = re.compile("(?=(?:19|20)[0-9]{2})")
_REPEAT = re.compile(rf"(.{{1,{MAX_REPEAT_UNIT_LENGTH}}}?)\1++", re.DOTALL)
_NORMALIZATION_TABLE = str.maketrans(
    LEET_SUBSTITUTIONS | dict(zip(string.ascii_uppercase, string.ascii_lowercase))
)
_KEY_POSITIONS = {
    key: (row, indent + column, shifted)
    for row, (*layers, indent) in enumerate(KEYBOARD_ROWS)
    for shifted, keys in enumerate(layers)
    for column, key in enumerate(keys)
}


class Segment(NamedTuple):
    """A span of a value, with the pattern it matches and its cost in log10 guesses."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessEstimate(NamedTuple):
    """A value's total cost in log10 guesses, and the segmentation that achieves it."""

    cost: float
    segments: list[Segment]


def load_vocabulary_words(tokenizer_path: str | Path) -> list[str]:
    """Load the whole words of a byte-level BPE vocabulary in id order (more frequent first)."""
    vocabulary = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))["model"][
        "vocab"
    ]
    tokens = sorted(vocabulary, key=vocabulary.get)
    return [token[1:] for token in tokens if re.fullmatch("Ġ[A-Za-z]+", token)]


class GuessEstimator:
    """Models an attacker who tries the common passwords and then ``words``, most likely first."""

    def __init__(self, words: Iterable[str] = ()):
        normalized = dict.fromkeys(
            word.translate(_NORMALIZATION_TABLE)
            for word in chain(COMMON_PASSWORDS, words)
        )
        ranked_words = [word for word in normalized if len(word) >= MIN_MATCH_LENGTH]
        # Rank 0 marks a prefix that is not itself a word, so the matcher keeps scanning.
        self._ranks = {
            word[:end]: 0 for word in ranked_words for end in range(1, len(word))
        }
        self._ranks |= {word: rank for rank, word in enumerate(ranked_words, 1)}

    def guess(self, value: str) -> GuessEstimate:
        """Find the minimum-cost segmentation of ``value``. An empty value has cost 0."""
        matches_by_end = defaultdict(list)
        for match in self.matches(value):
            matches_by_end[match.end].append(match)
        char_cost = brute_force_cost(value)

        # min_costs[i] is the minimum cost of value[:i] plus the penalty for the next segment;
        # backpointers[i] is the last segment of that segmentation.
        min_costs, backpointers = [0.0], [None]

        def total_cost(segment: Segment) -> float:
            return min_costs[segment.start] + segment.cost

        def extend(segment: Segment, cost: float) -> Segment:
            return segment._replace(end=segment.end + 1, cost=segment.cost + cost)

        # Track the cheapest brute-force span and keyboard walk ending at the current position.
        # At every step, each is either extended or restarted.
        brute = Segment("brute_force", 0, 0, inf)
        walk = Segment("walk", 0, 0, inf)
        for end in range(1, len(value) + 1):
            new_brute = Segment("brute_force", end - 1, end, char_cost)
            brute = min(extend(brute, char_cost), new_brute, key=total_cost)
            if end >= MIN_MATCH_LENGTH:
                keys = value[end - MIN_MATCH_LENGTH : end]
                new_walk = Segment(
                    "walk", end - MIN_MATCH_LENGTH, end, keyboard_walk_cost(keys)
                )
                walk = min(new_walk, extend(walk, _step_cost(*keys)), key=total_cost)
            backpointers.append(
                min(*matches_by_end.pop(end, ()), walk, brute, key=total_cost)
            )
            min_costs.append(total_cost(backpointers[-1]) + SEGMENT_PENALTY)

        segments, end = [], len(value)
        while end:
            segments.append(backpointers[end])
            end = backpointers[end].start
        return GuessEstimate(max(min_costs[-1] - SEGMENT_PENALTY, 0.0), segments[::-1])

    def matches(self, value: str) -> Iterator[Segment]:
        """Find all word, date and repeat matches in ``value``."""
        return chain(self._words(value), _match_dates(value), self._repeats(value))

    def _words(self, value: str) -> Iterator[Segment]:
        normalized = value.translate(_NORMALIZATION_TABLE)
        for start in range(len(normalized)):
            for end in range(start + 1, len(normalized) + 1):
                rank = self._ranks.get(normalized[start:end])
                if rank is None:
                    break
                if rank:
                    cost = log10(rank) + _variation_cost(value[start:end])
                    yield Segment("word", start, end, cost)

    def _repeats(self, value: str) -> Iterator[Segment]:
        for repeat in _REPEAT.finditer(value):
            if len(repeat[0]) >= MIN_MATCH_LENGTH:
                cost = self.guess(repeat[1]).cost + log10(
                    len(repeat[0]) / len(repeat[1])
                )
                yield Segment("repeat", *repeat.span(), cost)


def brute_force_cost(value: str) -> float:
    """Return the brute-force cost per character, based on the alphabets that ``value`` uses."""
    chars = set(value)
    size = sum(len(alphabet) for alphabet in ALPHABETS if chars.intersection(alphabet))
    return log10(
        max(size + OTHER_ALPHABET_SIZE * bool(chars.difference(*ALPHABETS)), 1)
    )


def keyboard_walk_cost(keys: str) -> float:
    """Return the cost of a keyboard walk, or infinity if ``keys`` is not a walk.

    The cost covers the starting key, one of six directions, and each subsequent step.
    """
    return log10(len(_KEY_POSITIONS) * 6) + sum(
        map(_step_cost, keys, keys[1:], keys[2:])
    )


def _step_cost(*keys: str) -> float:
    """Return the cost of the last of three keys: low if the transition repeats, else higher."""
    first = _key_transition(*keys[:2])
    second = _key_transition(*keys[1:])
    if not (first and second):
        return inf
    return log10(1.25 if first == second else 10)


def _key_transition(from_key: str, to_key: str) -> tuple[int, bool, int] | None:
    """Return (row delta, moves right, shift delta), or None if the keys are not adjacent."""
    if from_key not in _KEY_POSITIONS or to_key not in _KEY_POSITIONS:
        return None
    dy, dx, shift_delta = (
        b - a for a, b in zip(_KEY_POSITIONS[from_key], _KEY_POSITIONS[to_key])
    )
    is_adjacent = abs(dx) == 1 if dy == 0 else abs(dy) == 1 and abs(dx) < 1
    return (dy, dx > 0, shift_delta) if is_adjacent else None


def _variation_cost(word: str) -> float:
    """Return the extra cost of uppercase letters and leetspeak substitutions.

    Each doubles the guesses, but an all-caps or capitalised word counts as one uppercase letter.
    """
    n_uppercase = sum(map(str.isupper, word))
    if word.isupper() or word == word.capitalize():
        n_uppercase = min(n_uppercase, 1)
    return (n_uppercase + sum(map(LEET_SUBSTITUTIONS.__contains__, word))) * log10(2)


def _match_dates(value: str) -> Iterator[Segment]:
    for year in _FULL_YEAR.finditer(value):
        yield Segment("date", year.start(), year.start() + 4, log10(YEARS))
    for candidate in _DATE_LIKE.finditer(value):
        for length in range(6, len(candidate[1]) + 1):
            if date := _DATE.fullmatch(candidate[1], 0, length):
                separator_choices = 4 if any(date.groups()) else 1
                cost = log10(YEARS * 365 * separator_choices)
                yield Segment(
                    "date", candidate.start(), candidate.start() + length, cost
                )
