"""Estimate password strength from its minimum-cost segmentation into common attack patterns.

All costs are log10 of the number of guesses, so segment costs are additive.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import groupby, pairwise
from math import inf, log10
from typing import NamedTuple

import ahocorasick

# Passwords that an attacker tries before any other word.
COMMON_PASSWORDS = """
    password admin letmein welcome iloveyou monkey dragon master login sunshine princess football
    baseball shadow superman trustno hunter secret changeme root guest default summer winter
""".split()

# Keyboard rows, unshifted and shifted.
_KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_SHIFTED_KEY_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
_KEY_POSITIONS = {
    key: complex(column, row)
    for rows in (_KEY_ROWS, _SHIFTED_KEY_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_ADJACENT_KEY_OFFSETS = (1, -1, 1j, -1j, 1 - 1j, -1 + 1j)
_MIN_WALK_KEYS = 4

# Lowercases letters and reverses leetspeak substitutions.
_LEET_TRANSLATION = str.maketrans(
    string.ascii_uppercase + "4@310$57", string.ascii_lowercase + "aaeiosst"
)

_DAY = "(?:0[1-9]|[12][0-9]|3[01])"
_MONTH = "(?:0[1-9]|1[0-2])"
_YEAR = "(?:19|20)[0-9]{2}"
_DAY_OF_YEAR = f"(?:{_DAY}[-./]?{_MONTH}|{_MONTH}[-./]?{_DAY})"
# Date formats mapped to the approximate number of guesses each requires.
_DATE_PATTERN_GUESSES = {
    re.compile(f"(?=({_YEAR}))"): 120,
    re.compile(f"(?=({_DAY_OF_YEAR}[-./]?[0-9]{{2}}))"): 2 * 366 * 100,
    re.compile(f"(?=({_DAY_OF_YEAR}[-./]?{_YEAR}|{_YEAR}[-./]?{_DAY_OF_YEAR}))"): 4
    * 366
    * 120,
}
_REPEAT_PATTERN = re.compile(r"(.{1,16}?)\1++", re.DOTALL)

_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.punctuation,
)
_OTHER_ALPHABET_SIZE = 100

# Per-segment penalty for choosing among the five pattern types.
SEGMENT_COST = log10(5)


class Segment(NamedTuple):
    """A matched substring: word, common password, date, repeat, keyboard walk or brute force."""

    pattern: str
    start: int
    end: int
    cost: float


class GuessModel:
    """Guess estimator based on common passwords and a frequency-ranked list of ``words``."""

    def __init__(self, words: Sequence[str] = ()) -> None:
        self._words = words

    def cheapest(self, value: str) -> tuple[float, list[Segment]]:
        """Return the minimum cost of ``value`` and the segmentation that achieves it."""
        segments_by_end = defaultdict(list)
        boundaries = {0, len(value)}
        for segment in self.matches(value):
            segments_by_end[segment.end].append(segment)
            boundaries |= {segment.start, segment.end}
        char_cost = character_cost(value)

        def total_cost(segment: Segment) -> float:
            return min_costs[segment.start] + SEGMENT_COST + segment.cost

        # For each boundary, track the minimum prefix cost and the last segment for backtracking.
        min_costs = {0: 0.0}
        last_segments = {}
        brute_force = Segment("brute", 0, 0, inf)
        for start, end in pairwise(sorted(boundaries)):
            new_segment = Segment("brute", start, end, (end - start) * char_cost)
            extended = Segment(
                "brute", brute_force.start, end, brute_force.cost + new_segment.cost
            )
            brute_force = min(extended, new_segment, key=total_cost)
            last_segments[end] = min(
                [*segments_by_end.pop(end, ()), brute_force], key=total_cost
            )
            min_costs[end] = total_cost(last_segments[end])

        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return min_costs[len(value)], segments[::-1]

    def matches(self, value: str) -> Iterator[Segment]:
        """Yield a segment for every pattern match in ``value``."""
        for last_idx, (pattern, word, rank) in self._dictionary.iter(
            value.translate(_LEET_TRANSLATION)
        ):
            start = last_idx + 1 - len(word)
            substitutions = sum(map(str.__ne__, word, value[start : last_idx + 1]))
            yield Segment(
                pattern, start, last_idx + 1, log10(rank) + substitutions * log10(2)
            )
        for date_pattern, guesses in _DATE_PATTERN_GUESSES.items():
            for match in date_pattern.finditer(value):
                yield Segment("date", *match.span(1), log10(guesses))
        for match in _REPEAT_PATTERN.finditer(value):
            unit_cost = len(match[1]) * character_cost(match[1])
            yield Segment(
                "repeat",
                *match.span(),
                unit_cost + log10(len(match[0]) / len(match[1])),
            )
        yield from _find_keyboard_walks(value)

    @cached_property
    def _dictionary(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern, words in (("word", self._words), ("common", COMMON_PASSWORDS)):
            for rank, word in enumerate(words, 1):
                automaton.add_word(word, (pattern, word, rank))
        automaton.make_automaton()
        return automaton


def character_cost(value: str) -> float:
    """Return the brute-force cost per character, based on the character classes in ``value``."""
    characters = set(value)
    size = sum(
        len(alphabet) for alphabet in _ALPHABETS if characters.intersection(alphabet)
    )
    return log10(
        max(1, size + _OTHER_ALPHABET_SIZE * bool(characters.difference(*_ALPHABETS)))
    )


def _find_keyboard_walks(value: str) -> Iterator[Segment]:
    """Yield runs of adjacent keys. The cost covers the first key, length and direction changes."""
    coords = (_KEY_POSITIONS.get(key, inf) for key in value)
    start = 0
    for is_adjacent, run in groupby(
        (b - a for a, b in pairwise(coords)), _ADJACENT_KEY_OFFSETS.__contains__
    ):
        steps = list(run)
        key_count = len(steps) + 1
        if is_adjacent and key_count >= _MIN_WALK_KEYS:
            direction_runs = len(list(groupby(steps)))
            cost = log10(len(_KEY_POSITIONS) * key_count) + direction_runs * log10(
                len(_ADJACENT_KEY_OFFSETS)
            )
            yield Segment("walk", start, start + key_count, cost)
        start += len(steps)
