"""Normalize texts into templates by replacing numbers, units and names with typed placeholders."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tillprint.llm.tokens import (
    DIGIT,
    LOWER,
    UPPER,
    TextBuffer,
    TokenSpans,
    counts_to_offsets,
    rolling_reduce,
)
from tillprint.runtime.parallel import register_pickle_by_value

# Placeholder ids, which replace word hashes in a template.
NUMBER, UNIT, NAME = 1, 2, 3
_ABBREVIATION, _COMMON = 4, 5

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, area, mass, volume, time, currency and more; each also matches its plural in -s.
UNIT_WORDS = """millimetre millimeter centimetre centimeter metre meter kilometre kilometer inch inches foot feet
    yard mile acre hectare milligram gram kilogram kilo tonne ton ounce pound millilitre milliliter litre liter
    pint quart gallon cup second minute hour day week month year cent penny pence dollar euro yen rupee percent
    degree celsius fahrenheit watt volt joule calorie""".split()
# Treated as units only when they directly follow a number.
UNIT_ABBREVIATIONS = """mm cm m km ft yd mi mg g kg t oz lb lbs ml l gal s sec min h hr hrs mph kph usd eur gbp
    w kw kwh v j kcal kb mb gb""".split()
# English words that often start sentences and questions, so are not treated as names when capitalised.
COMMON_WORDS = """a an the this that these those there he she it we they you his her its our their your each every
    all some no if when while after before then so but and or as at by for from in of on to with how what which who
    why where is are was were do does did has have can find calculate compute determine solve given let suppose
    """.split()

_GAP, _LETTERS, _DIGITS, _IDEOGRAPH, _SIGN = range(5)


def _build_token_kind_table() -> np.ndarray:
    """Build a lookup table from each Basic Multilingual Plane code point to its token kind."""
    code_points = np.arange(0x10001)
    char_classes = TextBuffer(code_points, code_points[:0]).classes()
    kinds = np.select(
        [char_classes & (LOWER | UPPER) != 0, char_classes == DIGIT],
        [_LETTERS, _DIGITS],
        _GAP,
    ).astype(np.uint8)
    kinds[(kinds == _LETTERS) & (code_points >= 0x3040) & (code_points <= 0x9FFF)] = (
        _IDEOGRAPH
    )
    kinds[
        [
            code
            for code in range(0x10000)
            if unicodedata.category(chr(code)) == "Sc" or chr(code) in "%°"
        ]
    ] = _SIGN
    return kinds


def _build_word_role_table() -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of all words in the word lists and their corresponding roles."""
    words_by_role = {
        NUMBER: NUMBER_WORDS,
        UNIT: [*UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)],
        _ABBREVIATION: UNIT_ABBREVIATIONS,
        _COMMON: COMMON_WORDS,
    }
    hashes = (
        TextBuffer.of_characters(
            [word.encode() for words in words_by_role.values() for word in words]
        )
        .words()
        .hashes()
    )
    order = np.argsort(hashes)
    return (
        hashes[order],
        np.repeat([*words_by_role], [*map(len, words_by_role.values())]).astype(
            np.uint8
        )[order],
    )


_TOKEN_KINDS = _build_token_kind_table()
_LISTED_HASHES, _LISTED_ROLES = _build_word_role_table()
_LISTED_HASH_PREFILTER = np.isin(np.arange(1 << 16), _LISTED_HASHES.astype(np.uint16))


def _lookup_word_roles(hashes: np.ndarray) -> np.ndarray:
    roles = np.zeros(len(hashes), np.uint8)
    candidate_idx = np.flatnonzero(_LISTED_HASH_PREFILTER[hashes.astype(np.uint16)])
    table_idx = np.searchsorted(_LISTED_HASHES[:-1], hashes[candidate_idx])
    roles[candidate_idx] = np.where(
        _LISTED_HASHES[table_idx] == hashes[candidate_idx], _LISTED_ROLES[table_idx], 0
    )
    return roles


@dataclass(frozen=True)
class Templates:
    """Tokenized texts, with each token's lowercased hash in ``values`` and its placeholder type, or 0, in ``slots``."""

    tokens: TokenSpans
    values: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Templates:
        """Tokenize texts into runs of letters, numbers such as 1,200.50, ideographs and unit symbols.

        Punctuation and whitespace are ignored. A name is a capitalised word that is not in any word list.
        """
        buffer = TextBuffer.of_characters(texts)
        kinds = _TOKEN_KINDS.take(buffer.symbols, mode="clip")
        after_digit = np.flatnonzero(kinds[:-2] == _DIGITS) + 1
        is_separator = np.isin(buffer.symbols[after_digit], [ord("."), ord(",")]) & (
            kinds[after_digit + 1] == _DIGITS
        )
        kinds[after_digit[is_separator]] = _DIGITS
        boundaries = (
            np.flatnonzero((kinds[1:] != kinds[:-1]) | (kinds[1:] >= _IDEOGRAPH)) + 1
        )
        start_idx = np.flatnonzero(kinds[boundaries] != _GAP)
        tokens = buffer.lowered().cut(boundaries[start_idx], boundaries[start_idx + 1])
        hashes = tokens.hashes()
        kinds = kinds[tokens.starts]
        roles = _lookup_word_roles(hashes)
        is_number = (kinds == _DIGITS) | (roles == NUMBER)
        follows_number = np.append(False, is_number)
        follows_number[tokens.bounds] = False
        is_unit = (
            (kinds == _SIGN)
            | (roles == UNIT)
            | ((roles == _ABBREVIATION) & follows_number[:-1])
        )
        char_classes = buffer.classes()
        is_name = (
            (char_classes[tokens.starts] == UPPER)
            & (char_classes[tokens.starts + 1] == LOWER)
            & (roles != _COMMON)
        )
        return cls(
            tokens,
            hashes,
            np.select([is_number, is_unit, is_name], [NUMBER, UNIT, NAME]).astype(
                np.uint64
            ),
        )

    def windows(
        self, widths: Sequence[int]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the width, template, window start indices and window hashes for each width and template variant.

        Texts are hashed twice, with names masked as placeholders and kept as literal words, so that
        a change of case cannot hide a match. Windows of mostly placeholders would match any table
        of numbers, so they use the literal tokens instead.
        """
        is_name = self.slots == NAME
        is_slot = self.slots > 0
        names_masked = np.where(is_slot, self.slots, self.values)
        names_unmasked = np.where(is_name, self.values, names_masked)
        cumulative_names = counts_to_offsets(is_name)
        cumulative_slots = counts_to_offsets(is_slot)
        for width in widths:
            starts = self.tokens.windows(width)[1]
            n_names, n_slots = (
                cumulative[starts + width] - cumulative[starts]
                for cumulative in (cumulative_names, cumulative_slots)
            )
            max_slots = width - max(width // 3 + 1, 3)
            for template, is_selected in (
                (names_masked, (n_names > 0) & (n_slots <= max_slots)),
                (names_unmasked, n_slots - n_names <= max_slots),
                (self.values, n_slots - n_names > max_slots),
            ):
                if len(selected_starts := starts[is_selected]):
                    yield width, template, selected_starts, rolling_reduce(
                        template, width
                    )[selected_starts]


register_pickle_by_value(__name__)
