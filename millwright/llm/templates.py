"""Convert texts to templates: token sequences with typed placeholders for numbers, names and units.

Case and punctuation are dropped. Names are detected by capitalisation, which is lost in all-uppercase or all-lowercase
copies, so every text has two templates: one with names as placeholders, and one with names as ordinary words.
"""

from __future__ import annotations

import re
import unicodedata
from enum import IntEnum

import numpy as np
import pyarrow as pa
import xxhash

from millwright.llm.words import sizes_to_offsets, concat_ranges, split_words


class Slot(IntEnum):
    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


# English number words.
NUMBER_WORDS = frozenset(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
# Units of length, mass, volume, time, speed, temperature, money and proportion.
UNITS = frozenset(
    "mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre "
    "kilometres inch inches ft foot feet yard yards mile miles "
    "mg kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons tonne tonnes "
    "ml liter liters litre litres cup cups pint pints gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years mph kph "
    "degree degrees celsius fahrenheit $ € £ ¥ cent cents dollar dollars euro euros yen % percent".split()
)
# Common English sentence starters, which are not treated as names even when capitalised.
SENTENCE_STARTERS = frozenset(
    "a after all an and as at before but by calculate each every find for from given he her his how i if in is it its "
    "let no of on she so suppose that the their then there these they this to we what when where which who why with "
    "you".split()
)

# A token is a number, a currency or percent sign, one Chinese or Japanese character, or a sequence of other letters.
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff"
_TOKEN = re.compile(rf"\d+(?:[.,]\d+)*|[$€£¥%{_CJK_RANGES}]|[^\W\d_{_CJK_RANGES}]+")
_PLACEHOLDER_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(f"<{slot.name}>".encode()) for slot in Slot], np.uint64
)
_SLOT_BY_WORD = (
    dict.fromkeys(SENTENCE_STARTERS, Slot.NONE)
    | dict.fromkeys(UNITS, Slot.UNIT)
    | dict.fromkeys(NUMBER_WORDS, Slot.NUMBER)
)


def slot_of(token: str) -> Slot:
    if token[0].isdigit():
        return Slot.NUMBER
    return _SLOT_BY_WORD.get(
        token.casefold(), Slot.NAME if token[0].isupper() else Slot.NONE
    )


class Templates:
    """Flattened tokens for a batch of texts, with each token's ``slot`` type and hashed ``value``."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        normalized_vocab = unicodedata.normalize(
            "NFKC", b"\n".join(words.vocabulary).decode(errors="replace")
        )
        tokens_per_word = list(map(_TOKEN.findall, normalized_vocab.split("\n")))
        tokens = [token for word_tokens in tokens_per_word for token in word_tokens]
        token_counts = np.fromiter(
            map(len, tokens_per_word), np.int64, len(tokens_per_word)
        )
        token_indices = concat_ranges(
            sizes_to_offsets(token_counts)[words.codes], token_counts[words.codes]
        )
        token_hashes = (
            xxhash.xxh3_64_intdigest(token.casefold().encode()) for token in tokens
        )
        self.bounds = sizes_to_offsets(token_counts[words.codes])[words.bounds]
        self.slot = np.fromiter(map(slot_of, tokens), np.int8, len(tokens))[
            token_indices
        ]
        self.value = np.fromiter(token_hashes, np.uint64, len(tokens))[token_indices]

    def view(self, mask_names: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return token slots and hashes with placeholders substituted. Names are replaced only if ``mask_names``."""
        slot = self.slot if mask_names else self.slot * (self.slot != Slot.NAME)
        return slot, np.where(slot == Slot.NONE, self.value, _PLACEHOLDER_HASHES[slot])
