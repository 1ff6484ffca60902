"""Unicode script detection and hashed letter n-gram features for words."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from filmstrata.llm.arrays import (
    flatten_binary,
    lengths_to_offsets,
    offsets_to_row_indices,
)

# Unicode blocks of the major scripts. All other letters map to OTHER_SCRIPT.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, OTHER_SCRIPT = 0, len(SCRIPTS) + 1
NUM_SCRIPT_CODES = OTHER_SCRIPT + 1

MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 18
NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = 0x9E3779B1


def script_table() -> np.ndarray:
    """Build a lookup table from code point to script code."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    table = np.full(len(code_points), OTHER_SCRIPT, np.uint8)
    for script_code, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_code
    return table * np.char.isalpha(code_points.view("U1"))


@dataclass(frozen=True)
class Spelling:
    """Script codes and hashed n-gram features of lowercased words.

    Each letter, and the end of each run of letters, has one entry holding the n-grams that end there.
    """

    offsets: np.ndarray
    scripts: np.ndarray
    features: list[np.ndarray]

    @classmethod
    def of(cls, words: pa.Array, script_lookup: np.ndarray) -> "Spelling":
        words = pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
        code_points = np.frombuffer(
            flatten_binary(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        scripts = script_lookup.take(code_points)
        is_letter = scripts != NO_LETTER
        ngram_ends = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        offsets = np.searchsorted(
            ngram_ends, lengths_to_offsets(np.asarray(pc.utf8_length(words)))
        )
        is_letter = is_letter[ngram_ends]
        code_points = code_points[ngram_ends] * is_letter

        features = []
        prefix_hashes = np.zeros_like(code_points)
        for length in range(1, MAX_NGRAM_LENGTH + 1):
            ngram_hashes = (
                prefix_hashes + code_points + (length << 24)
            ) * _HASH_MULTIPLIER
            features.append(ngram_hashes >> 32 - _FEATURE_BITS)
            prefix_hashes = np.roll((ngram_hashes ^ ngram_hashes >> 15) * is_letter, 1)
        return cls(offsets, scripts[ngram_ends], features)

    @property
    def word_of(self) -> np.ndarray:
        return offsets_to_row_indices(self.offsets)

    @property
    def first_scripts(self) -> np.ndarray:
        """The script of each word's first letter."""
        return np.append(self.scripts, NO_LETTER)[self.offsets[:-1]] * (
            np.diff(self.offsets) > 0
        )
