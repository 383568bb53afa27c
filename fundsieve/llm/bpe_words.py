r"""Pre-tokenization for byte-level BPE: split text into words, whose boundaries merges never cross.

Byte-level tokenizers split with the regex

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

The letter and number classes vary between Unicode versions, and therefore between regex engines. They are expanded
into explicit ranges using the Unicode tables of `tokenizers`, the library that defines the tokenizer file format.
"""

import re
from functools import cache

from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
_SUPPLEMENTARY = r"\U00010000-\U0010ffff"

# The Basic Multilingual Plane (BMP) excluding surrogates, and the supplementary planes allocated to scripts.
_BASIC_PLANE = (range(0xD800), range(0xE000, 0x10000))
_SCRIPT_PLANES = (range(0x10000, 0x40000),)


@cache
def word_pattern() -> re.Pattern[str]:
    """Compile the pre-tokenization regex. Concatenating its matches reproduces the input text."""
    whitespace = _char_class_ranges(r"\s", _BASIC_PLANE)
    letters = _char_class_ranges(r"\p{L}", _BASIC_PLANE)
    non_bmp_letters = _char_class_ranges(r"\p{L}", _SCRIPT_PLANES)
    numbers = _char_class_ranges(r"\p{N}", _BASIC_PLANE)
    non_bmp_numbers = _char_class_ranges(r"\p{N}", _SCRIPT_PLANES)
    alternatives = [
        _CONTRACTIONS,
        _word_pattern(letters, non_bmp_letters),
        _word_pattern(numbers, non_bmp_numbers),
        _word_pattern(
            f"^{whitespace}{letters}{numbers}{_SUPPLEMENTARY}",
            f"^{non_bmp_letters}{non_bmp_numbers}",
        ),
        f"[{whitespace}]+(?![^{whitespace}])",
        f"[{whitespace}]+",
    ]
    return re.compile("|".join(alternatives))


def _word_pattern(bmp_ranges: str, non_bmp_ranges: str) -> str:
    """Build a word regex with a lookahead guard on non-BMP ranges, which `re` scans linearly (the BMP is a bitmap)."""
    return f" ?(?:[{bmp_ranges}]+|(?=[{_SUPPLEMENTARY}])[{non_bmp_ranges}])++"


def _char_class_ranges(character_class: str, spans: tuple[range, ...]) -> str:
    """Return the code points in `spans` that match `character_class`, as ranges for use inside a regex `[...]`."""
    splitter = Split(Regex(f"{character_class}+"), "removed", invert=True)
    runs = (
        run
        for span in spans
        for run, _ in splitter.pre_tokenize_str("".join(map(chr, span)))
    )
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)
