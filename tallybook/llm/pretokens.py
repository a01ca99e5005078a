r"""Vectorized detection of byte-level pre-tokenizer boundaries for a block of texts.

The boundaries match those produced by the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a position is a boundary depends only on the `CONTEXT_BYTES` on either side of it.
"""

from functools import cache

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tallybook.llm.texts import SPACE, TextBlock

CONTEXT_BYTES = 16
LETTER, NUMBER, SYMBOL, BLANK = range(4)
# Suffixes that can follow the apostrophe in an English contraction.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using `tokenizers`, whose Unicode tables may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + chr(code_point))) == 1:
            return char_class
    return BLANK


def _kinds(block: TextBlock) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    byte_classes = block.translated(
        bytes(map(_classify_code_point, range(128))) + bytes(128)
    ).copy()
    non_ascii_indices = np.flatnonzero(block.data >= 0x80)
    encoded = block.data[non_ascii_indices]
    code_points = np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
    distinct, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        list(map(_classify_code_point, distinct.tolist())), np.uint8
    )[inverse]
    byte_classes[non_ascii_indices] = char_classes[np.cumsum(encoded >= 0xC0) - 1]
    return byte_classes


def align_to_char_starts(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Move each position back to the first byte of its UTF-8 character."""
    for _ in range(3):
        positions = positions - ((data[positions] & 0xC0) == 0x80)
    return positions


def find_pretoken_boundaries(
    block: TextBlock, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a boundary mask with one entry per byte and one for the end of the block.

    Pattern matching restarts at each position flagged in `hard_boundaries`.
    """
    data = block.data
    byte_classes = _kinds(block)
    boundaries = hard_boundaries.copy()
    boundaries[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last whitespace character before a word; a plain space becomes the word's prefix.
    is_whitespace = byte_classes == BLANK
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~hard_boundaries[1:-1]
    )
    is_space = data[last_whitespace] == SPACE
    boundaries[last_whitespace[is_space]] = True
    boundaries[last_whitespace[is_space] + 1] = False
    boundaries[align_to_char_starts(data, last_whitespace[~is_space])] = True

    apostrophes = np.flatnonzero((data == ord("'")) & boundaries[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        boundaries[matches + 1] = False
        boundaries[matches + 1 + len(suffix)] = True
    return boundaries
