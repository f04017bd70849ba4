"""Script (writing system) lookup for letters, based on Unicode blocks."""

import numpy as np

# Inclusive code point ranges of the blocks containing each script's letters.
SCRIPT_RANGES = {
    "Latin": ((0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F),),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x137F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF),),
    "Han": ((0x3400, 0x9FFF), (0x20000, 0x323AF)),
}
SCRIPTS = ("Other", *SCRIPT_RANGES)

_FIRST, _LAST, _SCRIPT = np.array(
    sorted(
        (*block, SCRIPTS.index(name))
        for name, blocks in SCRIPT_RANGES.items()
        for block in blocks
    )
).T


def get_script_indices(code_points: np.ndarray) -> np.ndarray:
    """Return the index into ``SCRIPTS`` for each letter's code point."""
    block_idx = np.searchsorted(_FIRST, code_points, side="right") - 1
    return np.where(
        (block_idx >= 0) & (code_points <= _LAST[block_idx]), _SCRIPT[block_idx], 0
    )
