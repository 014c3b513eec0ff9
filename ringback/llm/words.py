"""Word tokenization that lowercases ASCII letters and splits on ASCII whitespace."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: flat ``indices`` into ``distinct`` words, ``lengths`` per text."""

    distinct: pa.Array
    indices: np.ndarray
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts into words. The dictionary may include an unused empty string."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    indices = encoded.indices.to_numpy()
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    empty_positions = np.flatnonzero(indices == encoded.dictionary.index("").as_py())
    lengths = np.diff(offsets - np.searchsorted(empty_positions, offsets))
    return TokenizedTexts(
        encoded.dictionary, np.delete(indices, empty_positions), lengths
    )
