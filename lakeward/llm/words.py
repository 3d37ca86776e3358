"""Texts as codes into a dictionary of their distinct blank-separated words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def word_codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Split each text at every single blank.

    Returns the code of every word, where each text's codes start (one more
    entry than texts), and the distinct words that the codes number. Joining a
    text's words with blanks gives back the text.
    """
    split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    if isinstance(split, pa.ChunkedArray):
        split = split.combine_chunks()
    words = split.flatten().dictionary_encode()
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), out=starts[1:])
    return words.indices.to_numpy(), starts, words.dictionary.to_pylist()


def spread(values: np.ndarray, starts: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay out the value runs of ``codes`` one after another.

    Code c stands for ``values[starts[c]:starts[c + 1]]``. Returns all values,
    and where each code's run starts among them (one more entry than codes).
    """
    lengths = np.diff(starts)[codes]
    at = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(lengths, out=at[1:])
    places = np.repeat(starts[codes] - at[:-1], lengths)
    places += np.arange(at[-1])
    return values[places], at
