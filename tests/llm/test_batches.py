from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hemarisk.llm.batches import (
    IS_WHITESPACE,
    iter_text_slices,
    sliding_windows,
    word_hashes,
)
from tests.llm.support import split_on_whitespace

TEXTS = st.lists(st.text("ab \n\0é", max_size=40), min_size=1, max_size=8)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = word_hashes(pa.array(["skipped", *texts])[1:], IS_WHITESPACE)
    assert np.diff(offsets).tolist() == [
        len(split_on_whitespace(text)) for text in texts
    ]
    all_words = [word for text in texts for word in split_on_whitespace(text)]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@settings(deadline=None)
@given(TEXTS)
def test_slices_contain_each_text_exactly_once(texts):
    slices = list(iter_text_slices(pa.array([None, *texts]), 30))
    assert [text for _, text_slice in slices for text in text_slice.to_pylist()] == [
        "",
        *texts,
    ]


def test_sliding_windows_cover_each_text_without_crossing_boundaries():
    text_offsets = np.cumsum([0, 0, 3, 10, 11, 47])
    starts, sizes, window_offsets = sliding_windows(text_offsets, 10, 3)
    for (begin, end), (lo, hi) in zip(
        pairwise(text_offsets), pairwise(window_offsets), strict=True
    ):
        stops = (starts + sizes)[lo:hi]
        assert (starts[lo], stops[-1]) == (begin, end)
        assert (stops[:-1] - starts[lo + 1 : hi] == 3).all()
