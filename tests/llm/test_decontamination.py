import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from captionmill.llm import alignment
from captionmill.llm.alignment import align
from captionmill.llm.arrays import mix64, lengths_to_offsets
from tests.llm import brute_force

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=12)


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=5))
def test_alignments_match_reference_smith_waterman(pairs):
    align_args = [
        array
        for sequences in zip(*pairs)
        for array in (
            np.concatenate(sequences),
            lengths_to_offsets(list(map(len, sequences))),
        )
    ]
    for (item, passage), (score, start, stop) in zip(pairs, align(*align_args)):
        assert score == brute_force.smith_waterman_score(item, passage)
        assert score == brute_force.smith_waterman_score(item, passage[start:stop])


@given(st.lists(st.tuples(SEQUENCES, SEQUENCES), min_size=1, max_size=20))
def test_alignment_score_never_exceeds_upper_bound(pairs):
    (items, item_offsets), (passages, passage_offsets) = (
        (
            mix64(np.concatenate(sequences).astype(np.uint64)),
            lengths_to_offsets(list(map(len, sequences))),
        )
        for sequences in zip(*pairs)
    )
    upper_bound = alignment.ScoreUpperBound(items, item_offsets)
    indices = np.arange(len(pairs) + 1)
    bounds = upper_bound(
        alignment.hash_word_pairs(passages),
        passage_offsets[:-1],
        passage_offsets[1:],
        indices[:-1],
        indices,
    )
    assert all(bounds >= [brute_force.smith_waterman_score(*pair) for pair in pairs])
