import re
from collections import defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from copydesk.llm.corpus import WORD_PATTERN
from copydesk.llm.decontamination import ITEM_WORD_PATTERN
from copydesk.llm.words import ALPHANUMERIC, NON_BLANK, TokenizedTexts, slice_batches

TEXTS_STRATEGY = st.lists(
    st.text("aaaaaAb1\x00é😀  \n\t.,", max_size=60), min_size=1, max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_reference_regexes(texts):
    for alphabet, pattern, normalize in (
        (NON_BLANK, WORD_PATTERN, str),
        (ALPHANUMERIC, ITEM_WORD_PATTERN, str.lower),
    ):
        expected = [re.findall(pattern, normalize(text)) for text in texts]
        tokenized = TokenizedTexts(pa.array(["skipped", *texts])[1:], alphabet)
        assert tokenized.counts.tolist() == list(map(len, expected))
        assert tokenized.strings().to_pylist() == sum(expected, [])


@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    expected = [
        (text_index, tuple(words[start : start + size]))
        for text_index, words in enumerate(
            re.findall(WORD_PATTERN, text) for text in texts
        )
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes, text_indices = TokenizedTexts(pa.array(texts), NON_BLANK).shingles(size)
    assert text_indices.tolist() == [text_index for text_index, _ in expected]
    hashes_by_shingle = defaultdict(set)
    for (_, shingle), shingle_hash in zip(expected, hashes):
        hashes_by_shingle[shingle].add(shingle_hash)
    assert (
        sum(map(len, hashes_by_shingle.values()))
        == len(hashes_by_shingle)
        == len(set(hashes))
    )


@given(TEXTS_STRATEGY)
def test_slices_preserve_rows_and_exceed_byte_limit_by_at_most_one_text(texts):
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], 30)
    ]
    assert sum(slices, []) == texts
    assert all(len("".join(slice_texts[:-1]).encode()) < 30 for slice_texts in slices)
