import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from basketwise.llm.batches import iter_sorted_groups, iter_text_blocks
from basketwise.llm.words import PUNCTUATION_TABLE, WHITESPACE_TABLE, Words
from tests.llm.samples import plain_words, spaced_words

TEXTS_STRATEGY = st.lists(
    st.text("aAbZ09 \t\n\r\x0b\x00\x1f_-.@[`{\x7fÉé\u00a0\U0001f600", max_size=40),
    min_size=1,
)


@given(TEXTS_STRATEGY)
def test_word_splitting_matches_regex_reference(texts):
    for translation_table, reference_split in (
        (WHITESPACE_TABLE, spaced_words),
        (PUNCTUATION_TABLE, plain_words),
    ):
        word_lists = (
            Words.split(pa.array(["before", *texts])[1:], translation_table)
            .as_lists()
            .to_pylist()
        )
        assert [[word.decode() for word in words] for words in word_lists] == [
            reference_split(text) for text in texts
        ]


@given(st.lists(st.text("ab\x00", min_size=1, max_size=20)))
def test_hashes_are_equal_iff_words_are_equal(words):
    hashes = Words.split(pa.array([" ".join(words)])).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_text_blocks_preserve_row_boundaries_and_order():
    texts = ["a" * 5000, "", "b" * 300, "c" * 300, "d" * 300]
    blocks = [
        block["text"].to_pylist()
        for block in iter_text_blocks([pa.record_batch({"text": texts})], 1000)
    ]
    assert sum(blocks, []) == texts and len(blocks) > 2


def test_sorted_groups_can_span_batches():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1, 2], [], [2], [2, 3])
    ]
    assert [group["k"].to_pylist() for group in iter_sorted_groups(batches, "k")] == [
        [1, 1],
        [2, 2, 2],
        [3],
    ]
