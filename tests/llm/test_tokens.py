from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from basketwise.llm import tokens
from basketwise.llm.queries import PACKING_TOKENIZER, RECORD_TOKENIZER
from basketwise.llm.tokens import Encoder, Vocabulary
from tests.llm.samples import generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r.,'sΣİé9!\x00\x1c\x7f\x85\u00a0\u0301\u1680\u2003\u3000\ufeff\U0001f600"
]
TEXT_FRAGMENTS += ["  ", "The", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, RECORD_TOKENIZER])
def encoder(request):
    return Encoder(Vocabulary.from_file(request.param, end_id=1))


def assert_same_token_ids(encoder, texts):
    dtype = encoder.vocabulary.dtype
    end_id = encoder.vocabulary.end_id
    actual = [
        np.frombuffer(ids, dtype).tolist()
        for ids in encoder.encode(pa.array(texts)).to_pylist()
    ]
    assert actual == [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_wordwise_encoding_matches_full_text_tokenization(encoder, texts):
    assert encoder.vocabulary.wordwise
    assert_same_token_ids(encoder, texts)


def test_trailing_whitespace_encoding_is_independent_of_next_text(encoder):
    assert_same_token_ids(encoder, ["\n\n", "0", "a \n\n", "", "b  ", "c"])


def test_all_fragment_triples_match_full_text_tokenization(encoder):
    assert_same_token_ids(
        encoder, ["".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)]
    )


def test_token_ids_are_correct_after_cache_eviction(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 2000)
    for seed in range(20):
        assert_same_token_ids(encoder, [generate_text(seed, 100)])
    assert len(encoder.known) < 300


def test_unrecognised_tokenizer_falls_back_to_full_text_and_large_ids_use_four_bytes(
    tmp_path,
):
    tokenizer = Tokenizer.from_str(
        Vocabulary.from_file(PACKING_TOKENIZER, end_id=1).definition
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/other.json")
    vocabulary = Vocabulary.from_file("other.json", end_id=70_000, folder=str(tmp_path))
    assert not vocabulary.wordwise and vocabulary.id_bytes == 4
    assert_same_token_ids(Encoder(vocabulary), ["One, two.\nThree", ""])


def test_specials_as_text_prevents_special_token_injection():
    for specials_as_text in (False, True):
        encoder = Encoder(
            Vocabulary.from_file(
                PACKING_TOKENIZER, end_id=1, specials_as_text=specials_as_text
            )
        )
        ids = np.frombuffer(
            encoder.encode(pa.array(["a<|endoftext|>b"]))[0].as_py(), "<u2"
        )
        assert (
            encoder.tokenizer.token_to_id("<|endoftext|>") in ids
        ) != specials_as_text
