"""Tests for tokenization and word hashing, checked against Python's ``bytes.split`` and equality."""

from hypothesis import given, settings
from hypothesis import strategies as st

from tunemart.llm.words import TokenizedTexts

BYTE_FRAGMENTS = st.sampled_from(
    [b" ", b"\t", b"\r", b"\x0e", b"\0", b"a", b"b", b"\xff", b"aaaaaaaa"]
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(BYTE_FRAGMENTS, max_size=30).map(b"".join), max_size=5))
def test_tokens_match_bytes_split_and_map_one_to_one_to_hashes(texts):
    tokenized = TokenizedTexts.of(texts)
    expected = b" ".join(texts).split()
    assert tokenized.to_arrow().to_pylist() == expected
    assert tokenized.counts.tolist() == [len(text.split()) for text in texts]
    hashes = tokenized.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(hashes)) == len(set(expected))


def test_word_hash_depends_on_every_byte():
    variants = [
        b"a" * i + b"b" + b"a" * (size - i) for size in range(40) for i in range(size)
    ]
    assert len(set(TokenizedTexts.of(variants).hashes())) == len(variants)
