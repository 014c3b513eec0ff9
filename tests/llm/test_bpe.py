import base64
import hashlib
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ringback.llm import queries
from ringback.llm.bpe import (
    Codec,
    Transducer,
    Utf8StreamDecoder,
    decode_tokens,
    encode_texts,
)
from ringback.llm.word_cache import SPLIT_PATTERN, WordCache
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, read_rows

RANKS_PATH = queries.tokenizer_file(queries.RANKS_FILE)
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(bytes.split, Path(RANKS_PATH).read_bytes().splitlines())
}
CODEC = Codec(RANKS)
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x0b\x1c\x85   　'stlldav1²=.,é©—あ", max_size=12
)
hypothesis_settings = settings(
    max_examples=1000, deadline=None, derandomize=True, database=None
)


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


reference_encode = make_reference_encoder(RANKS)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def test_sample_documents_match_tiktoken(spark, sample_tables):
    def build_expected_row(doc_id, text, **_):
        ids = reference_encode(text)
        payloads = pack_token_ids(ids), text.encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = [
        build_expected_row(**row) for row in read_rows(sample_tables, "documents")
    ]
    assert_same_rows(rows_of(queries.token_round_trips(spark, sample_tables)), expected)


def test_round_trips_edge_case_texts_with_column_name_collisions(frame):
    texts = [*EDGE_CASE_TEXTS * 2, "漢" * 9000, "a" * 30_001, prose(1, 100_000, "cc")]
    docs_df = frame(
        [(text, 1, 2) for text in texts], "text string, n_tokens int, decoded int"
    )
    result_df = decode_tokens(encode_texts(docs_df, RANKS_PATH), RANKS_PATH)
    assert_same_rows(
        rows_of(result_df.select("token_ids", "n_tokens", "decoded")),
        [
            (pack_token_ids(ids := reference_encode(text or "")), len(ids), text or "")
            for text in texts
        ],
    )


def test_decode_handles_null_and_invalid_token_ids(frame):
    packed_ids = [
        None,
        pack_token_ids([64, 10**9, 65]),
        pack_token_ids([64]) + b"\x01",
        pack_token_ids([RANKS[b"\xe6"]]),
    ]
    decoded_df = decode_tokens(
        frame(enumerate(packed_ids), "id int, token_ids binary"), RANKS_PATH
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        "",
        "a�b",
        "a�",
        "�",
    ]


@hypothesis_settings
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=4))
def test_pretokenization_preserves_token_ids(texts):
    ids, offsets = CODEC.encoder.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(reference_encode, texts)
    )


def test_all_bmp_characters_match_tiktoken():
    text = "".join(
        f"{chr(code_point)}'s "
        for code_point in (*range(0xD800), *range(0xE000, 0x10000))
    )
    assert CODEC.encoder.encode(pa.array([text]))[0].tolist() == reference_encode(text)


@pytest.mark.parametrize("seed", range(10))
def test_transducer_merges_by_rank_with_random_vocabulary(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(word) for length in (2, 3, 4) for word in product(b"ab", repeat=length)
    ]
    tokens = [
        *(bytes([byte]) for byte in range(256)),
        *rng.sample(multibyte_tokens, 16),
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    transducer = Transducer(ranks, max_moves=400)
    tiktoken_encode = make_reference_encoder(ranks)
    for length in range(1, 40):
        word = "".join(rng.choices("ab", k=length))
        assert transducer.encode(word.encode()) == tiktoken_encode(word)


@pytest.mark.parametrize("unit", [b"a", b"-", b"0", b"thequickbrown", "Ã‚".encode()])
def test_lookahead_is_bounded_for_long_words(unit):
    transducer = Transducer(RANKS)
    state = b""
    states = set()
    for byte in unit * 5000:
        _, state = transducer.move(state + bytes([byte]))
        states.add(state)
    assert max(map(len, states)) <= 2 * max(map(len, RANKS))


def test_cache_overflow_preserves_token_ids():
    cache = WordCache(lambda words: list(map(reference_encode, words)), max_bytes=2000)
    for seed, num_words in enumerate([40, 40, 40, 500, 40]):
        text = prose(seed, num_words)
        assert cache.encode(pa.array([text]))[0].tolist() == reference_encode(text)


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from(b"a\x80\x9f\xbf\xc3\xe0\xe2\xed\xf0\xff"), max_size=5)
    )
)
def test_streaming_decode_matches_one_shot_decode(chunks):
    decoder = Utf8StreamDecoder()
    chunks = list(map(bytes, chunks))
    decoded = "".join(map(decoder.feed, chunks)) + decoder.close()
    assert decoded == b"".join(chunks).decode(errors="replace")


def test_decode_stream_emits_character_on_final_byte():
    token_chunks = [np.array([RANKS[bytes([byte])]]) for byte in "aé😀".encode()]
    assert list(CODEC.decode_stream(token_chunks)) == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "😀",
        "",
    ]
