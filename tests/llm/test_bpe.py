"""Test the BPE transducer against tiktoken, and streaming decoding against Python's UTF-8 codec."""

from __future__ import annotations

import os
from pathlib import Path
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from citytraits.llm.bpe import Tokenizer, load_ranks
from citytraits.llm.pieces import SPLIT_PATTERN, make_splitter
from citytraits.llm.queries import VOCABULARY_FILE
from citytraits.llm.transducer import Transducer
from citytraits.llm.utf8 import StreamDecoder, Utf8StateMachine
from tests.llm.corpus import make_documents, select_columns, collect_records

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
WHOLE_TEXT_PATTERN = r"(?s).+"


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return load_ranks(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)


def build_tiktoken_encoding(ranks: dict[bytes, int], pattern: str) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def encode_text(transducer: Transducer, text: str) -> list[int]:
    return transducer.encode([text])[0].tolist()


def test_encoding_matches_tiktoken_and_round_trips(spark, ranks):
    rng = Random(10)
    fragments = [*"ab Z09'\n\t\r.,!é€😀中ก²\x00\x1c\x85\xa0\u2028\u0301"]
    fragments += [
        "'s",
        "'ll",
        "  ",
        " the",
        "tion",
        "<|endoftext|>",
        "\u0558",
        "\U00011de0",
        "\U000323b0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(200)]
    texts += [
        None,
        "",
        "",
        " " * 3000,
        "a" * 20_000,
        "long text " * 100_000,
        "".join(map(chr, range(1, 0x500))),
    ]
    tokenizer = Tokenizer(spark, ranks)
    reference = build_tiktoken_encoding(ranks, SPLIT_PATTERN)
    encoded_df = make_documents(spark, [(None, text) for text in texts]).withColumn(
        "ids", tokenizer.encode(F.col("text"))
    )
    records = collect_records(
        encoded_df.withColumn("decoded", tokenizer.decode(F.col("ids")))
    )
    assert len(records) == len(texts)
    for row in records:
        assert row["ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "")
    assert collect_records(encoded_df.limit(0)) == []


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken(character_class):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    expected = bytes(
        build_tiktoken_encoding(BYTE_RANKS, character_class).encode_ordinary(characters)
    ).decode()
    assert not set(make_splitter(character_class)(characters)) ^ set(expected)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=2, max_size=4), unique=True, max_size=20),
    st.text("abc", max_size=30),
)
def test_arbitrary_ranks_match_tiktoken_even_with_unreachable_tokens(tokens, text):
    custom_ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    transducer = Transducer(custom_ranks, max_states=7)
    reference = build_tiktoken_encoding(custom_ranks, WHOLE_TEXT_PATTERN)
    for piece in (text, text[::-1], text):
        assert encode_text(transducer, piece) == reference.encode_ordinary(piece)


def test_lookahead_is_bounded_by_max_token_length(ranks):
    transducer = Transducer(ranks)
    text = (
        "".join(
            Random(11).choices(["the", "in", "tion", "a", "é", "ing", "国"], k=5000)
        )
        + "a" * 5000
    )
    assert encode_text(transducer, text) == build_tiktoken_encoding(
        ranks, WHOLE_TEXT_PATTERN
    ).encode_ordinary(text)
    assert transducer.lookahead() <= max(map(len, ranks))


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf4\xf5"
            ),
            max_size=4,
        )
    )
)
def test_utf8_state_machine_replaces_invalid_bytes_like_python_codec(chunks):
    state_machine = Utf8StateMachine()
    output_chunks = [
        *(state_machine.feed(bytes(chunk)) for chunk in chunks),
        state_machine.finish(),
    ]
    assert "".join(chunk.decode() for chunk in output_chunks) == bytes(
        sum(chunks, [])
    ).decode(errors="replace")


def test_stream_decoding_is_independent_of_chunk_size(ranks):
    rng = Random(12)
    decoder = StreamDecoder(ranks)
    reference = build_tiktoken_encoding(ranks, SPLIT_PATTERN)
    token_ids = reference.encode_ordinary("𝄞 😀 né 中文")
    token_ids += [rng.randrange(rng.choice([256, 50_000])) for _ in range(3000)]
    for chunk_size in (1, 2, 7, len(token_ids)):
        decoded_chunks = [
            decoder.feed(token_ids[start : start + chunk_size]).decode()
            for start in range(0, len(token_ids), chunk_size)
        ]
        assert "".join(decoded_chunks) + decoder.finish().decode() == reference.decode(
            token_ids
        )


def test_decode_handles_nulls_unknown_ids_and_incomplete_utf8(spark):
    rows = [
        (1, None),
        (2, []),
        (3, [97, 999, -1, None]),
        (4, [0xC3]),
        (5, [0xA9]),
        (6, [0xC3, 0xA9]),
    ]
    token_ids_df = make_documents(spark, rows, "doc_id long, ids array<int>").coalesce(
        1
    )
    decoded_records = collect_records(
        token_ids_df.withColumn(
            "text", Tokenizer(spark, BYTE_RANKS).decode(F.col("ids"))
        )
    )
    expected_texts = ["", "", "a" + "�" * 3, "�", "�", "é"]
    assert select_columns(decoded_records, "doc_id", "text") == list(
        enumerate(expected_texts, 1)
    )


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        Tokenizer(spark, {b"a": 0})
