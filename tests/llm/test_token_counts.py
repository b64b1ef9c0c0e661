"""Check token counts derived from pre-token frequencies against each library's full-text encoding."""

import base64
import random

import pytest
import sentencepiece
import tiktoken
import tokenizers

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_edge_case_df,
    assign_random_ids,
    generate_words,
)
from tonegauge.errors import TonegaugeError
from tonegauge.llm.token_counts import count_tokens
from tonegauge.llm.vocabularies import BYTE_LEVEL_PATTERN, Vocabulary

FRAGMENTS = [
    *(
        "the",
        "The",
        "é",
        "é",
        "中文",
        "😀",
        "42",
        "٤",
        "!",
        "...",
        "'s",
        "'ll",
        "'",
        "▁",
        "Σ",
    ),
    *(" ", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x1c", "\x85", "\x00"),
    *("<|endoftext|>", "<|startoftext|>", "<s>", "࢏", "\U00011de0"),
]


def generate_edge_case_texts(n):
    rng = random.Random(n)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(n)]


def build_reference_encoder(vocabulary):
    if vocabulary.suffix == ".model":
        return sentencepiece.SentencePieceProcessor(
            model_proto=vocabulary.content
        ).encode
    if vocabulary.suffix == ".json":
        tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, vocabulary.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding_kwargs = {
        "pat_str": BYTE_LEVEL_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **encoding_kwargs).encode_ordinary


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "piece_bpe_32k.model",
        "byte_bpe_multi_50k.tiktoken",
    ],
)
def test_pre_token_piece_counts_sum_to_full_text_token_count(name):
    vocabulary = Vocabulary.read(name)
    tokenizer = vocabulary.load()
    encode = build_reference_encoder(vocabulary)
    for text in generate_edge_case_texts(3000):
        assert sum(tokenizer.count_pieces(tokenizer.pre_tokens(text))) == len(
            encode(text)
        ), text


@pytest.mark.parametrize("n_common", [0, 40])
def test_token_counts_are_independent_of_common_pre_token_set(spark, n_common):
    rng = random.Random(1)
    vocabulary = Vocabulary.read("byte_bpe_50k.json")
    long_texts = [" ".join(generate_words(rng, 40_000)), "z" * 30_000]
    docs = assign_random_ids(
        rng,
        [
            *generate_edge_case_texts(200),
            *EDGE_CASE_TEXTS,
            *long_texts,
            *["a hot text"] * 100,
        ],
    )
    encode = build_reference_encoder(vocabulary)
    texts = sorted((doc_id, text or "") for doc_id, text in docs.items())
    expected = [
        (doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts
    ]
    assert (
        collect_sorted_rows(
            count_tokens(create_edge_case_df(spark, docs), vocabulary, n_common)
        )
        == expected
    )


def test_missing_vocabulary_error_includes_filename(tmp_path):
    with pytest.raises(TonegaugeError, match="absent.json"):
        Vocabulary.read("absent.json", str(tmp_path))
