import json
import os
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from tokenizers import Tokenizer

from stockwright.llm import queries
from stockwright.llm.bpe import Vocabulary, decode_tokens, encode_texts, load_vocabulary
from stockwright.llm.bpe.operators import encode_all
from stockwright.llm.bpe.pieces import merge_pieces
from stockwright.llm.bpe.transducers import Decoder, Encoder
from stockwright.llm.bpe.vocabulary import compute_required_lookahead
from tests.llm import brute_force
from tests.llm.texts import generate_text
from tests.rows import collect_by_key, values

VOCABULARY_PATH = Path(os.environ["TOKENIZER_DIR"]) / queries.VOCABULARY_FILE
FRAGMENTS = [
    *(
        "'",
        "s",
        "t",
        "re",
        "ll",
        "l",
        "S",
        "the",
        "é",
        "漢",
        "😀",
        "1",
        "²",
        "!",
        "-",
        "=",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "\0",
        "<|endoftext|>",
        "<|endof",
        "text|>",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(VOCABULARY_PATH)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(VOCABULARY_PATH))


def assert_same_encoding(texts, vocabulary, tokenizer, chunk_size):
    ids, offsets = encode_all(texts, vocabulary, chunk_size)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts, library):
    def compute_expected(text):
        ids = library.encode(text, add_special_tokens=False).ids
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            brute_force.digest(text),
        )

    result = queries.token_round_trip(spark, sample_dir)
    assert collect_by_key(result, *result.columns) == {
        doc_id: compute_expected(t) for doc_id, t in sample_texts.items()
    }


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(
    some.lists(
        some.lists(some.sampled_from(FRAGMENTS), max_size=40).map("".join), min_size=1
    ),
    some.sampled_from([1, 3, 17, 1000]),
)
def test_edge_case_texts_match_reference_for_any_chunk_size(
    vocabulary, library, texts, chunk_size
):
    assert_same_encoding(texts, vocabulary, library, chunk_size)


def test_character_classes_match_reference_tokenizer(vocabulary, library):
    chars = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{char}'s {char}1" for char in chars[offset::64])
        for offset in range(64)
    ]
    assert_same_encoding(texts, vocabulary, library, 1 << 20)


@pytest.mark.parametrize(
    "alphabet", ["a", "ethns", "01", "-=", "'!", " ", " \n", "漢字é", "ÃÂ"]
)
def test_long_piece_streams_in_constant_memory(vocabulary, library, alphabet):
    text = "".join(Random(1).choices(alphabet, k=6000)) + "s end"
    encoder, ids = Encoder(vocabulary, 1), []
    for start in range(0, len(text), 97):
        ids += encoder.feed([0], [text[start : start + 97]], [start + 97 >= len(text)])[
            0
        ].tolist()
        assert len(encoder.pending[0].encode()) < 2 * vocabulary.lookahead
    assert ids == library.encode(text).ids


@pytest.mark.parametrize("seed", range(12))
def test_appending_input_does_not_change_tokens_before_lookahead_window(seed):
    rng = Random(seed)
    tokens = [b"\0", b"\1"]
    merges = []
    while len(merges) < 4:
        left, right = rng.choices(range(len(tokens)), k=2)
        if (
            tokens[left] + tokens[right] not in tokens
            and len(tokens[left] + tokens[right]) < 5
        ):
            merges.append((left, right, len(tokens)))
            tokens.append(tokens[left] + tokens[right])
    lookahead = compute_required_lookahead(merges, [0, 1])
    vocab = Vocabulary(pa.array(tokens), np.arange(2), np.array(merges), {}, lookahead)
    words = [
        bytes(word) for size in range(1, 13) for word in product((0, 1), repeat=size)
    ]
    token_ends = np.cumsum(
        vocab.lengths[merge_pieces(pa.array(words, pa.large_binary()), vocab)]
    )
    is_token_end = np.bincount(token_ends - 1).astype(np.uint8).tobytes()
    word_spans = pairwise(np.cumsum([0, *map(len, words)]))
    boundaries = {
        word: is_token_end[start:stop] for word, (start, stop) in zip(words, word_spans)
    }
    for word in words:
        for prefix_len in range(lookahead + 1, len(word)):
            assert boundaries[word].startswith(
                boundaries[word[:prefix_len]][: prefix_len - lookahead].rstrip(b"\0")
            )


def test_incremental_decoding_of_invalid_utf8_matches_reference(vocabulary, library):
    rng, decoder = Random(2), Decoder(vocabulary)
    for _ in range(200):
        ids = rng.choices([*range(94, 256), 50256, 60000, 262], k=12)
        parts = [decoder.feed(np.array([token_id])) for token_id in ids]
        parts.append(decoder.feed(np.array([], int), ended=True))
        assert "".join(parts) == library.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_handles_edge_case_rows(documents, vocabulary, library, packed):
    texts = [None, "", "same", "same", generate_text(Random(1), 300_000)]
    edge_case_df = documents(
        texts, doc_id=[None, 1, 2, 2, 3], ids=["x"] * 5, decoded=[0] * 5
    )
    result = decode_tokens(encode_texts(edge_case_df, vocabulary, packed), vocabulary)
    expected = [(len(library.encode(text or "").ids), text or "") for text in texts]
    assert values(result, "n_tokens", "decoded") == expected
    empty_df = encode_texts(documents([]), vocabulary, packed)
    assert decode_tokens(empty_df, vocabulary).collect() == []


def test_null_and_unknown_ids_are_skipped(documents, vocabulary):
    df = documents(["", ""], ids=[None, [None, 262, -1, 99_999]])
    assert values(decode_tokens(df, vocabulary), "decoded") == ["", " the"]


def test_rejects_unsupported_tokenizers(tmp_path):
    config = json.loads(VOCABULARY_PATH.read_text())
    config["normalizer"] = {"type": "Lowercase"}
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="plain byte-level"):
        load_vocabulary(tmp_path / "other.json")
    with pytest.raises(ValueError, match="out of order"):
        compute_required_lookahead([(2, 0, 3), (0, 1, 2)], [0, 1])
