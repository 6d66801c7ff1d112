"""Tests for SentencePiece encoding and decoding against the sentencepiece library."""

import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from modelkeel.errors import InvalidInputError
from modelkeel.llm.backtracking import BacktrackingTokenizer
from modelkeel.llm.piece_model import read_piece_model
from modelkeel.llm.pieces import decode_pieces, encode_pieces
from modelkeel.llm.queries import piece_digests
from tests.llm.support import tokenizer_file
from tests.support import assert_rows, data_folder, run_sql

MODEL_FILE = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model():
    return read_piece_model(MODEL_FILE)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL_FILE)


def reference_bpe_merge(text, scores):
    """Merge the highest-scoring adjacent pair (leftmost on ties) until no pair is in the vocabulary."""
    tokens = list(text)
    while candidates := [
        n for n in range(len(tokens) - 1) if tokens[n] + tokens[n + 1] in scores
    ]:
        index = max(candidates, key=lambda n: scores[tokens[n] + tokens[n + 1]])
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return tokens


def write_model_with_overrides(directory, overrides):
    """Write a copy of the model with appended settings that override the originals; return its path."""
    path = directory / "altered.model"
    path.write_bytes(Path(MODEL_FILE).read_bytes() + bytes(overrides))
    return str(path)


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=40),
)
def test_backtracking_matches_reference_bpe_including_tied_scores(scores, text):
    assert BacktrackingTokenizer(scores).cut(text) == reference_bpe_merge(text, scores)


def test_encode_and_decode_match_sentencepiece(corpus, odd_corpus, model, library):
    rng = random.Random(0)
    fragments = [
        *model.ids,
        *[" ", "  ", "▁", "\n", "\r\n", "\0", "<s>", "🦜", "é"] * 999,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)]
    texts += [char * count + "x" for char in " =-.a" for count in range(70)]
    texts += [
        "".join(map(chr, range(start, start + 999))) for start in range(0, 50_000, 999)
    ]
    docs = corpus(texts).unionByName(odd_corpus)
    rows = decode_pieces(encode_pieces(docs, model, True, True), model).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.token_ids == library.encode(
            row.text or "", add_bos=True, add_eos=True
        )
        assert row.decoded == library.decode(row.token_ids)


@pytest.mark.parametrize(
    ("begin", "end"), [(False, False), (True, False), (False, True)]
)
def test_bos_and_eos_tokens_are_optional(corpus, model, library, begin, end):
    docs = corpus(["", "one", None, None, "two words", ""]).coalesce(1)
    for row in encode_pieces(
        docs, model, begin, end, as_bytes=True, round_trip=True
    ).collect():
        expected = library.encode(row.text or "", add_bos=begin, add_eos=end)
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected
        assert row.decoded == (row.text or "")
    encoded_null = encode_pieces(corpus([None]), model, begin, end)
    assert decode_pieces(encoded_null, model).first().decoded == ""


def test_decoding_noncanonical_id_sequences_matches_sentencepiece(
    frame, model, library
):
    rng = random.Random(1)
    byte_token_ids = [model.byte_ids[value] for value in "é€🦜 ▁".encode()]
    id_pool = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        model.ids[" a"],
        *byte_token_ids,
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(5000)]
    sequences += [rng.choices(model.byte_ids, k=20) for _ in range(1000)]
    for row in decode_pieces(
        frame("token_ids array<long>", sequences), model
    ).collect():
        assert row.decoded == (library.decode(row.token_ids) or "")


def test_decode_handles_null_and_out_of_range_ids(frame, model):
    sequences = [None, [None, model.ids["a"]], [-5, 32_000, 2**40]]
    decoded = decode_pieces(frame("token_ids array<long>", sequences), model)
    assert_rows(decoded.select("decoded"), [("",), ("�a",), ("�" * 3,)])


def test_supports_model_without_dummy_prefix(corpus, tmp_path):
    path = write_model_with_overrides(tmp_path, [0x1A, 2, 0x18, 0])
    model = read_piece_model(path)
    library = SentencePieceProcessor(model_file=path)
    for row in decode_pieces(
        encode_pieces(corpus(["a b", " a b"]), model), model
    ).collect():
        assert (row.token_ids, row.decoded) == (library.encode(row.text), row.text)


@pytest.mark.parametrize(
    ("rules", "adds_space", "squeezes", "has_bytes", "reserved"),
    [
        ("nmt_nfkc", True, True, False, []),
        (
            "nmt_nfkc_cf",
            False,
            True,
            True,
            ["[INST]", "[INST]\n", "A▁B", "ＡＡ", "▁▁x"],
        ),
        ("nfkc", True, False, False, ["<turn>", "\u0301\u0301", "\n\n"]),
        (None, True, True, True, ["[INST]"]),
    ],
)
def test_normalization_whitespace_user_defined_pieces_and_unknown_ids_match_sentencepiece(
    corpus, frame, tmp_path, rules, adds_space, squeezes, has_bytes, reserved
):
    model_proto = Path(MODEL_FILE).read_bytes()
    if not has_bytes:
        # Convert the byte pieces to control pieces and disable byte fallback.
        model_proto = re.sub(rb"(?s)(<0x..>\x15....\x18)\x06", b"\\1\x03", model_proto)
        model_proto += bytes([0x12, 3, 0x98, 0x02, 0])
    for piece in map(str.encode, reserved):
        model_proto += bytes([0x0A, len(piece) + 4, 0x0A, len(piece), *piece, 0x18, 4])
    if rules:
        model_proto += SentencePieceNormalizer(rule_name=rules).serialized_model_proto()
    path = tmp_path / "altered.model"
    path.write_bytes(
        model_proto + bytes([0x1A, 6, 0x18, adds_space, 0x20, squeezes, 0x28, 1])
    )
    model = read_piece_model(path)
    library = SentencePieceProcessor(model_file=str(path))

    rng = random.Random(2)
    fragments = [
        *"   ▁\n\t\0\1\u3000\u200beABxＡ\u0301\u0323\u1100\u1161\u11a8ﬁ㍿¨ﷺİ🦜",
        "The",
        *reserved,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(5000)]
    texts += [
        "".join(map(chr, range(start, start + 999))) for start in range(0, 50_000, 999)
    ]
    for docs in corpus(texts), corpus([None, ""]):
        for row in encode_pieces(docs, model, True, True, round_trip=True).collect():
            assert row.token_ids == library.encode(
                row.text or "", add_bos=True, add_eos=True
            )
            assert row.decoded == library.decode(row.token_ids)
    id_pool = [
        0,
        1,
        model.ids[" "],
        model.ids["  "],
        model.ids[" a"],
        len(model.surfaces) - 1,
    ]
    sequences = [rng.choices(id_pool, k=rng.randint(1, 5)) for _ in range(1000)]
    for row in decode_pieces(
        frame("token_ids array<long>", sequences), model
    ).collect():
        assert row.decoded == library.decode(row.token_ids)


def test_rejects_unsupported_model_types(tmp_path):
    with pytest.raises(InvalidInputError, match="not of the merge type"):
        read_piece_model(write_model_with_overrides(tmp_path, [0x12, 2, 0x18, 1]))
    with pytest.raises(InvalidInputError, match="not a SentencePiece"):
        read_piece_model(tokenizer_file())


def test_query_matches_sentencepiece_digests_and_encodes_once(spark, library):
    def compute_digests(doc_id, text):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    tables = data_folder("sf0.01")
    result = piece_digests(spark, tables)
    documents = run_sql("SELECT doc_id, text FROM documents", tables)
    assert_rows(result, [compute_digests(**row) for row in documents])
    assert result._jdf.queryExecution().sparkPlan().toString().count("[encode(") == 1
