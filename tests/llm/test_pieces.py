"""Tests for tokenizer parity with the SentencePiece library and for lossless round trips."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from patronage.llm import pieces
from patronage.llm.queries import PIECE_MODEL_FILE
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows, make_dataframe

RNG = random.Random(0)
SHORT_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces  ",
    " " * 45 + "x",
    "tab\tand\nline",
    "<s> <0x41>",
]
SHORT_TEXTS += ["日本語 🦜𐍈 ﬁ \0", "a" * 70]
SHORT_TEXTS += [
    "inter internal international internationally",
    generate_text(1, 50, "bb"),
]
SHORT_TEXTS += [
    "".join(RNG.choices("aeinst  .é\n-", k=RNG.randint(1, 30))) for _ in range(300)
]
TEXTS = [*SHORT_TEXTS, generate_text(2, 100_000, "cc"), "thereinto" * 5000]


@pytest.fixture(scope="module")
def model_path():
    return Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)


def test_bpe_model_matches_sentencepiece_ids_and_round_trips(spark, model_path):
    rows = [*enumerate(TEXTS), (3, "a"), (None, "no id")]
    model = pieces.load_model(model_path)
    encoded_df = pieces.encode(
        documents(spark, rows), model, keep=["doc_id", "token_ids"]
    )
    reference = SentencePieceProcessor(model_file=str(model_path))
    expected = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in rows
    ]
    assert_same_rows(
        pieces.decode(encoded_df, model, keep=encoded_df.columns), expected
    )


def test_unigram_model_matches_sentencepiece_path_scores(spark, model_path, tmp_path):
    # The synthetic scores are exactly representable in binary, so their sums can be compared for equality.
    proto = ModelProto.FromString(model_path.read_bytes())
    rng = random.Random(1)
    proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.randint(256, 4096) / 256
    (tmp_path / "unigram.model").write_bytes(proto.SerializeToString())
    reference = SentencePieceProcessor(model_proto=proto.SerializeToString())
    model = pieces.load_model(tmp_path / "unigram.model")
    for row in pieces.encode(documents(spark, enumerate(SHORT_TEXTS)), model).collect():
        text = SHORT_TEXTS[row.doc_id] or ""
        assert reference.decode(row.token_ids) == text
        assert sum(map(reference.get_score, row.token_ids)) == sum(
            map(reference.get_score, reference.encode(text))
        )


def test_word_boundary_marker_decodes_to_space(spark, model_path):
    model = pieces.load_model(model_path)
    assert_same_rows(
        pieces.decode(pieces.encode(documents(spark, [(1, "a▁b")]), model), model),
        [(1, "a b")],
    )


def test_round_trip_check_flags_only_lossy_text(spark, model_path):
    docs_df = documents(spark, enumerate(["a▁b", *SHORT_TEXTS]))
    model = pieces.load_model(model_path)
    expected = [
        (*row, row.doc_id > 0) for row in pieces.encode(docs_df, model).collect()
    ]
    assert_same_rows(pieces.encode_with_round_trip_check(docs_df, model), expected)


def test_decode_handles_null_special_and_invalid_ids(spark, model_path):
    model = pieces.load_model(model_path)
    rows = [
        (1, None),
        (2, []),
        (3, [1, None, -5, model.ids[" the"], 10**6, 2]),
        (4, [model.byte_ids[0xFF]]),
    ]
    decoded_df = pieces.decode(
        make_dataframe(spark, "doc_id long, token_ids array<int>", rows), model
    )
    assert_same_rows(decoded_df, [(1, ""), (2, ""), (3, "the"), (4, "�")])


def test_empty_input_returns_no_rows(spark, model_path):
    model = pieces.load_model(model_path)
    assert pieces.decode(pieces.encode(documents(spark, []), model), model).count() == 0


def test_rejects_model_with_lossy_normalization(model_path, tmp_path):
    proto = ModelProto.FromString(model_path.read_bytes())
    proto.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "lossy.model").write_bytes(proto.SerializeToString())
    with pytest.raises(ValueError, match="normalise"):
        pieces.load_model(tmp_path / "lossy.model")
