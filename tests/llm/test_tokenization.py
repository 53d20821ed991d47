import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sampletrail.llm import piece_model, tokenization
from sampletrail.llm.documents import read_table
from sampletrail.llm.piece_model import PieceType, PieceModel, Segmenter
from sampletrail.llm.queries import token_round_trip
from sampletrail.llm.tokenization import MODEL_FILE, PieceCodec, decode, encode
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import create_df, get_test_data_dir


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


def reference_bpe_merge(text, scores):
    pieces = list(text)
    while pairs := [
        (-scores[a + b], index)
        for index, (a, b) in enumerate(zip(pieces, pieces[1:]))
        if a + b in scores
    ]:
        index = min(pairs)[1]
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


def test_segmenter_backtracks_when_longest_piece_has_no_compatible_successor():
    segmenter = Segmenter({"bc": 3.0, "ab": 2.0, "abc": 1.0, "cd": 4.0})
    assert segmenter.split("abc") == ["abc"]
    assert segmenter.split("abcd") == ["ab", "cd"]
    assert segmenter.split("") == []


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=1, max_size=4),
        st.integers(-3, 0),
        min_size=1,
        max_size=25,
    ),
    st.text("abcx", max_size=40),
)
def test_backtracking_matches_reference_bpe_with_tied_scores(scores, text):
    assert Segmenter(scores).split(text) == reference_bpe_merge(text, scores)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text(" ▁aeinrt\n.=-"), max_size=4))
def test_encode_matches_sentencepiece_for_arbitrary_text(codec, library, texts):
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
        library.encode(text) for text in texts
    ]


def test_encode_matches_sentencepiece_for_piece_sequences_and_repeated_characters(
    codec, model, library
):
    rng = random.Random(0)
    pieces = list(model.ids(PieceType.NORMAL))
    texts = pieces + ["".join(rng.choices(pieces, k=6)) for _ in range(5000)]
    texts += [
        f"{prefix}{char * count}x"
        for char in " =.a\n"
        for count in range(70)
        for prefix in ("", "y")
    ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(tokenization, "REMEMBERED_STRETCHES", 8)
    monkeypatch.setattr(piece_model, "REMEMBERED_PAIRS", 8)
    codec = PieceCodec(model)
    assert all(
        codec.encode(pa.array([prose(seed)])).to_pylist()
        == [library.encode(prose(seed))]
        for seed in range(5)
    )


def test_decode_matches_sentencepiece_for_random_ids(codec, library):
    rng = random.Random(0)
    special_ids = [
        0,
        1,
        2,
        35,
        259,
        272,
        28705,
        *(3 + byte for byte in "€▁😀".encode()),
    ]
    for _ in range(20_000):
        id_pools = rng.choices(
            [special_ids, range(3, 259), range(32_000)], k=rng.randint(0, 6)
        )
        ids = [rng.choice(pool) for pool in id_pools]
        assert codec.decode(np.array(ids, np.int32)) == library.decode(ids), ids


def test_spark_round_trip_matches_sentencepiece_for_edge_case_texts(
    spark, model, library
):
    texts = (
        *EDGE_CASE_TEXTS,
        "<s></s><unk><0x41>",
        "ab" * 100_000,
        *EDGE_CASE_TEXTS[:6],
    )
    result = collect_by_id(decode(encode(documents(spark, texts), model), model))
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (result[doc_id]["ids"], result[doc_id]["decoded"]) == (
            ids,
            library.decode(ids),
        )


def test_invalid_utf8_is_read_as_replacement_characters(spark, model):
    # The text deliberately contains an invalid UTF-8 byte.
    input_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        decode(encode(input_df, model), model).select("decoded").first().decoded
        == "a\ufffdb"
    )


def test_null_and_out_of_range_ids_decode_as_unknown_pieces(spark, model, library):
    input_df = create_df(
        spark,
        "doc_id long, ids array<int>, decoded int",
        [(0, None, 1), (1, [272, None, -5, 32_000], 1)],
    )
    result = collect_by_id(decode(input_df, model))
    assert [result[0]["decoded"], result[1]["decoded"]] == [
        "",
        library.decode([272, 0, 0, 0]),
    ]


def test_empty_input_returns_no_rows(spark, model):
    assert decode(encode(documents(spark, []), model), model).collect() == []


def test_load_rejects_model_with_text_normalization(tmp_path):
    model_bytes = (Path(os.environ["TOKENIZER_DIR"]) / MODEL_FILE).read_bytes()
    # Build a synthetic model by enabling the remove_extra_whitespaces flag near the end of the file.
    before, _, after = model_bytes.rpartition(b"\x20\x00")
    (tmp_path / "squeezing.model").write_bytes(before + b"\x20\x01" + after)
    with pytest.raises(ValueError, match="unnormalised"):
        PieceModel.load(tmp_path / "squeezing.model")


def test_corpus_round_trip_matches_sentencepiece(spark, library):
    data_dir = get_test_data_dir("sf0.01")
    result = collect_by_id(token_round_trip(spark, data_dir))
    input_rows = collect_by_id(read_table(spark, data_dir, "documents"))
    assert result.keys() == input_rows.keys()
    for doc_id, document in input_rows.items():
        ids = library.encode(document["text"] or "")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        ]
        assert list(result[doc_id].values()) == [doc_id, len(ids), *digests]
