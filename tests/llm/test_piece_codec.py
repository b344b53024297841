import hashlib
import random
from cProfile import Profile

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from holdfast.llm.piece_codec import PieceCodec
from holdfast.llm.queries import PIECE_MODEL_FILE, piece_round_trips
from holdfast.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    table,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def codec():
    return PieceCodec.load(resolve_tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(PIECE_MODEL_FILE))
    )


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_encode_matches_sentencepiece_on_all_pieces_and_random_sequences(
    codec, library
):
    rng, pieces = random.Random(0), list(codec.ids)
    edge_cases = [
        *" \t\n\r\x00▁\ufeff\ufffd\u0301😀\U0001fae0=-.ab",
        "<s>",
        "<unk>",
        "<0x41>",
    ]
    texts = pieces + [char * count + "x" for char in " ▁=-a." for count in range(70)]
    for population in (pieces, pieces[:600], edge_cases):
        texts += [
            "".join(rng.choices(population, k=rng.randint(0, 12))) for _ in range(2000)
        ]
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_split_follows_bpe_merges_over_longest_match(codec):
    words = [
        " " + "".join(random.Random(seed).choices("etaoins", k=30))
        for seed in range(100)
    ]
    splits = [codec.split(word) for word in words]
    assert splits == [codec.merged(word) for word in words]
    assert any(first + second[0] in codec.ids for first, second, *_ in splits)


def test_unseen_words_are_tokenized_in_batch(codec, library):
    # Synthetic words, some containing out-of-vocabulary characters.
    rng = random.Random(2)
    words = [
        "".join(rng.choices("etañ語\x01\n\U0001fae0", k=12)) for _ in range(40_000)
    ]
    codec.encode(pa.array([" ".join(words[20_000:])]))
    texts = [
        " ".join(words[:12_000]),
        "",
        "  ".join(words[8000:20_000]) + " ",
        "".join(words[:30]),
    ]
    with Profile() as profile:
        encoded = codec.encode(pa.array(texts))
    assert encoded.to_pylist() == library.encode(texts)
    assert sum(entry.callcount for entry in profile.getstats()) < 20_000


def test_character_without_standalone_piece_uses_byte_fallback():
    vocab = {" ": 300, "a": 301, "aé": 302}
    codec = PieceCodec(
        vocab, dict.fromkeys(vocab, 0.0), tuple(range(256)), (), frozenset()
    )
    assert codec.encode(pa.array(["éaé", ""])).to_pylist() == [
        [300, 0xC3, 0xA9, 302],
        [],
    ]
    assert codec.encode(pa.array([""])).to_pylist() == [[]]


def test_decode_matches_sentencepiece_on_random_ids(codec, library):
    rng = random.Random(1)
    edge_case_ids = [0, 1, 2, *library.encode("\U0001fae0  a")]
    edge_case_ids += [codec.byte_ids[byte] for byte in b" \xc3\xa9\xed"]
    sequences = [rng.choices(edge_case_ids, k=rng.randint(1, 8)) for _ in range(5000)]
    sequences += [rng.choices(range(32_000), k=5) for _ in range(2000)]
    assert codec.decode(
        pa.array(sequences, pa.list_(pa.int32()))
    ).to_pylist() == library.decode(sequences)


def test_corpus_matches_sentencepiece(spark, data, library):
    expected = []
    for doc in table(data, "documents"):
        ids = library.encode(doc["text"])
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(ids_csv),
                sha256_hex(library.decode(ids)),
            )
        )
    assert to_sorted_tuples(piece_round_trips(spark, data)) == to_sorted_tuples(
        expected
    )


def test_edge_case_texts_round_trip(spark, codec, library):
    texts = [*EDGE_CASE_TEXTS, "x", " " * 5000]
    docs_df = make_documents_df(spark, texts, [None, *[1] * (len(texts) - 1)])
    encoded_df = codec.encode_texts(docs_df, docs_df.columns)
    decoded_df = codec.decode_ids(encoded_df, ["text", "ids"])
    expected = [
        (text, library.encode(text or ""), (text or "").replace("▁", " "))
        for text in texts
    ]
    assert to_sorted_tuples(decoded_df) == to_sorted_tuples(expected)


def test_handles_null_ids_and_empty_input(spark, codec, library):
    ids_df = spark.sql("VALUES (1, NULL), (2, array(NULL, 272)) AS t(doc_id, ids)")
    assert to_sorted_tuples(codec.decode_ids(ids_df)) == [
        (1, ""),
        (2, library.decode([272])),
    ]
    assert codec.round_trip(make_documents_df(spark, [])).collect() == []
