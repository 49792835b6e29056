import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.builders import frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_texts
from touchline.llm import queries
from touchline.llm.piece_model import PieceModel
from touchline.llm.sentence_pieces import PieceEncoder, decode_ids, encode_documents


@pytest.fixture(scope="module")
def path():
    return queries.tokenizer_file(queries.PIECE_MODEL)


def field(field_number, content):
    """Encode a length-delimited protobuf field. Appending it to a model overrides or extends existing fields."""
    size = len(content)
    prefix = [field_number << 3 | 2]
    while size > 127:
        size, low_bits = divmod(size, 128)
        prefix.append(128 + low_bits)
    return bytes([*prefix, size]) + content


def variant(name):
    normalizer_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf"
    ).serialized_normalizer_spec()
    return {
        "as it is": b"",
        "character map": field(3, normalizer_spec + b"\x18\x01\x20\x00\x28\x01"),
        "fewer spaces": field(3, normalizer_spec + b"\x18\x01\x20\x01\x28\x01"),
        "no added space": field(3, b"\x18\x00"),
        "space as suffix": field(2, b"\xc0\x01\x01"),
        "user symbol": field(3, normalizer_spec + b"\x28\x01")
        + field(1, field(1, "ｆｕ".encode()) + b"\x18\x04"),
        "unigram": field(2, b"\x18\x01"),
    }[name]


def test_query_matches_sentencepiece(spark, sample, path):
    processor = SentencePieceProcessor(model_file=path)
    texts = read_texts(sample)
    rows = queries.sentencepiece_encoding(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = processor.encode(texts[row.doc_id])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), processor.decode(ids))
        )
        assert row[1:] == (len(ids), *digests, len(texts[row.doc_id].encode()))


@pytest.mark.parametrize(
    "name",
    [
        "as it is",
        "character map",
        "fewer spaces",
        "no added space",
        "space as suffix",
        "user symbol",
        "unigram",
    ],
)
def test_ids_and_offsets_match_sentencepiece_across_model_variants(
    path, tmp_path, name
):
    (tmp_path / "model").write_bytes(Path(path).read_bytes() + variant(name))
    model = PieceModel.read(str(tmp_path / "model"))
    rng = random.Random(1)
    characters = "".join(EDGE_CASE_TEXTS[1:])
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(characters, k=rng.randint(1, 30))) for _ in range(500)),
    ]
    ids, offsets = (
        arrays.to_pylist() for arrays in PieceEncoder(model).encode(pa.array(texts))
    )
    for text, token_ids, byte_offsets in zip(texts, ids, offsets):
        expected = model.processor.encode_as_offset_mapping(text)
        char_offsets = [len(text.encode()[:offset].decode()) for offset in byte_offsets]
        assert (token_ids, list(pairwise(char_offsets))) == (
            expected["ids"],
            expected["offsets"],
        ), repr(text)


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_text(1, 100_000))] * 2,
        (1, "a" * 50_000),
    ]
    encoded_df = encode_documents(documents(rows), path)
    actual = encoded_df.select(
        "doc_id", "ids", decode_ids(spark, F.col("ids"), path)
    ).collect()
    expected = [(doc_id, processor.encode(text or "")) for doc_id, text in rows]
    assert actual == [(doc_id, ids, processor.decode(ids)) for doc_id, ids in expected]


def test_empty_input_and_null_ids(spark, path):
    assert encode_documents(documents([]), path).collect() == []
    null_ids_df = frame([{"ids": None}, {"ids": [None]}], "ids array<int>")
    assert null_ids_df.select(decode_ids(spark, F.col("ids"), path)).collect() == [
        ("",),
        ("",),
    ]
