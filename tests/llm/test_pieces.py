import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from layerwise.llm.pieces import PieceEncoder, decode_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [
    None, "", " ", "  ", "a", " a  b ", "line\nbreaks\r\n\n x", "tab\tand\x00nul", "<s></s><unk> <0x41>", "▁ already ▁▁x",
    "é é 日本語 ﬁ ① \U0001f600‍\U0001f600", "x" * 5000, " " * 3000 + "y", "tion" * 3000, "same", "same",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_column_functions_equal_the_library(spark, library):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id int, text string")
    ids = encode_pieces(F.col("text"), MODEL, 2)
    for row in docs.select("text", ids.alias("ids"), decode_pieces(ids, MODEL).alias("back")).collect():
        expected = library.encode(row.text or "") + [2]
        assert row.ids == expected
        assert row.back == library.decode(expected) == (row.text or "").replace("▁", " ")
    assert docs.limit(0).select(ids).count() == 0


def test_random_texts_equal_the_library(library):
    with open(MODEL, "rb") as file:
        encoder = PieceEncoder(file.read())
    rng = random.Random(3)
    entries = list(encoder.ids)
    for _ in range(5000):
        text = rng.choice([
            lambda: "".join(rng.choices(entries, k=6)).replace("▁", " "),
            lambda: "".join(rng.choices("aeinst h\n\t=-é①▁ ", k=rng.randint(0, 60))),
            lambda: "".join(rng.choices(["the", "ing", "er", " ", "  ", "on", "ti"], k=30)),
        ])()
        words = encoder.encode(text)
        assert list(memoryview(words).cast("i")) == library.encode(text)
