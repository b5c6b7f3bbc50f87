import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from layerwise.config import run_folder
from layerwise.llm import rans, token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 300_000])
def test_blocks_round_trip(n):
    tokens = np.minimum(np.random.default_rng(n).zipf(1.3, n), 50_000).astype(np.uint32)
    table = rans.FrequencyTable.from_counts(np.bincount(tokens, minlength=50_001))
    block = rans.encode_block(tokens, table)
    assert np.array_equal(rans.decode_block(block, table), tokens)
    stretch = rans.CHECKPOINT_STEPS * rans.LANES
    assert np.array_equal(rans.decode_block(block, table, 1, 2), tokens[stretch : 2 * stretch])


def test_damaged_block_is_refused():
    tokens = np.arange(5000) % 7
    table = rans.FrequencyTable.from_counts(np.bincount(tokens))
    block = bytearray(rans.encode_block(tokens, table))
    block[-1] ^= 1
    with pytest.raises(ValueError):
        rans.decode_block(bytes(block), table)


def test_piecewise_encoding_equals_the_tokenizer():
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = token_files.TextEncoder(file.read())
    assert encoder.by_piece
    tokenizer = Tokenizer.from_file(TOKENIZER)
    rng = random.Random(5)
    # Made-up scraps that mix words with every kind of white space.
    scraps = ["a", "word", " ", " ", "  ", "\n", "\n\n", "\t", "\r\n", "'s", "é", "\xa0", "\x1c", "\x85", "12", "...", "<|endoftext|>", "中文", "😀", "\x00"]
    texts = ["".join(rng.choices(scraps, k=rng.randint(0, 9))) for _ in range(5000)]
    got = [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)]
    assert got == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_hold_every_document_in_order(spark):
    texts = {5: "Hello  world.\n", 2: None, 9: "", 3: "long " * 70_000, 11: "Ünï cödé 😀"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, ids int").repartition(3)
    folder = run_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder, TOKENIZER, 2)
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id in sorted(texts):
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        expected.append((doc_id, start, zlib.crc32(ids)))
        start += len(ids) // 4
    rows = token_files.read_token_files(spark, folder).collect()
    assert sorted((r.doc_id, r.start, zlib.crc32(r.ids)) for r in rows) == expected


def test_empty_table_and_repeated_ids(spark):
    folder = run_folder(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, TOKENIZER, 2)
    assert token_files.read_token_files(spark, folder).count() == 0
    folder = run_folder(spark, "test-tokens")
    token_files.write_token_files(spark.createDataFrame([(1, "b"), (1, "a"), (1, "a")], "doc_id long, text string"), folder, TOKENIZER, 2)
    assert [r.start for r in token_files.read_token_files(spark, folder).orderBy("start").collect()] == [0, 2, 4]
