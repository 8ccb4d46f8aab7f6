"""Token files and token counts against the tokenizer libraries, on made-up texts."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from starmart.llm.token_counts import PieceCounter, read_pieces
from starmart.llm.token_files import Encoder, TokenFile, read_checksums, write_token_files

TEXTS = [
    "", " ", "a", "  two  spaces ", "tab\t and\n new \n\n line", "it's  don't 'll", "Ünï çödé 漢字 😀😀 x", "nbsp\u00a0 x\u2003 y",
    "\x1c odd \x85 marks", "word " * 3000, "<|endoftext|> in text", "<s> </s> <unk> <0x41>", "▁ ▁▁a", "long" * 500, "1 2 33 ,. ,",
]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_by_word_equals_whole_texts(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as source:
        encoder = Encoder(source.read(), "<u2")
    plain = Tokenizer.from_file(path)
    assert encoder.by_word
    for _ in range(2):
        assert [np.frombuffer(x, "<u2").tolist() for x in encoder(TEXTS)] == [plain.encode(t, add_special_tokens=False).ids for t in TEXTS]


def test_files_hold_every_document_in_order(spark, folder, scratch):
    path = os.path.join(folder, "byte_bpe_50k.json")
    rows = [(i * 3, t, i) for i, t in enumerate(TEXTS)] + [(None, None, 0), (6, "again", 1), (6, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, at int").repartition(5)
    index = write_token_files(docs, f"file://{scratch}/tokens", path, end_id=2, length=16, batch=4)
    plain, start, want = Tokenizer.from_file(path), 0, []
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = read_checksums(index).collect()
    assert sorted((tuple(r)[:4] for r in got), key=lambda r: r[1]) == want
    one = TokenFile(got[0]["file"])
    assert one.file.schema.field("input_ids").type.list_size == one.file.schema.field("mask").type.list_size == 16
    assert read_checksums(write_token_files(docs.limit(0), f"{scratch}/none", path, end_id=2)).count() == 0


@pytest.mark.parametrize("bytes_known", [True, False])
def test_counts_equal_the_tokenizer(folder, bytes_known):
    pieces = read_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    if not bytes_known:
        pieces = [p for p in pieces if p[0] != "<0x41>"]
    plain = Tokenizer(models.Unigram(pieces, 0, bytes_known))
    plain.pre_tokenizer = pre_tokenizers.Metaspace()
    counter = PieceCounter(pieces)
    assert [counter.count(t) for t in TEXTS] == [len(plain.encode(t, add_special_tokens=False).ids) for t in TEXTS]
    assert counter.count(None) == 0


def test_ties_are_broken_like_the_tokenizer():
    pieces = [("<unk>", 0.0), ("▁", -1.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -2.0), ("bab", -3.0), ("ba", -2.0)]
    plain = Tokenizer(models.Unigram(pieces, 0, False))
    plain.pre_tokenizer = pre_tokenizers.Metaspace()
    texts = ["ab", "aba", "babab", "abba ab", "xx ax", "aabb" * 5]
    assert [PieceCounter(pieces).count(t) for t in texts] == [len(plain.encode(t).ids) for t in texts]
