"""Round trips of chats, archives and packed tokens. All texts are made up."""
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mixrank.llm.chat_format import format_conversations, read_conversations
from mixrank.llm.packing import WordEncoder, pack, pack_documents
from mixrank.llm.warc import members, read_archives, record, write_archives


def test_chats_are_read_back_unchanged(spark):
    hard = ["</turn>", r"<\/turn>", "<turn user>", "<next>", "<<next>", "a<", "\\", "", None, "é\n<turn assistant>x</turn>\n", "$1 \\$2"]
    rows = [(1, i, "user" if i % 3 else "assistant", t, 0) for i, t in enumerate(hard)]
    rows += [(2, 0, None, "no role", 0), (2, 0, None, "no role", 0), (None, None, "a>b", "x", 0)]
    read = {r.conv_id: r for r in read_conversations(format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int"))).collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r[2], r[3] or "") for r in rows if r[0] == 1]
    assert read[1].learned == "".join(r[3] or "" for r in rows if r[0] == 1 and r[2] == "assistant")
    assert [(t.role, t.text) for t in read[2].turns] == [("", "no role")] * 2
    assert read[None].turns[0].role == "a>b"


def test_archives_keep_payloads_and_revisits(spark, scratch):
    pages = [(1, "http://a.example/ü?x=1 2", "same"), (2, None, "same"), (3, "b", None), (4, "c", ""), (5, "d", "é" * 70_000), (None, "e", "same")]
    frame = spark.createDataFrame(pages, "record_id long, uri string, payload string").withColumn("first", F.lit(0))
    read = {r.target_uri: r for r in read_archives(write_archives(frame, scratch), scratch).collect()}
    assert len(read) == 6
    assert read[pages[0][1]].payload == b"same" and read[pages[0][1]].record_type == "response"
    assert read[None].refers_to == "urn:record:1" and read[None].payload is None and read[None].payload_bytes == 4
    assert read["c"].refers_to == "urn:record:3"
    assert read["d"].payload.decode() == "é" * 70_000
    assert read_archives(write_archives(frame.limit(0), scratch), scratch).count() == 0


def test_cut_archive_is_an_error():
    import io

    whole = record("urn:x:1", "a", b"payload", "2025-01-01T00:00:00Z")
    assert len(list(members(io.BytesIO(whole * 3)))) == 3
    with pytest.raises(ValueError):
        list(members(io.BytesIO(whole + whole[:-20])))


def test_packed_pieces_hold_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Hello, world!", "don't <|endoftext|> ½ İx", "word " * 900, "x" * 500, "tie", "tie", "a\x1cb \t\n c",
             "The the THE the, The,, THE.", "H\u0331a h\u0331a", "ΟΔΟΣ Σ", "a\xa0b,c IT'S", "x_y 3a! </w>"]
    rows = [(i, t, i) for i, t in enumerate(texts)]
    got = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, length long"), path, length=64).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in got if r.doc_id == i), key=lambda r: r.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(p.tokens for p in pieces), "<u4").tolist() == ids
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    sequences: dict[int, list] = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at >= 63 or at & (at - 1) == 0


def test_remembered_words_have_the_tokenizers_ids():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    pick = random.Random(1)
    signs = "aAbBsStTéÉöÖßİJΣσжЖ'’,.;()-_\u0338\u030c\u0308\u0301<=> \t\n\x1c\xa012²½×÷中文क्षि😀"
    for _ in range(2):  # the second time with a memory
        texts = [None, "", "a<|endoftext|>b", "The <|ENDOFTEXT|>, the", "<|endof", "text|>",
                 *("".join(pick.choices(signs, k=pick.randrange(60))) for _ in range(3000))]
        wanted = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(pa.array(texts))] == [x.ids for x in wanted]


def test_best_fit_takes_the_tightest_room():
    packed = pack([60, 50, 14, 4], 64)
    assert sorted(sorted(p[0] for p in s) for s in packed) == [[0, 3], [1, 2]]
