import hashlib
import os
import random

import sentencepiece

from boletim.llm.pieces import PieceCodec, encode_texts, encoded, read_model

ODD = ["", " ", "   a", "a" * 300, "ab" * 200, " " * 100, " " * 37 + "the x", "x \n\t y", "▁ a", "日本語 \U0001f600 ok", "é́ <s> </s> <0x41>", "aaaa bbbb", "\x00 a"]


def texts():
    # Random strings made up for the test: they join letters in every order.
    pick = random.Random(7)
    return ODD + ["".join(pick.choices("abcdeinorst  ", k=pick.randrange(1, 200))) for _ in range(3000)]


def test_ids_and_text_equal_the_library():
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = PieceCodec(read_model())
    for text in texts():
        ids = library.encode(text)
        assert codec.encode(text) == ids, text
        assert codec.decode(ids) == library.decode(ids), text


def test_rows_keep_their_digests(spark):
    rows = [(1, "a b"), (1, "a b"), (None, None), (3, "")]
    found = encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), read_model()).collect()
    empty = hashlib.sha256(b"").hexdigest()
    assert [r.n_tokens for r in found] == [2, 2, 0, 0]
    assert found[2].ids_sha256 == found[3].decoded_sha256 == empty


def test_ids_of_a_column(spark):
    rows = [(t,) for t in [None, *ODD]]
    found = spark.createDataFrame(rows, "text string").select("text", encoded(read_model(), as_ids=True)("text").alias("ids")).collect()
    codec = PieceCodec(read_model())
    assert [r.ids for r in found] == [codec.encode(r.text) for r in found]
