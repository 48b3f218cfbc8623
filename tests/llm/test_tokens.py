import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickmart.llm.bpe import TokenTexts, WordTokenizer, decode_ids, encode_text
from clickmart.llm.packing import cut_document, fill_windows, pack_documents

ODD_TEXTS = ["", "  ", "İstanbul ΣΑΣ", "a\x1cb \x1d\x85x\xa0z", "don't WE'LL <|endoftext|>x <|endoftext|>", "日本語 ① ½ 12345", "é É ﬁ",
             "👍🏽 !!! ***$$$", "a" * 3000, "ab" * 500, "\x00\x01 x", "a  b\n c ", "ththonheor, erwhation."]


def test_word_ids_and_decoding_equal_the_tokenizer_library(tokenizers_folder):
    path = f"{tokenizers_folder}/word_bpe_49k.json"
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    own, texts, library = WordTokenizer(definition), TokenTexts(definition), Tokenizer.from_file(path)
    rng = np.random.default_rng(1)
    drawn = ["".join(rng.choice(list("etaoinshr'dluö1!ß 漢"), rng.integers(1, 15))) for _ in range(3000)]
    for text in ODD_TEXTS + drawn:
        want = library.encode(text, add_special_tokens=False).ids
        got = own.encode(text)
        assert np.frombuffer(got, "<u4").tolist() == want, text
        assert texts.decode(got) == library.decode(want, skip_special_tokens=False)


def test_encoding_columns_keep_every_row(spark, odd_documents, tokenizers_folder):
    with open(f"{tokenizers_folder}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    rows = odd_documents.withColumn("ids", encode_text(F.col("text"), definition)).withColumn("back", decode_ids(F.col("ids"), definition)).collect()
    assert len(rows) == 10
    assert {r["doc_id"]: (len(r["ids"]), r["back"]) for r in rows if r["doc_id"] in (4, 5, 6)} == {4: (0, ""), 5: (0, ""), 6: (0, "")}


def test_packing_places_every_token_once(spark, odd_documents, tokenizers_folder):
    path = f"{tokenizers_folder}/byte_bpe_50k.json"
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    library = Tokenizer.from_file(path)
    texts = spark.createDataFrame(list(enumerate(ODD_TEXTS, 100)), "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").unionByName(texts)
    pieces = pack_documents(documents, definition, window=64).orderBy("doc_id", "start").collect()
    for doc_id, text in documents.collect():
        want = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        own = [p for p in pieces if p["doc_id"] == doc_id]
        assert b"".join(p["ids"] for p in own) == np.array(want, "<u4").tobytes()
        assert zlib.crc32(own[0]["ids"]) >= 0 and all(p["doc_tokens"] == len(want) for p in own)
    windows = {}
    for p in pieces:
        windows.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for places in windows.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_windows_are_nearly_full():
    sizes = [length for n in range(300, 3000, 11) for _, length in cut_document(n, 1024) if length < 1024]
    windows = fill_windows(sizes, 1024)
    assert sorted(i for items in windows for i in items) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in items) for items in windows) <= 1024
    assert len(windows) * 1024 < 1.02 * sum(sizes)
    assert fill_windows([], 1024) == []
