import collections
import itertools
import math
import re

import numpy as np
from pyspark.sql import functions as F

from clickmart.llm.html_extraction import extract_text, main_text
from clickmart.llm.language_id import marginals, predict_language, train_languages
from clickmart.llm.license_scan import NOTICES, scan_licenses
from clickmart.llm.lm_scoring import score_texts
from clickmart.llm.quality_rules import judge_quality
from clickmart.llm.text_arrays import use_text_batches
from clickmart.llm.toxicity import toxicity_score, train_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_toxicity_on_held_out_texts(spark, data_root):
    use_text_batches(spark)
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(documents, labels.where(~held_out))
    rows = documents.where(held_out).select("doc_id", toxicity_score(F.col("text"), model).alias("p")).join(labels, "doc_id").collect()
    caught = [r["p"] >= 0.3 for r in rows if r["toxic"] == 1]
    clean = [r["p"] >= 0.3 for r in rows if r["toxic"] == 0]
    assert sum(caught) > 0.85 * len(caught) and sum(clean) < 0.01 * len(clean)


def test_toxicity_without_labels_and_with_odd_rows(spark, odd_documents):
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    model = train_toxicity(odd_documents, none)
    assert all(r[0] < 0.01 for r in odd_documents.select(toxicity_score(F.col("text"), model)).collect())
    some = spark.createDataFrame([(1, 1), (4, 0), (7, 0)], "doc_id long, toxic int")
    scores = odd_documents.select(toxicity_score(F.col("text"), train_toxicity(odd_documents, some))).collect()
    assert len(scores) == 10 and all(0 <= r[0] <= 1 for r in scores)


def test_languages_on_held_out_and_odd_texts(spark, data_root, odd_documents):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_languages(documents.where(~held_out))
    rows = documents.where(held_out & F.col("lang").isNotNull()).select("lang", predict_language(F.col("text"), model).alias("p")).collect()
    assert sum(r["lang"] == r["p"]["lang"] for r in rows) > 0.97 * len(rows)
    found = {r["doc_id"]: r["p"] for r in odd_documents.select("doc_id", predict_language(F.col("text"), model).alias("p")).collect()}
    assert all(found[i]["lang"] == "und" and found[i]["score"] == 0 for i in (4, 5, 6)) and found[1]["lang"] == "en"


def test_letters_of_every_script_count(spark):
    texts = ["𝒜𝒷𝒸", "𞤀𞤣𞤤𞤢𞤥", "𠀀𠀁", "😀 12 --", "ab cd", "ab cd"]
    rows = spark.createDataFrame([(i, t, "en", "clash") for i, t in enumerate(texts)], "doc_id long, text string, lang string, score string")
    model = train_languages(rows)
    assert [r[0]["lang"] for r in rows.orderBy("doc_id").select(predict_language(F.col("text"), model)).collect()] == ["en", "en", "en", "und", "en", "en"]
    empty = rows.limit(0)
    assert train_languages(empty).languages == [] and empty.select(predict_language(F.col("text"), model)).count() == 0
    assert {r[0]["lang"] for r in rows.select(predict_language(F.col("text"), train_languages(empty))).collect()} == {"und"}


def test_word_probabilities_equal_all_paths():
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(5, 1, 3)), rng.normal(size=(3, 3))
    total, share = 0.0, np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        weight = math.exp(sum(scores[t, 0, k] for t, k in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
        total += weight
        share[np.arange(5), path] += weight
    assert np.allclose(marginals(scores, np.array([5]), moves)[0][:, 0], share / total)


def test_quality_measures_equal_brute_force(spark, data_root, odd_documents):
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source")
    documents = documents.unionByName(odd_documents.where("doc_id is not null").select(-F.col("doc_id").alias("doc_id"), "text", "lang", "source").toDF("doc_id", "text", "lang", "source"))
    got = {r["doc_id"]: r for r in judge_quality(documents).collect()}
    for row in documents.collect():
        text = row["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        places = collections.defaultdict(list)
        for i in range(len(words) - 7):
            places[tuple(words[i:i + 8])].append(i)
        repeated = {j for found in places.values() if len(found) > 1 for i in found for j in range(i, i + 8)}
        r = got[row["doc_id"]]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r["base_failed"] and r["kept"])
    assert judge_quality(odd_documents.limit(0)).count() == 0


def test_license_notices_are_found_whole_or_slightly_changed(spark):
    grant = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction")
    rows = [(1, "one two three\nReleased under the MIT License."), (2, grant.replace("charge", "cost")), (3, None), (4, ""), (5, "the MIT license of old"),
            (6, "Licensed under CC BY-NC 4.0. " * 3), (7, "licensed under the apache license version 2.0 and Licensed under CC BY 4.0.")]
    found = {(r["doc_id"], r["license"]): r["start_word"] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), containment=0.75).collect()}
    assert found == {(1, "MIT"): 3, (2, "MIT"): 0, (6, "CC-BY-NC-4.0"): 0, (7, "Apache-2.0"): 0, (7, "CC-BY-4.0"): 9}


def test_related_licenses_keep_apart(spark):
    rows = [(1, "licensed under the GNU General Public License, version 2"), (2, "Copyright Acme. All rights reserved."), (3, dict(NOTICES[::-1])["BSD-2-Clause"]),
            (4, "licensed under the GNU Lesser General Public License, version 3."), (5, "Licensed under CC BY 3.0.")]
    found = {(r["doc_id"], r["license"], r["start_word"]) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, "GPL-2.0", 0), (2, "LicenseRef-All-Rights-Reserved", 2), (3, "BSD-2-Clause", 0), (4, "LGPL-3.0", 0), (5, "CC-BY-3.0", 0)}


def test_model_scores_against_plain_counts(spark, data_root, tokenizers_folder):
    with open(f"{tokenizers_folder}/byte_bpe_multi_50k.tiktoken", encoding="utf-8") as file:
        ranks = file.read()
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "unseenword " * 400), (None, "no id")], "doc_id long, text string")
    real = documents.where(F.length("text").between(300, 3000) & (F.crc32(F.col("doc_id").cast("string")) % 10 == 0))
    turned = real.select((-1000 - F.col("doc_id")).alias("doc_id"), F.array_join(F.reverse(F.split(F.trim("text"), r"\s+")), " ").alias("text"))
    documents = documents.unionByName(odd).unionByName(turned)
    rows = score_texts(documents, (F.crc32(F.col("doc_id").cast("string")) % 10 != 0) & (F.col("doc_id") >= 0), ranks).collect()
    texts = {r["doc_id"]: [*WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in r["text"] or "")), "\n"] for r in documents.collect()}
    seen = collections.Counter(w for r in rows if r["trained"] for w in texts[r["doc_id"]])
    total = sum(seen.values())
    for r in rows:
        words = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(seen[w] > 0 for w in words), total)
        assert math.isclose(r["base_score"], sum(math.log10((seen[w] + 0.1) / (total + 0.1 * (len(seen) + 1))) for w in words), rel_tol=1e-9)
        assert r["score"] < 0
    held_out = [r for r in rows if not r["trained"] and (r["doc_id"] or -1) >= 0]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)
    # The same words in reverse order are as likely by count, but not to the model.
    scores = {r["doc_id"]: r["score"] for r in rows}
    pairs = [(scores[-1000 - i], scores[i]) for i in scores if i is not None and -1000 - i in scores and i >= 0]
    assert len(pairs) > 20 and sum(backward < forward for backward, forward in pairs) > 0.8 * len(pairs)


def test_model_learns_from_all_training_texts(spark, tokenizers_folder):
    with open(f"{tokenizers_folder}/byte_bpe_multi_50k.tiktoken", encoding="utf-8") as file:
        ranks = file.read()
    # Made-up texts: each repeats five words of its own in one order, which only that text can teach.
    cycles = [[chr(97 + i) * (j + 2) for j in (3, 0, 4, 1, 2)] for i in range(8)]
    rows = [(i, " ".join(words * 5000)) for i, words in enumerate(cycles)]
    rows += [(-1 - i, " ".join(words * 5)) for i, words in enumerate(cycles)] + [(-101 - i, " ".join(words[::-1] * 5)) for i, words in enumerate(cycles)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = {r["doc_id"]: r["score"] / r["n_tokens"] for r in score_texts(documents, F.col("doc_id") >= 0, ranks, first_texts=2, steps=1).collect()}
    assert all(scores[-1 - i] > scores[-101 - i] + 0.1 for i in range(8))


def test_scores_without_rows_or_training_texts(spark, tokenizers_folder, odd_documents):
    with open(f"{tokenizers_folder}/byte_bpe_multi_50k.tiktoken", encoding="utf-8") as file:
        ranks = file.read()
    assert score_texts(odd_documents.limit(0), F.lit(True), ranks).count() == 0
    rows = score_texts(odd_documents, F.lit(False), ranks).collect()
    assert len(rows) == 10 and all(r["n_known"] == r["train_tokens"] == 0 and -1e6 < r["score"] < 0 for r in rows)


def test_main_text_of_pages():
    prose = "the long and the short of it is that we write of the sea and the land for all who read "
    page = (f"<html><head><title>x</title></head><body><nav><a href=/>Home</a></nav><div class='ad'>{prose}</div><article><h1>A &amp; B</h1>"
            f"<p>{prose}<p>Short.<br>  one</p><script>var t='</p>'</script><div class=\"comments\"><p>{prose}</p></div></article><footer>{prose}</footer>")
    assert main_text(page) == f"A & B\n{prose.strip()}\nShort. one"
    assert main_text(None) == main_text("") == main_text("<nav>Home</nav>") == ""
    assert main_text(f"<p>{prose}") == prose.strip()
    assert main_text("<article><p>Tiny") == "Tiny"


def test_articles_survive_odd_markup_and_any_language():
    prose = "the long and the short of it is that we write of the sea and the land for all who read"
    polish = ("Wczoraj wieczorem przyszli goście, którzy opowiadali długo i pięknie. Potem wszyscy usiedli przy stole, jedli ciasto i pili "
              "herbatę. Rozmawiano także o podróżach, pogodzie i książkach. Było bardzo miło, więc zostali jeszcze długo.")
    chinese = "今天天气很好，我们一起去公园散步。路上遇到了许多朋友，大家聊得很开心。" * 4
    for before in ("<svg/>", "<video-js></video-js>", "<button>", "<head>", "<select>", "<noscript>"):
        assert main_text(f"{before}<article><p>{prose}</p></article>") == prose, before
    for text in (polish, chinese):
        assert main_text(f"<nav>Home</nav><h1>T</h1><p>{text}</p><footer>{prose}</footer>") == f"T\n{text}"
    inner = f"<h1>T</h1><p>{prose}</p><p class='share-price'>Up by 3</p><div class='comment-list'><p>{prose}</p></div>"
    for wrapper in ("<div class='site right-sidebar'><article>", "<div class='has-sidebar'>", "<form id=page>"):
        assert main_text(f"{wrapper}{inner}<div class='sidebar'><p>{prose}</p></div>") == f"T\n{prose}\nUp by 3", wrapper
    assert main_text(f"<p>{prose}</p><script>never closed {prose}") == prose


def test_page_column_keeps_every_row(spark):
    pages = spark.createDataFrame([("<p>One</p>", "x"), ("<p>One</p>", "x"), (None, None), ("", "y"), ("<b>" * 50_000 + "deep", "z")], "html string, text string")
    assert [r["out"] for r in pages.select("text", extract_text(F.col("html")).alias("out")).collect()] == ["One", "One", "", "", "deep"]
    assert pages.limit(0).select(extract_text(F.col("html"))).count() == 0
