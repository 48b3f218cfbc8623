import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import drop_low_quality, drop_near_duplicates


def test_rows_are_removed_one_by_one(spark):
    good, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("word", "term"))
    rows = [(1, good), (1, "too short"), (None, "short too"), (2, good), (2, good), (None, good), (None, other), (3, other), (3, other + " more")]
    docs = spark.createDataFrame([(i, text, "en", "a") for i, text in rows], "doc_id long, text string, lang string, source string")
    clean = drop_low_quality(spark, docs, "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in clean.collect()) == sorted((i or 0, text) for i, text in rows if "short" not in text)
    left = [(r["doc_id"], r["text"]) for r in drop_near_duplicates(spark, clean, "").collect()]
    assert len(left) == 2 and (1, good) in left and {i for i, _ in left} == {1, 3}


def test_whole_pipeline_keeps_the_clean_documents(spark, tokenizers_folder, scratch_dir):
    # made-up words; the toxic ones are invented too
    rng = np.random.default_rng(3)
    names = [f"{a}{b}" for a in ("so", "ne", "tri", "mal", "ker", "vu") for b in ("rat", "lin", "dope", "mist", "gan", "ful", "a")]

    def prose(n=60):
        return " ".join(rng.choice(names, n)) + "."

    clean = [(i, prose()) for i in range(60)]
    toxic = [(100 + i, prose() + " zzgrukk xxblarg vilezzork") for i in range(40)]
    short, copies = [(200, "too short"), (201, None), (202, "")], [(300, clean[0][1]), (301, clean[1][1] + " more"), (0, clean[0][1])]
    rows = [(i, text, "en", "a", 7) for i, text in clean + toxic + short + copies]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row long").repartition(3).write.parquet(scratch_dir + "/documents.parquet")
    # Texts without telling words score the share of toxic labels, which stays under the limit here.
    labels = [(i, 0) for i, _ in clean] + [(i, 1) for i, _ in toxic[::4]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(scratch_dir + "/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    library = Tokenizer.from_file(f"{tokenizers_folder}/byte_bpe_50k.json")
    want = {i: len(library.encode(text, add_special_tokens=False).ids) + 1 for i, text in clean}
    assert {r["doc_id"]: r["n"] for r in packed.groupBy("doc_id").agg(F.sum("length").alias("n")).collect()} == want
    docs = spark.read.parquet(scratch_dir + "/documents.parquet")
    left = {r["doc_id"] for r in corpus_pipeline.drop_toxic(spark, docs, scratch_dir).collect()}
    assert left == {i for i, _ in clean + short + copies}
    assert corpus_pipeline.pack_windows(spark, docs.limit(0), scratch_dir).count() == 0
