import itertools

import numpy as np
import pytest

from clickmart.llm import embedding_dedup
from clickmart.operators.components import connected_components
from clickmart.llm.embedding_dedup import similar_embeddings
from clickmart.llm.ngram_join import similar_texts


def _classes(nodes, links):
    name = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            name[a] = name[b] = min(name[a], name[b])
    return name


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys(range(100, 130), 100)}


def test_similar_texts_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    texts = []
    for _ in range(40):
        words = [f"w{i}" for i in rng.integers(0, 500, rng.integers(3, 200))]
        texts.append(" ".join(words))
        for _ in range(int(rng.integers(0, 12))):
            copy = list(words)
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    base = [f"v{i}" for i in range(300)]
    texts += [" ".join([*base[:i], f"own{i}", *base[i + 1:]]) for i in range(260)]  # a group of more than one block
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    names, count = _classes(range(len(texts)), links), np.bincount(np.array(links).ravel(), minlength=len(texts))
    rows = similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["class_id"], r["n_links"]) for r in rows} == {i: (names[i], count[i]) for i in range(len(texts))}


def test_similar_texts_on_odd_rows(spark, odd_documents):
    rows = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similar_texts(odd_documents).collect()}
    assert rows == {1: (1, 2), 2: (1, 2), 3: (1, 2), **{i: (i, 0) for i in range(4, 10)}}
    assert similar_texts(odd_documents.limit(0)).count() == 0


def test_similar_texts_with_repeated_ids(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, a), (1, b), (2, b), (3, b), (5, c), (5, c), (6, c + " more"), (7, a + " more"), (7, b + " more")]
    got = similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in got) == [
        (1, 1, 1), (1, 1, 3), (2, 1, 3), (3, 1, 3), (5, 5, 2), (5, 5, 2), (6, 5, 2), (7, 1, 1), (7, 1, 3)]


def test_similar_embeddings_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((30, 16))
    vectors = [centres[rng.integers(30)] + rng.normal(0, 0.12, 16) for _ in range(600)]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1], 0) for i in range(5)]  # equal vectors
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] + [1.0] * 15, 0), (2003, rows[0][1], None), (2004, [None] + [1.0] * 15, 0), (2005, [], 0)]
    matrix = np.array([r[1] for r in rows])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (matrix @ matrix.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    ids = [r[0] for r in rows]
    names = _classes(ids, [(ids[a], ids[b]) for a, b in zip(*np.nonzero(np.triu(near)), strict=True)])
    got = similar_embeddings(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    want = {i: (n, names[i], names[i] == i) for i, n in zip(ids, near.sum(axis=1), strict=True)} | {r[0]: (0, r[0], True) for r in odd}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want


@pytest.mark.parametrize(("typical", "window"), [(0.85, 500), (0.6, 10)])
def test_isolated_pairs_among_vectors_of_one_direction(spark, monkeypatch, typical, window):
    monkeypatch.setattr(embedding_dedup, "WINDOW", window)
    rng = np.random.default_rng(6)
    own = rng.standard_normal((1500, 64))
    own[:, 0] = 0
    own *= np.sqrt(1 - typical) / np.linalg.norm(own, axis=1, keepdims=True)
    own[:, 0] = np.sqrt(typical)
    noise = rng.standard_normal((300, 64))
    matrix = np.concatenate((own, own[:300] + 0.36 * noise / np.linalg.norm(noise, axis=1, keepdims=True)))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    near = matrix @ matrix.T >= 0.93
    want = {i: n - 1 for i, n in enumerate(near.sum(axis=1).tolist())}
    assert sum(want.values()) > 300
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(matrix.tolist())], "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: r["n_links"] for r in similar_embeddings(frame).collect()} == want


def test_a_dense_group_is_one_component(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "WINDOW", 50)
    rng = np.random.default_rng(9)
    matrix = np.concatenate((rng.standard_normal(32) + rng.normal(0, 0.03, (600, 32)), rng.standard_normal((300, 32))))
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(matrix.tolist())], "vec_id long, embedding array<double>, label int")
    rows = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in similar_embeddings(frame).collect()}
    assert all(rows[i] == (599, 0) for i in range(600)) and all(rows[i] == (0, i) for i in range(600, 900))
    assert similar_embeddings(frame.limit(0)).count() == 0
