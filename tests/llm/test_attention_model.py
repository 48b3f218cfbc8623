import numpy as np
import pytest

from clickmart.llm.attention_model import OVERLAP, WINDOW, AttentionModel, windows


@pytest.fixture
def model():
    model = AttentionModel.new(np.arange(50, 20, -1))
    rng = np.random.default_rng(1)
    for name in ("classes", "members", "distance"):
        model.parts[name] += rng.normal(0, 0.3, model.parts[name].shape).astype(np.float32)
    return model


def test_every_place_is_predicted_once_from_what_stands_before():
    offsets = np.array([0, 1, 1 + WINDOW, 3 * WINDOW, 10 * WINDOW + 5])
    ids = np.arange(offsets[-1]) + 100
    before, target = windows(ids, offsets)
    assert sorted(target[target >= 0]) == list(range(len(ids)))
    for inputs, places in zip(before, target, strict=True):
        for at in np.flatnonzero(places >= 0):
            begin = offsets[np.searchsorted(offsets, places[at], side="right") - 1]
            context = [i for i in inputs[:at + 1] if i]
            assert context == list(ids[places[at] - len(context):places[at]]) and len(context) >= min(OVERLAP, places[at] - begin)


def test_chances_equal_a_plain_calculation_and_add_up_to_one(model):
    p, side = {name: part.astype(float) for name, part in model.parts.items()}, len(model.parts["classes"])

    def chances(context):
        rows = p["embedding"][[0, *context]] @ p["project"]
        query, keys, values, latest = rows[-1, :8], rows[:, 8:16], rows[:, 16:48], rows[-1, 48:]
        weights = np.exp(keys @ query + p["distance"][0][np.arange(len(rows))[::-1]])
        hidden = np.tanh(weights @ values / weights.sum() + latest)
        kinds = np.exp(p["classes"] @ hidden + p["class_bias"])
        members = np.exp(p["members"] @ hidden + p["member_bias"])
        return ((kinds / kinds.sum())[:, None] * members / members.sum(axis=1, keepdims=True)).ravel()

    text = np.random.default_rng(2).integers(2, 30, WINDOW)
    want = [chances(text[:i]) for i in range(len(text))]
    assert np.allclose([sum(w) for w in want], 1) and side ** 2 >= 30
    got = model.log_chances(np.concatenate((text, text[:3])), np.array([0, WINDOW, WINDOW + 3]))
    assert np.allclose(got, np.log([w[i] for w, i in zip(want + want[:3], [*text, *text[:3]], strict=True)]), atol=1e-4)


def test_gradients_equal_small_changes_of_the_loss(model):
    model.parts = {name: part.astype(float) for name, part in model.parts.items()}
    rng = np.random.default_rng(3)
    ids = rng.integers(2, 30, 3 * WINDOW)
    before, target = windows(ids, np.array([0, 20, len(ids)]))
    target = np.where(target >= 0, ids[target], -1)
    slopes, _ = model.slopes(before, target)
    for name, part in model.parts.items():
        flat = part.reshape(-1)
        for at in rng.integers(0, flat.size, 8):
            old, losses = flat[at], []
            for change in (1e-5, -1e-5):
                flat[at] = old + change
                losses.append(model.slopes(before, target)[1])
            flat[at] = old
            assert np.isclose((losses[0] - losses[1]) / 2e-5, slopes[name].reshape(-1)[at], atol=1e-6), name


def test_training_learns_an_order_and_models_keep_their_shape(model):
    ids = np.tile(np.arange(3, 23), 200)
    offsets = np.arange(0, len(ids) + 1, 100)
    early = model.log_chances(ids, offsets).mean()
    model.train(ids, offsets, steps=150, pace=0.1)
    again = model.with_vector(model.vector())
    assert again.log_chances(ids, offsets).mean() > max(early + 1, -0.5)
    assert again.log_chances(ids[::-1], offsets).mean() < -2
