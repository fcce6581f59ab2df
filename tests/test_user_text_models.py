"""User text models get their texts in batches bounded by tokens."""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np

from ledgerline.operators.text_models import _OnnxRunner


class Session:
    """Stands for a stored model: its logits are the number and the sum of a text's tokens."""

    def __init__(self):
        self.shapes = []

    def get_inputs(self):
        return [SimpleNamespace(name="input_ids"), SimpleNamespace(name="attention_mask")]

    def run(self, _, feeds):
        ids, mask = feeds["input_ids"], feeds["attention_mask"]
        self.shapes.append(ids.shape)
        return [np.stack([mask.sum(1), (ids * mask).sum(1)], axis=1).astype("float32")]


class Letters:
    def encode_batch(self, texts):
        return [SimpleNamespace(ids=[ord(c) for c in t]) for t in texts]


def test_one_long_text_does_not_widen_the_others():
    texts = ["ab", "", "x" * 40_000, *["short"] * 10_000]
    session = Session()
    got = _OnnxRunner(session, Letters(), "v", None, most_tokens=8_192).predict(texts)
    assert got.tolist() == [[len(t), sum(map(ord, t))] for t in texts]
    assert session.shapes[0] == (1, 40_000) and max(a * b for a, b in session.shapes[1:]) <= 8_192
