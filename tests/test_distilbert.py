"""The fine-tuned comment classifier against a token-by-token reading of the same weights."""

from __future__ import annotations

import os
import tracemalloc
from math import erf, exp, sqrt

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgerline.operators.distilbert import DistilBertClassifier, read_safetensors
from ledgerline.plans import comments as cm


@pytest.fixture(scope="module")
def files(sf_dir):
    rows = pq.read_table(os.path.join(sf_dir, "comment_model_files.parquet")).to_pylist()
    newest = max((r["released_on"], r["model_version"]) for r in rows)[1]
    return {r["path"]: r["content"] for r in rows if r["model_version"] == newest}


def plain_logits(files, ids):
    """The classifier for one text, token by token, with the adapter applied beside the base weights."""
    base, extra = (read_safetensors(files[f]) for f in ("base/model.safetensors", "adapter/adapter_model.safetensors"))

    def linear(x, name):
        y = base[f"distilbert.{name}.weight"].astype(float) @ x + base[f"distilbert.{name}.bias"]
        low = f"base_model.model.distilbert.{name}.lora_A.weight"
        return y + 2.0 * (extra[low.replace("_A", "_B")] @ (extra[low] @ x)) if low in extra else y

    def norm(x, name):
        return (x - x.mean()) / sqrt(x.var() + 1e-12) * base[f"distilbert.{name}.weight"] + base[f"distilbert.{name}.bias"]

    xs = [norm(base["distilbert.embeddings.word_embeddings.weight"][t] + base["distilbert.embeddings.position_embeddings.weight"][i],
               "embeddings.LayerNorm") for i, t in enumerate(ids)]
    for layer in (0, 1):
        at, new = f"transformer.layer.{layer}", []
        q, k, v = ([linear(x, f"{at}.attention.{p}_lin") for x in xs] for p in "qkv")
        for i, x in enumerate(xs):
            seen = []
            for h in (slice(0, 16), slice(16, 32)):
                weight = np.array([exp(q[i][h] @ kk[h] / 4) for kk in k])
                seen.append(sum(w * vv[h] for w, vv in zip(weight / weight.sum(), v)))
            x = norm(x + linear(np.concatenate(seen), f"{at}.attention.out_lin"), f"{at}.sa_layer_norm")
            inner = np.array([y * (1 + erf(y / sqrt(2))) / 2 for y in linear(x, f"{at}.ffn.lin1")])
            new.append(norm(x + linear(inner, f"{at}.ffn.lin2"), f"{at}.output_layer_norm"))
        xs = new
    head = np.maximum(extra["base_model.model.pre_classifier.weight"] @ xs[0] + extra["base_model.model.pre_classifier.bias"], 0)
    return extra["base_model.model.classifier.weight"] @ head + extra["base_model.model.classifier.bias"]


def test_logits_equal_the_plain_reading(files):
    model = DistilBertClassifier(files)
    texts = ["la atencion fue muy buena", "", "cajero", "espera " * 30]
    for text, row in zip(texts, model.predict(texts)):
        assert row == pytest.approx(plain_logits(files, model.tokenizer.encode(text).ids), abs=1e-4)
    assert model.predict(["x " * 5000]).shape == (1, 11)


def test_long_comments_are_scored_to_their_end(files):
    model = DistilBertClassifier(files)
    # Each word is one token, and two more frame a window of 512.
    start, end = "cajero " * 510, "espera " * 510
    first, last = model.predict([start, end])
    got = model.predict([start + end * 10])[0]
    assert got == pytest.approx((first + 10 * last) / 11, abs=1e-4)
    assert got.argmax() == last.argmax() != first.argmax()


def test_memory_does_not_grow_with_the_texts_of_a_batch(files):
    model = DistilBertClassifier(files)
    texts = [f"la atencion del cajero {i} fue muy buena y la espera corta" for i in range(5000)]
    expected = np.concatenate([model.predict(texts[i:i + 100]) for i in range(0, 1000, 100)])
    tracemalloc.start()
    got = model.predict(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60 << 20
    assert got[:1000] == pytest.approx(expected, abs=1e-5)


def test_daily_job_uses_the_latest_release(spark, sf_dir, files):
    rows = cm.comment_scoring_fine_tuned_model(spark, sf_dir).collect()
    standin = cm.comment_scoring(spark, sf_dir).collect()
    assert len(rows) == len(standin) > 0
    assert {r.version for r in rows if r.error == "0"} == {files["version.txt"].decode().strip().splitlines()[-1]}
    assert all(r.pred == int(np.argmax(r.output)) for r in rows if r.error == "0")
