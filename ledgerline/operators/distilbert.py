"""Run a fine-tuned DistilBERT text classifier from its stored files, in Arrow batches, with NumPy only.

A release has a base encoder, a low-rank adapter with the classifier layers, a
tokenizer, a label map and a version file.  The adapter is merged into the
encoder once per Python worker.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most attention weights, and most inner values of a layer, held at once, whatever the number and length of texts.
CELLS_AT_ONCE = 1 << 20
#: Characters, and texts, that are split into tokens at once: tokens take many times the memory of their text.
CHARACTERS_AT_ONCE = 1 << 18
TEXTS_AT_ONCE = 1 << 10


def read_safetensors(content: bytes) -> dict[str, np.ndarray]:
    """Arrays of a safetensors file: a length, a JSON header, then the raw numbers."""
    size = int.from_bytes(content[:8], "little")
    header, data = json.loads(content[8:8 + size]), memoryview(content)[8 + size:]
    kinds = {"F32": np.float32, "F16": np.float16, "F64": np.float64}
    return {name: np.frombuffer(data[slice(*t["data_offsets"])], kinds[t["dtype"]]).reshape(t["shape"]).astype(np.float32)
            for name, t in header.items() if name != "__metadata__"}


def gelu(x: np.ndarray) -> np.ndarray:
    """x times the normal distribution function, to seven digits."""
    z = np.abs(x) / sqrt(2)
    t = 1 / (1 + 0.3275911 * z)
    tail = t * (0.254829592 + t * (-0.284496736 + t * (1.421413741 + t * (-1.453152027 + t * 1.061405429)))) * np.exp(-z * z)
    return x * np.where(x >= 0, 1 - tail / 2, tail / 2)


def stretches(texts: Sequence[str]) -> Iterator[list[str]]:
    """``texts`` in consecutive lists of bounded size; one list if there are none."""
    part, size = [], 0
    for text in texts:
        if part and (size + len(text) > CHARACTERS_AT_ONCE or len(part) == TEXTS_AT_ONCE):
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    yield part


class DistilBertClassifier:
    """Merged weights with ``predict(texts)`` and ``version``, as ``text_models.classify_with_model`` expects."""

    def __init__(self, files: dict[str, bytes]) -> None:
        from tokenizers import Tokenizer

        self.config = json.loads(files["base/config.json"])
        settings = json.loads(files["adapter/adapter_config.json"])
        self.weights = {k.removeprefix("distilbert."): v for k, v in read_safetensors(files["base/model.safetensors"]).items()}
        adapter = {k.removeprefix("base_model.model.").removeprefix("distilbert."): v
                   for k, v in read_safetensors(files["adapter/adapter_model.safetensors"]).items()}
        for name, value in adapter.items():
            if name.endswith("lora_A.weight"):
                scale = settings["lora_alpha"] / settings["r"]
                changed = name.replace("lora_A.", "")
                self.weights[changed] = self.weights[changed] + scale * adapter[name.replace("lora_A", "lora_B")] @ value
            elif "lora_B" not in name:
                self.weights[name] = value
        self.version = [x.strip() for x in files["version.txt"].decode().splitlines() if x.strip()][-1]
        self.tokenizer = Tokenizer.from_str(files["adapter/tokenizer.json"].decode())
        self.tokenizer.enable_truncation(self.config["max_position_embeddings"])

    def _linear(self, x: np.ndarray, name: str) -> np.ndarray:
        return x @ self.weights[f"{name}.weight"].T + self.weights[f"{name}.bias"]

    def _norm(self, x: np.ndarray, name: str) -> np.ndarray:
        centred = x - x.mean(-1, keepdims=True)
        return centred / np.sqrt((centred ** 2).mean(-1, keepdims=True) + 1e-12) * self.weights[f"{name}.weight"] + self.weights[f"{name}.bias"]

    def logits(self, ids: np.ndarray, present: np.ndarray) -> np.ndarray:
        """Class logits of padded token ids; ``present`` marks real tokens."""
        n, width = ids.shape
        heads = self.config["n_heads"]
        x = self._norm(self.weights["embeddings.word_embeddings.weight"][ids]
                       + self.weights["embeddings.position_embeddings.weight"][:width], "embeddings.LayerNorm")

        def split(y: np.ndarray) -> np.ndarray:
            return y.reshape(n, width, heads, -1).transpose(0, 2, 1, 3)

        for layer in range(self.config["n_layers"]):
            at = f"transformer.layer.{layer}"
            q, k, v = (split(self._linear(x, f"{at}.attention.{p}_lin")) for p in "qkv")
            scores = q @ k.transpose(0, 1, 3, 2) / sqrt(q.shape[-1])
            scores = np.where(present[:, None, None, :], scores, -np.inf)
            share = np.exp(scores - scores.max(-1, keepdims=True))
            context = (share / share.sum(-1, keepdims=True) @ v).transpose(0, 2, 1, 3).reshape(n, width, -1)
            x = self._norm(x + self._linear(context, f"{at}.attention.out_lin"), f"{at}.sa_layer_norm")
            x = self._norm(x + self._linear(gelu(self._linear(x, f"{at}.ffn.lin1")), f"{at}.ffn.lin2"), f"{at}.output_layer_norm")
        return self._linear(np.maximum(self._linear(x[:, 0], "pre_classifier"), 0), "classifier")

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        """Logits of every text; those of a text longer than the model takes are the mean over its windows, by tokens."""
        return np.concatenate([self._text_logits(part) for part in stretches(texts)])

    def _text_logits(self, texts: list[str]) -> np.ndarray:
        windows = [(i, w) for i, e in enumerate(self.tokenizer.encode_batch(texts)) for w in (e, *e.overflowing)]
        of = np.array([i for i, _ in windows], np.int64)
        # Tokens that frame every window do not count, except in a text without any other.
        weights = np.array([max(1, len(w.ids) - sum(w.special_tokens_mask)) for _, w in windows], np.float32)
        total = np.zeros((len(texts), len(self.weights["classifier.bias"])), np.float32)
        np.add.at(total, of, self._window_logits([w.ids for _, w in windows]) * weights[:, None])
        return total / np.bincount(of, weights, len(texts)).astype(np.float32)[:, None]

    def _window_logits(self, encoded: list[list[int]]) -> np.ndarray:
        """Logits of token ids that the model takes at once; those of like length share a batch."""
        order = sorted(range(len(encoded)), key=lambda i: -len(encoded[i]))
        inner = len(self.weights["transformer.layer.0.ffn.lin1.bias"])
        out = np.empty((len(encoded), len(self.weights["classifier.bias"])), np.float32)
        while order:
            width = len(encoded[order[0]])
            batch = order[:max(1, CELLS_AT_ONCE // (width * max(width * self.config["n_heads"], inner)))]
            order = order[len(batch):]
            ids = np.zeros((len(batch), width), np.int64)
            for row, i in enumerate(batch):
                ids[row, :len(encoded[i])] = encoded[i]
            lengths = np.array([len(encoded[i]) for i in batch])
            out[batch] = self.logits(ids, np.arange(width) < lengths[:, None])
        return out


@dataclass(frozen=True)
class StoredRelease:
    """Loader of one model release, whose files were sent to all workers; equal releases share a loaded model."""

    name: str
    files: object = field(compare=False)

    def __call__(self) -> DistilBertClassifier:
        return DistilBertClassifier(self.files.value)


def latest_release(model_files: DataFrame) -> StoredRelease:
    """The release with the latest date among (``model_version``, ``released_on``, ``path``, ``content``) rows.

    The driver gets the files of that one release only.
    """
    newest = model_files.agg(F.max(F.struct("released_on", "model_version"))["model_version"]).first()[0]
    if newest is None:
        raise ValueError("there is no model release")
    files = {r.path: bytes(r.content) for r in model_files.where(F.col("model_version") == newest).select("path", "content").collect()}
    return StoredRelease(newest, model_files.sparkSession.sparkContext.broadcast(files))
