"""Text classification: the stand-in model as native expressions and user models in Arrow batches.

A text model gives, for a batch of cleaned texts, one row of class logits per
text; the prediction is the index of the largest logit (the first one wins a
tie) and the logits get no softmax.  User models run in a pandas UDF: the
model is loaded once per Python worker, each Arrow batch is scored in one call,
and when that call fails the batch is retried text by text so that only the
failing texts are marked as model errors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, FloatType, IntegerType, StringType, StructField, StructType

N_CLASSES = 11
STANDIN_VERSION = "standin-1"

#: Default vocabulary of the word tokenizer, in id order (id = 1 + position).
DEFAULT_VOCABULARY: tuple[str, ...] = (
    "por", "que", "porque", "atencion", "realidad", "servicio", "cajero", "tarjeta", "cuenta", "banco",
)

STATUS_OK = ("0", "Successfull")
STATUS_MISSING = ("1", "Invalid Parameters")
MODEL_ERROR_CODE = "2"


def argmax(logits: Column) -> Column:
    """Zero-based index of the largest value; the first wins a tie."""
    return (F.array_position(logits, F.array_max(logits)) - 1).cast("int")


def standin_logits(words: Column, n_classes: int = N_CLASSES) -> Column:
    """Stand-in model: logit k counts the words whose length modulo ``n_classes`` is k."""
    lengths = F.transform(words, lambda w: F.length(w) % n_classes)
    return F.transform(
        F.sequence(F.lit(0), F.lit(n_classes - 1)),
        lambda k: F.size(F.filter(lengths, lambda n: n == k)).cast("float"),
    )


def word_token_ids(words: Column, vocabulary: Sequence[str] = DEFAULT_VOCABULARY,
                   max_length: int = 512) -> Column:
    """Token ids of words: 1 + position in ``vocabulary``, 0 when absent; first ``max_length`` kept."""
    items = []
    seen = set()
    for i, w in enumerate(vocabulary):
        if w not in seen:
            seen.add(w)
            items += [F.lit(w), F.lit(i + 1)]
    lookup = F.create_map(*items) if items else F.create_map().cast("map<string,int>")
    kept = F.slice(words, 1, max_length) if max_length >= 1 else F.array().cast("array<string>")
    return F.transform(kept, lambda w: F.coalesce(F.try_element_at(lookup, w), F.lit(0)))


@dataclass(frozen=True)
class StandInTextModel:
    """Python form of the stand-in, for the user-model path: logit k counts words of length % 11 == k."""

    version: str = STANDIN_VERSION
    n_classes: int = N_CLASSES

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        out = np.zeros((len(texts), self.n_classes), dtype="float32")
        for i, text in enumerate(texts):
            for word in (text.split(" ") if text else []):
                if word:
                    out[i, len(word) % self.n_classes] += 1
        return out


@dataclass(frozen=True)
class StandInLoader:
    """Picklable loader of the stand-in text model."""

    def __call__(self):
        return StandInTextModel()


RESULT_TYPE = StructType([
    StructField("pred", IntegerType()),
    StructField("output", ArrayType(FloatType())),
    StructField("version", StringType()),
    StructField("error", StringType()),
    StructField("message", StringType()),
])

_LOADED: dict[object, object] = {}


def _model_for(loader: Callable[[], object]):
    model = _LOADED.get(loader)
    if model is None:
        model = loader()
        _LOADED[loader] = model
    return model


def _rows_for(model, texts: list[str]) -> list[tuple]:
    logits = np.asarray(model.predict(texts), dtype="float32")
    version = str(model.version)
    return [(int(np.argmax(row)), [float(v) for v in row], version) for row in logits]


def classify_with_model(text: Column, raw: Column, loader: Callable[[], object]) -> Column:
    """Struct of pred, output, version, error and message per row.

    ``raw`` is the comment before clean-up: a missing raw comment is rejected
    with error '1' before the model sees it, while empty text is scored.  A
    failing batch is retried row by row; rows that still fail get error '2'
    with the error text.  ``loader`` must be picklable and hashable; the model
    it returns needs ``predict(texts) -> logits`` and ``version``.
    """

    @pandas_udf(RESULT_TYPE)
    def run(texts: pd.Series, present: pd.Series) -> pd.DataFrame:
        model = _model_for(loader)
        idx = [i for i in range(len(texts)) if bool(present.iloc[i])]
        batch = [texts.iloc[i] or "" for i in idx]
        results: dict[int, tuple] = {}
        try:
            for i, row in zip(idx, _rows_for(model, batch)):
                results[i] = row + STATUS_OK
        except Exception:
            for i, t in zip(idx, batch):
                try:
                    results[i] = _rows_for(model, [t])[0] + STATUS_OK
                except Exception as exc:
                    results[i] = (None, None, None, MODEL_ERROR_CODE, f"{type(exc).__name__}: {exc}")
        rows = [results.get(i, (None, None, None) + STATUS_MISSING) for i in range(len(texts))]
        return pd.DataFrame(rows, columns=["pred", "output", "version", "error", "message"])

    return run(text, raw.isNotNull())


# ---------------------------------------------------------------- user tokenizers and models

_TOKENIZERS: dict[str, object] = {}


def _tokenizer(path: str):
    tok = _TOKENIZERS.get(path)
    if tok is None:
        from tokenizers import Tokenizer

        tok = Tokenizer.from_file(path)
        _TOKENIZERS[path] = tok
    return tok


def tokenize_text(text: Column, tokenizer_path: str, max_length: int | None = None) -> Column:
    """Token ids of each text from a saved ``tokenizers`` tokenizer, loaded once per Python worker.

    Without ``max_length`` nothing is cut; with it, the first ``max_length`` ids are kept.
    """

    @pandas_udf(ArrayType(IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        tok = _tokenizer(tokenizer_path)
        present = [t if t is not None else "" for t in texts]
        ids = [e.ids for e in tok.encode_batch(present)]
        if max_length is not None:
            ids = [i[:max_length] for i in ids]
        return pd.Series([i if t is not None else None for i, t in zip(ids, texts)])

    return encode(text)


def read_model_version(path: str) -> str:
    """The model version: the last non-empty line of its version file, stripped."""
    with open(path, encoding="utf-8") as handle:
        lines = [line.strip() for line in handle if line.strip()]
    if not lines:
        raise ValueError(f"version file {path} is empty")
    return lines[-1]


def stamp_model_version(df, version: str, column: str = "version"):
    """Tag every row with the model version."""
    return df.withColumn(column, F.lit(version))


@dataclass(frozen=True)
class OnnxTextModel:
    """Loader of a user's sequence-classification model exported to ONNX.

    ``model_path`` is the ONNX graph taking ``input_ids`` and
    ``attention_mask``; ``tokenizer_path`` a saved ``tokenizers`` tokenizer;
    ``version_path`` the version file.  Texts are encoded without truncation
    unless ``max_length`` is set, and given to the model in batches of at most
    ``most_tokens`` tokens, padding included.  Calling the loader returns an object with
    ``predict(texts)`` and ``version``, as ``classify_with_model`` expects.
    """

    model_path: str
    tokenizer_path: str
    version_path: str
    max_length: int | None = None
    most_tokens: int = 1 << 16

    def __call__(self):
        try:
            import onnxruntime
        except ImportError as exc:
            raise RuntimeError("scoring an ONNX model needs onnxruntime") from exc
        return _OnnxRunner(onnxruntime.InferenceSession(self.model_path), _tokenizer(self.tokenizer_path),
                           read_model_version(self.version_path), self.max_length, self.most_tokens)


def padded_batches(lengths: Sequence[int], most_tokens: int) -> Iterator[list[int]]:
    """Places of all texts, longest first, in batches that hold at most ``most_tokens`` once padded to their longest text.

    A text beyond that is a batch of its own, so it does not widen the others.
    """
    order = sorted(range(len(lengths)), key=lambda i: -lengths[i])
    start = 0
    while start < len(order):
        end = start + max(1, most_tokens // max(1, lengths[order[start]]))
        yield order[start:end]
        start = end


class _OnnxRunner:
    def __init__(self, session, tokenizer, version: str, max_length: int | None, most_tokens: int = 1 << 16):
        self.session, self.tokenizer, self.version, self.max_length = session, tokenizer, version, max_length
        self.most_tokens = most_tokens
        self.inputs = {i.name for i in session.get_inputs()}

    def predict(self, texts: Sequence[str]) -> np.ndarray:
        encoded = [e.ids for e in self.tokenizer.encode_batch(list(texts))]
        if self.max_length is not None:
            encoded = [ids[: self.max_length] for ids in encoded]
        logits: dict[int, np.ndarray] = {}
        for places in padded_batches([len(ids) for ids in encoded], self.most_tokens):
            width = len(encoded[places[0]]) or 1
            ids, mask = np.zeros((2, len(places), width), dtype="int64")
            for row, i in enumerate(places):
                ids[row, : len(encoded[i])] = encoded[i]
                mask[row, : len(encoded[i])] = 1
            feeds = {"input_ids": ids, "attention_mask": mask}
            found = self.session.run(None, {k: v for k, v in feeds.items() if k in self.inputs})[0]
            logits.update(zip(places, np.asarray(found)))
        return np.array([logits[i] for i in range(len(encoded))])
