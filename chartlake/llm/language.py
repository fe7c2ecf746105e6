"""Language identification with a small byte-level CNN (based on Kim, 2014), implemented in NumPy.

Filters of several widths are convolved over a fixed-length window, max-pooled, and fed to a softmax
classifier. A text's prediction uses the length-weighted average of the logits of all its windows.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.batches import decode_utf8, make_predict_udf, concat_ranges
from chartlake.llm.documents import with_struct_fields
from chartlake.llm.training import sample_labelled_documents

UNKNOWN_LANGUAGE = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)

_WINDOW_BATCH_SIZE = 64
_LEARNING_RATE = 0.01


class LanguageModel(NamedTuple):
    """CNN parameters. `filters[w][j, byte]` holds the weights of `byte` at offset j in the w-th filter bank."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map per filter width, indexed by (position, window, filter)."""
        by_position = windows.T.astype(np.intp)
        feature_maps = []
        for bank in self.filters:
            n_positions = WINDOW_BYTES - len(bank) + 1
            feature_maps.append(bank[0].take(by_position[:n_positions], axis=0))
            for offset in range(1, len(bank)):
                feature_maps[-1] += bank[offset].take(
                    by_position[offset : offset + n_positions], axis=0
                )
        return feature_maps

    def logits(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.hstack(
            [feature_map.max(axis=0) for feature_map in self.responses(windows)]
        )
        return pooled.clip(min=0) @ self.weights + self.bias

    def predict(self, texts: list[bytes]) -> pa.Array:
        texts = [_normalize_text(text) for text in texts]
        valid_rows = [row for row, text in enumerate(texts) if text and self.languages]
        languages = np.full(len(texts), UNKNOWN_LANGUAGE, object)
        scores = np.zeros(len(texts))
        if valid_rows:
            sizes = np.array([len(texts[row]) for row in valid_rows])
            n_windows = -(-sizes // WINDOW_BYTES)
            padded = (
                texts[row].ljust(count * WINDOW_BYTES, b"\0")
                for row, count in zip(valid_rows, n_windows)
            )
            windows = np.frombuffer(b"".join(padded), np.uint8).reshape(
                -1, WINDOW_BYTES
            )
            batch_starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
            logits = np.vstack(
                [
                    self.logits(windows[start : start + _WINDOW_BATCH_SIZE])
                    for start in batch_starts
                ]
            )
            offsets = concat_ranges(np.zeros_like(n_windows), n_windows) * WINDOW_BYTES
            lengths = (np.repeat(sizes, n_windows) - offsets).clip(max=WINDOW_BYTES)
            probs = _softmax(
                np.add.reduceat(
                    logits * lengths[:, None], np.cumsum(n_windows) - n_windows
                )
                / sizes[:, None]
            )
            languages[valid_rows] = np.array(self.languages, object)[
                probs.argmax(axis=1)
            ]
            scores[valid_rows] = probs.max(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 16 << 20,
    filters_per_width: int = 24,
    steps: int = 1200,
) -> LanguageModel:
    """Train with Adam on random windows from a labelled sample, limited by `max_rows` and `max_bytes`.

    `labels` has `doc_id` and the language as `label`. Texts that contain no letters are skipped.
    """
    sample = sample_labelled_documents(docs, labels, max_rows, max_bytes)
    examples = [
        (text, label)
        for text, label in zip(map(_normalize_text, sample.texts), sample.labels)
        if text
    ]
    languages = sorted({label for _, label in examples})
    rng = np.random.default_rng(0)
    model = LanguageModel(
        languages,
        [
            rng.normal(0, 0.1, (width, 256, filters_per_width)).astype(np.float32)
            for width in FILTER_WIDTHS
        ],
        rng.normal(
            0, 0.1, (len(FILTER_WIDTHS) * filters_per_width, len(languages))
        ).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return model

    corpus = np.frombuffer(b"".join(text for text, _ in examples), np.uint8)
    sizes = np.array([len(text) for text, _ in examples])
    text_starts = np.cumsum(sizes) - sizes
    targets = np.searchsorted(languages, [label for _, label in examples])
    params = [*model.filters, model.weights, model.bias]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        # Truncate about half of the windows to mimic the partial window at the end of a text.
        rows = rng.integers(len(examples), size=_WINDOW_BATCH_SIZE)
        lengths = np.minimum(
            rng.integers(4, 2 * WINDOW_BYTES, len(rows)).clip(max=WINDOW_BYTES),
            sizes[rows],
        )
        window_starts = text_starts[rows] + rng.integers(sizes[rows] - lengths + 1)
        offsets = np.arange(WINDOW_BYTES)
        windows = corpus.take(window_starts[:, None] + offsets, mode="clip") * (
            offsets < lengths[:, None]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params,
            compute_gradients(model, windows, targets[rows]),
            first_moments,
            second_moments,
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, using only the `text` column.

    Null texts and texts without letters get `und` and 0, as do all texts if the model was trained without
    labels. Ties go to the language that sorts first. Duplicate rows get the same result, long texts
    are never truncated, and empty input returns no rows.
    """
    predict_udf = make_predict_udf(
        docs.sparkSession, model, "lang_pred string, score double"
    )
    return with_struct_fields(docs, predict_udf(F.col("text")), "lang_pred", "score")


def compute_gradients(
    model: LanguageModel, windows: np.ndarray, targets: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the mean cross-entropy loss for each filter bank, the weights and the bias."""
    feature_maps = model.responses(windows)
    pooled = np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]).clip(
        min=0
    )
    logit_grads = _softmax(pooled @ model.weights + model.bias)
    logit_grads[np.arange(len(targets)), targets] -= 1
    logit_grads /= len(targets)
    pooled_grads = np.hsplit(
        logit_grads @ model.weights.T * (pooled > 0), len(feature_maps)
    )

    bank_grads = [np.zeros_like(bank) for bank in model.filters]
    for bank_grad, feature_map, pooled_grad in zip(
        bank_grads, feature_maps, pooled_grads
    ):
        max_positions = feature_map.argmax(axis=0)
        for offset, offset_grad in enumerate(bank_grad):
            input_bytes = np.take_along_axis(windows, max_positions + offset, axis=1)
            np.add.at(
                offset_grad, (input_bytes, np.arange(offset_grad.shape[1])), pooled_grad
            )
    return [*bank_grads, pooled.T @ logit_grads, logit_grads.sum(axis=0)]


def _normalize_text(text: bytes) -> bytes:
    """Lowercase the text, or return empty bytes if it contains no letters."""
    decoded = decode_utf8(text)
    return decoded.lower().encode() if any(map(str.isalpha, decoded)) else b""


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
