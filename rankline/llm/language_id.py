"""Language identification by a small bidirectional recurrent network over bytes.

The network reads windows of a text in both directions with gated recurrent units and labels every byte. It is
trained in numpy by backpropagation through time on a bounded sample of labelled texts. A document's language
is the one with the highest mean probability over all its letters, and that mean is the score.

Gates are straight lines cut off at 0 and 1, and states are cut off at -1 and 1, so that a step is a few
multiplications; many windows are read side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankline.llm.frames import held_out, map_batches, read_table, text_bytes, text_slices

MAX_TRAINING_DOCS = 3_000
WINDOW_BYTES = 64
HIDDEN = 12
STEPS = 500
BATCH = 128
LEARNING_RATE = 0.01
UNKNOWN = "und"


class Network:
    """Two recurrent layers over bytes, one per direction, and a softmax over languages at every byte."""

    def __init__(self, n_languages: int, hidden: int = HIDDEN, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.hidden = hidden
        self.weights = {}
        for side in ("forward", "backward"):
            # By byte, what it adds to the update gate, the reset gate and the new state, biases included.
            self.weights[f"{side}.bytes"] = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
            self.weights[f"{side}.gates"] = rng.normal(0, 0.3, (hidden, 2 * hidden)).astype(np.float32)
            self.weights[f"{side}.state"] = rng.normal(0, 0.3, (hidden, hidden)).astype(np.float32)
        self.weights["out"] = rng.normal(0, 0.3, (2 * hidden, n_languages)).astype(np.float32)
        self.weights["bias"] = np.zeros(n_languages, np.float32)

    def states(self, data: np.ndarray, side: str, trace: list | None = None) -> np.ndarray:
        """States (step, window, unit) after each byte of ``data`` (step, window)."""
        n, w = self.hidden, self.weights
        table, gates, inner = w[f"{side}.bytes"], w[f"{side}.gates"], w[f"{side}.state"]
        state = np.zeros((data.shape[1], n), np.float32)
        out = np.empty((*data.shape, n), np.float32)
        for t in range(len(data)) if side == "forward" else reversed(range(len(data))):
            given = table.take(data[t], axis=0)
            gate = state @ gates
            gate += given[:, : 2 * n]
            gate *= 0.25
            gate += 0.5
            np.clip(gate, 0, 1, out=gate)
            update, reset = gate[:, :n], gate[:, n:]
            new = (reset * state) @ inner
            new += given[:, 2 * n :]
            np.clip(new, -1, 1, out=new)
            if trace is not None:
                trace.append((t, state, update, reset, new))
            state = state + update * (new - state)
            out[t] = state
        return out

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities for rows of joined states."""
        z = states @ self.weights["out"] + self.weights["bias"]
        z -= z.max(axis=-1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=-1, keepdims=True)
        return z

    def gradients(self, data: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the bytes where ``counts`` is 1, and its gradient by weight."""
        n, w = self.hidden, self.weights
        traces = {"forward": [], "backward": []}
        joined = np.concatenate([self.states(data, side, trace) for side, trace in traces.items()], axis=2)
        p = self.probabilities(joined)
        steps, windows = np.indices(data.shape)
        total = max(float(counts.sum()), 1.0)
        loss = -float((np.log(p[steps, windows, labels] + 1e-9) * counts).sum()) / total
        error = p
        error[steps, windows, labels] -= 1
        error *= (counts / total)[:, :, None]
        flat = error.reshape(-1, error.shape[2])
        grads = {"out": joined.reshape(-1, 2 * n).T @ flat, "bias": flat.sum(axis=0)}
        back = error @ w["out"].T
        for k, (side, trace) in enumerate(traces.items()):
            gates, inner = w[f"{side}.gates"], w[f"{side}.state"]
            d_bytes, d_gates, d_inner = np.zeros_like(w[f"{side}.bytes"]), np.zeros_like(gates), np.zeros_like(inner)
            carried = np.zeros((data.shape[1], n), np.float32)
            for t, state, update, reset, new in reversed(trace):
                d = carried + back[t][:, k * n : (k + 1) * n]
                d_new = d * update * (np.abs(new) < 1)
                d_held = d_new @ inner.T
                d_update = d * (new - state) * ((update > 0) & (update < 1)) * 0.25
                d_reset = d_held * state * ((reset > 0) & (reset < 1)) * 0.25
                d_gate = np.concatenate([d_update, d_reset], axis=1)
                d_gates += state.T @ d_gate
                d_inner += (reset * state).T @ d_new
                np.add.at(d_bytes, data[t], np.concatenate([d_gate, d_new], axis=1))
                carried = d * (1 - update) + d_held * reset + d_gate @ gates.T
            grads |= {f"{side}.bytes": d_bytes, f"{side}.gates": d_gates, f"{side}.state": d_inner}
        return loss, grads


def letter_mask(data: np.ndarray) -> np.ndarray:
    """Bytes that belong to a letter: ASCII letters, and all bytes of other characters."""
    lower = data | 32
    return ((lower >= 97) & (lower <= 122)) | (data >= 128)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` as windows (step, window), padded with 0, and each window's text."""
    data, offsets = text_bytes(texts)
    sizes = -(-np.diff(offsets) // WINDOW_BYTES)
    owner = np.repeat(np.arange(len(texts)), sizes)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    start = offsets[:-1][owner] + number * WINDOW_BYTES
    place = start + np.arange(WINDOW_BYTES)[:, None]
    padded = np.append(data, np.uint8(0))
    return padded[np.where(place < offsets[1:][owner], place, len(data))], owner


def fit_languages(texts: list[str], langs: list[str], steps: int = STEPS, seed: int = 1) -> tuple[list[str], Network | None]:
    """Languages in order and the trained network; None if there is nothing to tell apart."""
    names = sorted(set(langs))
    data, owner = windows_of(pa.array(texts, pa.string()))
    if not data.shape[1]:
        return names, None
    labels = np.searchsorted(names, langs)[owner]
    rng = np.random.default_rng(seed)
    network = Network(len(names), seed=seed)
    by_language = [np.flatnonzero(labels == k) for k in range(len(names))]
    by_language = [rows for rows in by_language if len(rows)]
    mean = {k: np.zeros_like(v) for k, v in network.weights.items()}
    square = {k: np.zeros_like(v) for k, v in network.weights.items()}
    for step in range(1, steps + 1):
        # As many windows of each language, so that a rare one isn't overlooked.
        rows = np.concatenate([rng.choice(own, BATCH // len(by_language) + 1) for own in by_language])
        part = data[:, rows]
        _, grads = network.gradients(part, np.broadcast_to(labels[rows], part.shape), letter_mask(part).astype(np.float32))
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        rate = LEARNING_RATE * min(1.0, 2 * (1 - step / (steps + 1)))
        for k, g in grads.items():
            g = g / max(norm, 1.0)
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            network.weights[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return names, network


def document_probabilities(texts: pa.Array, network: Network, width: int = 2048) -> np.ndarray:
    """Mean language probabilities over the letters of each whole text; zeros where there are none."""
    data, owner = windows_of(texts)
    total, letters = np.zeros((len(texts), len(network.weights["bias"]))), np.zeros(len(texts))
    for at in range(0, data.shape[1], width):
        part = data[:, at : at + width]
        mask = letter_mask(part).astype(np.float32)
        states = np.concatenate([network.states(part, "forward"), network.states(part, "backward")], axis=2)
        sums = (network.probabilities(states) * mask[:, :, None]).sum(axis=0)
        np.add.at(total, owner[at : at + width], sums)
        np.add.at(letters, owner[at : at + width], mask.sum(axis=0))
    return total / np.maximum(letters, 1)[:, None]


def _predict(model_sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, network = model_sent.value
        for batch in batches:
            for part in text_slices(batch, 1):
                texts = part.column(1)
                known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
                if network is None:
                    known = np.zeros(len(texts), bool)
                    chance = np.zeros((len(texts), 1))
                else:
                    chance = document_probabilities(texts, network)
                best = chance.argmax(axis=1)
                langs = [names[k] if is_known else UNKNOWN for k, is_known in zip(best, known)]
                scores = np.where(known, np.clip(chance.max(axis=1), 0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["row", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: tuple[list[str], Network | None], text_col: str = "text") -> DataFrame:
    """``docs`` as (row, lang_pred, score): its other columns, the language of the whole text and its mean probability.

    A text that is null or has no letter is ``und`` with score 0.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(rows, _predict(sent), f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double")


def training_rows(docs: DataFrame, limit: int = MAX_TRAINING_DOCS) -> tuple[list[str], list[str]]:
    """Texts and languages of at most ``limit`` documents outside the held-out fold, chosen by a hash of the id."""
    labelled = docs.where(~held_out(F.col("doc_id"), 4, 2) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = labelled.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    rows = sorted(labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id").collect())
    return [r.text for r in rows], [r.lang for r in rows]


def corpus_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document of the corpus, learned from its labelled documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    model = fit_languages(*training_rows(docs))
    return predict_languages(docs.drop("lang"), model).select("row.doc_id", held_out(F.col("row.doc_id"), 4, 2).alias("held_out"), "lang_pred", "score")
