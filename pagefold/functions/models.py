"""Title scoring with a zero-shot model that the user supplies.

A scorer has ``score(titles) -> array (n titles, n labels)``; the classifier
operator builds one per task and calls it on Arrow batches. Model libraries
are imported on the executor, so the driver needs none of them, and a model
that cannot be loaded fails the job instead of falling back silently.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HYPOTHESIS = "This example is {}."

#: Titles whose sentence pairs, one for each label, go through the model at a time.
TITLES_AT_A_TIME = 64


class SentencePairScorer:
    """Zero-shot scoring with a sentence-pair model in ONNX form.

    The model says how far a title entails "This example is <label>."; a
    softmax over a title's labels turns these logits into its scores.
    """

    def __init__(self, labels, model: bytes, tokenizer: bytes, entailment: int = 2, max_length: int = 128):
        import onnxruntime
        from tokenizers import Tokenizer

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1  # a task has one core
        self.session = onnxruntime.InferenceSession(model, options, providers=["CPUExecutionProvider"])
        self.inputs = {i.name for i in self.session.get_inputs()}
        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        self.tokenizer.enable_truncation(max_length)
        self.tokenizer.enable_padding()
        self.hypotheses = [HYPOTHESIS.format(label) for label in labels]
        self.entailment = entailment

    def score(self, titles: list[str]) -> np.ndarray:
        parts = [titles[k : k + TITLES_AT_A_TIME] for k in range(0, len(titles), TITLES_AT_A_TIME)]
        return np.concatenate([self._score(part) for part in parts])

    def _score(self, titles: list[str]) -> np.ndarray:
        pairs = self.tokenizer.encode_batch([(t, h) for t in titles for h in self.hypotheses])
        arrays = {
            "input_ids": [p.ids for p in pairs],
            "attention_mask": [p.attention_mask for p in pairs],
            "token_type_ids": [p.type_ids for p in pairs],
        }
        feed = {name: np.array(rows, dtype=np.int64) for name, rows in arrays.items() if name in self.inputs}
        logits = self.session.run(None, feed)[0][:, self.entailment].reshape(len(titles), -1).astype("float64")
        weights = np.exp(logits - logits.max(axis=1, keepdims=True))
        return weights / weights.sum(axis=1, keepdims=True)


def model_scorer_factory(files: DataFrame, folder: str) -> Callable:
    """Scorer factory for the model that ``folder`` holds in a table of files ``(path, content in Base64)``.

    Only the model's two files are read. They are broadcast, so an executor
    fetches them once, however many tasks it runs.
    """
    names = [f"{folder}/model.onnx", f"{folder}/tokenizer.json"]
    found = files.where(F.col("path").isin(names)).select("path", F.unbase64("content").alias("content")).distinct()
    content = {row["path"]: bytes(row["content"]) for row in found.collect()}
    if missing := [name for name in names if name not in content]:
        raise FileNotFoundError(f"not among the model files: {', '.join(missing)}")
    shipped = files.sparkSession.sparkContext.broadcast([content[name] for name in names])

    def build(labels) -> SentencePairScorer:
        return SentencePairScorer(labels, *shipped.value)

    return build
