"""Batch inference with a pretrained transformer classifier that was exported to ONNX.

The executors need ``onnxruntime`` and ``tokenizers``. Any sequence classifier with the standard inputs
works, for instance DistilBERT fine-tuned on SST-2 (Sanh et al., 2019).
"""

import json
import os

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from chatmood.models.scoring import Classifier, Predict, batch_classifier

# Architectures whose position ids start after the padding id, which reduces the maximum sequence length.
_POSITION_OFFSET_MODEL_TYPES = {
    "roberta",
    "xlm-roberta",
    "camembert",
    "longformer",
    "mpnet",
}


def transformer_classifier(
    spark: SparkSession, model_dir: str, batch_size: int = 64
) -> Classifier:
    """Build a classifier from a directory containing ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    Spark copies the directory to each executor once. On a cluster it must be on shared storage, and
    two models in one application need different directory names. A text that exceeds the maximum
    sequence length is scored in consecutive windows, whose logits are averaged, weighted by length.
    """
    spark.sparkContext.addFile(model_dir, recursive=True)
    dir_name = model_dir.rstrip("/").rpartition("/")[2]
    n_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load_model() -> Predict:
        import onnxruntime
        from tokenizers import Tokenizer

        local_dir = SparkFiles.get(dir_name)
        with open(os.path.join(local_dir, "config.json"), encoding="utf-8") as file:
            config = json.load(file)
        labels = [
            config["id2label"][str(label_id)].upper()
            for label_id in range(len(config["id2label"]))
        ]
        # Spark already runs one task per core, so limit both libraries' threads to avoid oversubscription.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_file(os.path.join(local_dir, "tokenizer.json"))
        tokenizer.no_padding()
        position_offset = (
            config["pad_token_id"] + 1
            if config.get("model_type") in _POSITION_OFFSET_MODEL_TYPES
            else 0
        )
        tokenizer.enable_truncation(config["max_position_embeddings"] - position_offset)
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = n_threads
        session = onnxruntime.InferenceSession(
            os.path.join(local_dir, "model.onnx"), options
        )
        input_names = [node.name for node in session.get_inputs()]

        def compute_logits(windows: list[list[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(max(1, lengths.max())) < lengths[:, None]
            ids = np.full(mask.shape, config.get("pad_token_id") or 0, np.int64)
            ids[mask] = [token for window in windows for token in window]
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": ids * 0,
            }
            return session.run(None, {name: inputs[name] for name in input_names})[0]

        def predict(texts: list[str]) -> list[tuple[str, float]]:
            windows = [
                (text_idx, window.ids)
                for text_idx, encoding in enumerate(tokenizer.encode_batch(texts))
                for window in (encoding, *encoding.overflowing)
            ]
            # Batch windows of similar length together to minimize padding.
            windows.sort(key=lambda window: len(window[1]))
            logit_sums = np.zeros((len(texts), len(labels)))
            weights = np.zeros((len(texts), 1))
            for start in range(0, len(windows), batch_size):
                text_indices, ids = map(
                    list, zip(*windows[start : start + batch_size], strict=True)
                )
                lengths = np.array([[max(1, len(window))] for window in ids])
                np.add.at(logit_sums, text_indices, compute_logits(ids) * lengths)
                np.add.at(weights, text_indices, lengths)
            logits = logit_sums / weights
            confidences = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(
                axis=1
            )
            return [
                (labels[idx], p)
                for idx, p in zip(
                    logits.argmax(axis=1), confidences.tolist(), strict=True
                )
            ]

        return predict

    return batch_classifier(load_model)
