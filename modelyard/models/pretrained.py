"""Text scoring with a pretrained sequence classifier exported to ONNX."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from modelyard.models.base import softmax
from modelyard.operators.blocks import map_blocks_with_setup
from modelyard.operators.tokenization import EncodeFn, load_encoder, padded

MAX_MODEL_BYTES = 1024**3
WINDOWS_PER_CALL = 64


@dataclass(frozen=True)
class PretrainedClassifier:
    """A broadcast ONNX model that maps ``input_ids`` and ``attention_mask`` to logits, and its ``tokenizers`` file.

    ``opening`` and ``closing`` are the special tokens that the model expects around a text, if any. Texts longer than
    ``max_length`` tokens are split into consecutive windows, whose logits are averaged, weighted by length. Set
    ``truncate`` to score only the first window, for models designed to classify a text from its beginning.
    """

    model: Broadcast
    vocabulary: Broadcast
    pad_id: int
    max_length: int = 128
    opening: Sequence[int] = ()
    closing: Sequence[int] = ()
    truncate: bool = False

    @classmethod
    def of_words(
        cls,
        spark: SparkSession,
        model_bytes: bytes,
        words: Sequence[str],
        truncate: bool = True,
    ) -> "PretrainedClassifier":
        """Build a classifier with a word-level tokenizer. A token's ID is the index of its first occurrence in ``words``.

        ``words`` must include ``[PAD]``, ``[UNK]`` and the start token ``[CLS]``. Text is lowercased and split into
        runs of letters, marks and numbers.
        """
        from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

        token_ids = {word: index for index, word in reversed(list(enumerate(words)))}
        tokenizer = Tokenizer(models.WordLevel(token_ids, "[UNK]"))
        tokenizer.normalizer = normalizers.Lowercase()
        tokenizer.pre_tokenizer = pre_tokenizers.Split(
            Regex(r"[^\p{L}\p{M}\p{N}]+"), "removed"
        )
        broadcasts = map(
            spark.sparkContext.broadcast,
            (bytes(model_bytes), tokenizer.to_str().encode()),
        )
        return cls(
            *broadcasts,
            pad_id=token_ids["[PAD]"],
            opening=[token_ids["[CLS]"]],
            truncate=truncate
        )

    def classify(self, df: DataFrame, text_col: str) -> DataFrame:
        """Replace ``text_col`` with the most probable class as ``prediction`` and its probability as ``confidence``."""

        def setup() -> Callable[[np.ndarray], Sequence[np.ndarray]]:
            import onnxruntime

            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            session = onnxruntime.InferenceSession(self.model.value, options)
            return partial(self._score, load_encoder(self.vocabulary.value), session)

        keep_cols = [name for name in df.columns if name != text_col]
        return map_blocks_with_setup(
            df, keep_cols, [text_col], setup, "prediction int, confidence double"
        )

    def _score(
        self, encode: EncodeFn, session: Any, texts: np.ndarray
    ) -> Sequence[np.ndarray]:
        window_size = self.max_length - len(self.opening) - len(self.closing)
        windows = [
            (
                text_index,
                [*self.opening, *ids[start : start + window_size], *self.closing],
            )
            for text_index, ids in enumerate(encode(texts))
            for start in range(0, 1 if self.truncate else max(len(ids), 1), window_size)
        ]
        # Batch windows of similar length together to minimize padding overhead.
        text_indices, sequences = zip(
            *sorted(windows, key=lambda window: len(window[1]))
        )
        batch_starts = range(0, len(sequences), WINDOWS_PER_CALL)
        logits = np.concatenate(
            [
                self._logits(session, sequences[start : start + WINDOWS_PER_CALL])
                for start in batch_starts
            ]
        )
        weights = np.maximum([len(sequence) for sequence in sequences], 1)
        weighted_sums = np.column_stack(
            [np.bincount(text_indices, weights * column) for column in logits.T]
        )
        probs = softmax(weighted_sums / np.bincount(text_indices, weights)[:, None])
        return probs.argmax(axis=1), probs.max(axis=1)

    def _logits(self, session: Any, sequences: Sequence[list[int]]) -> np.ndarray:
        ids, mask = padded(sequences, max(len(sequences[-1]), 1), self.pad_id)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(
            None,
            {
                model_input.name: inputs[model_input.name]
                for model_input in session.get_inputs()
            },
        )[0]
