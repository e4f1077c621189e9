"""Language identification using a recurrent network that labels every byte of a text.

The network processes the full text in both directions. To avoid a sequential pass over long texts,
each text is split into windows that run as a batch. Each window starts from an estimate of its
neighbours' final hidden states and is recomputed until that estimate matches their actual states.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    col,
    element_at,
    lit,
    map_from_arrays,
    when,
    xxhash64,
)

from samefirm.functions.ragged import Ragged, sum_runs
from samefirm.llm.documents import balanced_sample, staged, text_udf, text_or_empty
from samefirm.llm.fitting import adam
from samefirm.llm.gru import PADDING, ByteGru
from samefirm.llm.words import as_bytes

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_TRAINING_BATCH_SIZE = 128
# These only affect performance: the window size, the number of trailing bytes used to estimate a
# window's final hidden state, and the number of windows per batch.
_WINDOW_BYTES = 384
_GUESS_BYTES = 96
_INFERENCE_BATCH_SIZE = 1024
# Hidden states within this absolute tolerance are treated as converged.
_STATE_TOLERANCE = 1e-3
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``languages`` that its label indices map to."""

    languages: tuple[str, ...]
    network: ByteGru

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_documents: int = 8_000,
        max_sequences: int = 40_000,
        sequence_bytes: int = 64,
        hidden_size: int = 8,
        steps: int = 300,
        seed: int = 0,
    ) -> "LanguageModel":
        """Train on the ``text`` and ``lang`` of at most ``max_documents`` distinct texts.

        Each text is split in full into sequences of ``sequence_bytes`` (the backpropagation length),
        of which at most ``max_sequences`` are sampled. Both samples use equal quotas per language,
        and duplicate texts count once. Rows with a null language or no letters are excluded; if no
        rows remain, every prediction will be ``und``. A ``hidden_size`` of eight per direction is
        enough for a handful of languages; runtime grows with it.
        """
        sequences = _extract_byte_sequences(
            _sample_distinct_texts(documents, max_documents), sequence_bytes
        )
        sample = balanced_sample(sequences, "lang", "sequence", max_sequences).toArrow()

        rng = np.random.default_rng(seed)
        if not len(sample):
            return cls((UNDETERMINED,), ByteGru.untrained(1, hidden_size, rng))
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        symbols = _to_byte_windows(
            sample["sequence"].combine_chunks(), sequence_bytes
        ).items
        network = ByteGru.untrained(len(languages), hidden_size, rng)
        # Carry hidden states over between batches so that the model learns language switches.
        carry = network.blank_states(_TRAINING_BATCH_SIZE)

        def compute_batch_gradients() -> ByteGru:
            batch_indices = rng.integers(len(labels), size=_TRAINING_BATCH_SIZE)
            return network.gradients(
                symbols[batch_indices].T, labels[batch_indices], carry
            )

        adam(network, compute_batch_gradients, steps, rate=0.04)
        return cls(tuple(languages), network)

    def identify(
        self, documents: DataFrame, with_byte_labels: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its ``score`` and all ``probabilities`` for every row.

        Probabilities are averaged over all bytes of a document, regardless of length; ties go to
        the language that sorts first. Null texts and texts without letters get ``und`` with score 0.
        If ``with_byte_labels`` is set, ``byte_labels`` holds the most likely language for each UTF-8
        byte, as an index into ``languages``.
        """
        result = text_udf(
            lambda texts: self._label(texts, with_byte_labels),
            "pooled array<double>, byte_labels array<smallint>",
        )
        scored = documents.select(
            "doc_id",
            text_or_empty().rlike(_LETTER).alias("has_letter"),
            result.alias("result"),
        )
        languages = array(*map(lit, self.languages))
        pooled = col("result.pooled")
        top_language = element_at(
            languages, array_position(pooled, array_max(pooled)).cast("int")
        )
        is_known = col("has_letter") & (top_language != UNDETERMINED)
        return scored.select(
            "doc_id",
            when(is_known, top_language).otherwise(UNDETERMINED).alias("lang_pred"),
            when(is_known, array_max(pooled)).otherwise(0.0).alias("score"),
            map_from_arrays(languages, pooled).alias("probabilities"),
            *(["result.byte_labels"] if with_byte_labels else []),
        )

    def _label(self, texts: pa.Array, with_byte_labels: bool) -> pa.Array:
        windows = _to_byte_windows(texts, _WINDOW_BYTES)
        network = self.network
        symbols = windows.items
        pending = np.arange(len(windows.items))
        prob_sums = np.empty((len(self.languages), len(symbols)))
        labels = np.zeros_like(symbols)
        final_states = network.blank_states(len(symbols))
        for batch_indices in _split_into_batches(pending):
            final_states[:, batch_indices] = network.guess_last_states(
                symbols[batch_indices].T, _GUESS_BYTES
            )

        initial_states = _propagate_states(final_states, windows)
        while len(pending):
            for batch_indices in _split_into_batches(pending):
                carry = initial_states[:, batch_indices]
                probabilities = network.probabilities(
                    symbols[batch_indices].T.copy(), carry
                )
                final_states[:, batch_indices], prob_sums[:, batch_indices] = (
                    carry,
                    probabilities.sum(axis=0),
                )
                if with_byte_labels:
                    labels[batch_indices] = probabilities.argmax(axis=1).T
            propagated = _propagate_states(final_states, windows)
            pending = np.flatnonzero(
                (abs(propagated - initial_states) > _STATE_TOLERANCE).any(axis=(0, 2))
            )
            initial_states[:, pending] = propagated[:, pending]

        pooled = np.column_stack(
            [sum_runs(language_sums, windows.lengths) for language_sums in prob_sums]
        )
        pooled /= np.maximum(pooled.sum(axis=1, keepdims=True), 1e-9)
        n_labelled = as_bytes(texts).lengths * with_byte_labels
        columns = [
            Ragged(len(self.languages) * np.arange(len(texts) + 1), pooled.ravel()),
            Ragged.from_lengths(
                n_labelled, labels[(symbols != PADDING) & with_byte_labels]
            ),
        ]
        return pa.StructArray.from_arrays(
            map(Ragged.to_arrow, columns), ["pooled", "byte_labels"]
        )


def _sample_distinct_texts(documents: DataFrame, max_texts: int) -> DataFrame:
    """Sample up to ``max_texts`` distinct labelled texts. Only hashes of the rest are shuffled."""
    labelled = (
        documents.select(text_or_empty().alias("text"), col("lang").cast("string"))
        .where(col("lang").isNotNull() & col("text").rlike(_LETTER))
        .withColumn("text_hash", xxhash64("text"))
    )
    hashes = staged(labelled.select("text_hash", "lang").distinct(), "text-hashes")
    sampled_hashes = broadcast(balanced_sample(hashes, "lang", "text_hash", max_texts))
    return labelled.join(sampled_hashes, sampled_hashes.columns, "left_semi").distinct()


def _extract_byte_sequences(texts: DataFrame, n_bytes: int) -> DataFrame:
    """Split texts into chunks of ``n_bytes`` and return the distinct (sequence, language) pairs."""
    chunks_expr = f"transform(sequence(1, length(bytes), {n_bytes}), n -> substr(bytes, n, {n_bytes}))"
    encoded = texts.selectExpr("lang", "binary(text) AS bytes")
    sequences = encoded.selectExpr(f"explode({chunks_expr}) AS sequence", "lang")
    return staged(sequences.distinct(), "sequences")


def _to_byte_windows(texts: pa.Array, n_bytes: int) -> Ragged:
    """Lowercase A-Z and split each text's bytes into padded windows of ``n_bytes`` symbols."""
    encoded = as_bytes(texts)
    padding = -encoded.lengths % n_bytes
    symbols = np.insert(
        _LOWER_CASE.take(encoded.items),
        np.repeat(encoded.offsets[1:], padding),
        PADDING,
    )
    return Ragged.from_lengths(
        (encoded.lengths + padding) // n_bytes, symbols.reshape(-1, n_bytes)
    )


def _split_into_batches(window_indices: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        window_indices, 1 + len(window_indices) // _INFERENCE_BATCH_SIZE
    )


def _propagate_states(final_states: np.ndarray, windows: Ragged) -> np.ndarray:
    """Return each window's initial states: the final states of adjacent windows in the same text."""
    initial_states = np.zeros_like(final_states)
    same_text = (np.diff(windows.row_of_item()) == 0)[:, None]
    initial_states[0, 1:], initial_states[1, :-1] = (
        final_states[0, :-1] * same_text,
        final_states[1, 1:] * same_text,
    )
    return initial_states
