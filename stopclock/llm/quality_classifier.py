"""Text classifier based on learned subword embeddings (Joulin et al., 2016; Bojanowski et al., 2017).

A word vector is the mean of the hashed embeddings of the word and its character n-grams. A document vector is the mean
of its word vectors, and a softmax layer maps it to class probabilities. Training runs stochastic gradient descent (SGD)
on shards of the sample in parallel and averages their parameters after each epoch.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from stopclock.llm.arrays import (
    Words,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    mark_run_starts,
    hash_spans,
    text_slices,
    to_utf8_buffers,
)
from stopclock.llm.frames import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    settle,
    text_udf,
)
from stopclock.llm.samples import sample_labelled_docs
from stopclock.sources.scratch import release

NGRAM_SIZES = (2, 3, 4)
SHARD_ROWS = 2_000
# Per-shard models are averaged on the executors, in blocks of this many parameters.
BLOCK_SIZE = 1 << 15
# Learning rate of the output layer, as a fraction of the embedding learning rate.
OUTPUT_LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Subwords:
    """Texts encoded as vocabulary indices (`tokens`, delimited by `text_bounds`), with hashed `features` per word."""

    tokens: np.ndarray
    text_bounds: np.ndarray
    features: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, buckets: int) -> "Subwords":
        words = Words.of(texts)
        encoded = words.strings().dictionary_encode()
        # Mean pooling ignores word order, so consecutive repeats of a word are replaced with a special repeat token.
        tokens = encoded.indices.to_numpy()
        tokens = np.where(
            mark_run_starts(tokens, offsets_to_segment_ids(words.bounds)),
            tokens,
            len(encoded.dictionary),
        )
        vocab = pa.concat_arrays([encoded.dictionary, pa.array([b"\t"])])

        data, byte_offsets = to_utf8_buffers(
            pc.binary_join_element_wise(b" ", vocab, b" ", b"")
        )
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        char_word_ids = offsets_to_segment_ids(
            np.searchsorted(char_offsets, byte_offsets)
        )
        word_ids = [np.arange(len(vocab))]
        hashes = [hash_spans(data, byte_offsets[:-1], byte_offsets[1:])]
        for size in NGRAM_SIZES:
            starts = np.flatnonzero(
                char_word_ids[: 1 - size] == char_word_ids[size - 1 :]
            )
            word_ids.append(char_word_ids[starts])
            hashes.append(
                hash_spans(data, char_offsets[starts], char_offsets[starts + size])
            )
        feature_word_ids = np.concatenate(word_ids)
        features = (np.concatenate(hashes) % buckets).astype(np.int32)[
            np.argsort(feature_word_ids, kind="stable")
        ]
        return cls(
            tokens,
            words.bounds,
            features,
            sizes_to_offsets(np.bincount(feature_word_ids)),
        )

    def means(self, vectors: np.ndarray) -> np.ndarray:
        """Mean-pool per-feature vectors into one vector per text. Texts with no words get a zero vector."""
        word_vecs = (
            np.add.reduceat(vectors[self.features], self.word_bounds[:-1])
            / np.diff(self.word_bounds)[:, None]
        )
        text_ids = offsets_to_segment_ids(self.text_bounds)
        counts = np.diff(self.text_bounds)
        sums = [
            np.bincount(text_ids, column[self.tokens], len(counts))
            for column in word_vecs.T
        ]
        return np.column_stack(sums) / np.maximum(counts, 1)[:, None]

    def shares(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct features of the text at `index` and their weights in its mean vector."""
        words, counts = np.unique(
            self.tokens[slice(*self.text_bounds[index : index + 2])], return_counts=True
        )
        sizes = self.word_bounds[words + 1] - self.word_bounds[words]
        features, inverse = np.unique(
            self.features[concat_ranges(self.word_bounds[words], sizes)],
            return_inverse=True,
        )
        return features, np.bincount(
            inverse, np.repeat(counts / counts.sum() / sizes, sizes)
        ).astype(np.float32)


@dataclass(frozen=True)
class SubwordClassifier:
    """A softmax text classifier. `embeddings` has one row per hash bucket and `output` has one column per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        column: str = "quality",
        max_rows: int = 12_000,
        buckets: int = 1 << 18,
        dimensions: int = 8,
        passes: int = 5,
        learning_rate: float = 2.0,
    ) -> "SubwordClassifier":
        """Train on at most `max_rows` labelled documents, using the classes 0, 1, ... in `labels[column]`.

        Training is deterministic. If there is no labelled text, the model predicts uniform class probabilities.
        """
        sample = sample_labelled_docs(docs, labels, column, max_rows)
        n_rows, n_classes = sample.selectExpr(
            "count(*)", "greatest(max(label) + 1, 2)"
        ).first()
        output = (
            np.random.default_rng(0)
            .normal(0, dimensions**-0.5, (dimensions, n_classes))
            .astype(np.float32)
        )
        model = cls(
            np.zeros((buckets, dimensions), np.float32),
            output,
            np.zeros(n_classes, np.float32),
        )
        n_shards = n_rows // SHARD_ROWS + 1
        shard_id = pmod(xxhash64("text"), lit(n_shards)).cast("int")
        shards = sample.repartitionById(n_shards, shard_id)
        for epoch in range(passes if n_rows else 0):
            model = model._averaged_pass(
                shards, learning_rate * (1 - epoch / passes), seed=epoch
            )
        release(sample)
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add class `probabilities` and `score`, the probability of class 1, using only the `text` column.

        Null and blank texts get the softmax of the bias.
        """
        # Mean pooling is linear, so the output layer can be applied up front to precompute per-bucket logits.
        logits = docs.sparkSession.sparkContext.broadcast(self.embeddings @ self.output)
        bias = self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            probabilities = _softmax(
                Subwords.of(texts, len(logits.value)).means(logits.value) + bias
            )
            return to_list_array(
                np.arange(len(texts) + 1) * len(bias), probabilities.ravel()
            )

        scored = alias_passthrough_columns(docs, "text").withColumn(
            "probabilities", text_udf(predict_proba, "array<double>")("text")
        )
        return restore_passthrough_columns(
            scored,
            docs,
            {"probabilities": "probabilities", "score": "probabilities[1]"},
        )

    def _averaged_pass(
        self, shards: DataFrame, lr: float, seed: int
    ) -> "SubwordClassifier":
        params = [self.embeddings, self.output, self.bias]
        params_bc = shards.sparkSession.sparkContext.broadcast(params)

        def train_shard(batch_iter):
            if batches := list(batch_iter):
                trained = _descend(
                    [param.copy() for param in params_bc.value],
                    pa.Table.from_batches(batches),
                    lr,
                    seed,
                )
                weights = np.concatenate([param.ravel() for param in trained])
                blocks = [
                    weights[start : start + BLOCK_SIZE].tobytes()
                    for start in range(0, len(weights), BLOCK_SIZE)
                ]
                yield pa.record_batch(
                    {"block": np.arange(len(blocks)), "numbers": blocks}
                )

        schema = "block long, numbers binary"
        averaged = settle(
            shards.mapInArrow(train_shard, schema)
            .groupBy("block")
            .applyInArrow(_average_block, schema)
        )
        weights = np.frombuffer(
            b"".join(row.numbers for row in sorted(averaged.collect())), np.float32
        )
        release(averaged)
        params_bc.destroy()
        flat_params = np.split(
            weights, np.cumsum([param.size for param in params[:-1]])
        )
        return SubwordClassifier(
            *(flat.reshape(param.shape) for flat, param in zip(flat_params, params))
        )


def _average_block(copies: pa.Table) -> pa.Table:
    """Average a parameter block across shards, summing in sorted order so rounding is independent of shuffle order."""
    total = sum(
        np.frombuffer(block, np.float32)
        for block in sorted(copies["numbers"].to_pylist())
    )
    return pa.table(
        {"block": copies["block"][:1], "numbers": [(total / len(copies)).tobytes()]}
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _descend(
    params: list[np.ndarray], shard: pa.Table, lr: float, seed: int
) -> list[np.ndarray]:
    """Run one SGD step per text in the shard, in random order. Small shards are oversampled to `SHARD_ROWS` steps."""
    embeddings, output, bias = params
    shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = shard["text"].combine_chunks()
    labels = shard["label"].to_numpy()
    examples = []
    for text_slice in text_slices(texts):
        subwords = Subwords.of(texts[text_slice], len(embeddings))
        examples += map(subwords.shares, range(text_slice.stop - text_slice.start))

    for index in np.random.default_rng(seed).permutation(
        max(len(examples), SHARD_ROWS)
    ) % len(examples):
        features, weights = examples[index]
        vectors = embeddings[features]
        doc_vector = weights @ vectors
        error = _softmax(doc_vector @ output + bias)
        error[labels[index]] -= 1
        # Normalize the update so that a step moves the document vector equally far for long and short texts.
        embeddings[features] = vectors - np.outer(
            weights / (weights @ weights), lr * (output @ error)
        )
        output -= (
            OUTPUT_LEARNING_RATE
            * lr
            * np.outer(doc_vector, error)
            / (1 + doc_vector @ doc_vector)
        )
        bias -= OUTPUT_LEARNING_RATE * lr * error
    return params
