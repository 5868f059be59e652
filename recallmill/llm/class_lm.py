"""Score texts with a class-based bigram model (Brown et al., 1992).

The probability of a word is P(class | previous class) * P(word | class). Texts are tokenized on
ASCII whitespace, with A-Z lowercased and one end-of-text token per text. The vocabulary is a
DataFrame of every word in the training texts; it is never collected to the driver or
broadcast.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.llm.arrays import (
    TokenizedTexts,
    to_contiguous_array,
    flatten_list_array,
    to_list_array,
    offsets_of,
    offsets_to_run_ids,
    split_words,
    unique_counts,
    text_chunks,
)
from recallmill.llm.blocks import Blocks
from recallmill.llm.exchange import best_classes, cluster_common_words
from recallmill.llm.rows import checkpoint_and_clean_shuffle, keyed_texts

CLASSES = 64
SEED_WORDS = 1024
MAX_SEED_WORD_BYTES = 64
# Pseudo-count for smoothing each class's transitions toward the overall class distribution.
PRIOR_TOKENS = 32.0
_CHUNK_BYTES = 8 << 20
# Class sequences use one byte per word; this bit flags words seen only once in training.
_SINGLETON_FLAG = 0x80
_CELL_COUNTS_SCHEMA = "cell int, count long"
_CLASSIFIED_SCHEMA = (
    "doc_id long, row_key long, n_known long, "
    "log_counts double, log_smoothed_counts double, classes binary"
)


@dataclass(frozen=True)
class ClassModel:
    """Training corpus statistics and the log probability matrix used to score words by class.

    ``log_steps[a, b]`` is the log10 probability of a singleton word of class ``b`` following class
    ``a``. The last two classes represent the end-of-text token and unknown words.
    """

    log_steps: np.ndarray
    texts: int
    tokens: int
    distinct_tokens: int


def score_texts(
    docs: DataFrame,
    held_out: Column,
    num_classes: int = CLASSES,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Train on rows not matching ``held_out``, a predicate on ``doc_id``, and score all rows.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`` for each row.
    ``score`` is the text's log10 probability, and ``base_score`` is the same under a unigram
    baseline with add-0.5 smoothing.

    Null or blank texts consist of just the end token, and long texts are not truncated. Rows with
    null or duplicate ids are each counted and scored once. Ties between classes go to the first.
    With no training rows, every word is unknown. Other columns are ignored; empty input returns no
    rows.
    """
    vocabulary = cluster_words(docs.where(~held_out), num_classes, seed_words)
    classified = classify_words(docs, vocabulary, num_classes)
    return score(
        classified, fit_model(classified.where(~held_out), vocabulary, num_classes)
    )


def cluster_words(
    docs: DataFrame, num_classes: int = CLASSES, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return a checkpointed vocabulary of ``word, count, word_class`` for every word in ``docs``.

    Reassigning all words at once finds no structure from a cold start. The ``seed_words`` most
    frequent words are therefore clustered sequentially first, using their bigram counts, with all
    other words in one class. Every word is then reassigned against those classes in parallel.
    """
    if not 2 <= num_classes <= _SINGLETON_FLAG - 2:
        raise ValueError(f"There must be between 2 and {_SINGLETON_FLAG - 2} classes")
    texts = keyed_texts(docs).select("text")
    top_words = checkpoint_and_clean_shuffle(
        texts.mapInArrow(_word_counts, "word string, count long")
        .where(F.octet_length("word") <= MAX_SEED_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "word")
        .limit(seed_words)
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    seeds = to_contiguous_array(top_words.toArrow().sort_by(sort_keys)["word"])
    bigrams = _collect_count_matrix(
        texts.mapInArrow(partial(_seed_bigrams, seeds), _CELL_COUNTS_SCHEMA),
        len(seeds) + 2,
    )
    seed_classes, class_bigrams = cluster_common_words(bigrams, num_classes)
    contexts = texts.mapInArrow(
        partial(_count_contexts, seeds, seed_classes),
        "word string, contexts array<smallint>, counts array<int>",
    )
    return checkpoint_and_clean_shuffle(
        contexts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(
            partial(_reassign_word_classes, seeds, seed_classes, class_bigrams),
            "word string, count long, word_class byte",
        )
    )


def classify_words(
    docs: DataFrame, vocabulary: DataFrame, num_classes: int = CLASSES
) -> DataFrame:
    """Encode each row as a class sequence with word count aggregates, and checkpoint the result.

    Words are deduplicated per block before the vocabulary join, so common words are not hot keys.
    """
    blocks = Blocks.of(docs, _CHUNK_BYTES)
    block_words = blocks.apply(_distinct_words, "block int, at int, word string")
    known_words = block_words.join(vocabulary, "word").drop("word")
    classified = blocks.apply_with(
        known_words, partial(_classify, num_classes + 1), _CLASSIFIED_SCHEMA
    )
    return checkpoint_and_clean_shuffle(blocks.for_every_row(classified))


def fit_model(
    classified: DataFrame, vocabulary: DataFrame, num_classes: int = CLASSES
) -> ClassModel:
    """Fit class transition probabilities on the texts that ``vocabulary`` was built from.

    Singletons are a proxy for unknown words: they estimate how often and where an unseen word
    occurs, and that probability mass is split among as many unseen words as there are singletons.
    """
    end, unknown = num_classes, num_classes + 1
    cell_counts = classified.select("classes").mapInArrow(
        partial(_class_bigrams, end), _CELL_COUNTS_SCHEMA
    )
    counts_by_flag = _collect_count_matrix(cell_counts, 256).reshape(
        2, _SINGLETON_FLAG, 2, _SINGLETON_FLAG
    )[:, : unknown + 1, :, : unknown + 1]
    transitions = counts_by_flag.sum(axis=(0, 2))
    class_counts = transitions.sum(axis=0)
    num_texts = int(class_counts[end])
    num_tokens = int(class_counts.sum())
    transitions[:, unknown] = counts_by_flag[:, :, 1].sum(axis=(0, 2))
    transitions[unknown] = counts_by_flag[1].sum(axis=(0, 1))
    transitions[unknown, unknown] = counts_by_flag[1, :, 1].sum()
    class_counts[end], class_counts[unknown] = 1, counts_by_flag[1].sum() + 1
    prior_counts = transitions.sum(axis=0) + (class_counts > 0)
    transitions += PRIOR_TOKENS * prior_counts / prior_counts.sum()
    probs = (
        transitions
        / transitions.sum(axis=1, keepdims=True)
        / np.maximum(class_counts, 1)
    )
    log_probs = np.log10(probs, out=np.full_like(probs, -np.inf), where=probs > 0)
    return ClassModel(
        log_probs, num_texts, num_tokens, vocabulary.count() + (num_texts > 0)
    )


def score(classified: DataFrame, model: ClassModel) -> DataFrame:
    """Score classified texts from the training corpus or any other corpus."""
    log_probs = model.log_steps

    @F.arrow_udf("double")
    def class_score(sequences: pa.Array) -> pa.Array:
        stream, offsets = _class_stream(sequences, len(log_probs) - 2)
        stream &= _SINGLETON_FLAG - 1
        boundaries = (offsets + np.arange(len(offsets))).tolist()
        scores = [
            log_probs[stream[a:b], stream[a + 1 : b + 1]].sum()
            for a, b in pairwise(boundaries)
        ]
        return pa.array(scores, pa.float64())

    n_tokens = F.length("classes").cast("long") + 1
    log_total = math.log10(model.tokens + 0.5 * (model.distinct_tokens + 1))
    base_score = (
        F.col("log_smoothed_counts")
        + math.log10(model.texts + 0.5)
        - n_tokens * log_total
    )
    return classified.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (F.col("n_known") + int(model.texts > 0)).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (F.col("log_counts") + class_score("classes")).alias("score"),
    ).withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))


def _collect_count_matrix(cell_counts: DataFrame, width: int) -> np.ndarray:
    """Sum the partial counts and collect a square matrix whose size is independent of the corpus."""
    totals = checkpoint_and_clean_shuffle(
        cell_counts.groupBy("cell").agg(F.sum("count").alias("count"))
    ).toArrow()
    matrix = np.zeros(width * width)
    matrix[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    return matrix.reshape(width, width)


def _bigram_cells(
    streams: Iterable[np.ndarray], width: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(width * width, np.int64)
    for stream in streams:
        cells = stream[:-1].astype(np.int32) * width + stream[1:]
        counts += np.bincount(cells, minlength=len(counts))
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells.astype(np.int32), "count": counts[cells]})


def _seed_indices(words: pa.Array, seeds: pa.Array) -> np.ndarray:
    """Return each word's index in ``seeds``, or ``len(seeds)`` for non-seed words."""
    return pc.index_in(words, seeds).fill_null(len(seeds)).to_numpy()


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = split_words(chunk["text"])
        yield pa.record_batch(
            {"word": words.distinct, "count": np.bincount(words.codes)}
        )


def _seed_bigrams(
    seeds: pa.Array, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def encode_chunk(chunk: pa.RecordBatch) -> np.ndarray:
        words = split_words(chunk["text"])
        seed_ids = _seed_indices(words.distinct, seeds)[words.codes]
        return np.insert(seed_ids, words.offsets, len(seeds) + 1)

    return _bigram_cells(
        map(encode_chunk, text_chunks(batches, _CHUNK_BYTES)), len(seeds) + 2
    )


def _count_contexts(
    seeds: pa.Array, seed_classes: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the left and right context classes and the self-loops of each word, per chunk."""
    num_classes = int(seed_classes[-1]) + 1
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        words = split_words(chunk["text"])
        end_token = len(words.distinct)
        seed_ids = np.append(_seed_indices(words.distinct, seeds), -1)
        word_classes = seed_classes[seed_ids].astype(np.uint8)
        stream = np.insert(words.codes, words.offsets, end_token).astype(np.int64)
        first, second = stream[:-1], stream[1:]
        is_self_loop = first == second
        left_contexts = second << 8 | np.where(
            is_self_loop, 2 * num_classes, word_classes[first]
        )
        right_contexts = (first << 8 | num_classes + word_classes[second])[
            ~is_self_loop
        ]
        cells, counts = unique_counts(np.concatenate([left_contexts, right_contexts]))
        offsets = np.searchsorted(cells, np.arange(end_token + 1) << 8)
        yield pa.record_batch(
            {
                "word": words.distinct,
                "contexts": to_list_array((cells & 0xFF).astype(np.int16), offsets),
                "counts": to_list_array(counts.astype(np.int32), offsets),
            }
        )


def _sum_context_counts(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum the context counts per word over a stream of batches sorted by word."""
    carry_words = pa.array([], pa.string())
    carry_counts = np.zeros((0, width))
    for batch in batches:
        encoded = pa.concat_arrays([carry_words, batch["word"]]).dictionary_encode()
        contexts, offsets = flatten_list_array(batch["contexts"])
        word_ids = encoded.indices.to_numpy()[len(carry_words) :][
            offsets_to_run_ids(offsets)
        ]
        size = len(encoded.dictionary) * width
        totals = np.bincount(
            word_ids * width + contexts, flatten_list_array(batch["counts"])[0], size
        )
        totals = totals.reshape(-1, width)
        totals[: len(carry_words)] += carry_counts
        yield encoded.dictionary[:-1], totals[:-1]
        # Carry over the last word, since its rows may continue in the next batch.
        carry_words = encoded.dictionary[-1:]
        carry_counts = totals[-1:]
    yield carry_words, carry_counts


def _reassign_word_classes(
    seeds: pa.Array,
    seed_classes: np.ndarray,
    pairs: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    num_classes = len(pairs)
    for words, totals in _sum_context_counts(batches, 2 * num_classes + 1):
        left_counts = totals[:, :num_classes]
        right_counts = totals[:, num_classes:-1]
        self_loops = totals[:, -1]
        assignments = best_classes(
            pairs,
            seed_classes[_seed_indices(words, seeds)],
            left_counts,
            right_counts,
            self_loops,
        )
        word_counts = (left_counts.sum(axis=1) + self_loops).astype(np.int64)
        yield pa.record_batch(
            {
                "word": words,
                "count": word_counts,
                "word_class": assignments.astype(np.int8),
            }
        )


def _tokenize_block(rows: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    """Sort and tokenize a block's rows so that row and word indices don't depend on shuffle order."""
    rows = rows.sort_by([("row_key", "ascending"), ("text", "ascending")])
    return rows, split_words(rows["text"])


def _distinct_words(rows: pa.Table) -> pa.Table:
    distinct = _tokenize_block(rows)[1].distinct
    block_ids = pa.repeat(rows["block"][0], len(distinct))
    word_ids = np.arange(len(distinct), dtype=np.int32)
    return pa.table({"block": block_ids, "at": word_ids, "word": distinct})


def _classify(unknown: int, rows: pa.Table, answers: pa.Table) -> pa.Table:
    rows, words = _tokenize_block(rows)
    word_ids = answers["at"].to_numpy()
    counts = np.zeros(len(words.distinct))
    classes = np.full(len(words.distinct), unknown, np.uint8)
    counts[word_ids], classes[word_ids] = (
        answers["count"].to_numpy(),
        answers["word_class"].to_numpy(),
    )
    classes[counts == 1] |= _SINGLETON_FLAG
    sequence = classes[words.codes].tobytes()
    text_ids = offsets_to_run_ids(words.offsets)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values[words.codes], rows.num_rows).astype(
            np.float64
        )

    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "row_key": rows["row_key"],
            "n_known": sum_per_text(counts > 0).astype(np.int64),
            "log_counts": sum_per_text(np.log10(np.maximum(counts, 1))),
            "log_smoothed_counts": sum_per_text(np.log10(counts + 0.5)),
            "classes": [
                sequence[start:end] for start, end in pairwise(words.offsets.tolist())
            ],
        }
    )


def _class_stream(sequences: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the class sequences joined and enclosed by ``end``, plus their original offsets."""
    offsets = offsets_of(pc.binary_length(sequences).to_numpy())
    return (
        np.insert(
            np.frombuffer(b"".join(sequences.to_pylist()), np.uint8), offsets, end
        ),
        offsets,
    )


def _class_bigrams(
    end: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _bigram_cells(
        (_class_stream(batch["classes"], end)[0] for batch in batches), 256
    )
