"""Score texts with a class-based neural language model trained on the full corpus.

A token's probability is the probability of its class, predicted by a log-bilinear network from the preceding classes,
times its smoothed probability within that class. The most frequent tokens each get their own class, other words are
grouped by suffix, and a fallback class covers the rest, including out-of-vocabulary words. This keeps the network size
fixed while the full vocabulary stays in a distributed table, and probabilities sum to 1 over all words.

A text is tokenised into its words, with A-Z lower-cased, followed by one end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    octet_length,
    pmod,
    right,
    xxhash64,
)
from pyspark.sql.types import StructType

from paysieve.llm.census import DocumentBlocks
from paysieve.llm.log_bilinear import LogBilinear
from paysieve.llm.text import Words, sanitised_text, text_slices
from paysieve.workspace import distribute_package, stored

# Words are never empty, so this sentinel cannot collide with one.
END_TOKEN = ""
SUFFIX_LENGTH = 2
COUNTING_BYTES = 4 << 20
SHORT_WORD_BYTES = 64
RANKING_MARGIN = 25
SCORE_FIELDS = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters.

    Training makes ``epochs`` passes over all tokens, each in ``merges`` steps. In each step, every task runs Adagrad on
    its partition of one shard of the documents, and the resulting models are averaged, weighted by token count.
    """

    word_classes: int = 128
    ending_classes: int = 127
    context: int = 3
    dimensions: int = 16
    noise_samples: int = 32
    batch_size: int = 2048
    learning_rate: float = 0.1
    epochs: int = 1
    merges: int = 3
    seed: int = 0


@dataclass(frozen=True)
class TokenClasses:
    """Token-to-class mapping, ordered as single-token classes, suffix classes, then the fallback class."""

    words: list[str]
    endings: list[str]

    @property
    def other(self) -> int:
        """The ID of the fallback class, which is always last."""
        return len(self.words) + len(self.endings)

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's class ID, trying an exact match, then its suffix, then the fallback class."""
        word_ids = pc.index_in(tokens, pa.array(self.words, tokens.type))
        suffix_ids = pc.index_in(
            pc.utf8_slice_codeunits(tokens, -SUFFIX_LENGTH),
            pa.array(self.endings, tokens.type),
        )
        return (
            pc.coalesce(word_ids, pc.add(suffix_ids, len(self.words)), self.other)
            .to_numpy()
            .astype(np.int32)
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``vocabulary`` is a distributed table of ``token`` and ``count``; the other fields are small."""

    vocabulary: DataFrame
    token_count: int
    distinct_count: int
    classes: TokenClasses
    network: LogBilinear

    @classmethod
    def learn(
        cls, docs: DataFrame, settings: ModelSettings = ModelSettings()
    ) -> LanguageModel:
        """Build the vocabulary and train the network on all tokens.

        A null text contributes only an end token. If the input is empty, every token is out of vocabulary.
        """
        distribute_package(docs.sparkSession)
        partial_counts = docs.select(sanitised_text()).mapInArrow(
            _count_tokens, "token string, count long"
        )
        vocabulary = stored(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")),
            "vocabulary",
        )
        token_count, distinct_count = vocabulary.agg(
            coalesce(F.sum("count"), lit(0)), count("*")
        ).first()

        smoothed_counts = vocabulary.select("token", (col("count") + 1).alias("mass"))
        top_words = _top_tokens_by_mass(smoothed_counts, settings.word_classes)
        remaining_words = smoothed_counts.where(~col("token").isin(list(top_words)))
        by_suffix = remaining_words.groupBy(
            right("token", lit(SUFFIX_LENGTH)).alias("token")
        )
        top_suffixes = _top_tokens_by_mass(
            by_suffix.agg(F.sum("mass").alias("mass")), settings.ending_classes
        )
        total_mass = token_count + distinct_count + 1
        class_masses = [*top_words.values(), *top_suffixes.values()]
        prior = np.array([*class_masses, total_mass - sum(class_masses)]) / total_mass

        classes = TokenClasses(list(top_words), list(top_suffixes))
        network = LogBilinear.initial(
            prior, settings.context, settings.dimensions, settings.seed
        )
        return cls(
            vocabulary,
            token_count,
            distinct_count,
            classes,
            _train(docs, classes, network, settings),
        )

    def score(
        self,
        docs: DataFrame,
        common_words: int = 200_000,
        block_bytes: int = COUNTING_BYTES,
    ) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each input row.

        ``score`` is the text's log10 probability under this model, and ``base_score`` is the same under a unigram model
        with add-one smoothing. A null text has only an end token. Duplicate rows and null IDs are scored normally.

        Counts for the ``common_words`` most frequent short words are broadcast. Each document block looks up its other
        distinct words with a join. Neither ``common_words`` nor ``block_bytes`` affects the results.
        """
        # Fewer than ``common_words * RANKING_MARGIN`` words can exceed this threshold, which bounds the sort input.
        threshold = self.token_count // (common_words * RANKING_MARGIN + 1)
        candidates = self.vocabulary.where(
            (col("count") > threshold) & (octet_length("token") <= SHORT_WORD_BYTES)
        )
        common_counts = (
            candidates.orderBy(desc("count"), "token").limit(common_words).toArrow()
        )
        common_counts = docs.sparkSession.sparkContext.broadcast(
            common_counts.combine_chunks()
        )
        blocks = DocumentBlocks.of(docs, sanitised_text(), block_bytes=block_bytes)

        def find_rare_tokens(block: pa.Table) -> pa.Table:
            distinct_tokens = _Tokens(block["text"].combine_chunks()).entries
            rare_tokens = distinct_tokens.filter(
                pc.invert(pc.is_in(distinct_tokens, common_counts.value["token"]))
            )
            return pa.table(
                {
                    "token": rare_tokens,
                    "block": pa.repeat(block["block"][0], len(rare_tokens)),
                }
            )

        lookup_keys = blocks.rows.groupBy("block").applyInArrow(
            find_rare_tokens, "token string, block int"
        )
        score_block = partial(
            _score_block,
            self.classes,
            self.network,
            self.token_count + self.distinct_count + 1,
        )
        return blocks.beside(
            lookup_keys.join(self.vocabulary, "token"),
            lambda block, rare_counts: score_block(
                block, [common_counts.value, rare_counts]
            ),
            StructType.fromDDL(SCORE_FIELDS),
        )


class _Tokens:
    """Dictionary-encoded tokens for a batch of texts. ``ids`` index into ``entries``, where the end token is last."""

    def __init__(self, texts: pa.Array) -> None:
        words = Words.of(pc.ascii_lower(texts))
        self.entries = pa.concat_arrays(
            [words.vocabulary, pa.array([END_TOKEN], words.vocabulary.type)]
        )
        self.ids = np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary))
        self.counts = words.counts + 1
        self.starts = np.cumsum(self.counts) - self.counts

    def contexts(self, entry_classes: np.ndarray, context_size: int) -> np.ndarray:
        """Return the classes preceding each token, one row per lag. Each text is left-padded with end tokens."""
        contexts = np.empty((context_size, len(self.ids)), entry_classes.dtype)
        current = entry_classes[self.ids]
        for context in contexts:
            context[1:] = current[:-1]
            context[self.starts] = entry_classes[-1]
            current = context
        return contexts


def _count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, 2 * COUNTING_BYTES):
        tokens = _Tokens(batch["text"])
        yield pa.record_batch(
            {"token": tokens.entries, "count": np.bincount(tokens.ids)}
        )


def _top_tokens_by_mass(token_masses: DataFrame, limit: int) -> dict[str, int]:
    return dict(token_masses.orderBy(desc("mass"), "token").limit(limit).collect())


def _train(
    docs: DataFrame,
    classes: TokenClasses,
    network: LogBilinear,
    settings: ModelSettings,
) -> LogBilinear:
    squares = np.full(len(network.parameters), 1e-5, np.float32)
    shard_id = pmod(xxhash64("doc_id", lit(settings.seed)), lit(settings.merges))
    for step in range(settings.epochs * settings.merges):
        texts = docs.where(shard_id == step % settings.merges).select(sanitised_text())
        train_partition = partial(
            _train_partition, classes, network, squares, settings, step
        )
        states = texts.mapInArrow(
            train_partition, "place int, value float, tokens long"
        ).groupBy("place")
        weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum(
            "tokens"
        )
        merged = (
            states.agg(weighted_mean.cast("float").alias("value"))
            .toArrow()
            .sort_by("place")["value"]
            .to_numpy()
        )
        if len(merged):
            parameters, squares = np.split(merged, 2)
            network = replace(network, parameters=parameters)
    return network


def _train_partition(
    classes: TokenClasses,
    network: LogBilinear,
    squares: np.ndarray,
    settings: ModelSettings,
    step: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run Adagrad on one partition and yield the parameters followed by their accumulated squared gradients."""
    parameters = network.parameters.copy()
    squares = squares.copy()
    token_count = 0
    network, prior_cdf = (
        replace(network, parameters=parameters),
        np.cumsum(network.prior)[:-1],
    )
    strata = np.arange(settings.noise_samples)
    for batch in text_slices(batches):
        tokens = _Tokens(batch["text"])
        rng = np.random.default_rng(
            [settings.seed, step, len(tokens.ids), len(tokens.entries)]
        )
        entry_classes = classes.of(tokens.entries)
        examples = np.vstack(
            [
                entry_classes[tokens.ids],
                tokens.contexts(entry_classes, settings.context),
            ]
        )
        # Use strided minibatches so that each one mixes tokens from all documents in the slice.
        stride = math.ceil(len(tokens.ids) / settings.batch_size)
        for offset in range(stride):
            minibatch = examples[:, offset::stride].astype(np.intp)
            noise = np.searchsorted(
                prior_cdf, (strata + rng.random(len(strata))) / len(strata)
            )
            gradient = network.gradient(minibatch[1:], minibatch[0], noise)
            squares += gradient * gradient
            parameters -= settings.learning_rate * gradient / np.sqrt(squares)
        token_count += len(tokens.ids)
    if token_count:
        state = np.concatenate([parameters, squares])
        indices = np.arange(len(state), dtype=np.int32)
        yield pa.record_batch(
            {
                "place": indices,
                "value": state,
                "tokens": np.full(len(state), token_count),
            }
        )


def _score_block(
    classes: TokenClasses,
    network: LogBilinear,
    total_mass: int,
    block: pa.Table,
    known: list[pa.Table],
) -> dict:
    tokens = _Tokens(block["text"].combine_chunks())
    counts = np.zeros(len(tokens.entries), np.int64)
    for table in known:
        counts += (
            table["count"]
            .take(pc.index_in(tokens.entries, table["token"]))
            .fill_null(0)
            .to_numpy()
        )
    entry_classes = classes.of(tokens.entries)
    targets = np.where(counts > 0, entry_classes, classes.other)[tokens.ids]

    # P(token | class) is the token's unigram probability divided by the class prior.
    unigram_scores = np.add.reduceat(
        np.log10((counts + 1) / total_mass)[tokens.ids], tokens.starts
    )
    log_ratios = network.log_probabilities(
        tokens.contexts(entry_classes, network.context), targets
    )
    log_ratios -= np.log(network.prior)[targets]
    return {
        "doc_id": block["doc_id"],
        "n_tokens": tokens.counts,
        "n_known": np.add.reduceat(
            (counts > 0)[tokens.ids], tokens.starts, dtype=np.int64
        ),
        "base_score": unigram_scores,
        "score": np.minimum(
            unigram_scores + np.add.reduceat(log_ratios, tokens.starts) / math.log(10),
            0,
        ),
    }
