"""Language identification using prediction by partial matching (PPM; Cleary and Witten, 1984; Teahan, 2000).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in its longest
context, escaping to shorter contexts until one contains it (method C, with exclusion). Counts are not
updated during scoring, and the predicted language is the one with the shortest code length.

An n-gram is a byte and its context packed into one integer: a sentinel 1 bit followed by the bytes,
oldest first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetwake.functions.columns import named_columns
from fleetwake.llm.arrays import flatten_bytes
from fleetwake.llm.rows import map_blocks, unnest_columns, encode_utf8, nest_columns
from fleetwake.operators.joins import lookup_join
from fleetwake.session import write_scratch_table

UNDETERMINED = "und"

_MAX_ORDER = 6
_STRIPE_BYTES = 4 * 2**20

# Code lengths are summed in this fixed-point unit so that totals do not depend on how texts are batched.
_BIT_UNIT = 2.0**-24

# Number of sampling levels per doubling of the sample size.
_STEPS_PER_DOUBLING = 8


@dataclass(frozen=True)
class LanguageModels:
    """The maximum context length and one context tree per language, in alphabetical order."""

    order: int
    trees: dict[str, dict[str, np.ndarray]]


def fit_languages(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 * 2**20,
    max_grams: int = 1_000_000,
) -> LanguageModels:
    """Fit PPM models with contexts of up to ``order`` bytes from the ``text`` and ``lang`` columns.

    Each language is trained on a hash-based sample of distinct, untruncated texts totalling at most
    ``sample_bytes``, or on the first sampling level if that alone exceeds the limit. Only the
    ``max_grams`` most frequent n-grams are kept, which bounds the model size. Rows with a null label or
    no text are skipped, duplicate rows count once, and other columns are ignored.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")
    sample = _sample_by_language(labelled, sample_bytes)
    partial_counts = sample.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram bigint, count bigint"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(
        *named_columns(count="sum(count)")
    )
    top_grams = (
        total_counts.orderBy(F.desc("count"), "lang", "gram").limit(max_grams).toArrow()
    )
    trees = {}
    for language in sorted(top_grams["lang"].unique().to_pylist()):
        language_grams = top_grams.filter(pc.equal(top_grams["lang"], language))
        trees[language] = _build_context_tree(
            language_grams["gram"].to_numpy(), language_grams["count"].to_numpy(), order
        )
    return LanguageModels(order, trees)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, its probability ``score``, and ``code_bits``, the text's code length per language.

    Predictions use only the text, without truncation. A text that is null or has no letters is labelled
    ``und`` with score 0, as is every text if no language was trained. Ties are broken alphabetically.
    Returns one row per input row. Other columns are preserved unless they share a name with an output column.
    """
    broadcast_trees = documents.sparkSession.sparkContext.broadcast(
        list(models.trees.values())
    )
    order = models.order
    bits = map_blocks(
        lambda texts: _compute_text_bits(texts, broadcast_trees.value, order),
        encode_utf8("row.text"),
        "array<double>",
        _STRIPE_BYTES,
    )
    languages = F.lit(list(models.trees)).cast("array<string>")
    scored = (
        nest_columns(documents)
        .withColumn("bits", bits)
        .withColumn("least", F.array_min("bits"))
    )
    is_classifiable = F.col("row.text").rlike(r"\p{L}") & F.col("least").isNotNull()
    normalizer = F.aggregate(
        "bits", F.lit(0.0), lambda acc, x: acc + F.pow(2.0, F.col("least") - x)
    )
    best_language = F.element_at(languages, F.expr("int(array_position(bits, least))"))
    return unnest_columns(
        scored,
        lang_pred=F.when(is_classifiable, best_language).otherwise(UNDETERMINED),
        score=F.when(is_classifiable, 1 / normalizer).otherwise(0.0),
        code_bits=F.map_from_arrays(languages, "bits"),
    )


def _sample_by_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's distinct texts in descending order of a hash-derived level, ``rarity``.

    The first level is always included, and further levels only while the total fits in ``sample_bytes``.
    """
    texts = labelled.select(
        *named_columns(lang="string(lang)", text=encode_utf8("text"))
    ).filter("lang IS NOT NULL AND text != X''")
    level_expr = f"int(-{_STEPS_PER_DOUBLING} * log2((shiftrightunsigned(hash, 11) + 1) / pow(2, 53)))"
    hashed = texts.withColumn("hash", F.xxhash64("text")).withColumn(
        "rarity", F.expr(level_expr)
    )

    text_sizes = hashed.select(
        "lang", "rarity", "hash", F.octet_length("text").alias("size")
    ).distinct()
    level_sizes = text_sizes.groupBy("lang", "rarity").agg(
        *named_columns(size="sum(size)")
    )
    level_sizes = level_sizes.withColumn(
        "so_far",
        F.sum("size").over(Window.partitionBy("lang").orderBy(F.desc("rarity"))),
    )
    thresholds = (
        level_sizes.filter(f"so_far <= {sample_bytes} OR so_far = size")
        .groupBy("lang")
        .agg(*named_columns(least="min(rarity)"))
    )
    sample = lookup_join(
        hashed,
        write_scratch_table(thresholds),
        ["lang"],
        "left_semi",
        "rarity >= least",
    )
    return sample.dropDuplicates(["lang", "hash"]).select("lang", "text")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            for grams, _ in _iter_ngram_chunks(
                batch["text"].filter(pc.equal(batch["lang"], language)), order
            ):
                unique_grams, counts = pa.array(grams).value_counts().flatten()
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(unique_grams)),
                        "gram": unique_grams,
                        "count": counts,
                    }
                )


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram ending at each byte, in bounded chunks, along with the text offsets in each chunk."""
    data, offsets = flatten_bytes(texts)
    padded = np.pad(data, (order, 0))
    for start in range(0, len(data), _STRIPE_BYTES):
        end = min(start + _STRIPE_BYTES, len(data))
        grams = np.ones(end - start, np.int64)
        for byte_idx in range(order + 1):
            grams <<= 8
            grams |= padded[start + byte_idx : end + byte_idx]
        for context_len in range(order):
            positions = offsets[:-1][np.diff(offsets) > context_len] + context_len
            positions = positions[(positions >= start) & (positions < end)] - start
            grams[positions] = _ngram_suffix(grams[positions], context_len + 1)
        yield grams, np.clip(offsets, start, end) - start


def _ngram_suffix(grams: np.ndarray, count: int) -> np.ndarray:
    return grams & (256**count - 1) | 256**count


def _build_context_tree(
    grams: np.ndarray, counts: np.ndarray, order: int
) -> dict[str, np.ndarray]:
    """Return sorted n-grams of every order with their ``counts``, and sorted contexts with their statistics.

    For each context, ``kinds`` is the number of distinct next bytes and ``totals`` is their total count.
    ``excluded`` is the total count of those same bytes in the next shorter context.
    """
    masks_by_size = {size: grams >= 256**size for size in range(1, order + 2)}
    suffixes = np.concatenate(
        [_ngram_suffix(grams[mask], size) for size, mask in masks_by_size.items()]
    )
    grams, gram_idx = np.unique(suffixes, return_inverse=True)
    counts = np.bincount(
        gram_idx, np.concatenate([counts[mask] for mask in masks_by_size.values()])
    )

    backoff_counts = np.zeros(len(grams))
    for size in range(2, order + 2):
        size_mask = grams >> 8 * size == 1
        backoff_counts[size_mask] = counts[
            np.searchsorted(grams, _ngram_suffix(grams[size_mask], size - 1))
        ]
    contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
    return {
        "grams": grams,
        "counts": counts,
        "contexts": contexts,
        "kinds": np.bincount(context_idx),
        "totals": np.bincount(context_idx, counts),
        "excluded": np.bincount(context_idx, backoff_counts),
    }


def _compute_text_bits(
    texts: pa.Array, trees: list[dict[str, np.ndarray]], order: int
) -> pa.Array:
    """Return each text's code length in bits under each language model.

    With fixed counts a byte's code length depends only on its n-gram, so each distinct n-gram in a chunk
    is scored once per model.
    """
    scaled_bits = np.zeros((len(texts), len(trees)), np.int64)
    for grams, offsets in _iter_ngram_chunks(texts, order):
        encoded = pa.array(grams).dictionary_encode()
        unique_grams, rank = np.unique(
            encoded.dictionary.to_numpy(), return_inverse=True
        )
        gram_idx = rank[encoded.indices.to_numpy()]
        text_idx = np.flatnonzero(np.diff(offsets))
        for language_idx, tree in enumerate(trees):
            cost = np.rint(
                _compute_ngram_bits(unique_grams, tree, order) / _BIT_UNIT
            ).astype(np.int64)
            scaled_bits[text_idx, language_idx] += np.add.reduceat(
                cost[gram_idx], offsets[text_idx]
            )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1, dtype=np.int32) * len(trees),
        scaled_bits.ravel() * _BIT_UNIT,
    )


def _compute_ngram_bits(
    grams: np.ndarray, tree: dict[str, np.ndarray], order: int
) -> np.ndarray:
    """Return the code length of each n-gram's last byte, including escapes."""
    bits, excluded_symbols, excluded_total = np.zeros((3, len(grams)))
    pending = np.ones(len(grams), bool)
    for size in range(order + 1, 0, -1):
        active = np.flatnonzero(pending & (grams >= 256**size))
        context_idx, context_found = _look_up(
            tree["contexts"], _ngram_suffix(grams[active], size) >> 8
        )
        active = active[context_found]
        context_idx = context_idx[context_found]
        gram_idx, gram_found = _look_up(
            tree["grams"], _ngram_suffix(grams[active], size)
        )

        # If all bytes of a context are excluded, the escape has probability 1 and costs zero bits.
        escape_count = np.maximum(
            tree["kinds"][context_idx] - excluded_symbols[active], 1
        )
        total = tree["totals"][context_idx] - excluded_total[active] + escape_count
        bits[active] += np.log2(
            total / np.where(gram_found, tree["counts"][gram_idx], escape_count)
        )
        pending[active[gram_found]] = False
        excluded_symbols[active], excluded_total[active] = (
            tree["kinds"][context_idx],
            tree["excluded"][context_idx],
        )
    bits[pending] += np.log2(256 - excluded_symbols[pending])
    return bits


def _look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return index, keys[index] == wanted
