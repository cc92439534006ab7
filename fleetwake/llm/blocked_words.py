"""The blocklist for the blocked-words quality rule, and functions to extend it from labelled documents.

No fixed list covers every language and forum. Words that distinguish toxic documents from clean ones
are identified with the log-likelihood ratio test of Dunning (1993).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwake.functions.columns import let, named_columns
from fleetwake.session import write_scratch_table

# Common English insults.
DEFAULT_BLOCKED_WORDS = tuple(
    "clown disgusting idiot imbecile loser moron pathetic scum stupid trash worthless".split()
)

# Chi-squared critical value for p = 0.001 with one degree of freedom.
_CHI_SQUARED_THRESHOLD = 10.83


def tokenize_words(text: Column) -> Column:
    """Tokenize text into lowercase runs of letters, the form used by blocklist entries."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), 0),
        lambda word: F.lower(word),
    )


def learn_blocked_words(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4000,
    min_ratio: float = 10,
    max_words: int = 2000,
) -> list[str]:
    """Return statistically significant words at least ``min_ratio`` times as frequent in toxic documents as in clean ones.

    ``labels`` has ``doc_id`` and ``toxic``. The list is fitted on the full text of at most
    ``sample_documents`` documents per label, sampled by a hash of the id. It holds the top ``max_words``
    words by descending log-likelihood ratio, with ties broken alphabetically. Both labels should cover
    the same languages, or a language's ordinary words will look toxic.

    A document counts towards a word only if it is the first with its label to use that word in a given
    context (previous and next word). Duplicates, near-duplicates and shared passages therefore count once.

    Label rows with a null are ignored, and an id with conflicting labels is treated as toxic. Duplicate
    ids resolve to their minimum text. Null and empty texts have no words. The result is empty unless both
    labels have words. Other columns are ignored.
    """
    counts = write_scratch_table(
        _count_document_frequencies(
            _sample_by_label(documents, labels, sample_documents)
        )
    )
    total_toxic, total_clean = counts.selectExpr("sum(toxic)", "sum(clean)").first()
    if not total_toxic or not total_clean:
        return []

    def compute_llr_term(observed: Column, total: int) -> Column:
        expected = (F.col("toxic") + F.col("clean")) * (
            total / (total_toxic + total_clean)
        )
        return F.when(
            observed > 0, 2 * observed * F.log(observed / expected)
        ).otherwise(0)

    llr = compute_llr_term(F.col("toxic"), total_toxic) + compute_llr_term(
        F.col("clean"), total_clean
    )
    meets_min_ratio = (
        F.col("toxic") * total_clean >= F.col("clean") * total_toxic * min_ratio
    )
    top_words = (
        counts.filter(meets_min_ratio & (llr >= _CHI_SQUARED_THRESHOLD))
        .orderBy(llr.desc(), "word")
        .limit(max_words)
    )
    return [row.word for row in top_words.collect()]


def _sample_by_label(
    documents: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Return a stratified sample of ``doc_id``, ``toxic`` and ``text``. At most ``2 * max_per_label`` ids are broadcast."""
    valid_labels = labels.select(
        *named_columns(doc_id="bigint(doc_id)", toxic="boolean(toxic)")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(*named_columns(toxic="max(toxic)"))
    toxic, clean = (
        doc_labels.filter(label_filter)
        .orderBy(F.expr("md5(string(doc_id))"))
        .limit(max_per_label)
        for label_filter in ("toxic", "NOT toxic")
    )
    texts = documents.select(
        *named_columns(doc_id="bigint(doc_id)", text="string(text)")
    )
    sampled = texts.join(F.broadcast(toxic.unionAll(clean)), "doc_id")
    return sampled.groupBy("doc_id", "toxic").agg(*named_columns(text="min(text)"))


def _count_document_frequencies(sample: DataFrame) -> DataFrame:
    """Count ``toxic`` and ``clean`` documents per ``word``, after deduplicating occurrences by context and label."""

    def add_context_hashes(words: Column) -> Column:
        def build_occurrence(word: Column, i: Column) -> Column:
            neighbours = (
                F.coalesce(F.get(words, i + offset), F.lit("")) for offset in (-1, 1)
            )
            return F.struct(*named_columns(word=word, context=F.xxhash64(*neighbours)))

        return F.transform(words, build_occurrence)

    occurrences = sample.select(
        "doc_id",
        "toxic",
        F.inline(let(tokenize_words(F.col("text")), add_context_hashes)),
    )
    first_occurrences = occurrences.groupBy("word", "context", "toxic").agg(
        *named_columns(doc_id="min(doc_id)")
    )
    word_documents = first_occurrences.select("word", "doc_id", "toxic").distinct()
    return word_documents.groupBy("word").agg(
        *named_columns(toxic="count_if(toxic)", clean="count_if(NOT toxic)")
    )
