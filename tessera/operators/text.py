"""Token cleaning, term counts and document frequencies over a corpus of rows.

A document is one input row, identified by its file and row position
(``_metadata.file_path``, ``_metadata.row_index``), so repeated rows stay
separate documents without any numbering job.  Term counts are one
explode + aggregate keyed by (document, term); document frequencies aggregate
those once more by term.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import make_term_finder

# Part-of-speech tags whose tokens are dropped (function words, names, places,
# numbers, Latin-script runs, punctuation and the like).
STOP_TAGS = ("w", "ns", "r", "u", "e", "nr", "p", "o", "s", "t", "tg", "en", "m", "d", "z", "a", "c", "uj", "ul")
# Tokens dropped whatever their tag.
STOP_TOKENS = ("r", "n", "m", "a")


def doc_key(df: DataFrame) -> DataFrame:
    """Adds ``_doc_file`` and ``_doc_row``: a stable identity for each input row."""
    return df.withColumn("_doc_file", F.col("_metadata.file_path")).withColumn("_doc_row", F.col("_metadata.row_index"))


def clean_tokens(tagged: Column, stopwords: Sequence[str], stop_tags: Sequence[str] = STOP_TAGS,
                 stop_tokens: Sequence[str] = STOP_TOKENS, min_len: int = 2) -> Column:
    """Tagged tokens -> cleaned tokens, in order, repeats kept.

    Drop stop tags and stop tokens; delete blanks and digit runs inside tokens;
    keep tokens of at least ``min_len`` characters; drop exact stop words.
    """
    kept = F.filter(tagged, lambda e: ~e.getField("tag").isin(*stop_tags) & ~e.getField("token").isin(*stop_tokens))
    stripped = F.transform(kept, lambda e: F.regexp_replace(e.getField("token"), r"[\s0-9]+", ""))
    long_enough = F.filter(stripped, lambda t: F.length(t) >= min_len)
    if not stopwords:
        return long_enough
    stop = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(long_enough, lambda t: ~F.array_contains(stop, t))


def dictionary_terms(lexicon: DataFrame, stopwords: DataFrame) -> dict[str, str | None]:
    """Each dictionary word and the term it counts as once cleaned, None where cleaning drops it.

    Every token that isn't a dictionary word has a stop tag, so these are all the terms a text can have.
    The dictionary has a word a row and is held by every task that segments texts.
    """
    token = F.array(F.struct(F.col("word").alias("token"), "tag"))
    terms = lexicon.filter("word != ''").select("word", F.get(clean_tokens(token, []), 0).alias("term"))
    stop = stopwords.select(F.col("word").alias("term"), F.lit(True).alias("_stop")).distinct()
    kept = terms.join(stop, "term", "left").select("word", F.when(F.col("_stop").isNull(), F.col("term")).alias("term"))
    return dict(map(tuple, kept.collect()))


def corpus_tokens(posts: DataFrame, lexicon: DataFrame, stopwords: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``tokens``: the cleaned dictionary words of each row's text (empty for null text)."""
    find = make_term_finder(dictionary_terms(lexicon, stopwords))
    return posts.withColumn("tokens", find(F.col(text_col)))


def term_counts(docs: DataFrame, keys: Sequence[str], tokens: str = "tokens") -> DataFrame:
    """(keys..., term, tf): occurrences of each distinct term in each document."""
    return docs.select(*keys, F.explode(tokens).alias("term")).groupBy(*keys, "term") \
        .agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """(term, doc_freq): documents containing each term (tf rows are one per document and term)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"))


def hashed_counts(tf: DataFrame, keys: Sequence[str], buckets: int = 1 << 20) -> DataFrame:
    """(keys..., bucket, tf): counts per hashed bucket; terms sharing a bucket add up.

    Buckets are those of Spark's hashed term vectors, computed once per distinct term.
    """
    words = tf.select("term").distinct().withColumn("_one", F.array("term"))
    vectors = HashingTF(numFeatures=buckets, inputCol="_one", outputCol="_vector").transform(words)
    found = vectors.select("term", F.get(F.unwrap_udt("_vector").getField("indices"), 0).alias("bucket"))
    return tf.join(found, "term").groupBy(*keys, "bucket").agg(F.sum("tf").alias("tf"))


def smoothed_idf(doc_freq: Column, n_docs: Column, min_doc_freq: int = 10) -> Column:
    """ln((N + 1) / (df + 1)) for terms in at least ``min_doc_freq`` documents, else 0."""
    return F.when(doc_freq >= min_doc_freq, F.log((n_docs + 1) / (doc_freq + 1))).otherwise(F.lit(0.0))
