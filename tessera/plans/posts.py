"""Topic mining over short social posts: ingest, segment, count, weight, model topics and clusters.

What topics run through the posts?  Posts are unspaced Han-script text mixed
with Latin words, numbers, tags and links.  Texts are segmented with a
dictionary (longest match), content words kept, and each post row (repeats
included) becomes a document of term counts and TF-IDF weights, on which
topics (LDA, expectation-maximisation) and k-means clusters are fitted.
"""

from __future__ import annotations

import os

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.models.topics import TopicModel, fit_topics, topic_mixtures
from tessera.operators import text as tx
from tessera.operators.sampling import ordered_index
from tessera.session import cut_lineage, path_exists, state_path, table

DOC_KEYS = ("_doc_file", "_doc_row", "post_id")
MIN_DOC_FREQ = 10
TOPICS = 20
TOPIC_ITERS = 30
TOPIC_TERMS = 100
CLUSTERS = 5
CLUSTER_ITERS = 20
SEED = 7


def _tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = tx.doc_key(table(spark, data_dir, "posts"))
    tokens = tx.corpus_tokens(posts, table(spark, data_dir, "lexicon"), table(spark, data_dir, "stopwords"))
    return tokens.select(*DOC_KEYS, "tokens")


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token arrays per post row, materialised once in the checkpoint folder."""
    return cut_lineage(_tokens(spark, data_dir))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned dictionary words of every post row, in text order; the corpus is written out."""
    corpus = _tokens(spark, data_dir).select("post_id", "tokens")
    out = state_path(spark, "tables/post_tokens", os.path.abspath(data_dir))
    corpus.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _tf(corpus: DataFrame) -> DataFrame:
    return tx.term_counts(corpus, DOC_KEYS)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct cleaned term with a dense index in code-point order and its document frequency."""
    df = tx.document_frequency(_tf(_corpus(spark, data_dir)))
    indexed = ordered_index(df, "term", "term_id")
    return indexed.select("term", F.col("term_id").cast("int"), F.col("doc_freq").cast("long"))


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each cleaned term in each post row."""
    return _tf(_corpus(spark, data_dir)).select("post_id", "term", F.col("tf").cast("long"))


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per post row in 2^20 MurmurHash3 buckets."""
    keys = list(DOC_KEYS)
    return tx.hashed_counts(_tf(_corpus(spark, data_dir)), keys).select(
        "post_id", F.col("bucket").cast("int"), F.col("tf").cast("long"))


def _tf_idf(corpus: DataFrame) -> DataFrame:
    tf = _tf(corpus)
    n_docs = corpus.agg(F.count(F.lit(1))).scalar()
    idf = tx.document_frequency(tf).withColumn("idf", tx.smoothed_idf(F.col("doc_freq"), n_docs, MIN_DOC_FREQ))
    return tf.join(idf.select("term", "idf"), "term").withColumn("weight", F.col("tf") * F.col("idf"))


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency times smoothed inverse document frequency per post row and term."""
    return _tf_idf(_corpus(spark, data_dir)).select("post_id", "term", F.col("tf").cast("long"), "weight")


# --- vector models -------------------------------------------------------------------

def _weighted_vectors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Sparse TF-IDF vectors of all post rows, and the terms behind their positions (term_index, term).

    Vectors have a place for every term that has a weight in some post.  ``weighted`` tells posts with any
    weight from those without.  Terms are numbered, joined and gathered into vectors by Spark: the struct
    that a vector is stored as is written to a table, which is then read as vectors.  Both tables are kept,
    so that every later job of the application finds them.
    """
    path = state_path(spark, "tables/post_vectors", os.path.abspath(data_dir))
    if not path_exists(spark, f"{path}/vectors/_SUCCESS"):
        posts = tx.doc_key(table(spark, data_dir, "posts"))
        found = tx.corpus_tokens(posts, table(spark, data_dir, "lexicon"), table(spark, data_dir, "stopwords"))
        corpus = cut_lineage(found.select(*DOC_KEYS, "date", "tokens"))
        weights = cut_lineage(_tf_idf(corpus).where("weight > 0").select(*DOC_KEYS, "term", "weight"))
        ordered_index(weights.select("term").distinct(), "term", "term_index") \
            .select(F.col("term_index").cast("int"), "term").write.mode("overwrite").parquet(f"{path}/terms")
        terms = spark.read.parquet(f"{path}/terms")
        entries = weights.join(terms, "term").groupBy(*DOC_KEYS).agg(
            F.array_sort(F.collect_list(F.struct("term_index", "weight"))).alias("entries"))
        entry = F.coalesce("entries", F.array().cast("array<struct<term_index:int,weight:double>>"))
        vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(terms.count()).alias("size"),
                          entry.getField("term_index").alias("indices"), entry.getField("weight").alias("values"))
        corpus.select(*DOC_KEYS, "date").join(entries, list(DOC_KEYS), "left") \
            .select("post_id", "date", F.col("entries").isNotNull().alias("weighted"), vector.alias("features")) \
            .write.mode("overwrite").parquet(f"{path}/vectors")
    schema = StructType().add("post_id", "string").add("date", "string").add("weighted", "boolean").add("features", VectorUDT())
    return spark.read.schema(schema).parquet(f"{path}/vectors"), spark.read.parquet(f"{path}/terms")


def _entries(vectors: DataFrame) -> DataFrame:
    """Vectors as the two arrays they are stored as: ``terms`` and ``weights``."""
    stored = F.unwrap_udt("features")
    return vectors.select("post_id", "date", stored.getField("indices").alias("terms"), stored.getField("values").alias("weights"))


def _topic_model(spark: SparkSession, data_dir: str) -> tuple[TopicModel, DataFrame, DataFrame]:
    """The topic model of all posts, fitted by the first job that asks for it, with the vectors and terms."""
    vectors, terms = _weighted_vectors(spark, data_dir)
    path = state_path(spark, "models/post_topics", os.path.abspath(data_dir))
    if not path_exists(spark, f"{path}/summary/_SUCCESS"):
        fit_topics(_entries(vectors), terms.count(), TOPICS, TOPIC_ITERS, SEED).save(spark, path)
    return TopicModel.load(spark, path), vectors, terms


def post_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty topics' hundred most probable terms; written as text with header term, weight, topic."""
    model, _, names = _topic_model(spark, data_dir)
    heaviest = [(topic + 1, int(i), float(column[i] / column.sum())) for topic, column in enumerate(model.counts.T)
                for i in (-column).argsort(kind="stable")[:TOPIC_TERMS]]
    terms = spark.createDataFrame(heaviest, "topic int, term_index int, weight double")
    out = cut_lineage(terms.join(names, "term_index").select("topic", "term", "weight"))
    out.select("term", "weight", "topic").coalesce(1).write.mode("overwrite").option("header", "true") \
        .csv(state_path(spark, "reports/post_topic_terms", os.path.abspath(data_dir)))
    return out


def topic_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training log likelihood of the topic model divided by the number of post rows."""
    model, vectors, _ = _topic_model(spark, data_dir)
    docs = vectors.agg(F.count(F.lit(1)).alias("docs"))
    return docs.select(F.col("docs").cast("long"), (F.lit(model.log_likelihood) / F.col("docs")).alias("avg_log_likelihood"))


def _mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, date and topic mixture of every post row with a positive weight."""
    model, vectors, _ = _topic_model(spark, data_dir)
    return topic_mixtures(model, _entries(vectors.where("weighted")), ["post_id", "date"])


def document_topics(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Each post row's five strongest topics (1-based) and weights, for rows with a positive weight."""
    pairs = F.transform("mixture", lambda w, i: F.struct((-w).alias("neg"), (i + 1).alias("topic")))
    top = F.slice(F.array_sort(pairs), 1, n)
    return _mixtures(spark, data_dir).select(
        "post_id", F.transform(top, lambda e: e.getField("topic").cast("int")).alias("topics"),
        F.transform(top, lambda e: -e.getField("neg")).alias("weights"))


def topics_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each topic's share of every month's posts: the mean of its weight in the posts' topic mixtures.

    Posts count if they have a positive weight and a date that reads as ``yyyy-MM-dd HH:mm:ss``; a month
    without such a post has no row.
    """
    written = F.when(F.col("date").rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), F.col("date").try_cast("timestamp_ntz"))
    dated = _mixtures(spark, data_dir).withColumn("month", F.trunc(written, "month")).where("month IS NOT NULL")
    months = dated.groupBy("month").agg(F.count(F.lit(1)).alias("posts"), *[
        F.avg(F.get("mixture", i)).alias(f"_{i}") for i in range(TOPICS)])
    return months.select("month", "posts", F.posexplode(F.array(*[f"_{i}" for i in range(TOPICS)])).alias("topic", "share")) \
        .select("month", (F.col("topic") + 1).alias("topic"), "posts", "share")


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means clusters of TF-IDF vectors: each post row's cluster and squared distance to its centre.

    The distance is ||x||^2 - 2 x.c + ||c||^2, with x.c summed over the row's own weights, which are
    joined to the coordinates of the saved centres.
    """
    vectors, _ = _weighted_vectors(spark, data_dir)
    km = KMeans(k=CLUSTERS, maxIter=CLUSTER_ITERS, seed=SEED, featuresCol="features", predictionCol="cluster",
                initMode="k-means||", distanceMeasure="euclidean").fit(vectors)
    path = state_path(spark, "models/post_clusters", os.path.abspath(data_dir))
    km.write().overwrite().save(path)
    centres = spark.read.parquet(f"{path}/data").select(
        F.col("clusterIdx").alias("cluster"), F.posexplode(vector_to_array("clusterCenter")).alias("term_index", "c")).where("c != 0")
    norms = centres.groupBy("cluster").agg(F.sum(F.col("c") * F.col("c")).alias("cc"))
    assigned = cut_lineage(km.transform(vectors).select(
        F.monotonically_increasing_id().alias("row"), "post_id", F.col("cluster").cast("int"), F.unwrap_udt("features").alias("x")))
    entries = assigned.select("row", "cluster", F.inline(F.arrays_zip(
        F.col("x.indices").alias("term_index"), F.col("x.values").alias("weight"))))
    dots = entries.join(centres, ["cluster", "term_index"], "left").groupBy("row").agg(
        F.sum(F.col("weight") * (F.col("weight") - 2 * F.coalesce("c", F.lit(0.0)))).alias("own"))
    cost = F.greatest(F.coalesce("own", F.lit(0.0)) + F.coalesce("cc", F.lit(0.0)), F.lit(0.0))
    return assigned.join(dots, "row", "left").join(norms, "cluster", "left").select("post_id", "cluster", cost.alias("cost"))
