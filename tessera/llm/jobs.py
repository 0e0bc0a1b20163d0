"""Jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_model import score_texts
from tessera.llm.language import identify_languages, learn_languages
from tessera.llm.mixture import mix_documents
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.nearest import top_products
from tessera.llm.outliers import BASE, judge_documents
from tessera.llm.packing import pack_documents
from tessera.llm.phrases import collocations
from tessera.llm.quality import learn_quality, score_quality
from tessera.llm.shards import interleave_shards
from tessera.llm.store import fresh_path, store
from tessera.llm.token_files import block_starts, read_token_files, write_token_files
from tessera.llm.toxicity import learn_toxicity, score_toxicity
from tessera.llm.whitening import fit_whitening, whiten
from tessera.llm.words import text_crc32, word_count
from tessera.session import table

def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int) -> Column:
    """The fold of a document: a checksum of its id as text."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def corpus_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as entropy-coded token ids, read it back and digest the ids of each document."""
    path = fresh_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    read = read_token_files(spark, path).select(
        "doc_id", "part", "block", "before", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
    return read.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def proportional_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 8 shards that hold every source in the proportions of the corpus."""
    rows = store(table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        text_crc32().alias("text_crc32")), "shard-rows")
    return interleave_shards(rows, 8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to target weights, in words; ``copies`` says how often the mix takes a document."""
    rows = store(table(spark, data_dir, "documents").select(
        "doc_id", "source", word_count().alias("size"), text_crc32().alias("text_crc32")), "mixture-rows")
    return mix_documents(rows).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokenised corpus into sequences of 2,048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality; the texts of fold 1 of 3 are held out from learning."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = learn_quality(docs, labels.where("quality = 1"), fold(3) != 1)
    return score_quality(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents; the texts of fold 0 of 5 are held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = learn_languages(docs, fold(5) != 0)
    return identify_languages(docs, model).select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest inner products of every 20th vector with all others."""
    return top_products(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all documents by base limits and by their distance from others of their language and source."""
    found = judge_documents(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", *(n for n in BASE if n != "n_words"), "base_failed", "kept", "distance")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of four-word runs overlap by 80 % or more."""
    return near_duplicates(table(spark, data_dir, "documents"))


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a byte-context model; the texts of fold 2 of 7 are held out from training."""
    scores = score_texts(table(spark, data_dir, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors on the 32 leading components of the table, scaled to variance 1."""
    vectors = table(spark, data_dir, "embeddings")
    model = fit_whitening(vectors)
    shares = F.array(*map(F.lit, (model.variances / (model.total_variance or 1.0)).tolist())).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.centre.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "at").alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two and three words in each language."""
    return collocations(table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; the texts of fold 0 of 5 are held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = learn_toxicity(docs, table(spark, data_dir, "labels"), fold(5) != 0)
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
