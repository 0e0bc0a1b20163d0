"""Steps that take documents and return documents: what a corpus keeps, and how often.

``docs`` has doc_id, text, lang and source; all its columns are returned as they came.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.language import UNKNOWN, learn_languages
from tessera.llm.mixture import mix_documents
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.quality import learn_quality
from tessera.llm.store import store
from tessera.llm.words import text_crc32, text_slices, word_count

LEAST_LANGUAGE_SCORE = 0.3


def keep_texts(docs: DataFrame, good: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """The rows whose whole text ``good`` accepts; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_slices(batch):
                yield rows.filter(pa.array(good(texts)))

    return docs.mapInArrow(run, docs.schema)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """Drop texts without a letter and those that no language of ``docs`` fits."""
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(docs, F.lit(True)))

    def good(texts: list[bytes]) -> np.ndarray:
        found, scores = model.value.predict(texts)
        return (np.array(found) != UNKNOWN) & (scores >= LEAST_LANGUAGE_SCORE)

    return keep_texts(docs, good)


def keep_good_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop texts more likely bad than good, learning from the trusted texts in ``labels`` (doc_id, quality)."""
    model = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels.where("quality = 1"), F.lit(True)))
    return keep_texts(docs, lambda texts: model.value.scores(texts) >= 0.5)


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id, and repeated rows once.

    Texts are compared by runs of five words: with four, one other word in 40 would be enough to lose a text.
    """
    kept = near_duplicates(docs, size=5).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi").dropDuplicates(["doc_id", "text"])


def repeat_to_mixture(docs: DataFrame) -> DataFrame:
    """Return each document as often as the mixture of sources takes it: 0, 1 or 2 times."""
    rows = store(docs.select("doc_id", "source", word_count().alias("size"), text_crc32().alias("text_crc32")), "mixture-rows")
    plan = (mix_documents(rows).where("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"))
            .agg(F.max("copies").alias("_copies")))
    return (docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_crc32() == F.col("_crc")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(*docs.columns))
