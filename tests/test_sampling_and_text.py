import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tessera.functions.text import prefix_tree, segment_text
from tessera.operators.sampling import bootstrap_counts, dense_index, exact_median, ordered_index, sample_flags
from tessera.operators.text import clean_tokens, corpus_tokens, hashed_counts


def test_exact_sample_size_and_partition_independence(spark):
    df = spark.range(1000).select(F.col("id").cast("string").alias("k"))
    a = sample_flags(df, ["k"], 137, 5, "s").filter("s").select("k")
    b = sample_flags(df.repartition(7), ["k"], 137, 5, "s").filter("s").select("k")
    assert a.count() == 137
    assert a.exceptAll(b).count() == 0
    assert sample_flags(df, ["k"], 5000, 5, "s").filter("s").count() == 1000


def test_bootstrap_counts_sum_to_draws(spark):
    df = spark.range(50).select(F.col("id").cast("string").alias("k"))
    counts = bootstrap_counts(df, ["k"], 300, 3)
    assert counts.agg(F.sum("copies")).first()[0] == 300


def test_dense_and_ordered_indices(spark):
    df = spark.range(500).select((F.col("id") * 7 % 500).cast("string").alias("k"))
    idx = [r[0] for r in dense_index(df, ["k"]).select("row_index").collect()]
    assert sorted(idx) == list(range(500))
    ordered = ordered_index(df.repartition(5), "k", "i").orderBy("i").collect()
    assert [r["k"] for r in ordered] == sorted(r["k"] for r in ordered)


def test_exact_median(spark):
    df = spark.range(11).select((F.col("id") * 3 % 11).cast("double").alias("v"))
    assert df.select(exact_median(df, "v")).first()[0] == 5.0


def test_segmentation_prefers_longest_dictionary_word():
    # Made-up dictionary words for the test.
    lexicon = prefix_tree({"ab": "n", "abc": "v", "c": "n"})
    tokens = segment_text("abcab x9 !", lexicon)
    assert tokens == [("abc", "v"), ("ab", "n"), ("x9", "en"), ("!", "w")]
    assert segment_text("12 ab", lexicon)[0] == ("12", "m")


def test_token_cleaning(spark):
    tagged = [("ab12", "n"), ("7", "n"), ("x9", "n"), ("Cd", "n"), ("de", "w"), ("stop", "n")]
    df = spark.createDataFrame([(tagged,)], "t array<struct<token:string,tag:string>>")
    out = df.select(clean_tokens(F.col("t"), ["stop"]).alias("c")).first()["c"]
    assert out == ["ab", "Cd"]


def test_segmentation_equals_trying_every_length():
    def direct(text, lexicon):
        out, i = [], 0
        while i < len(text):
            word = next((text[i:j] for j in range(len(text), i, -1) if text[i:j] in lexicon), None)
            run = re.match("[0-9A-Za-z]+", text[i:])
            token = word or (run[0] if run else text[i])
            if word or not token.isspace():
                out.append((token, lexicon[word] if word else ("m" if run[0].isdigit() else "en") if run else "w"))
            i += len(token)
        return out

    draw = random.Random(4)
    for _ in range(300):
        lexicon = {"".join(draw.choices("数据a1", k=draw.randint(1, 5))): draw.choice("nv") for _ in range(8)}
        text = "".join(draw.choices("数据a1b !", k=draw.randint(0, 30)))
        assert segment_text(text, prefix_tree(lexicon)) == direct(text, lexicon)


def test_corpus_tokens_are_cleaned_dictionary_words(spark):
    lexicon = spark.createDataFrame([("数据", "n"), ("数据库", "n"), ("的", "u"), ("分析9", "v"), ("停用", "n"), ("", "n")], "word string, tag string")
    stop = spark.createDataFrame([("停用",), ("停用",), ("库",)], "word string")
    posts = spark.createDataFrame([("数据库的数据 x 7 停用分析9！",), (None,), ("",)], "text string")
    found = [r["tokens"] for r in corpus_tokens(posts, lexicon, stop).collect()]
    assert found == [["数据库", "数据", "分析"], [], []]


def test_hashed_counts_equal_term_vectors(spark):
    from pyspark.ml.feature import HashingTF
    rows = [(d, t, n) for d in (1, 2) for n, t in enumerate(["hello", "abcd", "a", "数据", "ab", "b", "c", "d"], start=1)]
    tf = spark.createDataFrame(rows, "doc int, term string, tf long")
    expected = Counter()
    for doc, term, n in rows:
        expected[doc, HashingTF(numFeatures=4).indexOf(term)] += n
    assert {(r["doc"], r["bucket"]): r["tf"] for r in hashed_counts(tf, ["doc"], buckets=4).collect()} == expected
