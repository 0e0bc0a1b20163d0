"""Operators on small made-up rows, held against direct versions; odd rows are part of every table."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm.byte_model import score_texts
from tessera.llm.filters import drop_near_duplicates, keep_known_languages, repeat_to_mixture
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.nearest import top_products
from tessera.llm.outliers import judge_documents
from tessera.llm.packing import pack_documents
from tessera.llm.shards import interleave_shards
from tessera.llm.token_files import block_starts, read_token_files, write_token_files

SCHEMA = "doc_id long, text string, lang string, source string, rank int, n long"


def made_up_documents() -> list[tuple]:
    draw = random.Random(11)
    parts = {"en": ["the", "and", "ing", "tion", "ou"], "fr": ["le", "eau", "é", "oi", "que"]}
    rows = []
    for i in range(160):
        lang = ("en", "fr")[i % 2]
        words = ["".join(draw.choices(parts[lang], k=draw.randint(1, 3))) for _ in range(draw.choice([3, 30, 60, 90]))]
        rows.append((i, " ".join(words) + ".", lang, f"s{i % 4}" if i % 7 else None, i, None))
    for i in range(40):  # near copies: one word changed
        words = rows[i][1].split()
        words[draw.randrange(len(words))] = "changed"
        rows.append((200 + i, " ".join(words), *rows[i][2:]))
    return [*rows, (300, None, None, None, None, None), (301, "", "en", "s1", 1, 1), (302, "12 34", "en", "s1", 1, 1),
            (303, "long " * 30_000, "en", "s2", 1, 1), rows[5], rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_return_the_ids_in_document_order(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = str(tmp_path / "ids")
    write_token_files(docs, path, tokenizer("word_bpe_49k.json"), 1)
    read = read_token_files(spark, path).join(block_starts(spark, path), ["part", "block"]).collect()
    read.sort(key=lambda r: r.block_start + r.before)
    assert [r.doc_id for r in read] == sorted(r[0] for r in made_up_documents())
    plain, at = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    texts = {r[0]: r[1] or "" for r in made_up_documents()}
    for r in read:
        assert r.block_start + r.before == at
        assert np.frombuffer(r.ids, "<u4").tolist() == [*plain.encode(texts[r.doc_id], add_special_tokens=False).ids, 1]
        at += len(r.ids) // 4
    write_token_files(empty, str(tmp_path / "none"), tokenizer("word_bpe_49k.json"), 1)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_shards_are_even_in_total_and_by_source(docs, empty):
    rows = docs.select("doc_id", "source", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    found = interleave_shards(rows, 8).toPandas()
    assert len(found) == len(made_up_documents())
    sizes = found.groupby("shard").slot.agg(["count", "max", "nunique"])
    assert len(sizes) == 8 and np.ptp(sizes["count"]) <= 1
    assert (sizes["max"] + 1 == sizes["count"]).all() and (sizes["nunique"] == sizes["count"]).all()
    by_source = found.groupby(["source", "shard"], dropna=False).size().unstack(fill_value=0)
    assert (by_source.max(axis=1) - by_source.min(axis=1) <= 2).all()
    assert interleave_shards(empty.select("doc_id", "source", F.lit(0).alias("text_crc32")), 8).count() == 0


def test_packing_is_gapless_and_cuts_long_texts_only(docs, empty):
    found = pack_documents(docs, tokenizer("byte_bpe_50k.json")).toPandas().sort_values(["sequence_id", "offset"])
    lengths = found.groupby("sequence_id").length
    assert (lengths.cumsum() - found.length == found.offset).all() and lengths.sum().max() <= 2048
    assert set(found[found.piece > 0].length) == {2048} and set(found[found.piece > 0].doc_id) == {303}
    assert pack_documents(empty, tokenizer("byte_bpe_50k.json")).count() == 0


def shingles(text, size=4):
    w = (text or "").lower().split()
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def direct_groups(sets):
    """The smallest id reachable over links, by comparing all pairs until nothing changes."""
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] < group[b]:
                    group[b], changed = group[a], True
    return group


def test_near_duplicates_equal_a_direct_comparison(docs, empty):
    sets = {r[0]: shingles(r[1]) for r in made_up_documents()}
    group = direct_groups(sets)
    found = near_duplicates(docs).collect()
    assert len(found) == len(made_up_documents())
    assert all(r.component_id == group[r.doc_id] and r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates(empty).count() == 0
    kept = set(direct_groups({r[0]: shingles(r[1], 5) for r in made_up_documents()}).values())
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(kept)


def test_texts_that_differ_in_one_word_of_forty_both_stay(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [(0, " ".join(words)), (1, " ".join([*words[:20], "other", *words[21:]]))]
    assert drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).count() == 2


def test_rows_that_share_an_id_are_compared_by_their_own_text(spark):
    one, two = ([f"{kind}{i}" for i in range(60)] for kind in "ab")
    rows = [(1, " ".join(one)), (1, " ".join(two)), (2, " ".join([*one[:-1], "x"])), (3, " ".join([*two[:-1], "x"])), (4, "alone")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 1), (3, 1), (4, 4)]


def test_near_duplicates_far_from_the_centre_keep_their_links(spark):
    draw = random.Random(3)
    texts = [[f"w{i}" for i in range(120)]]
    for i in range(1, 150):  # made-up copies of copies: most drift away from the first text, some from each other
        words = list(texts[0] if i % 3 == 0 else texts[draw.randrange(len(texts))])
        for _ in range(draw.randint(5, 9) if i % 3 == 0 else draw.randint(1, 3)):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10 ** 6)}"
        texts.append(words[:draw.choice([120, 120, 110])])
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    group = direct_groups({i: shingles(text) for i, text in rows})
    far = [i for i in group if group[i] == 0 and 100 * len(shingles(rows[i][1]) & shingles(rows[0][1])) < 70 * 117]
    assert far and len(set(group.values())) > 1
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_byte_model_equals_a_direct_trie(docs, empty):
    texts = {r[0]: r[1] for r in made_up_documents() if r[0] < 160 and r[0] != 5}
    trie, seen = defaultdict(Counter), Counter()

    def stream(text):
        return b"\n" * 6 + b" ".join(text.encode().lower().split()) + b"\n"

    for i, text in texts.items():
        if i % 3:
            s = stream(text)
            seen.update([*text.lower().split(), None])
            for j in range(6, len(s)):
                for k in range(7):
                    trie[s[j - k:j]][s[j]] += 1

    def cost(context, byte):
        out, excluded = 0.0, set()
        for k in range(6, -1, -1):
            counts = trie.get(context[6 - k:])
            if counts:
                left = {b: n for b, n in counts.items() if b not in excluded}
                if byte in left:
                    return out + math.log10((2 * left[byte] - 1) / (2 * sum(left.values())))
                out += math.log10(len(left) / (2 * sum(left.values()))) if left else 0
                excluded = set(counts)
        return out - math.log10(256 - len(excluded))

    rows = docs.where("doc_id < 160 and doc_id != 5")
    for r in score_texts(rows, F.col("doc_id") % 3 != 0).collect():
        s, tokens = stream(texts[r.doc_id]), [*texts[r.doc_id].lower().split(), None]
        assert r.score == pytest.approx(sum(cost(s[j - 6:j], s[j]) for j in range(6, len(s))), abs=1e-6)
        base = sum(math.log10((seen[t] + 1) / (seen.total() + len(seen) + 1)) for t in tokens)
        assert r.base_score == pytest.approx(base, abs=1e-6) and r.n_known == sum(seen[t] > 0 for t in tokens)
    assert score_texts(empty, F.lit(True)).count() == 0


def test_top_products_equal_brute_force(spark):
    x = np.random.default_rng(2).normal(size=(400, 8)).astype("float32")
    x[100:250] = x[7]  # made-up copies, which tie
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, None), (401, [None, 1.0]), (402, [float("nan")] * 8)]
    found = defaultdict(list)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for r in top_products(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = np.floor(64 * x.astype(float)).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:20]
        assert found[q] == [(i, scores[i]) for i in best]
    assert set(found) == set(range(0, 400, 20))


def test_rules_reject_odd_texts_and_keep_plain_ones(docs, empty):
    found = {r.doc_id: r for r in judge_documents(docs).collect()}
    assert all(found[i].base_failed and not found[i].kept for i in (300, 301, 302, 303))
    plain = [r for r in found.values() if not r.base_failed]
    assert plain and sum(r.kept for r in plain) >= 0.98 * len(plain)
    assert judge_documents(empty).count() == 0


def test_rules_reject_a_text_that_makes_up_a_third_of_its_group(spark):
    draw = random.Random(4)
    plain = [" ".join("".join(draw.choices("aeinorst", k=draw.randint(2, 7))) for _ in range(80)) for _ in range(200)]
    # Made up for the test: shouted words of unusual length.
    odd = " ".join("".join(draw.choices("AEINORST", k=18)) + "!" for _ in range(80))
    rows = [(i, t, "en", "s") for i, t in enumerate(plain + [odd] * 100)]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in found)
    assert {r.doc_id for r in found if r.kept} == set(range(200))


def test_mixture_and_language_steps_keep_the_columns(docs, empty):
    known = keep_known_languages(docs)
    assert known.columns == docs.columns
    assert {r[0] for r in made_up_documents()} - {r.doc_id for r in known.collect()} == {300, 301, 302}
    mixed = repeat_to_mixture(docs)
    assert mixed.columns == docs.columns and mixed.groupBy("doc_id", "text").count().agg(F.max("count")).first()[0] <= 6
    words, taken = ([len((r.text or "").split()) for r in df.select("text").collect()] for df in (docs, mixed))
    assert sum(taken) == pytest.approx(1.5 * sum(words), rel=0.25)
    assert keep_known_languages(empty).count() == 0 and repeat_to_mixture(empty).count() == 0
