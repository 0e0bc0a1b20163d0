"""Pure functions against direct versions. All texts are made up for the tests."""

import os
import random
import re

import numpy as np
import pytest

from tessera.llm.configurations import best_fit, pack_histogram
from tessera.llm.rans import FrequencyTable, decode_block, decode_segment, encode_block, segment_count
from tessera.llm.statistics import COUNTS, text_counts
from tessera.llm.tokens import PieceEncoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BITS = ["a", "B", " ", "  ", "\n", "\t", "é", "　", "'s", "12", "!!", "\x1c", "\x85", "ß", "日本", "İ", "Σ", "I'LL", "a b a b a b a b a b "]


def odd_texts(n: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(BITS, k=draw.randint(0, 30))) for _ in range(n)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piecewise_ids_equal_those_of_whole_texts(name):
    encoder, texts = PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name)), odd_texts(3000)
    whole = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(w.ids, "<u4").tobytes() for w in whole]


@pytest.mark.parametrize("n", [0, 1, 63, 64, 1000, 600_000])
def test_coded_blocks_round_trip(n):
    ids = np.minimum(np.random.default_rng(n).zipf(1.4, n), 40_000).astype("<u4")
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=40_001) + 1)
    block = encode_block(ids, table)
    assert (decode_block(block, table) == ids).all()
    if segment_count(block) > 1:
        last = decode_segment(block, segment_count(block) - 1, table)
        assert (last == ids[-len(last):]).all()


def test_damage_is_noticed():
    ids = np.arange(5000, dtype="<u4") % 7
    table = FrequencyTable.from_counts(np.bincount(ids))
    block = bytearray(encode_block(ids, table))
    block[-1] ^= 1
    with pytest.raises(ValueError):
        decode_block(bytes(block), table)


def test_counts_equal_direct_ones():
    def direct(text):
        words, lines, seen, windows = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)], set(), {}
        repeated = sum(x in seen or seen.add(x) is not None for x in lines)
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i:i + 8]), []).append(i)
        covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)

    texts = [*odd_texts(2000), "x\nx\n\nx | <y>", ""]
    found = text_counts([t.encode() for t in texts])
    assert list(zip(*(found[k].tolist() for k in COUNTS[:5]), strict=True)) == [direct(t) for t in texts]


def test_packing_holds_every_item_and_comes_close_to_the_bound():
    demand = np.bincount(np.random.default_rng(5).integers(1, 65, 30_000), minlength=65)
    held = np.zeros(65, np.int64)
    packed = pack_histogram(demand)
    for c in packed:
        assert sum(c.lengths) <= 64
        np.add.at(held, list(c.lengths), int(c.bins))
    assert (held == demand).all()
    bound = int(-(-(demand * np.arange(65)).sum() // 64))
    assert bound <= sum(c.bins for c in packed) <= 1.01 * max(bound, len(best_fit(demand)))
