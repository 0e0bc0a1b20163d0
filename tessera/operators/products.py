"""Exact top-k inner products of latent factors, leaving out what a user already has.

Users and items are dealt to blocks of bounded size; every block of users meets
every block of items once, as a batch of products, and only the k best of each
meeting go on.  No task and no broadcast ever holds a whole side.  Within a
meeting items come by falling length of their factors, and a user leaves it once
no remaining item is long enough for a better product.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

USER_BLOCK = 4_096
ITEM_BLOCK = 16_384
USERS_AT_ONCE = 512
ITEMS_AT_ONCE = 1_024
MOST_TASKS = 10_000
#: Matrix products and sums in order differ by less than this share of the lengths' product.
ROUNDING = 1e-12


def products(users: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products of rows in pairs.

    Factors are added one by one in order, so a pair's value never depends on its place in a matrix
    and equal items tie exactly.
    """
    out = np.zeros(len(users))
    for f in range(users.shape[1]):
        out += users[:, f] * items[:, f]
    return out


def best_products(users: np.ndarray, items: np.ndarray, seen: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of each user's ``k`` highest finite products; ties go to the lower column.

    ``seen`` holds the rows and columns of pairs left out.  Matrix products only find the pairs that may count.
    """
    reach, lengths = np.linalg.norm(users, axis=1), np.linalg.norm(items, axis=1)
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(order), dtype=np.int64)
    place[order] = np.arange(len(order))
    seen_rows, seen_places = seen[0], place[seen[1]]
    top, pairs = np.full((len(users), k), -np.inf), []
    for at in range(0, len(order), ITEMS_AT_ONCE):
        columns = order[at:at + ITEMS_AT_ONCE]
        slack = ROUNDING * reach * lengths[order[0]]
        rows = np.flatnonzero(~(top[:, 0] > reach * lengths[columns[0]] + slack))
        if not len(rows):
            break
        scores = users[rows] @ items[columns].T
        scores[~np.isfinite(scores)] = -np.inf
        here = (seen_places >= at) & (seen_places < at + len(columns))
        where = np.searchsorted(rows, seen_rows[here]).clip(max=len(rows) - 1)
        asked = rows[where] == seen_rows[here]
        scores[where[asked], seen_places[here][asked] - at] = -np.inf
        top[rows] = np.partition(np.hstack((top[rows], scores)), -k, axis=1)[:, -k:]
        i, j = np.nonzero((scores >= (top[rows, 0] - slack[rows])[:, None]) & (scores > -np.inf))
        pairs.append((rows[i], columns[j]))
    row, column = (np.concatenate([p[side] for p in pairs] or [np.empty(0, np.int64)]) for side in (0, 1))
    value = products(users[row], items[column])
    by_rank = np.lexsort((column, -value, row))
    row, column, value = row[by_rank], column[by_rank], value[by_rank]
    best = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[best], column[best], value[best]


def top_unseen_products(users: DataFrame, items: DataFrame, seen: DataFrame, user: str, item: str, k: int,
                        user_block: int = USER_BLOCK, item_block: int = ITEM_BLOCK) -> DataFrame:
    """(user, rank, item, score): each user's ``k`` best items by inner product of ``factors``, none of them ``seen``.

    ``users`` and ``items`` have an id and ``factors``, one row an id; ``seen`` has both ids.  Ties go to the
    lower item id; users with fewer than ``k`` unseen items get all of them.
    """
    user_blocks, item_blocks = (max(1, -(-df.count() // size)) for df, size in ((users, user_block), (items, item_block)))

    def block(seed: int, key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    # What a user has seen travels with the user to the block of items that holds it.
    had = seen.select(F.col(user).alias("_user"), F.col(item).alias("_item")).distinct() \
        .groupBy("_user", block(2, "_item", item_blocks).alias("_i")).agg(F.collect_list("_item").alias("seen"))
    asked = users.select(F.col(user).alias("user"), "factors", block(1, user, user_blocks).alias("u"), every(item_blocks).alias("i"))
    asked = asked.join(had, (F.col("user") == F.col("_user")) & (F.col("i") == F.col("_i")), "left").drop("_user", "_i")
    offered = items.select(F.col(item).alias("item"), "factors", block(2, item, item_blocks).alias("i"), every(user_blocks).alias("u"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"user": [], "item": [], "score": []})
        right = right.sort_values("item")
        ids, y, found = right["item"].to_numpy(np.int64), np.stack(right["factors"]).astype(float), []
        for at in range(0, len(left), USERS_AT_ONCE):
            part = left.iloc[at:at + USERS_AT_ONCE]
            had = [np.asarray(() if x is None else x, np.int64) for x in part["seen"]]
            rows, items = np.repeat(np.arange(len(part)), [len(x) for x in had]), np.concatenate(had)
            columns = np.searchsorted(ids, items).clip(max=len(ids) - 1)
            known = ids[columns] == items
            rows, columns, scores = best_products(np.stack(part["factors"]).astype(float), y, (rows[known], columns[known]), k)
            found.append(pd.DataFrame({"user": part["user"].to_numpy()[rows], "item": ids[columns], "score": scores}))
        return pd.concat(found)

    # As many partitions as meetings: their rows are few, but the work of each is the same.
    asked, offered = (side.repartition(min(user_blocks * item_blocks, MOST_TASKS), "u", "i") for side in (asked, offered))
    best = asked.groupBy("u", "i").cogroup(offered.groupBy("u", "i")).applyInPandas(run, "user long, item long, score double")
    rank = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), "item"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select(
        F.col("user").alias(user), "rank", F.col("item").alias(item), "score")
