"""Products to recommend to a buyer, judged by what similar buyers bought.

Nearly every buyer shares a purchase with somebody who bought much of the catalog, or a product that
everybody buys, so nearly every product has some strength for every buyer. These are far too many pairs to be
written as rows. They are added up inside the tasks, one buyer at a time, and only the best products leave a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.functions.ranking import best_of_each

#: Baskets of more products are kept whole instead of as pairs of their products.
LARGE_BASKET = 200
#: Baskets are dealt in slices of about so many rows, each of which gets a copy of the pairs. More baskets than
#: MOST_SLICES of them make the slices longer.
SLICE_ROWS = 1000
MOST_SLICES = 48
#: Pairs of products that a slice holds at a time; more are worked on in ranges of products.
PAIRS_AT_ONCE = 20_000_000

# What a slice knows: how many users bought a product with each other one, the products of a large basket, the
# large baskets with a product and their users, and the buyers of each product.
PAIRS, LARGE, HOLDERS, BUYERS = range(4)


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists of a column, and where each list begins and ends."""
    lengths = np.concatenate([np.zeros(1, np.int64), *(c.value_lengths().to_numpy(zero_copy_only=False) for c in column.chunks)])
    values = [c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]
    return np.concatenate([np.zeros(0, np.int64), *values]).astype(np.int64), np.cumsum(lengths).astype(np.int64)


def _best_products(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Finds the ``k`` best products for each basket of a slice, among the products whose buyers it knows."""

    def pick(baskets: pa.Table, known: pa.Table) -> pa.Table:
        kinds, keys = (known.column(name).to_numpy() for name in ("kind", "key"))
        (ids, ends), (numbers, _) = _lists(known.column("ids")), _lists(known.column("numbers"))
        rows = {kind: {keys[r]: slice(ends[r], ends[r + 1]) for r in np.flatnonzero(kinds == kind)} for kind in range(4)}
        products, buyers = (np.concatenate([np.zeros(0, np.int64), *(x[s] for s in rows[BUYERS].values())]) for x in (ids, numbers))
        order = np.argsort(products)
        products, buyers = products[order], buyers[order].astype(np.float64)
        places = np.searchsorted(products, ids)
        out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        purchases, begins = _lists(baskets.column("purchases"))
        for n, basket in enumerate(baskets.column("basket").to_numpy()):
            own = purchases[begins[n] : begins[n + 1]]
            strength, common = np.zeros(len(products), np.int64), {}
            for product in own:
                if pairs := rows[PAIRS].get(product):
                    strength[places[pairs]] += numbers[pairs]
                if holders := rows[HOLDERS].get(product):
                    for large, users in zip(ids[holders], numbers[holders]):
                        common[large] = common.get(large, 0) + users
            for large, users in common.items():
                if held := rows[LARGE].get(large):
                    strength[places[held]] += users
            strength[np.isin(products, own)] = 0
            found = np.flatnonzero(strength)
            score = strength[found].astype(np.float64) ** 2 / buyers[found]
            if len(found) > k:
                best = score >= np.partition(score, -k)[-k]
                found, score = found[best], score[best]
            first = np.lexsort((products[found], -score))[:k]
            out.append((np.full(len(first), basket), products[found[first]], strength[found[first]], score[first]))
        return pa.table([np.concatenate(column) for column in zip(*out)], ["basket", "product_id", "strength", "score"])

    return pick


def product_recommendations(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best products that each buyer has not bought yet.

    ``strength`` adds up, over all users who bought the product, the number of
    purchases they share with the buyer. ``score`` is its square by the number
    of the product's buyers, so that what everybody buys doesn't always win.

    The strength of product p for a buyer is the sum, over the buyer's own
    products q, of the users who bought both p and q. So users are compared
    with each other only where one has a large basket. Buyers with equal purchases get
    equal recommendations and are worked on once, as one basket."""
    bought = actions.select("user_id", F.explode("pay_product_ids").alias("product_id")).where(F.col("product_id").isNotNull())
    buyers = materialize(bought.groupBy("user_id").agg(F.sort_array(F.collect_set("product_id")).alias("purchases")))
    baskets = materialize(buyers.groupBy("purchases").agg(F.min("user_id").alias("basket"), F.count("*").alias("users")))
    items = baskets.select("basket", "users", "purchases", F.explode("purchases").alias("product_id"))
    small = F.size("purchases") <= LARGE_BASKET
    together = items.where(small).select("users", "product_id", F.explode("purchases").alias("other_id")).where("product_id != other_id")
    pairs = materialize(together.groupBy("product_id", "other_id").agg(F.sum("users").alias("users")))
    ranges = 1 + pairs.count() // PAIRS_AT_ONCE
    slices = min(MOST_SLICES, 1 + baskets.count() // SLICE_ROWS)

    def known(kind: int, rows: DataFrame, key: str, listed: str, ranged: bool = True) -> DataFrame:
        """Rows of ``key`` with a list of ids and of user numbers, cut into ranges by the listed products or copied to all."""
        part = F.pmod(F.col(listed), F.lit(ranges)).cast("int") if ranged else F.explode(F.sequence(F.lit(0), F.lit(int(ranges) - 1)))
        rows = rows.select(F.col(key).cast("long").alias("key"), F.struct(F.col(listed).alias("id"), "users").alias("one"), part.alias("range"))
        lists = rows.groupBy("key", "range").agg(F.collect_list("one").alias("all"))
        return lists.select(F.lit(kind).alias("kind"), "key", "range", F.col("all.id").alias("ids"), F.col("all.users").alias("numbers"))

    large = items.where(~small)
    sold = items.groupBy("product_id").agg(F.sum("users").alias("users")).withColumn("key", F.pmod(F.xxhash64("product_id"), F.lit(1000)))
    model = known(PAIRS, pairs, "product_id", "other_id").unionAll(known(LARGE, large, "basket", "product_id"))
    model = model.unionAll(known(HOLDERS, large, "product_id", "basket", ranged=False)).unionAll(known(BUYERS, sold, "key", "product_id"))
    # The number of partitions is fixed, since the inputs are small enough to be merged into one while the work is not.
    copied = materialize(model).withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))).repartition(slices * ranges, "slice", "range")
    dealt = baskets.select(
        "basket", "purchases", F.pmod(F.xxhash64("basket"), F.lit(slices)).cast("int").alias("slice"), F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("range")
    ).repartition(slices * ranges, "slice", "range")
    found = dealt.groupBy("slice", "range").cogroup(copied.groupBy("slice", "range")).applyInArrow(
        _best_products(k), "basket long, product_id long, strength long, score double"
    )
    best = best_of_each(found, ["basket"], [F.desc("score"), F.asc("product_id")], k)
    best = materialize(best.join(products.select("product_id", "product_name"), "product_id", "left"))
    members = buyers.join(baskets.select("purchases", "basket"), "purchases").select("user_id", "basket")
    return members.join(best, "basket").select("user_id", "rank", "product_id", "product_name", "strength", "score")
