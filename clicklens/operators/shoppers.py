"""What shoppers search, buy together and come back for."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklens.config import materialize
from clicklens.functions.ranking import best_of_each
from clicklens.operators.products import product_status

#: A run of characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_keyword(text: str) -> str:
    """Lower case, composed accents (NFC), single spaces and none at the ends."""
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", text.lower())).strip(" ")


def _plain_keywords(column: str) -> Column:
    # Spark has no function that composes accents.
    @F.pandas_udf("string")
    def plain(texts: pd.Series) -> pd.Series:
        return texts.map(plain_keyword)

    return plain(column)


def search_keyword_report(actions: DataFrame) -> DataFrame:
    """Per keyword, whatever its case, accent encoding and spacing: its
    searches, their sessions and users, and the sessions that click a product
    later than their first search for it."""
    searches = actions.where(F.col("search_keyword").isNotNull())
    searches = searches.select("session_id", "user_id", "action_time", _plain_keywords("search_keyword").alias("keyword"))
    clicks = actions.where(F.col("click_product_id").isNotNull())
    last_click = clicks.groupBy("session_id").agg(F.max("action_time").alias("last_click"))
    # A click is later than the first search if the last click is later than any.
    clicked = F.when(F.col("last_click") > F.col("action_time"), F.col("session_id"))
    return (
        searches.where("keyword != ''")
        .join(last_click, "session_id", "left")
        .groupBy("keyword")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("session_id").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.count_distinct(clicked).alias("clicked_sessions"),
        )
    )


def keyword_searches(actions: DataFrame) -> DataFrame:
    """(keyword, searches) as in :func:`search_keyword_report`; each raw text is cleaned up once."""
    raw = actions.where(F.col("search_keyword").isNotNull()).groupBy("search_keyword").agg(F.count("*").alias("n"))
    plain = raw.select(_plain_keywords("search_keyword").alias("keyword"), "n").where("keyword != ''")
    return plain.groupBy("keyword").agg(F.sum("n").alias("searches"))


def products_bought_together(actions: DataFrame) -> DataFrame:
    """Per ordered pair of products paid for in the same session: the number of
    such sessions and their share of all that paid for the first product."""
    bought = actions.select("session_id", F.explode("pay_product_ids").alias("product_id"))
    # Written, so that Spark can split a very large basket in the join.
    baskets = materialize(bought.where(F.col("product_id").isNotNull()).distinct())
    sizes = baskets.groupBy("product_id").agg(F.count("*").alias("all_baskets"))
    others = baskets.withColumnRenamed("product_id", "other_product_id")
    pairs = baskets.join(others, "session_id").where("product_id < other_product_id")
    pairs = pairs.groupBy("product_id", "other_product_id").agg(F.count("*").alias("baskets"))
    turned = pairs.select(F.col("other_product_id").alias("product_id"), F.col("product_id").alias("other_product_id"), "baskets")
    return (
        pairs.unionAll(turned)
        .join(sizes, "product_id")
        .select("product_id", "other_product_id", "baskets", (F.col("baskets") / F.col("all_baskets")).alias("share"))
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Per first active day and number of days after it: the users active then,
    and their share of all users with that first day."""
    days = actions.groupBy("user_id").agg(F.collect_set(F.to_date("action_time")).alias("days"))
    active = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    users = active.groupBy("first_day", F.date_diff("day", "first_day").alias("days_later")).agg(F.count("*").alias("users"))
    everyone = F.max("users").over(Window.partitionBy("first_day"))
    return users.withColumn("share", F.col("users") / everyone)


def city_top_products(actions: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked products of each request city, with name and
    status where the catalog has them."""
    clicks = actions.where(F.col("city_id").isNotNull() & F.col("click_product_id").isNotNull())
    counts = clicks.groupBy("city_id", F.col("click_product_id").alias("product_id")).agg(F.count("*").alias("clicks"))
    best = best_of_each(counts, ["city_id"], [F.desc("clicks"), F.asc("product_id")], k)
    catalog = product_status(products, "product_name")
    return best.join(catalog, "product_id", "left").select(
        "city_id", "rank", "product_id", "clicks", "product_name", "product_status"
    )


def category_top_sessions(actions: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sessions with the most product clicks in each of ``categories``
    (category_id), a short list such as the top ten."""
    clicks = actions.where(F.col("click_product_id").isNotNull()).withColumnRenamed("click_category_id", "category_id")
    counts = (
        clicks.join(F.broadcast(categories.select("category_id")), "category_id")
        .groupBy("category_id", "session_id")
        .agg(F.count("*").alias("click_count"))
    )
    return best_of_each(counts, ["category_id"], [F.desc("click_count"), F.asc("session_id")], k, "session_rank").select(
        "category_id", "session_rank", "session_id", "click_count"
    )


def product_funnel(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per clicked product: the users who clicked it, those of them who ordered
    it later than a click, and those of these who paid for it later than such
    an order. Users are followed across sessions."""
    keys = ["user_id", "product_id"]
    steps = ["clicked_users", "ordered_users", "paid_users"]
    touched = F.array(F.array("click_product_id"), "order_product_ids", "pay_product_ids")
    lists = actions.select("user_id", "action_time", F.posexplode(touched).alias("step", "product_ids"))
    touches = lists.select("user_id", "action_time", "step", F.explode("product_ids").alias("product_id"))
    touches = materialize(touches.where(F.col("product_id").isNotNull()))
    reached = []
    for step in range(len(steps)):
        rows = touches.where(F.col("step") == step)
        if reached:
            # The earliest time of the step before decides, since any later one leaves less time.
            rows = rows.join(reached[-1].select(*keys, "since"), keys).where("action_time > since")
        first = rows.groupBy(*keys).agg(F.min("action_time").alias("since"))
        reached.append(materialize(first.withColumn("step", F.lit(step))))
    users = reached[0].unionByName(reached[1]).unionByName(reached[2])
    counts = users.groupBy("product_id").agg(*[F.count_if(F.col("step") == k).alias(name) for k, name in enumerate(steps)])
    names = products.select("product_id", "product_name")
    return counts.join(names, "product_id", "left").select("product_id", "product_name", *steps)
