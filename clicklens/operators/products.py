"""Product catalog helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_status(products: DataFrame, *columns: str) -> DataFrame:
    """The integer ``product_status`` at the top level of ``extend_info``, after
    the product id and any other ``columns`` to keep.

    An ``int`` field accepts only a JSON integer under the exact key; a quoted
    number, a float, JSON null and another key case give null. The text is
    parsed in brackets, so that malformed or truncated text and anything after the
    object give null too."""
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = F.concat(F.lit("["), F.col("extend_info"), F.lit("]"))
    parsed = F.from_json(text, "array<struct<product_status:int>>", strict)
    status = F.when(F.size(parsed) == 1, F.get(parsed, 0).getField("product_status"))
    return products.select("product_id", *columns, status.alias("product_status"))
