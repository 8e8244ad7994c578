"""Customer product lists: carts and wish lists kept from logged requests, and read back as distinct products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkfunnel.sources.tables import broadcast_if_small


def distinct_products(entries: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, product_id, name): each known product once per customer.

    ``entries`` holds (customer_id, product_id) with repeats; ``products`` holds (product_id,
    name) with unique ids. The distinct pairs shuffle once; products join as a dimension.
    """
    pairs = entries.select("customer_id", "product_id").distinct()
    return pairs.join(products.select("product_id", "name"), "product_id").select("customer_id", "product_id", "name")


def list_entries(log: DataFrame) -> DataFrame:
    """(list_name, user_id, product_id, added_at): what the lists hold after all requests of ``log``.

    A removal takes a product off one list for every user, so an entry is left when it was added after the
    product's last removal from that list. The last removals are at most one row per list and product, which
    spares the log a sort and a hot product a task of its own. Requests of equal time count by event_id.
    """
    at = F.struct("ts", "event_id")
    removed = log.where("action = 'remove'").groupBy("list_name", "product_id").agg(F.max(at).alias("_removed"))
    added = log.where("action = 'add'").join(broadcast_if_small(removed), ["list_name", "product_id"], "left")
    return added.where(F.col("_removed").isNull() | (at > F.col("_removed"))).select(
        "list_name", "user_id", "product_id", F.col("ts").alias("added_at")
    )


def counted_entries(entries: DataFrame, products: DataFrame) -> DataFrame:
    """Entries per list, user and product with the newest time of adding and the product's name, NULL for an
    unknown product."""
    names = products.groupBy("product_id").agg(F.min("name").alias("name"))
    counts = entries.groupBy("list_name", "user_id", "product_id").agg(
        F.count(F.lit(1)).alias("entries"), F.max("added_at").alias("last_added")
    )
    return counts.join(broadcast_if_small(names), "product_id", "left").select(
        "list_name", "user_id", "product_id", "entries", "last_added", "name"
    )
