"""Portal users, territory grants, report order lists and ad-hoc read-only SQL."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkfunnel.functions.dates import present_date, week_start
from linkfunnel.functions.order import REGION_ORDER, ZONE_ORDER, order_key
from linkfunnel.functions.text import strip_ws
from linkfunnel.operators import catalog, changes, territory
from linkfunnel.operators.drilldown import beside
from linkfunnel.sources.storage import run_dir, write_once, write_version
from linkfunnel.sources.tables import CAMPAIGN_TABLES, table


def newest_first_page(rows: DataFrame, page: int, limit: int, key: str = "id") -> DataFrame:
    """A page of ``rows`` by ``key`` descending with total and total_pages on every row."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit start at 1")
    total = rows.agg(F.count(F.lit(1)).alias("total")).select(
        "total", F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("total_pages")
    )
    paged = rows.orderBy(F.col(key).desc()).offset((page - 1) * limit).limit(limit)
    return beside(paged, total)


def users_page(spark: SparkSession, folder: str, caller: str = "EMP01000", page: int = 2, limit: int = 10) -> DataFrame:
    """A page of portal users other than the caller, newest first, with the total."""
    users = table(spark, folder, "app_users").where(
        F.col("user_id").isNotNull() & (F.col("user_id") != F.lit(caller))
    ).select("id", "user_id", "name", "email_id", "department", "user_status")
    return newest_first_page(users, page, limit)


def active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Portal user rows whose status allows log-in (exactly 'Active')."""
    users = table(spark, folder, "app_users")
    return users.where((F.col("user_status") == F.lit("Active")) & F.col("user_id").isNotNull()).select("id", "user_id")


def user_exists(spark: SparkSession, folder: str) -> DataFrame:
    """Every user id named in territory grants, with whether a portal user has it."""
    named = table(spark, folder, "user_territory").select("user_id").distinct()
    known = table(spark, folder, "app_users").select("user_id").distinct().withColumn("_known", F.lit(True))
    return named.join(known, "user_id", "left").select("user_id", F.coalesce("_known", F.lit(False)).alias("known"))


USER_COLUMNS = ("user_id", "id", "name", "email_id", "mobile", "department", "emp_code", "status", "user_status")


def user_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Users table folded to one current row per user id (newest edit wins), written as a new version."""
    out = out or run_dir(spark, "user_upsert")
    users = table(spark, folder, "app_users").select(*USER_COLUMNS)
    current = changes.newest_per_key(users, "user_id", "id")
    return write_version(current, f"{out}/users").select(*USER_COLUMNS)


def edit_users(users: DataFrame, edits: DataFrame, out: str) -> DataFrame:
    """Apply a table of edits to the portal users: the new users table goes to ``out/app_users.parquet``, refused edits and
    those of unknown users to ``out/edit_rejects``. Returns the users with their numbers of applied and refused edits."""
    edited = changes.apply_user_edits(users, edits)
    write_once(edited.select(*users.columns), f"{out}/app_users.parquet")
    write_once(changes.rejected_user_edits(users, edits), f"{out}/edit_rejects")
    return edited


def territory_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Territory grant log folded to one current row per user, written as a new version."""
    out = out or run_dir(spark, "territory_upsert")
    return write_version(territory.territory_table(table(spark, folder, "user_territory")), f"{out}/user_territory")


def territory_explode(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's current regions and zones, one name per row."""
    return territory.explode_territories(territory.current_grants(table(spark, folder, "user_territory")))


def territory_unknown_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names in current grants that no dealer region or zone carries."""
    current = territory.current_grants(table(spark, folder, "user_territory"))
    return territory.unknown_names(current, table(spark, folder, "dealer_dim"))


def field_order_key(spark: SparkSession, folder: str) -> DataFrame:
    """Report order position of every dealer region and zone name."""
    dealers = table(spark, folder, "dealer_dim")
    regions = dealers.select(F.lit("region").alias("kind"), F.col("region").alias("name")).distinct()
    zones = dealers.select(F.lit("zone").alias("kind"), F.col("zone").alias("name")).distinct()
    return regions.withColumn("order_key", order_key("name", REGION_ORDER)).unionByName(
        zones.withColumn("order_key", order_key("name", ZONE_ORDER))
    )


def date_window_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Week, fortnight and month bounds and the label of every present send date."""
    days = table(spark, folder, "campaign_fact").select(present_date("cdate").alias("d")).where("d IS NOT NULL").distinct()
    wk = week_start(F.col("d"))
    return days.select(
        "d",
        F.weekday("d").cast("int").alias("weekday"),
        wk.alias("week_start"),
        F.date_add(wk, 6).alias("week_end"),
        F.date_sub("d", 15).alias("minus_15"),
        F.trunc("d", "month").alias("month_start"),
        F.last_day("d").alias("month_end"),
        F.date_format("d", "yyyy/MM/dd").alias("label"),
    )


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each campaign table."""
    parts = [
        table(spark, folder, name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in CAMPAIGN_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def form_choice_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Departments, regions and zones that forms offer to choose from: list_name, value."""
    users, dealers = table(spark, folder, "app_users"), table(spark, folder, "dealer_dim")
    lists = [rows.select(F.lit(name).alias("list_name"), strip_ws(name).alias("value"))
             for rows, name in ((users, "department"), (dealers, "region"), (dealers, "zone"))]
    return lists[0].union(lists[1]).union(lists[2]).where("value <> ''").distinct()


# ---- ad-hoc SQL --------------------------------------------------------------------------------

# Statements that only read: a query, optionally with a WITH clause, and nothing after it.
_READ_ONLY = re.compile(r"^\s*\(*\s*(select|with|values|table)\b", re.IGNORECASE)
# Comments, raw texts, texts and quoted names, whichever begins first.
_PARTS = re.compile(
    r"--[^\n]*|/\*.*?\*/|\br'[^']*'|\br\"[^\"]*\"|'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`",
    re.DOTALL | re.IGNORECASE)
# Words that start a write or a session change anywhere in the statement (e.g. WITH ... INSERT), call
# Java methods, or name a table by a text.
_REFUSED = re.compile(
    r"\b(insert|update|delete|merge|create|drop|alter|truncate|cache|uncache|refresh|msck|analyze|load|set|"
    r"reset|use|add|grant|revoke|reflect|try_reflect|java_method|identifier)\b|/\*",
    re.IGNORECASE,
)

DEFAULT_ADHOC = (
    "SELECT d.region, count(*) AS fact_rows, count(f.feedback_date) AS with_feedback "
    "FROM campaign_fact f JOIN dealer_dim d ON f.dealer_code = d.dealer_code GROUP BY d.region"
)


def read_only_sql(spark: SparkSession, folder: str, text: str) -> DataFrame:
    """Run one read-only SQL statement over the campaign tables registered as temporary views.

    Spark gets the text as it is. Before that, anything but a single SELECT / WITH / VALUES / TABLE statement
    is refused, since other statements would run at once; so are calls of Java methods, and quoted names
    other than plain words, which could be paths of files.
    """

    def bare(part: re.Match) -> str:
        if part[0][0] == "`":
            return part[0][1:-1] if re.fullmatch(r"`\w+`", part[0]) else "/*"  # refused below
        return " " if part[0][:2] in ("--", "/*") else "''"

    code = _PARTS.sub(bare, text).strip().removesuffix(";")
    if ";" in code or not _READ_ONLY.match(code) or _REFUSED.search(code):
        raise ValueError("only a single read-only query over the campaign tables is allowed")
    for name in CAMPAIGN_TABLES:
        table(spark, folder, name).createOrReplaceTempView(name)
    return spark.sql(text)


def adhoc_sql(spark: SparkSession, folder: str, text: str = DEFAULT_ADHOC) -> DataFrame:
    """A user's read-only SQL text over the campaign tables (default: fact rows per region)."""
    return read_only_sql(spark, folder, text)


def cart_wishlist_update(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The users' carts and wish lists after all logged add and remove requests.

    Writes the entries of each list to ``out/cart`` and ``out/wishlist``; returns them counted per user and
    product, with the product's name.
    """
    out = out or run_dir(spark, "cart_wishlist_update")
    entries = catalog.list_entries(table(spark, folder, "product_list_log"))
    cart, wishes = (write_once(entries.where(F.col("list_name") == name), f"{out}/{name}") for name in ("cart", "wishlist"))
    return catalog.counted_entries(cart.unionByName(wishes), table(spark, folder, "products"))
