"""Order-line operators: coercion for relational tables, assembly from the
catalogue, enrichment with screened reviews, change messages, and user-name
lookups.

Joins to the catalogue and users are plain equi-joins.  Adaptive execution
turns them into broadcast joins when the deduplicated dimension turns out
small at run time, and splits the hot product's partition when it does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.columns import add_once
from vigil.functions.epoch import seconds_to_local_text
from vigil.functions.text import cut, join_sorted, mask_all
from vigil.functions.titles import split_title

# Text widths of the order table.
ORDER_WIDTHS = {"product_link": 255, "product_name": 255, "shipping_address": 255}
RECOMMENDATIONS_WIDTH = 1000

# Defaults of an order line without a known user, and of a product without
# colour or size lists.
ANONYMOUS_USER = {
    "user_id": "default_user",
    "user_name": "匿名用户",
    "phone_number": "00000000000",
    "shipping_address": "未知地址",
}
NO_COLOR = "/"
ONE_SIZE = "均码"
LOCAL_OFFSET_HOURS = 8

ORDER_COLUMNS = [
    "line_id", "order_id", "user_id", "user_name", "phone_number", "product_link", "product_id",
    "color", "size", "item_id", "material", "sale_num", "sale_amount", "total_amount",
    "product_name", "is_online_sales", "shipping_address", "recommendations_product_ids", "ds", "ts",
]


def normalize_orders(lines: DataFrame) -> DataFrame:
    """Coerce order lines for a relational table; nulls stay null."""
    overrides = {
        "recommendations_product_ids": cut(F.coalesce(
            F.array_join("recommendations_product_ids", ","), F.lit("")), RECOMMENDATIONS_WIDTH),
        "is_online_sales": F.when(F.col("is_online_sales"), F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "item_id": F.coalesce(F.col("item_id"), F.lit("")),
        "material": F.coalesce(F.col("material"), F.lit("")),
        "ts": F.col("ts").cast("long"),
        **{c: cut(c, w) for c, w in ORDER_WIDTHS.items()},
    }
    return lines.select(*[overrides.get(c, F.col(c)).alias(c) for c in ORDER_COLUMNS])


def latest_products(products: DataFrame) -> DataFrame:
    """One catalogue row per product_id: the latest scrape, ties by largest id."""
    p = products.where(F.col("product_id").isNotNull())
    latest = F.max_by(F.struct(*[c for c in p.columns if c != "product_id"]), F.struct("ts", "id"))
    return p.groupBy("product_id").agg(latest.alias("p")).select("product_id", "p.*")


def assemble_orders(sales: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Order lines from sales, the catalogue and users, with defaults."""
    prod = latest_products(products).select(
        "product_id", "product_link", "sale_amount", F.col("product_desc").alias("product_name"),
        "item_id", "material", "is_online_sales", "color_list", "size_list",
        F.col("recommendations_product_id").alias("recommendations_product_ids"))
    usr = users.select(F.col("user_id").alias("_uid"), "uname", "phone_num", "address")
    s = sales.join(prod, "product_id", "left")
    s = s.join(usr, s["user_id"] == usr["_uid"], "left")
    known = F.col("_uid").isNotNull()

    def user_field(own: str, default_key: str) -> Column:
        return F.when(known, F.col(own)).otherwise(F.lit(ANONYMOUS_USER[default_key]))

    def first_or(arr: Column, default: str) -> Column:
        return F.coalesce(F.try_element_at(arr, F.lit(1)), F.lit(default))

    return s.select(
        "line_id", "order_id",
        user_field("_uid", "user_id").alias("user_id"),
        user_field("uname", "user_name").alias("user_name"),
        user_field("phone_num", "phone_number").alias("phone_number"),
        "product_link", "product_id",
        first_or(F.col("color_list"), NO_COLOR).alias("color"),
        first_or(F.col("size_list"), ONE_SIZE).alias("size"),
        "item_id", "material", F.col("sale_num").cast("int").alias("sale_num"),
        F.col("sale_amount").cast("decimal(18,2)").alias("sale_amount"),
        (F.col("sale_num").cast("decimal(10,0)") * F.col("sale_amount")).cast("decimal(18,2)").alias("total_amount"),
        "product_name", "is_online_sales",
        user_field("address", "shipping_address").alias("shipping_address"),
        "recommendations_product_ids",
        seconds_to_local_text(F.col("ts"), LOCAL_OFFSET_HOURS).alias("ds"),
        F.col("ts").cast("long").alias("ts"),
    )


def latest_review(reviews: DataFrame) -> DataFrame:
    """One review per order: the latest, ties by the greatest text (null lowest)."""
    return reviews.groupBy("order_id").agg(
        F.max(F.struct("created_time", "ai_review"))["ai_review"].alias("ai_review"))


def enrich_orders(lines: DataFrame, reviews: DataFrame, hits_of) -> DataFrame:
    """The enhanced order.  ``hits_of`` maps the review column to its hits."""
    base = lines.select("line_id", "order_id", "user_id", "user_name", "product_id",
                        "total_amount", "product_name", "ds")
    df = base.join(latest_review(reviews), "order_id", "left")
    df = add_once(df, "_hits", hits_of(F.col("ai_review"))).withColumn("_title", split_title(F.col("product_name")))
    return df.select(
        "line_id", "order_id", "user_id", "user_name", "product_id", "total_amount", "product_name",
        F.col("_title.brand").alias("brand"), F.col("_title.english_name").alias("english_name"),
        F.col("_title.chinese_name").alias("chinese_name"), "ai_review",
        mask_all(F.col("ai_review"), F.col("_hits")).alias("masked_review"),
        F.when(F.size("_hits") > 0, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("has_sensitive_content"),
        join_sorted(F.col("_hits")).alias("sensitive_words"),
        "ds", F.col("_hits").alias("hits"),
    )


def _json_text(c: Column, dtype: str) -> Column:
    """A column as the text a change message carries."""
    if dtype == "boolean":
        return F.when(c, F.lit("1")).when(~c, F.lit("0"))
    if dtype.startswith("array"):
        return F.array_join(c, ",")
    if dtype.startswith("decimal"):
        return c.cast("decimal(38,2)").cast("string")
    if dtype == "timestamp":
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c.cast("string")


def change_records(df: DataFrame, id_col: str, columns: list[str] | None = None) -> DataFrame:
    """Keyed change messages: the key is the id as text and the value a JSON
    object of every column in order, nulls written out, the id a number and
    everything else text."""
    columns = columns or df.columns
    types = dict(df.dtypes)
    fields = [F.col(id_col).cast("long").alias(id_col) if c == id_col
              else _json_text(F.col(c), types[c]).alias(c) for c in columns]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return df.select(F.col(id_col).cast("long").alias(id_col),
                     F.col(id_col).cast("string").alias("key"), value.alias("value"))


def lookup_user_name(lines: DataFrame) -> DataFrame:
    """One name per user, '' when all are null; partial aggregation keeps a
    hot user from landing whole in one task."""
    return (lines.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.coalesce(F.min("user_name"), F.lit("")).alias("user_name")))


def orders_self_join(lines: DataFrame) -> DataFrame:
    """Left self-join on user_id: n lines of a user give n² rows."""
    o = lines.select("line_id", "order_id", "user_id", "total_amount", "product_id", "product_name", "ds")
    u = lines.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_u"), F.col("user_name"))
    j = o.join(u, o["user_id"] == u["_u"], "left")
    return j.select("line_id", "order_id", "user_id", "user_name", "total_amount", "product_id",
                    "product_name", "ds")


def brand_sales(enhanced: DataFrame) -> DataFrame:
    """Orders, revenue and sensitive reviews per day and brand.

    A retried insert repeats an order, so the line of least id stands for it."""
    line = F.struct(F.substring("ds", 1, 10).alias("day"), "brand", "total_amount", "ai_review", "has_sensitive_content")
    orders = enhanced.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min_by(line, "line_id").alias("o")).select("o.*")
    counted = orders.groupBy("day", "brand").agg(
        F.count("*").alias("orders"), F.sum("total_amount").alias("revenue"),
        F.count_if(F.length("ai_review") > 0).alias("reviewed"), F.count_if(F.col("has_sensitive_content") == 1).alias("sensitive"))
    # whole tenths of a per cent, rounded half up without fractions
    tenths = F.expr("(2000 * sensitive + reviewed) div nullif(2 * reviewed, 0)")
    return counted.withColumn("sensitive_pct", (tenths.cast("decimal(5,0)") / 10).cast("decimal(5,1)"))


def recommendation_uptake(lines: DataFrame) -> DataFrame:
    """Per recommended product, the users who saw it and those who bought it later.

    Both sides are reduced to one row per user and product before they meet."""
    known = lines.where(F.col("user_id").isNotNull())
    shown = (known.select("user_id", "ts", F.explode("recommendations_product_ids").alias("product_id"))
             .where(F.col("product_id").isNotNull()).groupBy("user_id", "product_id").agg(F.min("ts").alias("shown")))
    bought = known.groupBy("user_id", "product_id").agg(F.max("ts").alias("bought"))
    return (shown.join(bought, ["user_id", "product_id"], "left").groupBy("product_id")
            .agg(F.count("*").alias("shown_users"), F.count_if(F.col("bought") > F.col("shown")).alias("buyers"))
            .withColumn("uptake", F.col("buyers") / F.col("shown_users")))
