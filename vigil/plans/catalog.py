"""Catalogue jobs: title repair and splitting, samples and stand-in reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.functions.titles import repair_encoding as repair, split_title as split, split_title_lenient as lenient
from vigil.operators import sampling
from vigil.operators.matching import collect_bounded
from vigil.tables import read_table

# Stand-in review templates by sentiment class; {brand} and {name} are
# filled from the product title.
DEFAULT_TEMPLATES = [
    ("positive", "{brand} {name} fits well and feels great, would buy again"),
    ("positive", "Really happy with this {name}, {brand} quality as expected"),
    ("positive", "{name} 穿着很舒服，{brand} 的做工不错"),
    ("neutral", "{name} is fine, nothing special for {brand}"),
    ("neutral", "{brand} {name} 还可以，和描述差不多"),
    ("negative", "{name} from {brand} ran small and the seams came loose"),
    ("negative", "{brand} {name} 和图片不太一样，有点失望"),
]
# Sentiment classes and their weights.
CLASS_WEIGHTS = [("positive", 0.55), ("neutral", 0.30), ("negative", 0.15)]


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def repair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Product titles re-read from mojibake as UTF-8, GBK or GB2312."""
    p = products(spark, folder)
    return p.select("id", "product_desc", repair(F.col("product_desc")).alias("repaired"))


def split_title(spark: SparkSession, folder: str) -> DataFrame:
    """Product titles repaired and split into brand, English and Chinese parts."""
    p = products(spark, folder).select("id", split(F.col("product_desc")).alias("s"))
    return p.select("id", "s.*")


def split_title_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Product titles split at the separator first, without repair."""
    p = products(spark, folder).select("id", lenient(F.col("product_desc")).alias("s"))
    return p.select("id", "s.*")


def sample_rows(spark: SparkSession, folder: str, n: int = 100, seed: int = 11) -> DataFrame:
    """A repeatable uniform sample of products without replacement."""
    p = products(spark, folder).where(F.col("product_id").isNotNull())
    s = sampling.sample_rows(p, n, seed, ["id"])
    return s.select("id", "product_id", "product_desc", "sale_amount", "ts")


def sample_with_replacement(spark: SparkSession, folder: str, k: int = 30, seed: int = 13) -> DataFrame:
    """A repeatable number of independent user draws, repeats allowed."""
    users = read_table(spark, folder, "app_users")
    return sampling.sample_with_replacement(spark, users, k, seed)


def render_reviews(lines: DataFrame, templates: DataFrame, seed: int,
                   weights: list[tuple[str, float]] | None = None) -> DataFrame:
    """One stand-in review per order line, chosen by hashing seed and line_id."""
    weights = weights or CLASS_WEIGHTS
    rows = collect_bounded(templates.select("class", "template"), 100_000)
    by_class: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["class"], r["template"])):
        by_class.setdefault(r["class"], []).append(r["template"])
    title = lenient(F.col("product_name"))
    name = F.when(title["english_name"] != "", title["english_name"]) \
        .when(title["chinese_name"] != "", title["chinese_name"]).otherwise(F.lit(""))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("line_id")), F.lit(1 << 53)).cast("double") / float(1 << 53)
    total = sum(w for _, w in weights)
    cls, acc = None, 0.0
    for c, w in weights:
        acc += w / total
        cls = F.when(u < acc, F.lit(c)) if cls is None else cls.when(u < acc, F.lit(c))
    cls = cls.otherwise(F.lit(weights[-1][0]))
    pick = F.xxhash64(F.lit(seed), F.col("line_id"), F.lit("template"))
    template = F.lit(None).cast("string")
    for c, ts in by_class.items():
        arr = F.array(*[F.lit(t) for t in ts])
        template = F.when(F.col("_class") == c, F.element_at(arr, (F.pmod(pick, F.lit(len(ts))) + 1).cast("int"))) \
            if template is None else F.when(F.col("_class") == c, F.element_at(
                arr, (F.pmod(pick, F.lit(len(ts))) + 1).cast("int"))).otherwise(template)
    df = lines.select("line_id", cls.alias("_class"), name.alias("name"), title["brand"].alias("_brand"))
    review = F.replace(F.replace(template, F.lit("{brand}"), F.col("_brand")), F.lit("{name}"), F.col("name"))
    return df.select("line_id", F.col("_class").alias("review_class"), "name", review.alias("review"))


def render_templates(spark: SparkSession, folder: str, seed: int = 17,
                     templates: DataFrame | None = None) -> DataFrame:
    """A stand-in review per order line from weighted sentiment templates."""
    lines = read_table(spark, folder, "order_lines")
    if templates is None:
        templates = spark.createDataFrame(DEFAULT_TEMPLATES, "class string, template string")
    return render_reviews(lines, templates, seed)
