"""Behaviour logs: parsing, nesting, envelopes, daily metrics and lateness.

Log values are parsed once into a variant.  Event times go through
:func:`vigil.functions.epoch.epoch_to_ms`, because one topic mixes integer
seconds and fractional milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import jsonv
from vigil.functions.columns import add_once, let
from vigil.functions.epoch import epoch_to_ms, ms_to_date, ms_to_day_text

DEVICE_FIELDS = ["brand", "plat", "platv", "softv", "uname", "userkey", "device"]
UNKNOWN = "Unknown"
NO_IP = "0.0.0.0"
# Records per chunk of the parallel running maximum in the lateness audit.
LATENESS_CHUNK = 1_000_000


def parse_logs(topic: DataFrame, value_col: str = "value") -> DataFrame:
    """Values that are JSON objects, with the variant in ``_v``."""
    v = jsonv.with_parsed(topic, value_col)
    return v.where(jsonv.is_object(F.col("_v"), F.col(value_col)))


def _s(path: str) -> Column:
    return jsonv.text_at(F.col("_v"), path)


def flat_logs(parsed: DataFrame) -> DataFrame:
    """Flat log columns; fields of a null device are null."""
    return parsed.select(
        _s("$.log_id").alias("log_id"),
        *[_s(f"$.device.{f}").alias(f) for f in DEVICE_FIELDS],
        _s("$.gis.ip").alias("ip"), _s("$.network.net").alias("net"), _s("$.opa").alias("opa"),
        _s("$.log_type").alias("log_type"), _s("$.ts").alias("ts"),
        _s("$.product_id").alias("product_id"), _s("$.order_id").alias("order_id"),
        _s("$.user_id").alias("user_id"),
        F.try_variant_get(F.col("_v"), "$.keywords", "array<string>").alias("keywords"),
    )


def assemble_logs(flat: DataFrame) -> DataFrame:
    """Nest flat columns into device, gis and network; default a missing device."""
    missing = F.coalesce(*[F.col(f) for f in DEVICE_FIELDS]).isNull()
    device = F.when(missing, F.struct(*[F.lit(UNKNOWN).alias(f) for f in DEVICE_FIELDS])) \
        .otherwise(F.struct(*[F.col(f) for f in DEVICE_FIELDS]))
    return flat.select(
        "log_id", device.alias("device"),
        F.struct(F.when(missing, F.lit(NO_IP)).otherwise(F.col("ip")).alias("ip")).alias("gis"),
        F.struct(F.when(missing, F.lit(UNKNOWN)).otherwise(F.col("net")).alias("net")).alias("network"),
        F.when(missing, F.lit(UNKNOWN)).otherwise(F.col("opa")).alias("opa"),
        "log_type", "ts", "product_id", "order_id", "user_id",
        F.when(F.col("log_type") == "search", F.col("keywords")).alias("keywords"),
    )


def log_envelope(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """``(log_id, log)`` with the whole record as JSON text."""
    return parsed.select(_s("$.log_id").alias("log_id"), F.col(value_col).alias("log"))


def event_ms(parsed: DataFrame, field: str = "ts") -> Column:
    """Event time in epoch milliseconds from a numeric field (fraction dropped)."""
    return epoch_to_ms(jsonv.whole_number(jsonv.field(F.col("_v"), field)))


def with_event_ms(parsed: DataFrame, field: str = "ts", out: str = "epoch_ms") -> DataFrame:
    """Adds epoch milliseconds of a numeric field, extracted once per row."""
    return add_once(parsed, out, let(jsonv.field(F.col("_v"), field), lambda v: let(jsonv.whole_number(v), epoch_to_ms)))


def normalize_epoch(parsed: DataFrame) -> DataFrame:
    df = with_event_ms(parsed)
    return df.select("record_offset", "epoch_ms", ms_to_day_text(F.col("epoch_ms")).alias("day"))


def _has_id() -> Column:
    return F.try_variant_get(F.col("_v"), "$.log_id", "variant").isNotNull()


def daily_logs(parsed: DataFrame, *extra: str) -> DataFrame:
    """Logs with a log_id and their UTC day; logs without a usable ts are
    dropped.  Repeats are still present: metrics count distinct log_ids."""
    df = with_event_ms(parsed)
    logs = df.where(_has_id()).select(
        _s("$.log_id").alias("log_id"), "epoch_ms", ms_to_date(F.col("epoch_ms")).alias("day"),
        *[_s(f"$.{path}").alias(name) for name, path in
          [("brand", "device.brand"), ("plat", "device.plat"), ("log_type", "log_type"), ("user_id", "user_id"),
           ("ip", "gis.ip"), ("order_id", "order_id")]],
        *[F.try_variant_get(F.col("_v"), f"$.{e}", "array<string>").alias(e) for e in extra])
    return logs.where(F.col("day").isNotNull())


def payment_logs(parsed: DataFrame) -> DataFrame:
    """Each payment log once, also those without a usable time."""
    fields = ["log_id", "order_id", "product_id", "user_id"]
    return parsed.where(_has_id() & (_s("$.log_type") == "payment")).select(*[_s(f"$.{f}").alias(f) for f in fields]).distinct()


def _once_per_log(logs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per log_id within its group.  Repeated logs are identical, so
    a key-only distinct (a hash aggregate, partial in every task) suffices."""
    return logs.select(*keys, "log_id", "user_id").distinct()


def device_metrics(logs: DataFrame) -> DataFrame:
    keys = ["day", "brand", "plat"]
    return _once_per_log(logs, keys).groupBy(*keys).agg(
        F.count("*").alias("logs"), F.count_distinct("user_id").alias("users"))


def page_metrics(logs: DataFrame) -> DataFrame:
    keys = ["day", "log_type"]
    return _once_per_log(logs, keys).groupBy(*keys).agg(
        F.count("*").alias("views"), F.count_distinct("user_id").alias("users"))


def search_metrics(logs: DataFrame) -> DataFrame:
    s = logs.where(F.col("log_type") == "search").select(
        "day", "log_id", F.explode(F.array_distinct("keywords")).alias("keyword"))
    s = s.where(F.col("keyword").isNotNull()).distinct()
    return s.groupBy("day", "keyword").agg(F.count("*").alias("searches"))


def with_latest_before(parsed: DataFrame, chunk: int = LATENESS_CHUNK) -> DataFrame:
    """Each record's event time ``t`` and the latest one of earlier records of
    its topic partition, ``m``, null for the first.

    The running maximum of earlier event times is a prefix scan.  Rather
    than one window over a whole topic partition (one task per partition,
    however large), records are cut into chunks of consecutive offsets: a
    window runs within each chunk, the chunk maxima (one row per chunk) get
    their own prefix maximum, and the two are combined.
    """
    from vigil.session import checkpoint_root

    rec = with_event_ms(parsed, out="t").select("topic_partition", "record_offset", "t") \
        .where(F.col("t").isNotNull())
    rec = rec.withColumn("chunk", F.floor(F.col("record_offset") / F.lit(chunk)))
    # Both passes below read these four narrow columns; a reliable
    # checkpoint parses the topic once instead of once per pass.
    checkpoint_root(rec.sparkSession)
    rec = rec.checkpoint(eager=True)
    in_chunk = Window.partitionBy("topic_partition", "chunk").orderBy("record_offset")
    rec = rec.withColumns({
        "m_in": F.max("t").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)),
        "cmax": F.max("t").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
    })
    chunks = rec.groupBy("topic_partition", "chunk").agg(F.max("cmax").alias("cmax"))
    before = Window.partitionBy("topic_partition").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("m_before", F.max("cmax").over(before)).drop("cmax")
    rec = rec.drop("cmax").join(chunks, ["topic_partition", "chunk"], "left")
    return rec.select("topic_partition", "t", F.greatest("m_in", "m_before").alias("m"))


def lateness_audit(parsed: DataFrame, delay_s: int, chunk: int = LATENESS_CHUNK) -> DataFrame:
    """Out-of-order, prior-day and beyond-delay counts per topic partition."""
    return with_latest_before(parsed, chunk).groupBy("topic_partition").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("t") < F.col("m")).alias("out_of_order"),
        F.count_if(ms_to_date(F.col("t")) < ms_to_date(F.col("m"))).alias("prior_day"),
        F.count_if(F.col("t") < F.col("m") - F.lit(delay_s * 1000)).alias("beyond_delay"),
    )


def delay_choice(parsed: DataFrame, shares: list[str], accuracy: int = 10_000, chunk: int = LATENESS_CHUNK) -> DataFrame:
    """The watermark delay that covers each share of a topic partition's records.

    A record is late by the time from its own event time to the latest one
    before it.  Delays come from a quantile summary, which tasks build apart and
    merge; its rank error is at most one record in ``accuracy``."""
    late = F.greatest(F.coalesce(F.col("m") - F.col("t"), F.lit(0)), F.lit(0))
    covered = F.percentile_approx(late, [float(s) for s in shares], accuracy)
    found = with_latest_before(parsed, chunk).groupBy("topic_partition").agg(F.count("*").alias("records"), covered.alias("delays"))
    wanted = F.array(*[F.lit(s).cast("decimal(4,3)") for s in shares])
    return (found.select("topic_partition", "records", F.posexplode("delays").alias("at", "delay_ms"))
            .select("topic_partition", F.get(wanted, F.col("at")).alias("share"), "records", "delay_ms"))


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"


def ipv4_number(ip: Column) -> Column:
    """A dotted IPv4 address as a number, NULL when it is not one."""
    octets = F.split(ip, r"\.")
    number = F.aggregate(octets, F.lit(0).cast("long"), lambda n, octet: n * 256 + octet.try_cast("long"))
    return F.when(ip.rlike(rf"\A{IPV4}\z"), number)


def parse_networks(lookup: DataFrame, network_col: str = "network", region_col: str = "region") -> DataFrame:
    """``a.b.c.d/n`` rows as ``(prefix_len, prefix, region)``.

    Left out are networks written otherwise or with a bit set after the first n."""
    valid = lookup.where(F.col(network_col).rlike(rf"\A{IPV4}/(?:3[0-2]|[12]?[0-9])\z") & ~F.col(network_col).rlike("/0[0-9]"))
    length = F.substring_index(network_col, "/", -1).try_cast("int")
    nets = valid.select(length.alias("prefix_len"), ipv4_number(F.substring_index(network_col, "/", 1)).alias("n"),
                        F.pow(F.lit(2.0), F.lit(32) - length).cast("long").alias("size"), F.col(region_col).alias("region"))
    return nets.where(F.col("n") % F.col("size") == 0).select(
        "prefix_len", F.floor(F.col("n") / F.col("size")).cast("long").alias("prefix"), "region")


def region_of_ip(df: DataFrame, ip_col: str, lookup: DataFrame, out: str = "region") -> DataFrame:
    """The region of the smallest network that holds each row's IPv4 address, even a null one.

    There is one left equi-join per prefix length present in the lookup
    (at most 33), from the longest down, combined with ``coalesce``: each is
    a broadcast join when the lookup is small and a shuffle join otherwise,
    and no row is grouped or compared against every network.
    """
    nets = parse_networks(lookup)
    lengths = sorted({r["prefix_len"] for r in nets.select("prefix_len").distinct().collect()}, reverse=True)
    cur = df.withColumn("_ipn", ipv4_number(F.col(ip_col)))
    for n in lengths:
        # a struct, since a network without a region still decides
        side = nets.where(F.col("prefix_len") == n).groupBy(F.col("prefix").alias(f"_k{n}")).agg(F.min(F.struct("region")).alias(f"_r{n}"))
        cur = cur.withColumn(f"_k{n}", F.shiftright(F.col("_ipn"), 32 - n)).join(side, f"_k{n}", "left").drop(f"_k{n}")
    region = F.coalesce(*[F.col(f"_r{n}") for n in lengths])["region"] if lengths else F.lit(None).cast("string")
    return cur.withColumn(out, region).drop("_ipn", *[f"_r{n}" for n in lengths])


def region_metrics(logs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Logs and distinct users per day and region; unmatched logs form the
    null region."""
    with_region = region_of_ip(_once_per_log(logs, ["day", "ip"]), "ip", lookup)
    return with_region.groupBy("day", "region").agg(
        F.count("*").alias("logs"), F.count_distinct("user_id").alias("users"))


FUNNEL_STEPS = ["home", "search", "product_list", "product_detail", "payment"]


def order_funnel(logs: DataFrame, steps: list[str] | None = None) -> DataFrame:
    """Orders reaching each step per day.

    An order's day is the UTC day of its earliest log; an order counts once
    per step it has at least one log for.  The per-order pass is a grouped
    aggregate with partial combining, so a large order is never collected.
    """
    steps = steps or FUNNEL_STEPS
    per_order = logs.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min("day").alias("day"),
        *[F.max((F.col("log_type") == s).cast("int")).alias(s) for s in steps])
    return per_order.groupBy("day").agg(F.count("*").alias("orders"),
                                        *[F.sum(s).cast("long").alias(f"{s}_orders") for s in steps])


def visits(logs: DataFrame, gap_ms: int) -> DataFrame:
    """Each user's visits: runs of logs less than ``gap_ms`` apart.

    Logs in one time slot of that length always belong together.  So logs are
    first counted per user and slot, and only the slots, whose number doesn't
    grow with a busy user's logs, are put in order."""
    own = (logs.where(F.col("user_id").isNotNull()).select("user_id", "log_id", "epoch_ms", "log_type", "order_id").distinct()
           .withColumn("slot", F.col("epoch_ms") - F.pmod("epoch_ms", F.lit(gap_ms))))
    slots = own.groupBy("user_id", "slot").agg(
        F.min("epoch_ms").alias("first"), F.max("epoch_ms").alias("last"), F.count("*").alias("logs"),
        F.count_if(F.col("log_type") == "search").alias("searches"))
    order = Window.partitionBy("user_id").orderBy("slot")
    begins = F.coalesce(F.col("first") - F.lag("last").over(order) >= gap_ms, F.lit(True))
    slots = slots.withColumn("begins", begins).withColumn("started_ms", F.max(F.when(F.col("begins"), F.col("first"))).over(order))
    paid = (own.where((F.col("log_type") == "payment") & F.col("order_id").isNotNull()).select("user_id", "slot", "order_id").distinct()
            .join(slots.select("user_id", "slot", "started_ms"), ["user_id", "slot"])
            .groupBy("user_id", "started_ms").agg(F.count_distinct("order_id").alias("paid_orders")))
    return (slots.groupBy("user_id", "started_ms")
            .agg(F.max("last").alias("ended_ms"), F.sum("logs").alias("logs"), F.sum("searches").alias("searches"))
            .join(paid, ["user_id", "started_ms"], "left").fillna(0, ["paid_orders"]))
