"""What visitors do across events: sessions, carts left behind, items bought together, paths
through the site and the share of crawlers.

One user, client or item may hold a large part of all rows, so nothing here gathers a key's raw
rows in one task: they are first combined per slot of time or per pair of ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickpulse.operators.ranking import ranking_order, top_n
from clickpulse.operators.windows import windowed_counts
from clickpulse.plans.pages import ingest_access_log, non_asset_requests
from clickpulse.session import use_utc
from clickpulse.sources.tables import behavior_events

HOUR = 3600
INACTIVITY_S = 1800


def _slot(ts: str, seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / (seconds * 1_000_000)).cast("bigint")


def sessions(events: DataFrame, gap_s: int = INACTIVITY_S) -> DataFrame:
    """Visits of each user: runs of events that are at most ``gap_s`` apart.

    Events of one slot as long as the gap always belong together, so each user's slots are summed up
    first and only these sums are put in order. Rows that repeat a ``seq`` count once.
    """
    def number_of(behavior: str) -> Column:
        return F.count_if(F.col("behavior") == behavior)

    once = events.where(F.col("ts").isNotNull()).select("seq", "user_id", "ts", "behavior").distinct()
    slots = (once.groupBy("user_id", _slot("ts", gap_s).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("*").alias("events"),
                  number_of("pv").alias("views"), number_of("cart").alias("carts"),
                  number_of("fav").alias("favs"), number_of("buy").alias("buys")))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    idle = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = F.coalesce(idle > gap_s * 1_000_000, F.lit(True)).cast("int")
    totals = ("events", "views", "carts", "favs", "buys")
    return (slots.withColumn("begins", begins).withColumn("session", F.sum("begins").over(in_order))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *(F.sum(c).alias(c) for c in totals))
            .drop("session"))


def user_sessions(spark: SparkSession, folder: str, gap_s: int = INACTIVITY_S) -> DataFrame:
    """Each user's visits, separated by 30 minutes of inactivity, with what was done in them."""
    use_utc(spark)
    return sessions(behavior_events(spark, folder), gap_s)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Items that a user put in the cart and has not bought at or after the last time."""
    use_utc(spark)
    used = behavior_events(spark, folder).where(
        F.col("behavior").isin("cart", "buy") & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
    latest = used.groupBy("user_id", "item_id").agg(
        F.max(F.when(F.col("behavior") == "cart", F.col("ts"))).alias("carted_at"),
        F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("bought_at"))
    return (latest.where(F.col("carted_at").isNotNull()
                         & (F.col("bought_at").isNull() | (F.col("bought_at") < F.col("carted_at"))))
            .drop("bought_at"))


def transitions(requests: DataFrame, gap_s: int = INACTIVITY_S) -> DataFrame:
    """Steps between pages that a client requests one after the other, at most ``gap_s`` apart.

    A client's requests are ordered within slots of time. Only the first and last ones of each slot
    are then put in order over all slots, for the steps from one slot to the next.
    """
    order = ("ts", "received_at", "seq")
    in_slot = Window.partitionBy("ip", "slot").orderBy(*order)
    over_all = Window.partitionBy("ip").orderBy(*order)
    ordered = (requests.select("ip", "url", *order, _slot("ts", gap_s).alias("slot"))
               .withColumn("before", F.lag(F.struct("ts", "url")).over(in_slot))
               .withColumn("ends", F.lead("seq").over(in_slot).isNull()))
    first = F.col("before").isNull()
    edges = (ordered.where(first | F.col("ends")).withColumn("first", first)
             .withColumn("before", F.lag(F.struct("ts", "url")).over(over_all)).where("first"))
    steps = ordered.where(~first).select("before", "ts", "url").unionByName(edges.select("before", "ts", "url"))
    near = F.unix_micros("ts") - F.unix_micros("before.ts") <= gap_s * 1_000_000
    return (steps.where(near).groupBy(F.col("before.url").alias("from_url"), F.col("url").alias("to_url"))
            .agg(F.count("*").alias("cnt")))


def page_transitions(spark: SparkSession, folder: str, gap_s: int = INACTIVITY_S) -> DataFrame:
    """How often visitors go from one page directly to another, assets left out."""
    return transitions(non_asset_requests(spark, folder), gap_s)


def search_term(url: Column) -> Column:
    """What a url of the form ``/search?...&q=...`` searches for, null for other urls.

    The term is decoded as a form value. It stays as written if an escape is malformed or its bytes
    are not UTF-8, which shows in more replacement characters than the term itself has."""
    pieces = F.split(F.substr(url, F.lit(len("/search?") + 1)), "&")
    raw = F.substr(F.get(F.filter(pieces, lambda piece: piece.startswith("q=")), F.lit(0)), F.lit(3))
    decoded = F.try_url_decode(raw)
    sound = (~raw.rlike("%(?![0-9A-Fa-f]{2})")
             & (F.regexp_count(decoded, F.lit("\ufffd")) == F.regexp_count(raw, F.lit("(?i)%EF%BF%BD|\ufffd"))))
    return F.when(url.startswith("/search?"), F.when(sound, decoded).otherwise(raw))


def searches(requests: DataFrame, gap_s: int = INACTIVITY_S) -> DataFrame:
    """For each search term, its searches and how many led directly to an item page."""
    steps = transitions(requests.select("ip", "url", "ts", "received_at", "seq"), gap_s)
    none = F.lit(0).cast("bigint")
    made = requests.groupBy("url").agg(F.count("*").alias("searches")).select("url", "searches", none.alias("clicks"))
    followed = (steps.where(F.col("to_url").startswith("/item/"))
                .select(F.col("from_url").alias("url"), none.alias("searches"), F.col("cnt").alias("clicks")))
    return (made.unionByName(followed).where(F.col("url").startswith("/search?"))
            .select(search_term(F.col("url")).alias("term"), "searches", "clicks").where(F.col("term").isNotNull())
            .groupBy("term").agg(F.sum("searches").alias("searches"), F.sum("clicks").alias("clicks")))


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """What visitors search the shop for, and how often that leads them straight to an item page."""
    return searches(non_asset_requests(spark, folder))


def app_bot_share_hourly(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Share of each hour's requests from clients that were among the n busiest in one of its minutes."""
    minutes = windowed_counts(ingest_access_log(spark, folder), ["ip"], 60)
    hour = F.timestamp_seconds(F.floor((F.unix_seconds("window_end") - 60) / HOUR) * HOUR).alias("hour_start")
    busy = (top_n(minutes, ["window_end"], ranking_order("ip"), n).select(hour, "ip").distinct()
            .withColumn("busy", F.lit(True)))
    clients = minutes.groupBy(hour, "ip").agg(F.sum("cnt").alias("cnt"))
    return (clients.join(busy, ["hour_start", "ip"], "left").groupBy("hour_start")
            .agg(F.sum("cnt").alias("requests"),
                 F.sum(F.when(F.col("busy"), F.col("cnt")).otherwise(0)).alias("busy_requests"))
            .withColumn("share", F.col("busy_requests") / F.col("requests")))


def bought_together(purchases: DataFrame, n: int = 5, large_basket: int = 1000) -> DataFrame:
    """The n other items that most buyers of each item also bought, from (user_id, item_id).

    Items of users with up to ``large_basket`` items are paired directly. A larger basket would give
    the square of its size, though most of its pairs can never be among the best. Items bought by
    exactly the same large baskets share one ranking of what else is in these, so it is made once for
    each such set of baskets; its first ``n + 1`` items, one of which may be the item itself, are
    candidates beside the paired ones, whose buyers with large baskets are added.
    """
    bought = purchases.distinct()
    sizes = bought.groupBy("user_id").agg(F.count("*").alias("n_items"))
    bought = bought.join(sizes, "user_id")
    small = bought.where(F.col("n_items") <= large_basket).select("user_id", "item_id")
    pairs = (small.join(small.withColumnRenamed("item_id", "other_item_id"), "user_id")
             .where("item_id != other_item_id").groupBy("item_id", "other_item_id").agg(F.count("*").alias("users")))
    # The large baskets that hold an item; a corpus has at most its purchases / large_basket of them.
    baskets = (bought.where(F.col("n_items") > large_basket).groupBy("item_id")
               .agg(F.sort_array(F.collect_list("user_id")).alias("baskets")))
    sets = baskets.groupBy("baskets").agg(F.count("*").alias("n_items"))
    # The best items of a set of baskets for any other set: its n + 1 smallest ids.
    smallest = top_n(baskets, ["baskets"], [F.col("item_id")], n + 1).select("baskets", F.col("item_id").alias("other_item_id"))
    left = sets.select(F.col("baskets").alias("own"), F.explode("baskets").alias("user_id"))
    right = sets.select("baskets", F.explode("baskets").alias("user_id"))
    shared = left.join(right, "user_id").groupBy("own", "baskets").agg(F.count("*").alias("users"))
    best = top_n(shared.join(smallest, "baskets"), ["own"], ranking_order("other_item_id", "users"), n + 1)
    from_large = (baskets.withColumnRenamed("baskets", "own").join(best.select("own", "other_item_id", "users"), "own")
                  .where("item_id != other_item_id").select("item_id", "other_item_id", F.lit(0).cast("bigint").alias("users")))
    others = baskets.select(F.col("item_id").alias("other_item_id"), F.col("baskets").alias("other_baskets"))
    in_both = F.coalesce(F.size(F.array_intersect("baskets", "other_baskets")), F.lit(0))
    candidates = (pairs.unionByName(from_large).groupBy("item_id", "other_item_id").agg(F.sum("users").alias("users"))
                  .join(baskets, "item_id", "left").join(others, "other_item_id", "left")
                  .select("item_id", "other_item_id", (F.col("users") + F.when(
                      F.col("baskets").isNotNull() & F.col("other_baskets").isNotNull(), in_both).otherwise(0)).alias("users")))
    return top_n(candidates, ["item_id"], ranking_order("other_item_id", "users"), n).select(
        "item_id", "row_num", "other_item_id", "users")


def also_bought_items(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """For each item, the n other items that most of its buyers also bought."""
    use_utc(spark)
    buys = behavior_events(spark, folder).where((F.col("behavior") == "buy") & F.col("item_id").isNotNull())
    return bought_together(buys.select("user_id", "item_id"), n)
