"""Resolve not-modified revisit records of a web archive to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A not-modified answer doesn't describe the stored payload or the connection it came over, so
# these headers stay as the full response has them.
KEPT_HEADERS = [
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]


def canonical_url(url: Column) -> Column:
    """Host and path under which captures of one page are found.

    Scheme, user, fragment, default port and an empty path's slash make no difference, and the
    host is lower-cased.  Anything that isn't an http address stays as it is.
    """
    address = r"(?i)^https?://(?:[^/?#@]*@)?([^/?#:]*)(?::(?=[/?#]|$))?(:\d+)?/?([^#]*)(?:#.*)?$"
    for scheme, port in (("http", 80), ("https", 443)):
        url = F.regexp_replace(url, rf"(?i)^({scheme}://[^/?#]*):{port}(?=[/?#]|$)", "$1")
    host = F.lower(F.regexp_extract(url, address, 1))
    rest = F.concat(F.regexp_extract(url, address, 2), F.lit("/"), F.regexp_extract(url, address, 3))
    return F.when(host != "", F.concat(host, rest)).otherwise(url)


def _lowered(headers: Column) -> Column:
    """Header names in lower case; of names that differ only in case the first counts, and nulls don't."""
    entries = F.transform(F.map_entries(F.map_filter(headers, lambda _, value: value.isNotNull())), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"]))


def resolve_revisits(records: DataFrame, block_seconds: int = 3600) -> DataFrame:
    """Find for every revisit the latest earlier full response of its URL, and merge their headers.

    ``records`` has ``record_id``, ``url``, ``captured`` (timestamp), ``revisit`` (boolean) and
    ``headers`` (map of strings).  Of responses captured at one time the largest id counts.

    The as-of join first looks within a block of ``block_seconds`` of one URL, then takes the
    last response of the URL's earlier blocks, so a URL with a third of all captures is spread
    over as many tasks as it has blocks.  Payloads aren't copied: ``payload_id`` names the
    record that holds them.

    Records stored more than once count as one response; each stored revisit gives a row.

    Returns a row for each revisit: ``record_id``, ``url``, ``captured``, ``payload_id``,
    ``outcome`` and ``headers``.  The outcome is ``resolved``, ``changed`` (the entity tags, or
    without them the modification dates, differ), ``unverified`` (no validator on both sides;
    resolved nevertheless) or ``missing`` (no earlier response, or no URL or time).  Only
    resolved and unverified revisits have a payload; their headers are the response's, updated
    by the revisit's except for ``KEPT_HEADERS``.  Others keep their own.
    """
    light = records.select(
        "record_id", F.coalesce("revisit", F.lit(False)).alias("revisit"), canonical_url(F.col("url")).alias("page"), "captured"
    ).where("page IS NOT NULL AND captured IS NOT NULL")
    light = light.withColumn("block", F.floor(F.unix_timestamp("captured") / block_seconds))
    response = F.when(~F.col("revisit"), F.struct("captured", "record_id"))
    before_now = Window.partitionBy("page", "block").orderBy(F.unix_micros("captured")).rangeBetween(Window.unboundedPreceding, -1)
    within = light.withColumn("source", F.max(response).over(before_now)).where("revisit")
    lasts = light.groupBy("page", "block").agg(F.max(response).alias("last"))
    previous = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    lasts = lasts.withColumn("carried", F.max("last").over(previous)).drop("last")
    found = within.join(lasts, ["page", "block"]).select(
        F.col("record_id").alias("found_for"), F.coalesce("source", "carried")["record_id"].alias("source_id")
    ).dropDuplicates(["found_for"])

    full = records.where("NOT coalesce(revisit, false)").select(F.col("record_id").alias("source_id"), _lowered(F.col("headers")).alias("stored"))
    full = full.dropDuplicates(["source_id"])
    own = records.where("revisit").select("record_id", "url", "captured", _lowered(F.col("headers")).alias("sent"))
    tag = lambda side: F.regexp_replace(F.col(side)["etag"], "^W/", "")
    same = F.coalesce(tag("sent") == tag("stored"), F.col("sent")["last-modified"] == F.col("stored")["last-modified"])
    outcome = (
        F.when(F.col("source_id").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    )
    sent, stored = (F.coalesce(side, F.create_map().cast("map<string,string>")) for side in ("sent", "stored"))
    update = F.map_filter(sent, lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(stored, lambda name, _: ~F.array_contains(F.map_keys(update), name)), update)
    usable = F.col("outcome").isin("resolved", "unverified")
    return (
        own.join(found, own["record_id"] == found["found_for"], "left")
        .join(full, "source_id", "left")
        .withColumn("outcome", outcome)
        .select(
            "record_id",
            "url",
            "captured",
            F.when(usable, F.col("source_id")).alias("payload_id"),
            "outcome",
            F.when(usable, merged).otherwise(F.col("sent")).alias("headers"),
        )
    )
