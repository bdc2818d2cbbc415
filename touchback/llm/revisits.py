"""Web archive revisits: give each "not modified" record the full response it stands for.

A revisit record holds only the headers of a 304 answer.  Its content is that of the latest earlier
full response of the same address, if the validators (ETag, else Last-Modified) still agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body or one connection; a 304 answer does not replace them.
KEPT_HEADERS = ("connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")


def canonical_url(url: Column) -> Column:
    """Address with lower-case scheme and host, no fragment, default port or last slash, sorted query."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    address = F.regexp_replace(plain, r"\?.*$", "")
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    path = F.regexp_replace(F.regexp_replace(address, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*", ""), r"/$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&")), "&")
    return F.concat(host, path, F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def _lower_names(headers: Column) -> Column:
    """Header map with lower-case names; of names that differ in case only, the last value."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.map_from_entries(F.transform(names, lambda n: F.struct(
        n.alias("key"), F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"].alias("value"))))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit record, with the content and headers it stands for.

    ``records`` has ``record_id``, ``warc_type`` (``response`` or ``revisit``), ``target_uri``, ``date``
    (timestamp), ``headers`` (map) and ``payload``.  Returns ``record_id``, ``target_uri``, ``date``,
    ``refers_to``, ``status``, ``headers`` and ``payload``.  ``status`` is

    * ``resolved``: the validators agree;
    * ``unverified``: the two records have no validator in common; content is given all the same;
    * ``changed``: the validators differ, so the content is not known and stays null;
    * ``missing``: there is no earlier response (or no address or date to look one up by).

    The look-up runs by address and hour, then over one row per hour, so an address with a large
    share of all records is worked on by many tasks.  Of responses at the same instant the one with
    the largest id counts; repeated rows are resolved alike.
    """
    headers = _lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    rows = records.select("record_id", "warc_type", "target_uri", "date", headers.alias("headers"), "payload",
                          canonical_url(F.col("target_uri")).alias("url"), F.date_trunc("hour", "date").alias("hour"))
    full = F.when(F.col("warc_type") == "response", F.struct(
        "date", "record_id", F.col("headers")["etag"].alias("etag"), F.col("headers")["last-modified"].alias("modified")))
    events = rows.select("record_id", "warc_type", "url", "hour", "date", full.alias("full"))
    before = Window.partitionBy("url", "hour").orderBy(F.unix_micros("date")).rangeBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("url", "hour").agg(F.max("full").alias("last"))
    earlier = hours.select("url", "hour", F.max("last").over(
        Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    found = (events.withColumn("same_hour", F.max("full").over(before)).filter("warc_type = 'revisit'")
             .filter("url is not null and date is not null").join(earlier, ["url", "hour"], "left")
             .select("record_id", F.coalesce("same_hour", "earlier").alias("source")).dropDuplicates(["record_id"]))
    stored = rows.filter("warc_type = 'response'").select(
        F.col("record_id").alias("looked_up"), F.col("headers").alias("stored"), "payload").dropDuplicates(["looked_up"])
    revisits = (rows.filter("warc_type = 'revisit'").drop("payload", "url", "hour", "warc_type")
                .join(found, "record_id", "left").withColumn("refers_to", F.col("source.record_id")))
    etag, known = (F.regexp_replace(x, "^W/", "") for x in (F.col("headers")["etag"], F.col("source.etag")))
    same = F.coalesce(etag == known, F.col("headers")["last-modified"] == F.col("source.modified"))
    status = (F.when(F.col("refers_to").isNull(), "missing").when(same, "resolved")
              .when(~same, "changed").otherwise("unverified"))
    fresh = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.map_contains_key(fresh, name)), fresh)
    usable = F.col("status").isin("resolved", "unverified")
    # Records without a response look up their own id, in vain: so they spread over all tasks.
    looked_up = F.coalesce("refers_to", "record_id")
    return (revisits.withColumns({"status": status, "looked_up": looked_up}).join(stored, "looked_up", "left")
            .select("record_id", "target_uri", "date", "refers_to", "status",
                    F.when(usable, merged).otherwise(F.col("headers")).alias("headers"),
                    F.when(usable, F.col("payload")).alias("payload")))
