"""Keeping an issue tracker current: one ticket per app and concrete topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import GENERIC_TAGS
from ..functions.text import trim_ws
from .keyed import KeyedTable

NO_ISSUE = ["praise", "other"]
TICKET_COLUMNS = ["app_id", "topic", "reviews", "total_priority", "first_seen", "last_seen", "versions", "top_review_id", "summary"]


def issue_tickets(scored: DataFrame, releases: DataFrame) -> DataFrame:
    """Tickets of all scored reviews that report an issue.

    ``scored`` carries app_id, app_version and ingested_at.  A review counts once,
    by its latest row, and once for each of its topics.  Versions that were never
    released are left out, so a ticket lists no more than its app has."""
    latest = scored.groupBy("review_id").agg(F.max_by(F.struct(*[c for c in scored.columns if c != "review_id"]), "ingest_seq").alias("r"))
    issues = latest.select("review_id", "r.*").where(F.col("category").isNull() | ~F.col("category").isin(NO_ISSUE))
    topics = F.transform("tags", lambda t: F.regexp_replace(F.lower(trim_ws(t)), r"(?U)\s+", "_"))
    topics = F.filter(F.array_distinct(topics), lambda t: t.isNotNull() & (t != "") & ~t.isin(GENERIC_TAGS))
    released = releases.select("app_id", F.col("version").alias("app_version"), F.col("version").alias("released")).distinct()
    # A plain explode would let Spark parse the replies once more to filter them by their tags.
    rows = issues.join(released, ["app_id", "app_version"], "left").withColumn("topic", F.explode_outer(topics)).where("topic is not null")
    return rows.groupBy("app_id", "topic").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("priority_score").alias("total_priority"),
        F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"),
        F.array_sort(F.collect_set("released")).alias("versions"),
        F.max_by(F.struct("review_id", "summary"), F.struct("priority_score", -F.col("ingest_seq"))).alias("top")).select(
        *TICKET_COLUMNS[:-2], F.col("top.review_id").alias("top_review_id"), "top.summary")


class TicketTable:
    """The tickets as the tracker knows them, and the messages that took it there.

    Each sync compares the tickets with the stored ones and writes a message for
    each that is new, changed or gone, with the ticket as it is now (as it was,
    if gone), to ``messages/sync=<number>``.  Messages are written before the
    table notes them: after a stop the same sync writes the same messages again,
    in the same folder, and none is left out."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.stored = KeyedTable(spark, f"{self.root}/tickets", ["app_id", "topic"])

    def table(self) -> DataFrame | None:
        stored = self.stored.table()
        return None if stored is None else stored.where("open").select(*TICKET_COLUMNS)

    def sync(self, tickets: DataFrame) -> DataFrame:
        """Bring the table to ``tickets`` and return the messages."""
        known = self.table()
        now = tickets.select("app_id", "topic", F.struct(*TICKET_COLUMNS[2:]).alias("now"))
        before = (tickets.limit(0) if known is None else known).select("app_id", "topic", F.struct(*TICKET_COLUMNS[2:]).alias("before"))
        both = now.join(before, ["app_id", "topic"], "full").where(~F.col("now").eqNullSafe(F.col("before")))
        what = F.when(F.col("before").isNull(), "new").when(F.col("now").isNull(), "gone").otherwise("changed")
        number = self.stored.last_batch() + 1
        path = f"{self.root}/messages/sync={number}"
        both.select(what.alias("what"), "app_id", "topic", F.coalesce("now", "before").alias("t")).select(
            "what", "app_id", "topic", "t.*").write.mode("overwrite").parquet(path)
        messages = self.spark.read.parquet(path)
        self.stored.merge(messages.select(*TICKET_COLUMNS, (F.col("what") != "gone").alias("open")), number)
        return messages
