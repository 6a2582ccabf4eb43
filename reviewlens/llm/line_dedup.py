"""Remove lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from reviewlens.session import written

HOT_LINES = 100_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The same result as one statement, for small tables.
WITHOUT_COMMON_LINES_SQL = r"""
WITH parts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS ls FROM documents
), lines AS (
    SELECT doc_id, unnest(range(1, len(ls) + 1)) AS pos, unnest(ls) AS line FROM parts
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
), judged AS (
    SELECT k.*, coalesce(k.doc_id <> c.keeper, false) AS dropped FROM keyed k LEFT JOIN common c USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), UPPER, LOWER)


def without_common_lines(docs: DataFrame, min_length: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines that min_docs or more documents hold, except in the largest doc_id holding them.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; those under min_length code points always stay.  Only a
    128-bit hash, the document and the position of each line are shuffled to
    count and to find lines; each text moves once, to meet the positions that it
    loses.  The most frequent lines, fewer than HOT_LINES, are found without a
    shuffle, so one that stands in every document is not one task's work.

    Returns all columns of docs with the kept text, and n_lines (before
    dropping) and n_dropped, which replace columns of these names.  Null and
    empty texts are one empty line.  Rows with the same doc_id count as one
    document.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.split(text, "\n", -1).alias("lines"))
    key = split.select("doc_id", "text_key", F.posexplode("lines").alias("pos", "line")).select("doc_id", "text_key", "pos", line_key(F.col("line")).alias("key"))
    lines = key.where(F.char_length("key") >= min_length).select("doc_id", "text_key", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    common = written(lines.groupBy("h1", "h2").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs), "common-lines")
    # Fewer than HOT_LINES lines can each have more than this part of the sum.
    hot = F.col("n") > (common.agg(F.sum("n")).first()[0] or 0) / HOT_LINES
    lines = lines.join(F.broadcast(common.where(hot).select("h1", "h2", F.col("keeper").alias("hot_keeper"))), ["h1", "h2"], "left")
    lines = lines.withColumn("h1", F.when(F.col("hot_keeper").isNull(), F.col("h1")).otherwise(F.xxhash64("doc_id", "pos")))
    lost = lines.join(common.where(~hot).select("h1", "h2", "keeper"), ["h1", "h2"], "left").where(F.coalesce("hot_keeper", "keeper") != F.col("doc_id"))
    lost = lost.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("pos")).alias("lost"))

    whole = docs.select(F.col("doc_id").alias("doc_id"), F.xxhash64(text).alias("text_key"), F.split(text, "\n", -1).alias("lines"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row"))
    joined = whole.join(lost, ["doc_id", "text_key"], "left").withColumn("lost", F.coalesce("lost", F.array().cast("array<int>")))
    # Runs of kept lines lie between neighbouring lost positions.
    kept = F.expr("flatten(transform(lost, (p, i) -> slice(lines, if(i = 0, 1, lost[i - 1] + 2), p - if(i = 0, 0, lost[i - 1] + 1))))")
    rest = F.expr("slice(lines, if(size(lost) = 0, 1, lost[size(lost) - 1] + 2), size(lines))")
    new = {"text": F.array_join(F.concat(kept, rest), "\n"), "n_lines": F.size("lines").cast("long"), "n_dropped": F.size("lost").cast("long")}
    return joined.select(*[new.pop(c).alias(c) if c in new else F.col("row")[c].alias(c) for c in docs.columns], *[v.alias(k) for k, v in new.items()])
