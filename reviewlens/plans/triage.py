"""Whole runs: the stored-reply triage run and the offline rule triage run.

Both produce the scored table (``SCORED_COLUMNS``).  The ``run_*`` functions
write it once to Parquet and build every report from that written copy, so
the expensive labelling stages run exactly once however many reports read
them, and a lost executor re-reads files instead of recomputing lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..functions.lexicon import Lexicon
from ..functions.scoring import coerce_rating, coerce_votes, priority_score
from ..operators import reports
from ..operators.annotate import batch_annotate
from ..functions.text import is_missing
from ..operators.cleaning import load_clean_reviews, project_payload, require_columns
from ..operators.replies import analysis_or_fallback, current_analyses
from ..operators.rules import SCORED_COLUMNS, rule_label
from ..sources.csv import write_results_csv, write_top_urgent_csv


def attach_analyses(clean: DataFrame, replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Cleaned rows with their review's current analysis, or the fallback.

    The join key is the id that was sent (the cleaned row's review_id); the
    echoed id is never trusted, so a wrong echo cannot move an analysis to
    another review.  Both sides are keyed by review_id and grow together, so
    this is a shuffle join; the reply side is already partitioned by
    review_id by its own aggregation."""
    keep = keep or []
    analyses = current_analyses(replies).select(
        F.col("review_id").alias("_sent"), "p")
    j = clean.select("ingest_seq", "review_id", "rating", "thumbs_up", *keep).join(
        analyses, F.col("review_id") == F.col("_sent"), "left")
    fields = analysis_or_fallback(j)
    return j.select("ingest_seq", F.col("review_id"), *fields[1:], "rating", "thumbs_up", *keep)


def score(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Coerce raw rating and votes and add the priority score."""
    keep = keep or []
    c = df.select("ingest_seq", "review_id", "category", "urgency", "summary", "tags",
                  coerce_rating("rating").alias("rating"),
                  coerce_votes("thumbs_up").alias("thumbs_up"), *keep)
    return c.select(*SCORED_COLUMNS[:-1],
                    priority_score("urgency", "rating", "thumbs_up").alias("priority_score"),
                    *keep)


def triage(raw: DataFrame, replies: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Scored table from the feed and the stored replies (no model calls)."""
    clean = load_clean_reviews(raw, ["review_id", "rating", "thumbs_up", *(keep or [])])
    return score(attach_analyses(clean, replies, keep), keep)


def rule_triage(raw: DataFrame, lexicon: Lexicon, keep: list[str] | None = None) -> DataFrame:
    """Scored table from the feed with the keyword rules (no model at all)."""
    cols = ["review_id", "review_text", "rating", "thumbs_up", *(keep or [])]
    return rule_label(load_clean_reviews(raw, cols), lexicon, keep)


@dataclass
class RunResult:
    """Where a whole run wrote its outputs, and its row counts."""
    results_path: str
    top_urgent_csv: str
    results_csv: str | None
    reports: dict[str, str] = field(default_factory=dict)
    counts: dict[str, int] = field(default_factory=dict)


class RowCounts:
    """Rows in, rows with text and rows out, counted while a run writes its rows."""

    def __init__(self):
        self._taken, self._kept = Observation(), Observation()

    def taken(self, raw: DataFrame) -> DataFrame:
        return raw.observe(self._taken, F.count(F.lit(1)).alias("rows_in"),
                           F.count(F.when(~is_missing("review_text"), 1)).alias("rows_with_text"))

    def kept(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._kept, F.count(F.lit(1)).alias("rows_out"))

    def counts(self) -> dict[str, int]:
        return self._taken.get | self._kept.get


def _write_reports(scored: DataFrame, out_dir: str) -> dict[str, str]:
    paths = {}
    for name, fn in [("category_counts", reports.category_counts),
                     ("urgency_counts", reports.urgency_counts),
                     ("urgency_distribution", reports.urgency_distribution),
                     ("priority_by_category", reports.priority_by_category),
                     ("urgency_category_matrix", reports.urgency_category_matrix),
                     ("escalation_digest", reports.escalation_digest)]:
        path = f"{out_dir}/reports/{name}"
        fn(scored).coalesce(1).write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


def _finish_run(scored: DataFrame, rows: RowCounts, out_dir: str, with_reports: bool,
                write_csv: bool) -> RunResult:
    spark = scored.sparkSession
    results_path = f"{out_dir}/results"
    rows.kept(scored).write.mode("overwrite").parquet(results_path)
    stored = spark.read.schema(scored.schema).parquet(results_path)
    top_csv = f"{out_dir}/top_urgent_csv"
    write_top_urgent_csv(reports.top_urgent(stored), top_csv)
    results_csv = None
    if write_csv:
        results_csv = f"{out_dir}/results_csv"
        write_results_csv(stored, results_csv)
    paths = _write_reports(stored, out_dir) if with_reports else {}
    return RunResult(results_path, top_csv, results_csv, paths, rows.counts())


def run_triage(raw: DataFrame, replies: DataFrame, out_dir: str,
               write_csv: bool = True) -> RunResult:
    """The whole stored-reply run: check columns, clean, attach analyses,
    score, write results (Parquet and CSV), the top-ten CSV and the report
    tables, and return the cleaning row counts."""
    rows = RowCounts()
    return _finish_run(triage(rows.taken(require_columns(raw)), replies), rows, out_dir, True, write_csv)


def label_and_triage(raw: DataFrame, client_factory: Callable[[], Callable[[str], dict]], run_id: int,
                     store_path: str, out_dir: str, **labelling) -> RunResult:
    """From a feed to scored results with a model: label every cleaned review,
    keep the replies in ``store_path``, then do what ``run_triage`` does.

    Call again with the same ``run_id`` and ``store_path`` after a stop.
    ``labelling`` is passed to ``batch_annotate``."""
    payload = project_payload(load_clean_reviews(raw))
    return run_triage(raw, batch_annotate(payload, client_factory, run_id, store_path, **labelling), out_dir)


def run_rule_triage(raw: DataFrame, lexicon: Lexicon, out_dir: str,
                    write_csv: bool = False) -> RunResult:
    """The whole offline run with keyword rules; calls no external service."""
    rows = RowCounts()
    return _finish_run(rule_triage(rows.taken(require_columns(raw)), lexicon), rows, out_dir, False, write_csv)


def run_clean(raw: DataFrame, out_dir: str) -> dict[str, int]:
    """Check columns, write the cleaned reviews to ``out_dir`` and return
    the row counts before and after cleaning."""
    rows = RowCounts()
    rows.kept(load_clean_reviews(rows.taken(require_columns(raw)))).write.mode("overwrite").parquet(out_dir)
    return rows.counts()
