"""Named jobs over a folder of feed tables.

Each function takes a SparkSession and the folder holding the Parquet
tables (``raw_reviews.parquet``, ``model_replies.parquet``, ...) and returns
a DataFrame; no table is collected.  They are the entry points a scheduler or
notebook calls, one per report or table the team maintains.  Whole runs also
write their outputs, under ``out_dir`` or a new folder beside the checkpoints,
and return the written table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from . import session
from .functions import scoring as fscoring
from .functions.lexicon import Lexicon
from .operators import (annotate, cleaning, feed, labels, models, reports, replies as rep, rules,
                        responses, sampling, scoring, similarity)
from .plans import digests, incremental, tickets, triage as plan
from .sources.tables import Tables


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def _lexicon(t: Tables) -> Lexicon:
    return Lexicon.from_table(t.lexicon_terms)


PAYLOAD = cleaning.PAYLOAD_COLUMNS


def _clean(t: Tables, columns: list[str] | None = None) -> DataFrame:
    return cleaning.load_clean_reviews(t.raw_reviews, columns)


def _triage(t: Tables, keep: list[str] | None = None) -> DataFrame:
    return plan.triage(t.raw_reviews, t.model_replies, keep)


def _rule_triage(t: Tables, keep: list[str] | None = None) -> DataFrame:
    return plan.rule_triage(t.raw_reviews, _lexicon(t), keep)


def _run_dir(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or session.scratch_path(spark, name)


def _finished(spark: SparkSession, name: str, run: plan.RunResult) -> DataFrame:
    logging.getLogger(__name__).info("%s: %s, results in %s", name, run.counts, run.results_path)
    return spark.read.parquet(run.results_path)


# -- cleaning -------------------------------------------------------------

def require_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed unchanged, after checking the columns a run needs."""
    return cleaning.require_columns(_t(spark, tables_dir).raw_reviews)


def drop_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows whose review text is present."""
    return cleaning.drop_missing_text(_t(spark, tables_dir).raw_reviews)


def dedupe_by_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest feed row of each exact text (missing spellings count as one)."""
    return cleaning.dedupe_by_text(_t(spark, tables_dir).raw_reviews)


def load_clean_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned reviews: text present, earliest row per exact text."""
    path = _run_dir(spark, out_dir, "clean-reviews")
    counts = plan.run_clean(_t(spark, tables_dir).raw_reviews, path)
    logging.getLogger(__name__).info("cleaned reviews: %s, written to %s", counts, path)
    return spark.read.parquet(path)


def cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows in, rows with text, rows after exact-text dedupe."""
    return cleaning.cleaning_counts(_t(spark, tables_dir).raw_reviews)


def project_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelling payload of every cleaned review."""
    return cleaning.project_payload(_clean(_t(spark, tables_dir), PAYLOAD))


def head_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five payload rows in feed order."""
    return reports.head_preview(cleaning.project_payload(_clean(_t(spark, tables_dir), PAYLOAD)))


# -- keyword rules ----------------------------------------------------------

def coerce_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric rating and votes of every payload (defaults 3 and 0)."""
    return rules.coerce_signals(cleaning.project_payload(_clean(_t(spark, tables_dir), PAYLOAD)))


def classify_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-rule category of every cleaned review."""
    t = _t(spark, tables_dir)
    return rules.classify_category(_clean(t, PAYLOAD), _lexicon(t))


def classify_urgency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword-rule urgency of every cleaned review."""
    t = _t(spark, tables_dir)
    return rules.classify_urgency(_clean(t, PAYLOAD), _lexicon(t))


def apply_urgency_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule urgency before and after the low-rating vote floors."""
    t = _t(spark, tables_dir)
    return rules.apply_urgency_floor(_clean(t, PAYLOAD), _lexicon(t))


def extract_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword topic tags of every cleaned review."""
    t = _t(spark, tables_dir)
    return rules.extract_tags(_clean(t, PAYLOAD), _lexicon(t))


def summarize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-sentence summary of every cleaned review."""
    return rules.summarize_reviews(_clean(_t(spark, tables_dir), PAYLOAD))


def rule_triage_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The offline run: write the scored table (keyword labels, coerced signals, priority) and its top ten."""
    t = _t(spark, tables_dir)
    return _finished(spark, "rule triage", plan.run_rule_triage(t.raw_reviews, _lexicon(t), _run_dir(spark, out_dir, "rule-triage")))


# -- stored replies -----------------------------------------------------------

def current_reply_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored reply that counts for each review."""
    return rep.current_reply_per_review(_t(spark, tables_dir).model_replies)


def strip_code_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfenced, trimmed text of every ok reply."""
    return rep.strip_code_fences(_t(spark, tables_dir).model_replies)


def parse_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok reply parsed and checked against the analysis schema."""
    return rep.parse_analyses(_t(spark, tables_dir).model_replies)


def fallback_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ok reply's analysis, or the fallback record."""
    return rep.fallback_analyses(_t(spark, tables_dir).model_replies)


def audit_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule violations of every valid reply."""
    t = _t(spark, tables_dir)
    return rep.audit_analyses(t.model_replies, _clean(t, PAYLOAD))


def retry_exhausted_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews whose every stored request failed, with the last error."""
    return rep.retry_exhausted_reviews(_t(spark, tables_dir).model_replies)


def reply_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, coverage, failures, invalid replies and tokens per run."""
    t = _t(spark, tables_dir)
    return rep.reply_run_stats(t.model_replies, t.label_runs)


def reply_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate latency quantiles per run and outcome."""
    return rep.reply_latency_percentiles(_t(spark, tables_dir).model_replies)


def resume_pending_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads still needing a model call under the current prompt version."""
    t = _t(spark, tables_dir)
    return rep.resume_pending_requests(cleaning.project_payload(_clean(t, PAYLOAD)), t.model_replies,
                                       t.label_runs)


# -- stored-reply triage and its reports ----------------------------------------

def triage_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole run from stored replies (fallback where none is usable): write results, top ten and reports."""
    t = _t(spark, tables_dir)
    return _finished(spark, "triage", plan.run_triage(t.raw_reviews, t.model_replies, _run_dir(spark, out_dir, "triage")))


def urgency_weight(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring weight of each analysed review's urgency."""
    return _triage(_t(spark, tables_dir)).select(
        "ingest_seq", "urgency", fscoring.urgency_weight("urgency").alias("weight"))


def priority_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priority score with its inputs for every analysed review."""
    return _triage(_t(spark, tables_dir)).select(
        "ingest_seq", "urgency", "rating", "thumbs_up", "priority_score")


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed reviews per category."""
    return reports.category_counts(_triage(_t(spark, tables_dir)))


def urgency_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed reviews per urgency label, unknown labels included."""
    return reports.urgency_counts(_triage(_t(spark, tables_dir)))


def urgency_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts for exactly high, medium and low."""
    return reports.urgency_distribution(_triage(_t(spark, tables_dir)))


def priority_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total priority and reviews per category."""
    return reports.priority_by_category(_triage(_t(spark, tables_dir)))


def urgency_category_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled counts per urgency level and observed category."""
    return reports.urgency_category_matrix(_triage(_t(spark, tables_dir)))


def top_urgent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest-priority analysed reviews."""
    return reports.top_urgent(_triage(_t(spark, tables_dir)))


def top_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three highest-priority analysed reviews."""
    return reports.top_preview(_triage(_t(spark, tables_dir)))


def escalation_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten with summaries cut to 60 characters plus '...'."""
    return reports.escalation_digest(_triage(_t(spark, tables_dir)))


def score_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed reviews per ten-point score bucket."""
    return reports.score_histogram(_triage(_t(spark, tables_dir)))


def tag_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysed reviews per model tag."""
    return reports.tag_frequency(_triage(_t(spark, tables_dir)))


def top_tags_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five most frequent model tags per category."""
    return reports.top_tags_per_category(_triage(_t(spark, tables_dir)))


def tag_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per pair of model tags seen together."""
    return reports.tag_cooccurrence(_triage(_t(spark, tables_dir)))


def top_urgent_per_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five highest-priority analysed reviews per app."""
    return reports.top_urgent_per_app(_triage(_t(spark, tables_dir), keep=["app_id"]))


def attach_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyses left-joined with payload signals on the analysis's id."""
    t = _t(spark, tables_dir)
    return scoring.attach_signals(t.model_replies, cleaning.project_payload(_clean(t, PAYLOAD)))


def score_analyses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analyses scored after joining payload signals on the analysis's id."""
    t = _t(spark, tables_dir)
    return scoring.score_analyses(t.model_replies, cleaning.project_payload(_clean(t, PAYLOAD)))


def per_app_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app: analysed reviews, high urgency, mean rating, total priority."""
    t = _t(spark, tables_dir)
    return scoring.per_app_summary(_triage(t, keep=["app_id"]), t.apps)


def fallback_rate_by_app(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, analysed reviews that fell back for lack of a usable reply."""
    t = _t(spark, tables_dir)
    return scoring.fallback_rate_by_app(_clean(t, ["review_id", "app_id"]), t.model_replies)


def rule_vs_model_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of keyword-rule against model categories."""
    t = _t(spark, tables_dir)
    lex = _lexicon(t)
    clean = rules.with_lowered(_clean(t, PAYLOAD)).withColumn(
        "rule_category", lex.category(rules.LOW, True)).drop(rules.LOW)
    both = plan.attach_analyses(clean, t.model_replies, keep=["rule_category"])
    return (both.groupBy("rule_category", F.col("category").alias("model_category"))
            .agg(F.count(F.lit(1)).alias("reviews")))


# -- feed analytics -------------------------------------------------------------

def rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reviews per app and star bucket (missing, out of range)."""
    return feed.rating_distribution(_clean(_t(spark, tables_dir), ["app_id", "rating"]))


def vote_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, missing, non-numeric, negative, fractional and huge votes."""
    return feed.vote_anomalies(_t(spark, tables_dir).raw_reviews)


def language_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per declared language, cleaned reviews the keyword rules categorise."""
    t = _t(spark, tables_dir)
    clean = _clean(t, ["language"])
    lowered = rules.with_lowered(clean)
    return feed.language_coverage(lowered.withColumn("category", _lexicon(t).category(rules.LOW, True)))


def duplicate_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact texts posted more than once, with ids, authors and apps."""
    return feed.duplicate_text_report(_t(spark, tables_dir).raw_reviews)


def normalized_duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts equal up to case, white space and Unicode form."""
    return feed.normalized_duplicate_texts(_t(spark, tables_dir).raw_reviews)


def prolific_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred author names with the most distinct reviews."""
    return feed.prolific_authors(_t(spark, tables_dir).raw_reviews)


def distinct_authors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct author names per app."""
    return feed.distinct_authors_approx(_t(spark, tables_dir).raw_reviews)


def quarantine_invalid_reviews(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write feed rows failing validation, with the failed checks, and passing rows to tables of their own."""
    t = _t(spark, tables_dir)
    paths = feed.run_quarantine(t.raw_reviews, t.apps, _run_dir(spark, out_dir, "quarantine"))
    return spark.read.parquet(paths["quarantine"]).select("ingest_seq", "review_id", "reasons")


def _merged(spark: SparkSession, tables_dir: str, table, batches: int) -> DataFrame:
    """The table after merging the feed in slices; those it has already are skipped."""
    for i, part in enumerate(incremental.split_evenly(_t(spark, tables_dir).raw_reviews, batches)):
        table.merge(part, i)
    return table.table()


def review_latest_version(spark: SparkSession, tables_dir: str, table_root: str | None = None, batches: int = 2) -> DataFrame:
    """Merge the feed into the table of current versions, the last-read one of each review id."""
    table = incremental.LatestVersionTable(spark, _run_dir(spark, table_root, "latest-versions"))
    return _merged(spark, tables_dir, table, batches)


def developer_response_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, answered current reviews and the median answer delay."""
    return feed.developer_response_coverage(feed.latest_versions(_t(spark, tables_dir).raw_reviews, ["review_timestamp"]))


def response_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate answer-delay quantiles per app."""
    return feed.response_delay_quantiles(feed.latest_versions(_t(spark, tables_dir).raw_reviews, ["review_timestamp"]))


def daily_category_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule-labelled reviews per UTC day and category."""
    return feed.daily_category_trend(_rule_triage(_t(spark, tables_dir), keep=["review_timestamp"]))


def version_bug_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bug share per app release next to the previous release's share."""
    t = _t(spark, tables_dir)
    return feed.version_bug_share(_rule_triage(t, keep=["app_id", "source", "app_version"]), t.app_releases)


def bug_spike_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """App days whose bug reports jump to three times the week before."""
    ruled = _rule_triage(_t(spark, tables_dir), keep=["app_id", "review_timestamp"])
    return feed.spike_alerts(feed.daily_bug_counts(ruled))


# -- human labels and learned labellers --------------------------------------------

def gold_label_consensus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One agreed category and urgency per human-labelled review."""
    return labels.gold_label_consensus(_t(spark, tables_dir).review_labels)


def model_vs_human_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts of human consensus against model categories."""
    t = _t(spark, tables_dir)
    return labels.model_vs_human_agreement(labels.gold_label_consensus(t.review_labels), _triage(t))


def train_category_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Category predicted by a classifier trained on human labels.

    The trained model is saved to ``model_path``, by default a new folder
    under the checkpoint root."""
    t = _t(spark, tables_dir)
    res = models.train_category_classifier(_clean(t, PAYLOAD), t.review_labels, _lexicon(t), model_path or session.scratch_path(spark, "category-model"))
    logging.getLogger(__name__).info("category classifier: held-out accuracy %s on %d examples",
                                     res.holdout_accuracy, res.holdout_examples)
    return res.predictions


def train_urgency_classifier(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Urgency predicted by a classifier trained on human labels.

    The trained model is saved to ``model_path``, by default a new folder
    under the checkpoint root."""
    t = _t(spark, tables_dir)
    res = models.train_urgency_classifier(_clean(t, PAYLOAD), t.review_labels, _lexicon(t), model_path or session.scratch_path(spark, "urgency-model"))
    logging.getLogger(__name__).info(
        "urgency classifier: held-out accuracy %s, high recall %s on %d examples",
        res.holdout_accuracy, res.high_recall, res.holdout_examples)
    return res.predictions


# -- duplicates, rings, samples and topics ---------------------------------------------

def near_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of cleaned reviews with nearly the same text."""
    return similarity.near_duplicate_pairs(_clean(_t(spark, tables_dir), []))


def duplicate_author_rings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of authors linked by posting the same text under other ids."""
    return similarity.duplicate_author_rings(_t(spark, tables_dir).raw_reviews)


def audit_sample_per_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to twenty randomly drawn reviews per rule category."""
    return sampling.audit_sample_per_category(_rule_triage(_t(spark, tables_dir), keep=["review_text"]))


def review_topic_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned review's topic cluster, with the cluster's top terms."""
    res = sampling.review_topic_clusters(_clean(_t(spark, tables_dir), ["review_id"]))
    return res.assignments.join(res.topics, "cluster").select(
        "ingest_seq", "review_id", "cluster", "top_terms")


def render_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelling request text of every payload."""
    return annotate.render_prompts(cleaning.project_payload(_clean(_t(spark, tables_dir), PAYLOAD)))


def rule_top_urgent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten reviews to look at first, by the offline keyword rules."""
    return reports.top_urgent(_rule_triage(_t(spark, tables_dir)))


def review_release_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bug reports in the week before and after each app release."""
    t = _t(spark, tables_dir)
    ruled = _rule_triage(t, keep=["app_id", "source", "review_timestamp"])
    return feed.review_release_impact(ruled, t.app_releases)


def author_app_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apps and days that each author ring's copied texts hit, to tell promotion from chance."""
    return similarity.author_app_spread(_t(spark, tables_dir).raw_reviews)


# -- answers, costs and prompt versions ---------------------------------------------------

def response_rating_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app, how ratings move after the developer answers, and without an answer."""
    return responses.response_rating_effect(_t(spark, tables_dir).raw_reviews)


def unanswered_urgent_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The support team's work list: urgent reviews whose current version has no answer."""
    t = _t(spark, tables_dir)
    raw = responses.with_short_texts(t.raw_reviews)
    latest = feed.latest_versions(raw, columns=responses.WAITING_COLUMNS)
    return responses.unanswered_urgent_reviews(latest, plan.triage(raw, t.model_replies, keep=["review_text"]))


def reply_cost_per_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per labelling run and app, tokens spent for each usably analysed review."""
    t = _t(spark, tables_dir)
    return rep.reply_cost_per_review(t.model_replies, _clean(t, ["review_id", "app_id"]))


def prompt_version_changes(spark: SparkSession, tables_dir: str, old: str = "v1", new: str = "v2") -> DataFrame:
    """Reviews that another prompt version labels differently, and what that does to their priority.

    How many reviews were compared and how many changed goes to the log."""
    t, seen = _t(spark, tables_dir), Observation()
    changes = session.written(rep.prompt_version_changes(t.model_replies, t.label_runs, old, new, seen), "prompt-changes")
    logging.getLogger(__name__).info("prompt versions %s and %s: %s", old, new, seen.get)
    return changes


def review_change_history(spark: SparkSession, tables_dir: str, table_root: str | None = None, batches: int = 4) -> DataFrame:
    """Merge the feed into the table of every past state of each review with the time it held."""
    table = incremental.ChangeHistoryTable(spark, _run_dir(spark, table_root, "review-history"))
    return _merged(spark, tables_dir, table, batches)


# -- what the team acts on ------------------------------------------------------------------

def emerging_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per app and week, words that reviews suddenly use far more than in the four weeks before."""
    return feed.emerging_words(_clean(_t(spark, tables_dir), ["app_id", "review_timestamp"]))


def scheduled_digests(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The ten most urgent reviews of each day that no earlier digest lists.

    Days from the first to the last arrival that ``table_root`` lacks are added."""
    t = _t(spark, tables_dir)
    table = digests.DigestTable(spark, _run_dir(spark, table_root, "digests"))
    scored = session.written(digests.score_by_arrival(t.raw_reviews, _lexicon(t)), "scored-by-arrival")
    first, last = t.raw_reviews.select(F.to_date(F.min("ingested_at")), F.to_date(F.max("ingested_at"))).first()
    if first is not None:
        table.run(scored, first, last)
    return table.table()


def sync_issue_tickets(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Bring the stored issue tickets, one per app and topic, up to date and write a message for each change."""
    t = _t(spark, tables_dir)
    table = tickets.TicketTable(spark, _run_dir(spark, table_root, "issue-tickets"))
    table.sync(tickets.issue_tickets(_triage(t, keep=["app_id", "app_version", "ingested_at"]), t.app_releases))
    return table.table()


def suggest_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draft answers: for each unanswered review, the developer's answer to the most similar one of the same app."""
    return similarity.suggest_answers(feed.latest_versions(_t(spark, tables_dir).raw_reviews))
