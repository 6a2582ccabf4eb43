import os
import tempfile

import pytest

from reviewlens.functions.lexicon import Lexicon
from reviewlens.operators.cleaning import MissingColumnsError
from reviewlens.plans.triage import run_rule_triage, run_triage
from reviewlens.sources.tables import load_table


def _data_files(path):
    return [f for f in os.listdir(path) if f.startswith("part-")]


def test_rule_run_and_missing_columns(spark, sf001):
    raw = load_table(spark, sf001, "raw_reviews")
    lex = Lexicon.from_table(load_table(spark, sf001, "lexicon_terms"))
    out = tempfile.mkdtemp(prefix="rule-run-")
    res = run_rule_triage(raw, lex, out)
    assert spark.read.parquet(res.results_path).count() == res.counts["rows_out"]
    bad_out = tempfile.mkdtemp(prefix="bad-run-")
    with pytest.raises(MissingColumnsError):
        run_rule_triage(raw.drop("thumbs_up"), lex, f"{bad_out}/x")
    assert not os.path.exists(f"{bad_out}/x")


def test_clean_run_and_quarantine_tables(spark, sf001):
    from reviewlens.operators.feed import run_quarantine
    from reviewlens.plans.triage import run_clean
    raw = load_table(spark, sf001, "raw_reviews")
    out = tempfile.mkdtemp(prefix="clean-")
    counts = run_clean(raw, f"{out}/clean")
    assert spark.read.parquet(f"{out}/clean").count() == counts["rows_out"]
    paths = run_quarantine(raw, load_table(spark, sf001, "apps"), f"{out}/q")
    bad = spark.read.parquet(paths["quarantine"])
    good = spark.read.parquet(paths["passed"])
    assert bad.count() + good.count() == raw.count()
    assert good.columns == raw.columns
    assert bad.where("size(reasons) = 0").count() == 0
