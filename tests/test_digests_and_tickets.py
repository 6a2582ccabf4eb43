"""Digests, tickets and emerging words; all rows are made up for the tests."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from reviewlens.operators.feed import emerging_words
from reviewlens.plans.tickets import TicketTable, issue_tickets

START = date(2025, 6, 1)


@pytest.fixture
def scored(spark):
    pick, rows = random.Random(2), []
    for seq in range(420):
        day = pick.choice([0, 0, 1, 2, 2, 2, 3, 9, 10, 16])  # nothing arrives on most days
        arrival = datetime(2025, 6, 1) + timedelta(days=day, hours=pick.randrange(24))
        rows.append((seq, f"r{seq}", "bug", "high", float(pick.randrange(1, 6)), 0.0, float(pick.randrange(20)), "s", arrival))
    return spark.createDataFrame(rows, "ingest_seq long, review_id string, category string, urgency string, rating double, thumbs_up double, priority_score double, summary string, ingested_at timestamp")


TRIAGED = ("ingest_seq long, review_id string, category string, urgency string, summary string, tags array<string>, rating double,"
           "thumbs_up double, priority_score double, app_id string, app_version string, ingested_at timestamp")


def _triaged(spark, *rows):
    return spark.createDataFrame([(seq, review, category, "high", f"s{seq}", tags, 1.0, 0.0, score, "A", version, datetime(2025, 6, seq))
                                  for seq, review, category, tags, score, version in rows], TRIAGED)


def test_tickets_and_messages(spark, tmp_path):
    releases = spark.createDataFrame([("A", v, p) for v in ("1.0.0", "1.2.0", "1.10.0") for p in ("ios", "android")], "app_id string, version string, platform string")
    first = _triaged(
        spark, (1, "r1", "bug", ["Login  Screen", " login\tscreen", "app", ""], 50.0, "1.2.0"), (2, "r2", "bug", ["login_screen", None], 90.0, "1.10.0"),
        (3, "r3", "ads", ["login screen"], 90.0, "9.9.9"), (4, "r4", "praise", ["login screen", "art"], 99.0, "1.0.0"),
        (5, "r5", "bug", ["old tag"], 10.0, None), (6, "r5", "bug", ["payment"], 20.0, "1.0.0"))
    table = TicketTable(spark, str(tmp_path))
    messages = table.sync(issue_tickets(first, releases)).collect()
    assert sorted((m.what, m.topic) for m in messages) == [("new", "login_screen"), ("new", "payment")]
    login = ("A", "login_screen", 3, 230.0, datetime(2025, 6, 1), datetime(2025, 6, 3), ["1.10.0", "1.2.0"], "r2", "s2")
    payment = ("A", "payment", 1, 20.0, datetime(2025, 6, 6), datetime(2025, 6, 6), ["1.0.0"], "r5", "s6")
    assert sorted(map(tuple, table.table().collect())) == [login, payment]
    assert table.sync(issue_tickets(first, releases)).count() == 0
    later = first.where("review_id <> 'r5'").unionByName(_triaged(spark, (7, "r7", "bug", ["login screen", "sound"], 10.0, "1.0.0")))
    messages = TicketTable(spark, str(tmp_path)).sync(issue_tickets(later, releases)).collect()
    assert sorted((m.what, m.topic, m.reviews) for m in messages) == [("changed", "login_screen", 4), ("gone", "payment", 1), ("new", "sound", 1)]
    assert sorted(r.topic for r in table.table().collect()) == ["login_screen", "sound"]
    assert sorted(m.what for m in table.sync(issue_tickets(first, releases)).collect()) == ["changed", "gone", "new"]
    assert sorted(map(tuple, table.table().collect())) == [login, payment]


def test_emerging_words_equal_counting_by_week(spark):
    pick, rows = random.Random(4), []
    for _ in range(1500):
        day = date(2025, 6, 2) + timedelta(days=pick.randrange(70))
        words = pick.choices(["Nice", "game", "été", "v2", "ads", "slow"], k=3) + (["CRASH,crash"] if day > date(2025, 7, 20) and pick.random() < 0.5 else [])
        rows.append((pick.choice("AB"), " ".join(words), pick.choice([f"{day}T10:00:00Z"] * 9 + [f"{day} 10:00:00"])))
    week_of = lambda t: date.fromisoformat(t[:10]) - timedelta(days=date.fromisoformat(t[:10]).weekday())
    dated = [(a, week_of(t), {w for w in re.findall(r"\w+", text.lower()) if not re.search(r"\d", w)}) for a, text, t in rows if t.endswith("Z")]
    totals, used, want = Counter((a, w) for a, w, _ in dated), Counter((a, w, x) for a, w, xs in dated for x in xs), {}
    for (app, week, word), n in used.items():
        earlier = [week - timedelta(weeks=i) for i in range(1, 5)]
        all_, before, before_all = totals[app, week], sum(used[app, w, word] for w in earlier), sum(totals[app, w] for w in earlier)
        if before_all and n / all_ > before / before_all:
            cells = [(n, all_, n + before), (all_ - n, all_, all_ + before_all - n - before), (before, before_all, n + before), (before_all - before, before_all, all_ + before_all - n - before)]
            score = 2 * sum(o * math.log(o * (all_ + before_all) / (r * c)) for o, r, c in cells if o)
            if score >= 15.13:
                want[app, week, word] = (n, all_, before, before_all, pytest.approx(score))
    got = emerging_words(spark.createDataFrame(rows, "app_id string, review_text string, review_timestamp string")).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == want and ("A", date(2025, 7, 21), "crash") in want
