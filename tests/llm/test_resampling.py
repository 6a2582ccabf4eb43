import hashlib
import math
import re
from collections import Counter
from zlib import crc32

from reviewlens.llm.resampling import feature_codes, resampled

SCHEMA = "doc_id long, text string, score string, lang string"


def plain_features(text, buckets):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [crc32(r.encode()) % buckets for r in runs]


def plain(rows, target, percent, min_words, seed, buckets):
    found = {r[0]: plain_features(r[1], buckets) for r in rows}
    s = Counter(c for _, f in found.values() for c in f)
    t = Counter(c for text in target for c in plain_features(text, buckets)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out = {}
    for i, (n, codes) in found.items():
        weight = sum(gain[c] for c in codes) // len(codes) if codes else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [n, len(codes), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in out if out[i][0] >= min_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        out[i][4] = rank
    return out


def test_equals_a_plain_version(spark, invented):
    rows = [(i, " ".join(invented(i, 5 + i % 40, 200 if i % 4 else 50)), "x", None) for i in range(300)]
    rows += [(900, None, "x", "en"), (901, "", "x", "en"), (902, "...", None, "en"), (903, "Straße ÉCOLE 42nd,naïve\x7fEnd 漢字。" * 9, "x", "fr"), (904, rows[8][1], "x", "en")]
    target = [" ".join(invented(1000 + i, 30, 50)) for i in range(20)] + [None]
    got = resampled(spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), 25, 20, 3, 500)
    assert got.columns == ["doc_id", "lang", "n_words", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: [*r[2:]] for r in got.collect()} == plain(rows, target, 25, 20, 3, 500)


def test_draws_documents_like_the_target(spark, invented):
    rows = [(i, " ".join(invented(i, 60, 4000 if i % 10 else 60)), None, None) for i in range(400)]
    target = spark.createDataFrame([(" ".join(invented(5000 + i, 60, 60)),) for i in range(400)], "text string")
    drawn = [r.doc_id for r in resampled(spark.createDataFrame(rows, SCHEMA), target, percent=10).where("rank is not null").collect()]
    assert len(drawn) == 40 and sum(i % 10 == 0 for i in drawn) >= 16  # 4 by chance


def test_long_texts_are_cut_between_words_only(invented):
    text = " ".join(invented(1, 3000)) + " " + "é" * 500 + " end"
    n, whole = feature_codes(text, 10000)
    assert n == 3002 and len(whole) == 6003
    assert feature_codes(text, 10000, size=100)[1].tolist() == whole.tolist()


def test_empty_and_repeated_rows(spark):
    target = spark.createDataFrame([], "text string")
    assert resampled(spark.createDataFrame([], SCHEMA), target).count() == 0
    same = [(None, "a b c " * 9, None, None)] * 3 + [(1, "a b c " * 9, None, None)] * 5
    ranks = [r["rank"] for r in resampled(spark.createDataFrame(same, SCHEMA), target, percent=50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4]
