import os
import random

import numpy as np
import psutil
import regex
from tokenizers import Tokenizer

from reviewlens.llm.bpe import SPLIT, splitter, with_tokens


def test_same_ids_and_text_as_the_tokenizers_library(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    known, pick = Tokenizer.from_file(path), random.Random(2)
    pieces = ["a", "aa", "th", "he", "in", "ing", " ", "  ", "\n", "\t", "é", "語", "😀", "'s", "'ll", "12", "0", "=", "--", " ", "\x1c", "<|endoftext|>", "<|endof"]
    texts = ["".join(pick.choices(pieces, k=pick.randrange(25))) for _ in range(800)] + ["a" * 5000, "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as ids")
    for r in with_tokens(docs, path).collect():
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == known.decode(ids, skip_special_tokens=False)
    assert with_tokens(docs.where("false"), path).count() == 0


def test_texts_split_alike_with_and_without_characters_from_10000_on():
    split, pick = splitter(), random.Random(3)
    low = [chr(i) for i in range(0x10000) if not 0xD800 <= i < 0xE000]
    pick.shuffle(low)
    for text in ["".join(low), " ".join(low), "\n ".join(low), "it's  we'll\x1c\x85 12a", ""]:
        assert split(text) == regex.findall(SPLIT, text)
        assert split(text + " \U00010400𝟘😀") == [*regex.findall(SPLIT, text + " \U00010400"), "𝟘", "😀"]


def test_a_worker_holds_few_whole_texts_at_a_time(spark):
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    docs = spark.range(4000, numPartitions=1).selectExpr("id as doc_id", "repeat(' ', 100000) as text")

    def workers():
        return [p.pid for p in psutil.Process().children(recursive=True) if p.name().startswith("python")]

    def megabytes(pid, what):
        with open(f"/proc/{pid}/status") as status:
            return next(int(line.split()[1]) >> 10 for line in status if line.startswith(what))

    with_tokens(docs.limit(1), path).collect()
    before = {}
    for pid in workers():
        with open(f"/proc/{pid}/clear_refs", "w") as peak:
            peak.write("5")  # the highest use so far is forgotten
        before[pid] = megabytes(pid, "VmRSS")
    assert with_tokens(docs, path).selectExpr("sum(length(decoded))").first()[0] == 400_000_000
    assert max(megabytes(pid, "VmHWM") - before.get(pid, 100) for pid in workers()) < 150
