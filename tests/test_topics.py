"""Topics of made-up texts whose subjects are known, and of later texts."""

import os
import random
from collections import Counter

import pytest
from quire.operators.topics import article_topics_job, load_topics
from quire.sources.tables import read_table

SUBJECTS, COMMON = 4, ["the", "of", "and", "in"]


def made_up(spark, count, seed):
    draw = random.Random(seed)
    rows = [(f"{i % SUBJECTS}/{i}", [draw.choice(COMMON) if draw.random() < 0.5 else f"w{i % SUBJECTS}-{int(draw.random() ** 2 * 30)}"
                                     for _ in range(40)]) for i in range(count)]
    return spark.createDataFrame(rows, "path string, words array<string>")


def test_topics_follow_subjects_also_for_later_texts(spark, scratch):
    out = os.path.join(scratch, "topics")
    rows = article_topics_job(made_up(spark, 200, 1), out, topics=6).collect()
    assert len(rows) == 200 and len({r.topic for r in rows}) <= 6
    subjects = {}
    for r in rows:
        subjects.setdefault(r.topic, Counter())[r.path[0]] += 1
    assert sum(max(c.values()) for c in subjects.values()) >= 190
    later = load_topics(out).assign(made_up(spark, 80, 2)).collect()
    assert sum(r.path[0] == subjects[r.topic].most_common(1)[0][0] for r in later) >= 76
    for r in spark.read.parquet(f"{out}/words").filter("rank <= 3").collect():
        assert r.word.startswith(f"w{subjects[r.topic].most_common(1)[0][0]}-")
    with pytest.raises(FileExistsError):
        article_topics_job(made_up(spark, 20, 1), out)
