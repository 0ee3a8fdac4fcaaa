"""Quality and toxicity on held-out documents. All documents, insults included, are made up for the tests."""

import random

import numpy as np
import pytest

from quire.llm import quality_classifier, toxicity
from quire.llm.quality_classifier import FEATURES, fit_quality, fit_trees, text_statistics
from quire.llm.toxicity import Grammar, clause_patterns, fit_grammar

DOC, LABEL = "doc_id bigint, text string", "doc_id bigint, quality int, toxic int"


def prose(rng, n):
    words = ["".join(rng.choice(["ka", "ro", "mi", "te", "lu", "so"]) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return " ".join(w + "." * (k % 9 == 8) for k, w in enumerate(words))


def corpus(n=900):
    """Junk comes as symbols, capitals or repetition; toxic texts hold the made-up stem 'zugri' or 'blarf'."""
    rng, docs, labels = random.Random(8), [], []
    for i in range(n):
        text, bad, toxic = prose(rng, rng.randint(5, 150)), i % 4 == 0, i % 5 == 0
        if bad:
            text = [lambda t: t.replace(" ", "### "), str.upper, lambda t: (t[:9] + " ") * 20][i // 4 % 3](text)
        if toxic:
            words = text.split(" ")
            for _ in range(2):
                words.insert(rng.randrange(len(words)), rng.choice(["Blarf", "zugri" + rng.choice(["ka", "ro", "mi", "te"])]))
            text = " ".join(words)
        docs.append((i, text))
        labels.append((i, int(not bad), int(toxic)))
    return docs, labels


@pytest.fixture(scope="module")
def tables(spark):
    docs, labels = corpus()
    return spark.createDataFrame(docs, DOC), spark.createDataFrame(labels + [(None, 1, 1), (3, None, None)], LABEL), labels


def accuracy(rows, labels, column):
    truth = {r[0]: r[column] for r in labels}
    held = [r for r in rows if r.held_out]
    assert 0.15 * len(rows) < len(held) < 0.45 * len(rows)
    return sum(r.predicted == truth[r.doc_id] for r in held) / len(held)


def test_quality_on_held_out_documents(tables):
    docs, labels, truth = tables
    model = fit_quality(docs, labels)
    rows = quality_classifier.score_documents(docs, model).collect()
    assert accuracy(rows, truth, 1) > 0.95
    kept = quality_classifier.keep_good_documents(docs.selectExpr("*", "1 as score"), model)
    assert kept.columns == ["doc_id", "text", "score"] and kept.count() == sum(r.predicted for r in rows)


def test_toxicity_on_held_out_documents(tables):
    docs, labels, truth = tables
    grammar = fit_grammar(docs, labels)
    assert "blarf" in grammar.words and any("zugri".startswith(s[:5]) for s in grammar.stems)
    assert accuracy(toxicity.score_documents(docs, grammar).collect(), truth, 2) > 0.97


def test_odd_rows_and_missing_labels(spark, tables):
    docs = spark.createDataFrame([(None, "a b"), (1, None), (1, ""), (2, "x" * 100_000)], DOC)
    none = tables[1].limit(0)
    for module, model in ((quality_classifier, fit_quality(docs, none)), (toxicity, fit_grammar(docs, none))):
        rows = module.score_documents(docs.selectExpr("*", "1 as label", "2 as score"), model).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
        assert module.score_documents(docs.limit(0), model).count() == 0


def test_statistics_count_characters_and_words():
    import pyarrow as pa

    rows = text_statistics(pa.array(["Ab ab ab!\n#é", None, "", " ", "12"]))
    found = dict(zip(FEATURES, rows[0]))
    assert found["log_words"] == pytest.approx(np.log1p(4)) and found["chars_per_word"] == 9 / 4
    assert found["distinct_share"] == 1.0 and found["symbols_per_word"] == 0.25 and found["bangs_per_word"] == 0.25
    assert not rows[1:4].any() and rows[4][FEATURES.index("digit_share")] == 1
    again = text_statistics(pa.array(["12"] * 3 + ["ab ab cd cd cd"]))
    assert (again[0] == rows[4]).all() and again[3][FEATURES.index("distinct_share")] == 2 / 5
    assert again[3][FEATURES.index("repeat_share")] == 3 / 5


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    x = rng.random((2000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_trees(x[:1500], y[:1500])
    assert ((model.score(x[1500:]) > 0.5) == y[1500:]).mean() > 0.95
    assert fit_trees(x[:0], y[:0]).score(x[:2]).tolist() == [0.5, 0.5]


def test_the_grammar_tells_aimed_denied_and_quoted_insults():
    assert clause_patterns(["insult"]) == ["insult"]
    assert clause_patterns(["target", "insult"])[-1] == "aimed insult"
    assert clause_patterns(["target", "negation", "insult"])[-1] == "denied"
    assert clause_patterns(["report", "target", "insult"])[-1] == "quoted"
    assert clause_patterns(["threat", "target"]) == ["threat", "target"]
    read = Grammar(("idiot",), ("zug",)).reader()
    assert sum(read("You idiot! The dog is not an idiot. They said: nothing, idiots")) == 2
    assert sum(read("zugzwang. azug")) == 1 and sum(read("")) == 0


def test_denied_and_quoted_hints_weigh_less_than_aimed_ones():
    grammar = Grammar((), (), ("blar", "zug"))
    read = grammar.reader()
    aimed, plain, denied, quoted = (np.dot(read(t), grammar.weights) for t in (
        "you blarka zugmi", "so blarka zugmi", "you never blarka zugmi", "he said you blarka zugmi"))
    assert aimed > plain > quoted > denied


def test_a_rare_insult_is_learned_among_many_common_words(spark):
    rng = random.Random(3)
    common = " ".join("".join(rng.choices("aeioulnrst", k=10)) for _ in range(15_000))
    rows = [(i, common, i % 2) for i in range(8)] + [(10 + i, "blarf", 1) for i in range(3)]
    words, _, _ = toxicity.learn_insults(spark.createDataFrame(rows, "doc_id bigint, text string, label int").repartition(4))
    assert "blarf" in words
