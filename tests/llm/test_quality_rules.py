"""The quality rules against a plain count of each text. All texts are made up for the tests."""

import random
import re
from collections import Counter

from quire.llm.quality_rules import Rule, judge_documents, keep_good_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string"


def counted(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def random_text(rng):
    return "".join(rng.choice(["a", "b", "ä", "#", "|", " ", " ", "\n", "\t", " ", "\x0b", "a b c ", "𝄞"])
                   for _ in range(rng.randrange(400)))


def test_counts_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a a a", "a a a a", "a b c a b c", "x\nx\nx", "\n\n", "w " * 3000]
    texts += [random_text(rng) for _ in range(120)]
    rows = judge_documents(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = counted(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.base_failed and row.kept)


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join(rng.choice(["the", "of", "and", "house", "river", "walked", "towards", "evening", "window",
                                "letter", "quiet", "table"]) + str(i % 7) * (i % 5 == 0) for i in range(n))


def test_prose_stays_and_junk_goes(spark):
    rows = [(1, prose(1)), (2, " ".join(w + "###" for w in prose(2).split())), (3, prose(3).upper()),
            (4, "same line of words here\n" * 30), (5, None), (5, prose(1))]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, counts string, n_words int")
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5]


OTHER_LANGUAGES = {
    "Russian": "Утром мы вышли из дома и пошли к реке, потому что дождь уже не шёл. На мосту стоял старик и смотрел на воду. Он сказал, "
               "что вода поднялась ещё ночью, но в деревне никто не спал и все были на улице. Мы помогли ему и его сыну убрать лодку, "
               "а потом вернулись домой и пили чай на кухне, пока за окном не стало темно.",
    "Polish": "Rano wyszliśmy z domu i poszliśmy nad rzekę, bo deszcz już nie padał. Na moście stał stary człowiek i patrzył na wodę. "
              "Powiedział, że woda podniosła się w nocy, ale we wsi nikt nie spał i wszyscy byli na ulicy. Pomogliśmy mu schować łódź, "
              "a potem wróciliśmy do domu i piliśmy herbatę w kuchni, aż na dworze zrobiło się ciemno i cicho.",
    "Swedish": "På morgonen gick vi ut och ner till ån, för det hade slutat att regna. På bron stod en gammal man och såg på vattnet. "
               "Han sade att det hade stigit under natten, men att ingen i byn hade sovit och att alla var ute på vägen. Vi hjälpte honom "
               "att dra upp båten, och sedan gick vi hem och drack te i köket tills det var mörkt.",
    "Turkish": "Sabah evden çıktık ve nehre doğru yürüdük, çünkü yağmur artık yağmıyordu. Köprüde yaşlı bir adam duruyor ve suya bakıyordu. "
               "Bize suyun gece yükseldiğini, ama köyde hiç kimsenin uyumadığını ve herkesin bu yüzden sokakta olduğunu söyledi. Ona bir ip "
               "ve bir lamba verdik, sonra eve döndük ve mutfakta çay içtik. Dışarısı çok sessiz ve çok karanlıktı.",
    "Welsh": "Yn y bore aethom allan o'r tŷ ac i lawr at yr afon, am fod y glaw wedi peidio. Ar y bont yr oedd hen ddyn yn edrych ar y dŵr. "
             "Dywedodd fod y dŵr wedi codi yn y nos, ond nad oedd neb yn y pentref yn cysgu. Yna aethom yn ôl i'r tŷ ac yfed te yn y gegin.",
    "Finnish": "Aamulla me lähdimme ulos ja kävelimme joelle, koska sade oli jo ohi. Sillalla seisoi vanha mies ja hän katsoi vettä. Hän sanoi, "
               "että vesi oli noussut yöllä, mutta kylässä ei kukaan ollut nukkunut ja kaikki olivat nyt ulkona. Me autoimme häntä ja hänen "
               "poikaansa, ja sitten me menimme kotiin ja joimme teetä. Ulkona oli jo pimeä ja me olimme niin väsyneitä, että se oli hyvä.",
}


def test_prose_of_other_languages_stays_and_lists_of_their_words_go(spark):
    rows = [(i, text) for i, text in enumerate(OTHER_LANGUAGES.values())]
    rows += [(100 + i, " ".join(sorted({w for w in text.split() if len(w) > 3}) + [f"{w}{k}" for k in range(2) for w in text.split() if len(w) > 3]))
             for i, text in rows]
    assert {r.doc_id for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect() if r.kept} == set(range(6))


def test_own_rules_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, prose(1))], SCHEMA)
    assert not judge_documents(docs, (Rule("chars_per_word", least=50.0),)).first().kept
    assert judge_documents(docs.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = judge_documents(spark.createDataFrame([(1, "a")], SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Join" not in plan
