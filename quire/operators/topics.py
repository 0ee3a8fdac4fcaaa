"""Topics of articles, found from the words of their abstracts without labels."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizer, Normalizer
from pyspark.sql import DataFrame, SparkSession

from quire.session import check_output
from quire.sources.sinks import write_parquet

TOPICS = 12
VOCABULARY = 2 ** 18  # most common words that take part; the model holds a number per topic and word
STARTS = 3  # the best of so many attempts is kept, as one may begin with two topics in one place


class Topics(NamedTuple):
    """What was learned; gives later articles a topic without learning again."""

    model: PipelineModel

    def assign(self, texts: DataFrame) -> DataFrame:
        """``texts`` (with ``words``) and the number of each one's main ``topic``."""
        return self.model.transform(texts).select(*texts.columns, "topic")

    def typical_words(self, spark: SparkSession, most: int = 20) -> DataFrame:
        """``(topic, rank, word, weight)``: the words that weigh most in each topic."""
        words = self.model.stages[0].vocabulary
        rows = [(topic, rank, words[i], float(centre[i])) for topic, centre in enumerate(self.model.stages[-1].clusterCenters())
                for rank, i in enumerate(centre.argsort()[::-1][:most].tolist(), 1) if centre[i] > 0]
        return spark.createDataFrame(rows, "topic int, rank int, word string, weight double")


def learn_topics(texts: DataFrame, topics: int = TOPICS, vocabulary: int = VOCABULARY, seed: int = 7) -> Topics:
    """Group ``texts`` (with ``words``, an array) into at most ``topics`` topics.

    A word weighs its occurrences times the logarithm of all texts over those that have it, so words
    that all texts share say nothing. Texts are grouped by the angle between them (k-means), whatever
    their length. Texts without a single word between them are an error.
    """
    weigh = Pipeline(stages=[CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary, minDF=1.0),
                             IDF(inputCol="counts", outputCol="weights"),
                             Normalizer(inputCol="weights", outputCol="direction")]).fit(texts)
    vectors = weigh.transform(texts).select("direction").persist()
    try:
        found = [KMeans(k=topics, featuresCol="direction", predictionCol="topic", seed=seed + i).fit(vectors) for i in range(STARTS)]
    finally:
        vectors.unpersist()
    best = min(found, key=lambda model: model.summary.trainingCost)
    return Topics(PipelineModel([*weigh.stages, best]))


def load_topics(path: str) -> Topics:
    return Topics(PipelineModel.load(f"{path}/model"))


def article_topics_job(texts: DataFrame, out: str, topics: int = TOPICS, mode: str = "errorifexists") -> DataFrame:
    """Learn topics from ``texts`` (``path``, ``words``) and return ``(path, topic)``.

    Below ``out`` are written ``model``, for ``load_topics``, and ``words``, the most typical words of each topic.
    """
    check_output(texts.sparkSession, out, mode)
    learned = learn_topics(texts, topics)
    writer = learned.model.write()
    (writer.overwrite() if mode == "overwrite" else writer).save(f"{out}/model")
    write_parquet(learned.typical_words(texts.sparkSession), f"{out}/words", mode)
    return load_topics(out).assign(texts).select("path", "topic")
