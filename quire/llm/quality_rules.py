"""Quality rules: a table of thresholds compiled into one projection.

Each rule bounds one ratio of a document (length, symbols, stop words, lines). The whole table
becomes Spark expressions over the text, so documents are judged where they are read: no user
function, no join and no shuffle, and the work of a document depends on its own length alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.words import let, unused_name, word_array

SYMBOLS = "#*$%&|<>"
WINDOW = 3

# Frequent function words of English, German, French and Spanish. Prose of any language with spaces
# between its words repeats short ones, which count as much where they are not in capitals.
SHORT_WORD = r"\A[\p{Ll}\p{Lo}]{1,3}\z"
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was what with "
    "als auch auf das dem den der des die ein eine für im in ist mit nicht sich und von zu "
    "au aux avec ce dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "al como con de del el en es esta la las lo los no para por que se su un una y").split()


@dataclass(frozen=True)
class Rule:
    """A document fails when ``measure`` lies outside ``[least, most]``."""

    measure: str
    least: float | None = None
    most: float | None = None


# Measures are ratios, so that short and long documents are held to the same standard.
DEFAULT_RULES = (
    Rule("chars_per_word", least=2.0, most=20.0),
    Rule("symbols_per_word", most=0.10),
    Rule("stop_word_share", least=0.02),
    Rule("dup_line_share", most=0.30),
)


def _counts(text: Column) -> dict[str, Column]:
    """Whole-text counts that need no word array."""
    tight = F.translate(text, " \t\n\x0b\f\r", "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0)
    return {
        "word_chars": F.length(tight).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint"),
        "_lines": let(lines, lambda found: F.struct(
            F.size(found).cast("bigint").alias("n"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("bigint").alias("dup"))),
    }


def _covered(positions: Column) -> Column:
    """How many words the windows that start at the sorted ``positions`` cover together."""
    return F.aggregate(
        positions, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n")),
        lambda state, p: F.struct(
            p.alias("last"), (state["n"] + F.least(F.lit(WINDOW), p - state["last"])).alias("n")),
        lambda state: state["n"])


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    The windows' hashes are sorted with their positions, so equal windows become neighbours; the
    cost grows as n log n with the text.
    """
    def starts(w: Column) -> Column:
        hashed = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (WINDOW - 1), F.lit(1))),
            lambda i: F.struct(F.xxhash64(F.get(w, i - 1), F.get(w, i), F.get(w, i + 1)).alias("h"), i.alias("i")))
        return let(F.sort_array(hashed), lambda s: F.filter(s, lambda x, k: (
            x["h"] == F.get(s, k + 1)["h"]) | (x["h"] == F.get(s, k - 1)["h"])))["i"]

    return F.when(F.size(words) > WINDOW, _covered(F.sort_array(starts(words)))).otherwise(F.lit(0).cast("bigint"))


def measure_documents(documents: DataFrame, name: str) -> DataFrame:
    """All columns of ``documents`` plus the struct ``name`` of counts. A null text counts as empty.

    The struct comes out of a one-row generator: Spark then computes it once, where it would copy
    a plain column into every expression that reads one of its fields.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    per_word = let(word_array(text), lambda w: F.struct(
        F.size(w).cast("bigint").alias("n_words"), repeated_words(w).alias("n_repeat_words"),
        F.greatest(F.size(F.filter(w, lambda x: x.isin(STOP_WORDS))), let(
            F.filter(w, lambda x: (F.length(x) <= 3) & x.rlike(SHORT_WORD)),
            lambda short: F.size(short) - F.size(F.array_distinct(short)))).cast("bigint").alias("n_stop_words")))
    counts = _counts(text)
    return (documents
            .select("*", F.explode(F.array(F.struct(
                per_word.alias("w"), *(c.alias(k) for k, c in counts.items())))).alias(name)))


def _verdict(rules: tuple[Rule, ...], name: str) -> tuple[Column, Column]:
    r, w = F.col(name), F.col(name)["w"]
    n = F.greatest(w["n_words"], F.lit(1))
    measures = {
        "chars_per_word": r["word_chars"] / n,
        "symbols_per_word": r["n_symbols"] / n,
        "stop_word_share": w["n_stop_words"] / n,
        "dup_line_share": r["_lines"]["dup"] / F.greatest(r["_lines"]["n"], F.lit(1)),
    }
    base_failed = (w["n_words"] < 50) | (100 * w["n_repeat_words"] > 50 * w["n_words"])
    passed = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        if rule.least is not None:
            passed = passed & (value >= rule.least)
        if rule.most is not None:
            passed = passed & (value <= rule.most)
    return base_failed, ~base_failed & passed


def judge_documents(documents: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """One row per document with its counts and the verdict ``kept``.

    Every document shorter than 50 words, or with over half of its words in repeated windows of
    three words, fails (``base_failed``); the others are held to ``rules``. Null and empty texts
    have no words and fail. Repeated rows are judged alike, other columns are ignored, and an
    empty table gives an empty result.
    """
    base_failed, kept = _verdict(rules, "counts")
    r = F.col("counts")
    return measure_documents(documents.select("doc_id", "text"), "counts").select(
        "doc_id", r["w"]["n_words"].alias("n_words"), r["word_chars"].alias("word_chars"),
        r["n_symbols"].alias("n_symbols"), r["_lines"]["dup"].alias("n_dup_lines"),
        r["w"]["n_repeat_words"].alias("n_repeat_words"), base_failed.alias("base_failed"), kept.alias("kept"))


def keep_good_documents(documents: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """The documents that pass the rules, with their own columns unchanged; see ``judge_documents`` for odd rows."""
    name = unused_name(documents, "counts")
    return measure_documents(documents, name).filter(_verdict(rules, name)[1]).drop(name)
