"""Toxicity by a weighted finite-state grammar of clauses.

A word list turns the words of a clause into symbols (insult, hint, threat, target, negation, reported
speech). Small transducers then rewrite that stream: an insult aimed at somebody, a denied one and a
quoted one become symbols of their own. Composed into one machine they read a clause once. A
document's score weighs the patterns its clauses end up with, so a denied or quoted insult counts
for less than one aimed at the reader, and ordinary words count for nothing.

The insults of a corpus are learned from its labels, as words and word stems that mark toxic
documents and hardly any others. A stem that ordinary texts also use now and then, but toxic ones
again and again, is a hint: several such words close together speak for toxicity, unless they are
denied or quoted. The weights of the patterns are learned from the same labels.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.labels import held_out, labelled_sample
from quire.session import stored

SAMPLE_ROWS = 6_000
FOLDS, HELD_OUT = 3, 1
TOXIC = 0.7

# Words known without labels, in lower case.
INSULTS = ("idiot", "moron", "imbecile", "stupid", "scum", "loser", "worthless", "pathetic", "disgusting")
THREATS = ("kill", "hurt", "destroy", "shoot", "stab", "strangle", "beat", "burn")
TARGETS = ("you", "your", "you're", "yourself", "u", "they", "them", "he", "she", "du", "ihr", "dich", "tu", "vous", "usted")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "wasn't", "don't", "nicht", "kein", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "called", "calls", "wrote", "quoted", "reported", "claimed", "alleged")

SYMBOLS = ("insult", "threat", "hint", "target", "negation", "report", "aimed insult", "aimed threat", "aimed hint",
           "denied", "denied hint", "quoted", "quoted hint")
# What a pattern adds to the log odds before any label is seen.
PRIOR = {"insult": 3.0, "aimed insult": 4.0, "hint": 0.3, "aimed hint": 0.4, "denied hint": 0.0, "quoted hint": 0.1,
         "hint rate": 1.0, "threat": 0.5, "aimed threat": 3.5, "denied": 0.3, "quoted": 0.8}

WORD = r"[^\W\d_]+(?:'[^\W\d_]+)?"
CLAUSE_END = re.compile(r"[.!?;:\n]")

# A stem is the beginning of a word, of three letters up to so many. Whole words may have any length.
LONGEST_STEM = 8
LEAST_DOCUMENTS = 3
PURITY, HINT_PURITY = 0.95, 0.75
# Larger sets of marks are joined by a shuffle.
BROADCAST_BYTES = 64 << 20


def scope(trigger: str, changes: dict[str, str]) -> dict[tuple[int, str], tuple[int, str]]:
    """A transducer that rewrites symbols by ``changes`` once ``trigger`` has been read in the clause."""
    arcs = {(state, symbol): (state, symbol) for state in (0, 1) for symbol in SYMBOLS}
    arcs |= {(1, old): (1, new) for old, new in changes.items()}
    return arcs | {(0, trigger): (1, trigger)}


def compose(first: dict, second: dict) -> dict:
    """The transducer that feeds what ``first`` writes to ``second``. States become pairs."""
    states = [sorted({state for state, _ in machine}, key=str) for machine in (first, second)]
    arcs = {}
    for (a, b), symbol in product(product(*states), SYMBOLS):
        next_a, between = first[a, symbol]
        next_b, out = second[b, between]
        arcs[(a, b), symbol] = ((next_a, next_b), out)
    return arcs


GRAMMAR = compose(compose(
    scope("target", {k: f"aimed {k}" for k in ("insult", "threat", "hint")}),
    scope("negation", {k: "denied" for k in ("insult", "threat", "aimed insult", "aimed threat")}
          | {k: "denied hint" for k in ("hint", "aimed hint")})),
    scope("report", {k: "quoted" for k in ("insult", "threat", "aimed insult", "aimed threat", "denied")}
          | {k: "quoted hint" for k in ("hint", "aimed hint", "denied hint")}))
START = ((0, 0), 0)


def clause_patterns(symbols: list[str]) -> list[str]:
    """What the composed grammar writes for the symbols of one clause."""
    state, out = START, []
    for symbol in symbols:
        state, written = GRAMMAR[state, symbol]
        out.append(written)
    return out


@dataclass(frozen=True)
class Grammar:
    """Insults as whole words and as stems, stems that hint at one, and the weight of every pattern."""

    words: tuple[str, ...]
    stems: tuple[str, ...] = ()
    hints: tuple[str, ...] = ()
    weights: tuple[float, ...] = tuple(PRIOR.values())
    base: float = -3.0

    def reader(self):
        """A function from a text to how much it has of each pattern of ``PRIOR``: the logarithm of its count.

        Different words that hint at an insult count once each for a pattern; from two on that are
        neither denied nor quoted, also per 100 words.
        """
        stems = "|".join(map(re.escape, sorted(self.stems + self.hints, key=len, reverse=True)))
        words = "|".join(map(re.escape, sorted({*self.words, *THREATS}, key=len, reverse=True)))
        marked = re.compile(rf"\b(?:(?:{words})\b" + (rf"|(?:{stems})" if stems else "") + ")")
        symbol = {w: s for s, group in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
                                        ("threat", THREATS), ("insult", self.words)) for w in group}
        places = {p: k for k, p in enumerate(PRIOR)}
        word = re.compile(WORD)

        def read(text: str) -> list[float]:
            text, counts, done = text.lower(), [0.0] * len(places), 0
            hints = {p: set() for p in places if p.endswith("hint")}
            while found := marked.search(text, done):  # only clauses that hold an insult or a threat matter
                begin = max(done, *(text.rfind(c, done, found.start()) + 1 for c in ".!?;:\n"))
                end = CLAUSE_END.search(text, found.end())
                done = end.end() if end else len(text)
                words = word.findall(text, begin, done)
                clause = []
                for w in words:
                    insult = w.startswith(self.stems)
                    if w.startswith(self.hints) and not insult:  # also one that the word lists name
                        clause.append((w, "hint"))
                    if known := symbol.get(w) or ("insult" if insult else None):
                        clause.append((w, known))
                for (w, _), pattern in zip(clause, clause_patterns([s for _, s in clause])):
                    if pattern in hints:
                        hints[pattern].add(w)
                    elif pattern in places:
                        counts[places[pattern]] += 1
            for pattern, found in hints.items():
                counts[places[pattern]] = len(found)
            meant = len(hints["hint"] | hints["aimed hint"])
            if meant > 1:
                counts[places["hint rate"]] = 100 * meant / len(text.split())
            return [log2(1 + c) for c in counts]  # ten insults weigh more than one, but not ten times as much

        return read


def _marks(text: Column) -> Column:
    """Every word (ending in a space) and every stem of the words of a text, in lower case, with repeats."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1)
    return F.flatten(F.transform(words, lambda w: F.concat(
        F.array(F.concat(w, F.lit(" "))),
        F.when(F.length(w) > 3, F.transform(F.sequence(F.lit(3), F.least(F.length(w) - 1, F.lit(LONGEST_STEM))),
                                            lambda k: F.substring(w, F.lit(1), k))).otherwise(F.array()))))


def _broadcast_if_small(marks: DataFrame) -> DataFrame:
    size = marks.agg(F.sum(F.octet_length("mark") + F.lit(64))).first()[0] or 0
    return F.broadcast(marks) if size <= BROADCAST_BYTES else marks


def _longest_of_equals(marks: set[str], holds: dict[str, frozenset]) -> set[str]:
    """Of stems that begin each other: the longest of those in the same documents, then the shortest."""
    marks = {m for m in marks if not any(s != m and s.startswith(m) and holds[s] == holds[m] for s in marks)}
    return {m for m in marks if not any(s != m and m.startswith(s) for s in marks)}


def learn_insults(sample: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...], tuple[str, ...]]:
    """Words, stems and hints that mark the toxic documents of a labelled sample.

    A word or stem counts if nearly all documents that hold it are toxic; a hint, if most documents
    that hold it twice are. Either is kept when chance does not explain that, or when it explains
    toxic documents that no other mark explains.
    """
    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not totals.toxic or totals.toxic == totals.n:
        return (), (), ()
    marks = sample.select("doc_id", "label", F.explode(_marks(F.col("text"))).alias("mark"))
    in_toxic = stored(marks.filter("label = 1").groupBy("doc_id", "mark").count(), "marks")
    candidates = stored(in_toxic.groupBy("mark").agg(F.count(F.lit(1)).alias("toxic"), F.count_if(F.col("count") > 1).alias("toxic2"))
                        .filter(F.col("toxic") >= LEAST_DOCUMENTS), "candidates")
    others = (marks.filter("label = 0").join(_broadcast_if_small(candidates.select("mark")), "mark").groupBy("doc_id", "mark").count()
              .groupBy("mark").agg(F.count(F.lit(1)).alias("other"), F.count_if(F.col("count") > 1).alias("other2")))
    sure = F.col("toxic") >= PURITY * (F.col("toxic") + F.col("other"))
    hint = (~F.col("mark").endswith(" ") & (F.col("toxic2") >= LEAST_DOCUMENTS)
            & (F.col("toxic2") >= HINT_PURITY * (F.col("toxic2") + F.col("other2"))))
    found = stored(candidates.join(others, "mark", "left").fillna(0, ["other", "other2"])
                   .select("*", sure.alias("sure")).filter(sure | hint), "found")
    rows = in_toxic.join(_broadcast_if_small(found), "mark").filter("sure or count > 1").groupBy(
        "mark", "sure", "toxic", "other", "toxic2", "other2").agg(F.collect_set("doc_id").alias("docs")).collect()
    holds = {r.mark: frozenset(r.docs) for r in rows}
    share = totals.toxic / totals.n

    def beyond_chance(hits: int, misses: int) -> bool:
        """Too toxic for chance, even for the best of a million marks."""
        part = (hits + 0.0) / (hits + misses)
        surprise = part * np.log(part / share) + (np.log((1 - part) / (1 - share)) * (1 - part) if misses else 0)
        return part > share and (hits + misses) * surprise > np.log(1e8)

    chosen = {r.mark for r in rows if beyond_chance(*((r.toxic, r.other) if r.sure else (r.toxic2, r.other2)))}
    open_docs = set().union(*holds.values()) - set().union(*(holds[m] for m in chosen))
    sure_marks = {r.mark for r in rows if r.sure}
    while holds:
        best = max(holds, key=lambda m: (len(holds[m] & open_docs), m in sure_marks, len(m), m))
        if len(holds[best] & open_docs) < LEAST_DOCUMENTS:
            break
        chosen.add(best)
        open_docs -= holds[best]
    # a stem that one sure word mostly accounts for hints at nothing else
    sure_words = [m for m in chosen & sure_marks if m.endswith(" ")]
    hints = _longest_of_equals({m for m in chosen - sure_marks if not any(
        w.startswith(m) and len(holds[m] - holds[w]) <= 0.2 * len(holds[m]) for w in sure_words)}, holds)
    # longer forms of a hint are pure by accident
    sure_marks = {m for m in chosen & sure_marks if not m.startswith(tuple(hints))}
    whole = {m for m in sure_marks if m.endswith(" ")}
    stems = _longest_of_equals(sure_marks - whole, holds)
    # a stem that only ever stands for one word is that word
    stems = {m for m in stems if not any(w.startswith(m) and holds[w] == holds[m] for w in whole)}
    words = {w.strip() for w in whole if not w.startswith(tuple(stems))}
    return tuple(sorted(words)), tuple(sorted(stems)), tuple(sorted(hints))


def _fit_weights(x: np.ndarray, y: np.ndarray, ridge: float = 0.5) -> tuple[float, ...]:
    """Logistic regression, drawn towards the prior weights; the last number is the base."""
    prior = np.r_[list(PRIOR.values()), -3.0]
    x, w = np.column_stack([x, np.ones(len(x))]), prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (y - p) - ridge * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
        w += np.clip(step, -1, 1)
    return tuple(w.tolist())


def _counts(grammar: Grammar, texts: pa.Array) -> np.ndarray:
    read = grammar.reader()
    return np.array([read(t.as_py() or "") for t in texts], float).reshape(-1, len(PRIOR))


def fit_grammar(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn from at most ``rows`` labelled documents outside the held-out part.

    Without labels the built-in insults and weights remain.
    """
    sample = stored(labelled_sample(documents, labels, "toxic", FOLDS, HELD_OUT, rows), "labelled")
    words, stems, hints = learn_insults(sample)
    grammar = Grammar(tuple(sorted({*INSULTS, *words})), stems, hints)

    @F.arrow_udf("array<double>")
    def counts(texts: pa.Array) -> pa.Array:
        found = _counts(grammar, texts)
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    found = (sample.select("label", counts("text").alias("x"), F.xxhash64("doc_id").alias("h"))
             .orderBy("h", "x").limit(rows).collect())
    if not found:
        return grammar
    *weights, base = _fit_weights(np.array([r.x for r in found]), np.array([float(r.label) for r in found]))
    return Grammar(grammar.words, stems, hints, tuple(weights), base)


def toxicity_score(text: Column, grammar: Grammar) -> Column:
    """Probability that a text is toxic. Null and empty texts have no clause and get the lowest score."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-(_counts(grammar, texts) @ np.array(grammar.weights) + grammar.base))))

    return score(text)


def score_documents(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row.

    Repeated rows get equal scores; rows without an id are not held out; other columns are ignored.
    """
    return documents.select("doc_id", held_out(FOLDS, HELD_OUT).alias("held_out"),
                            F.explode(F.array(toxicity_score(F.col("text"), grammar))).alias("score")).select(
        "*", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
