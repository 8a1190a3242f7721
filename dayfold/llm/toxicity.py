"""Toxicity scores from a weighted finite-state grammar over clauses.

Small machines for direct address, threats, negation and reported speech are
composed into one. It reads each clause word by word and weighs every insult
or threat by the state it meets it in, so "you idiot" counts more than "he was
never called an idiot". A threat counts by itself once it is aimed at someone.
Insults are a general list, whose weights the labels raise or lower, together
with words and word beginnings that labelled toxic texts use far more often than
others. A logistic model turns the clause scores of a text into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayfold.llm.labels import held_out, training_texts
from dayfold.llm.quality import add_scores
from dayfold.llm.shingles import shingle_sets

ACCEPTED_SCORE = 0.3
# Labelled texts read to learn words and weights.
MOST_LABELLED = 40_000
# A learnt term appears in this many different toxic texts, and its share of their
# words is exp(LEAST_WEIGHT) times its share of other texts' words. The labelled
# texts bound the number of terms.
LEAST_TEXTS = 3
LEAST_WEIGHT = 1.8
# Standard deviations by which a term's count may be luck.
CHANCE = 0.7
# Further uses of a term in one text add nothing to its evidence: a long rant is
# one author's opinion. The text itself is scored with all of them.
MOST_PER_TEXT = 5
PREFIXES = range(3, 9)
# What is known about words seen before is kept up to this many, then dropped: their
# weights while texts are scored, and their terms while terms are counted, about 30 MB each.
REMEMBERED_WEIGHTS = 200_000
REMEMBERED_TERMS = 50_000

INSULTS = tuple("""
    arse arsehole asshole bastard bitch cretin cunt dickhead dimwit dipshit douchebag dumbass dumb fool halfwit idiot idiots
    imbecile jackass jerk loser moron morons motherfucker nitwit prick scumbag slut stupid twat wanker whore
    arschloch blödmann bastard depp dummkopf drecksau hurensohn idioten missgeburt miststück schlampe spast trottel vollidiot wichser
    abruti abrutie batard bâtard connard connasse crétin débile enculé imbécile ordure salaud salope
    cabrón cabron estúpido estúpida gilipollas hijoputa idiota imbécil maricón pendejo puta zorra
""".split())
# Weight of a listed insult that no label speaks about; the list counts like one such use.
LISTED_WEIGHT = 3.0
MOST_WEIGHT = 5.0
# Weight of a threat aimed at someone.
THREAT_WEIGHT = 3.0
WORD_CLASSES = {
    "threat": """kill killing murder murdering hurt hurting destroy destroying beat beating stab stabbing strangle strangling
        shoot shooting choke choking punch punching smash smashing slaughter slaughtering
        töten umbringen erschießen verprügeln erwürgen tuer frapper étrangler matar golpear""",
    # Forms that follow "you will be".
    "harmed": """killed murdered destroyed beaten stabbed strangled shot choked punched smashed slaughtered
        getötet umgebracht erschossen verprügelt erwürgt""",
    "passive": "be wirst werdet",
    # Words that may stand between a threat and whom it is aimed at, or between that person and "be".
    "between": "all of every one each single both out the hell shit crap will shall must should gonna going to soon",
    "aimed_threat": "matarte golpearte matarlos mataros",
    "target": "you du ihr tu toi vous tú usted ustedes",
    # Forms that also stand before the verb they are the object of.
    "object": "dich euch te",
    "owner": "your dein deine ton ta tes",
    "negation": "not no never isn't aren't don't doesn't didn't won't can't cannot wouldn't nicht kein keine nie ne pas jamais nunca jamás",
    "report": "said says wrote called quoted claimed sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
_CLASS = {word: kind for kind, words in WORD_CLASSES.items() for word in words.split()}
_THREATS = frozenset(word for word, kind in _CLASS.items() if kind in ("threat", "harmed", "aimed_threat"))
_CLAUSE = re.compile(r"[.!?;:,\n]+")
_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


@dataclass(frozen=True)
class Machine:
    """States changed by word classes, how much each state multiplies a weight, and the weights of moves themselves."""

    moves: dict[tuple[str, str], str]
    gains: dict[str, float]
    weights: dict[tuple[str, str], float] = field(default_factory=dict)
    start: str = "plain"


MACHINES = (
    Machine({("plain", kind): "addressed" for kind in ("target", "object", "owner", "aimed_threat")}, {"plain": 1.0, "addressed": 1.5}),
    # "kill you", "dich töten", "you will be killed": a threat right beside whom it is aimed at.
    Machine({(state, "threat"): "threatening" for state in ("plain", "threatening", "named", "threatened")}
            | {(state, "target"): "named" for state in ("plain", "named", "awaiting", "threatened")}
            | {(state, "object"): "aiming" for state in ("plain", "named", "threatened")}
            | {(state, "aimed_threat"): "threatened" for state in ("plain", "aiming", "threatening", "named")}
            | {("threatening", kind): "plain" for kind in ("other", "owner", "report", "passive", "harmed")}
            | {("named", kind): "plain" for kind in ("other", "owner", "report", "harmed")}
            | {("awaiting", kind): "plain" for kind in ("other", "owner", "report", "between", "threat")}
            | {("threatening", "target"): "threatened", ("threatening", "object"): "threatened", ("aiming", "threat"): "threatened",
               ("named", "passive"): "awaiting", ("awaiting", "harmed"): "threatened"},
            {"plain": 1.0, "aiming": 1.0, "named": 1.0, "awaiting": 1.0, "threatening": 1.0, "threatened": 1.5},
            dict.fromkeys([("threatening", "target"), ("threatening", "object"), ("aiming", "threat"), ("awaiting", "harmed"),
                           *((state, "aimed_threat") for state in ("plain", "aiming", "threatening", "named", "threatened"))],
                          THREAT_WEIGHT)),
    # A negation reaches the next three words.
    Machine({(state, "negation"): "negated" for state in ("plain", "negated", "fading", "faded")}
            | {(state, kind): after for kind in ("other", "between", "passive")
               for state, after in (("negated", "fading"), ("fading", "faded"), ("faded", "plain"))},
            {"plain": 1.0, "negated": 0.3, "fading": 0.3, "faded": 0.3}),
    Machine({("plain", "report"): "reported"}, {"plain": 1.0, "reported": 0.4}),
)


def compose(machines: tuple[Machine, ...]) -> tuple[dict, dict, dict]:
    """One machine that runs all of them side by side: its moves, the product of their gains and the sum of move weights."""
    states = list(product(*(m.gains for m in machines)))
    kinds = ("other", *WORD_CLASSES)
    moves = {(state, kind): tuple(m.moves.get((s, kind), s) for m, s in zip(machines, state, strict=True))
             for state in states for kind in kinds}
    gains = {state: float(np.prod([m.gains[s] for m, s in zip(machines, state, strict=True)])) for state in states}
    weights = {(state, kind): sum(m.weights.get((s, kind), 0.0) for m, s in zip(machines, state, strict=True))
               for state, kind in moves}
    return moves, gains, weights


_MOVES, _GAINS, _WEIGHTS = compose(MACHINES)
_START = tuple(m.start for m in MACHINES)


def word_scores(words: list[str], weights: list[float]) -> list[float]:
    """Score of each word of a clause, given its weight as an insult."""
    state, scores = _START, []
    for word, weight in zip(words, weights, strict=True):
        move = state, _CLASS.get(word, "other")
        state = _MOVES[move]
        scores.append((weight + _WEIGHTS[move]) * _GAINS[state])
    return scores


def clause_score(words: list[str], weights: list[float]) -> float:
    """Score of one clause, given each word's weight as an insult."""
    return sum(word_scores(words, weights))


@dataclass
class ToxicityModel:
    """Insult weights of words and word beginnings ("abc*"), and the logistic weights of a text's scores."""

    terms: dict[str, float]
    weights: np.ndarray | None = None
    known: dict[str, float] = field(default_factory=dict)

    def weight(self, word: str) -> float:
        found = max(self.terms.get(word, 0.0), *(self.terms.get(word[:n] + "*", 0.0) for n in PREFIXES))
        if len(self.known) > REMEMBERED_WEIGHTS:
            self.known.clear()
        self.known[word] = found
        return found

    def features(self, text: str) -> list[float]:
        """Total, highest and spread of the clause scores, and the length of the text."""
        scores, hits, matched, length = [], 0, set(), 0
        for clause in _CLAUSE.split(text.lower()):
            words = _WORD.findall(clause)
            length += len(words)
            weights = list(map(self.known.get, words))
            if None in weights:
                weights = [self.weight(w) if known is None else known for w, known in zip(words, weights, strict=True)]
            if any(weights) or not _THREATS.isdisjoint(words):
                here = word_scores(words, weights)
                found = [w for w, score in zip(words, here, strict=True) if score]
                scores.append(sum(here))
                hits += len(found)
                matched.update(found)
        total = sum(scores)
        return [1.0, np.log1p(total), max(scores, default=0.0), np.log1p(hits), np.log1p(len(matched)),
                np.log1p(length) / 4, 10 * total / (length + 20), float(hits > 0)]

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        if not texts:
            return np.empty(0)
        features = np.array([self.features(text) for text in texts])
        if self.weights is None:
            return 1 - np.exp(-features[:, 6])
        return 1 / (1 + np.exp(-np.clip(features @ self.weights, -30, 30)))


def _terms(word: str) -> list[str]:
    """The word and its beginnings, written "abc*"."""
    return [word, *(word[:n] + "*" for n in PREFIXES if len(word) > n)]


def _count_terms(texts: DataFrame, only: frozenset[str] | None) -> DataFrame:
    """In how many texts each term occurs, and how often; the empty term counts all words."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, times = Counter(), Counter()
        known: dict[str, list[str]] = {}  # the counted terms of words seen before
        for batch in batches:
            for text in batch["text"].to_pylist():
                words = Counter(_WORD.findall((text or "").lower()))
                times[""] += words.total()
                here: Counter[str] = Counter()
                for word, n in words.items():
                    terms = known.get(word)
                    if terms is None:
                        if len(known) > REMEMBERED_TERMS:
                            known.clear()
                        terms = known[word] = [t for t in _terms(word) if only is None or t in only]
                    for term in terms:
                        here[term] += n
                found.update(here.keys())
                for term, n in here.items():
                    times[term] += min(n, MOST_PER_TEXT)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(times), pa.string()), pa.array([found[t] for t in times], pa.int64()),
             pa.array(list(times.values()), pa.int64())], names=["term", "texts", "times"])

    return (texts.select("text").mapInArrow(counted, "term string, texts long, times long")
            .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("times").alias("times")))


def _one_of_each(labelled: DataFrame) -> DataFrame:
    """One text for each smallest shingle, so that copies of a text do not vouch for its words."""
    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = [int(s[0].view(np.int64)) if len(s) else 0 for s in shingle_sets(batch["text"])]
            yield batch.append_column("seed", pa.array(seeds, pa.int64()))

    return (labelled.mapInArrow(seeded, "text string, label int, seed long")
            .dropDuplicates(["seed", "label"]).drop("seed"))


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit on rows of ``text`` and ``label`` (1 for toxic), a bounded number of them.

    Null texts count as empty. Unless both labels occur, threats and listed
    insults alone decide.
    """
    texts = _one_of_each(labelled.select("text", "label")).checkpoint()
    toxic, listed = _count_terms(texts.where("label = 1"), None), F.col("term").isin("", *INSULTS)
    toxic = {r["term"]: r["times"] for r in toxic.where((F.col("texts") >= LEAST_TEXTS) | listed)
             .collect()}
    other = {r["term"]: r["times"] for r in _count_terms(texts.where("label = 0"), frozenset({*toxic, *INSULTS})).collect()}
    model = ToxicityModel(dict.fromkeys(INSULTS, LISTED_WEIGHT))
    if not toxic.get("") or not other.get(""):
        return model
    ratio = other[""] / toxic[""]
    for term in INSULTS:
        weight = np.log((toxic.get(term, 0) + 1) * ratio / (other.get(term, 0) + ratio * np.exp(-LISTED_WEIGHT)))
        model.terms[term] = float(np.clip(weight, 0.0, MOST_WEIGHT))
    for term, times in toxic.items():
        surely = times - CHANCE * np.sqrt(times)
        weight = np.log(max(surely, 1e-9) / toxic[""] * other[""] / (other.get(term, 0) + 1))
        if term and term not in INSULTS and weight >= LEAST_WEIGHT:
            model.terms[term] = float(min(weight, MOST_WEIGHT))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [model.features(text or "") for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch["label"]],
                                             names=["features", "label"])

    rows = texts.mapInArrow(measured, "features array<double>, label int").toPandas()
    model.weights = _logistic(np.stack(rows["features"]), rows["label"].to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge-penalized logistic regression by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(training_texts(docs, labels, "toxic", MOST_LABELLED))
    return add_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
