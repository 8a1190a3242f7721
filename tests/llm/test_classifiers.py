import zlib

import numpy as np
import pytest

from dayfold.llm import quality, toxicity


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.mark.parametrize(("job", "label", "least"), [
    (quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.95)])
def test_held_out_accuracy(spark, mid_dir, job, label, least):
    rows = {r["doc_id"]: r for r in job(spark, mid_dir).collect()}
    assert len(rows) == spark.read.parquet(f"{mid_dir}/documents.parquet").count()
    assert all(r["held_out"] == held_out(i) and 0 <= r["score"] <= 1 for i, r in rows.items())
    known = [r for r in spark.read.parquet(f"{mid_dir}/labels.parquet").collect() if held_out(r["doc_id"])]
    assert np.mean([rows[r["doc_id"]]["predicted"] == r[label] for r in known]) >= least


@pytest.mark.parametrize("fit", [quality.fit_quality, toxicity.fit_toxicity])
def test_odd_texts_and_no_labels(spark, fit):
    docs = spark.createDataFrame([(None, "a"), ("", "b"), ("word " * 50_000, None), ("\x00 ", "c")], "text string, score string")
    scores = [r["score"] for r in quality.add_scores(docs, fit(spark.createDataFrame([], "text string, label int"))).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)
    few = spark.createDataFrame([("a fine text", 1), (None, 1), ("bad ### text", 0)], "text string, label int")
    assert all(0 <= r["score"] <= 1 for r in quality.add_scores(docs, fit(few)).collect())


def test_isotonic():
    assert quality.isotonic(np.array([1, 3, 2, 4, 0.0]), np.ones(5)).tolist() == [1, 2.25, 2.25, 2.25, 2.25]


def test_clauses_weigh_insults_by_context():
    def score(text):
        words = text.split()
        return toxicity.clause_score(words, [float(w in toxicity.INSULTS) for w in words])

    assert score("you idiot") > score("an idiot") > score("he said an idiot") > 0
    assert score("an idiot") > score("not an idiot") > 0
    assert score("not one of them is an idiot") == score("an idiot")


def test_threats_count_without_any_insult(spark):
    def score(text):
        words = text.split()
        return toxicity.clause_score(words, [0.0] * len(words))

    assert score("i will kill you") > score("he said i will kill you") > 0
    assert score("i will kill you") > score("i will not kill you") > 0
    assert score("ich werde dich töten") > 0 and score("du wirst getötet") > 0 and score("voy a matarte") > 0
    assert score("kill the process") == score("beat your eggs") == score("you can beat eggs") == 0
    # Made-up labelled texts: none of the toxic ones threatens anybody.
    rows = [(f"you are an idiot number {w} and a moron", 1) for w in "abcdefghijklmnopqrst"]
    rows += [(f"the weather in town {w} is fine today", 0) for w in "abcdefghijklmnopqrst"]
    for labelled in (rows, []):
        model = toxicity.fit_toxicity(spark.createDataFrame(labelled, "text string, label int"))
        threats = ["I will kill you.", "I am going to shoot you", "You will be murdered tonight", "They are killing all of you!"]
        clean = ["I will call on Monday.", "Kill the process before you restart the server", "You will be shooting photos",
                 "Beat the eggs until you see soft peaks", "You killed the process, so you must start it again"]
        assert min(model.score(threats)) >= toxicity.ACCEPTED_SCORE > max(model.score(clean))


def test_composed_machine_equals_its_parts():
    rng = np.random.default_rng(3)
    kinds = ["other", *toxicity.WORD_CLASSES]
    words = {kind: listed.split()[0] for kind, listed in toxicity.WORD_CLASSES.items()} | {"other": "table"}
    for _ in range(300):
        clause = rng.choice(kinds, 12).tolist()
        weights = rng.integers(0, 3, 12).tolist()
        states, expected = [m.start for m in toxicity.MACHINES], []
        for kind, weight in zip(clause, weights, strict=True):
            weight += sum(m.weights.get((s, kind), 0.0) for m, s in zip(toxicity.MACHINES, states, strict=True))
            states = [m.moves.get((s, kind), s) for m, s in zip(toxicity.MACHINES, states, strict=True)]
            expected.append(weight * np.prod([m.gains[s] for m, s in zip(toxicity.MACHINES, states, strict=True)]))
        assert toxicity.word_scores([words[k] for k in clause], weights) == pytest.approx(expected)


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "fine"), (1, "fine"), (2, None)], "doc_id long, text string")
    labelled = spark.createDataFrame([("you idiot", 1), ("fine text", 0)] * 3, "text string, label int")
    for fit in (quality.fit_quality, toxicity.fit_toxicity):
        model = fit(labelled)
        assert quality.add_scores(docs, model).count() == 3 and quality.add_scores(docs.limit(0), model).count() == 0


def test_labels_lower_the_weight_of_listed_insults(spark):
    # Made-up labelled texts in which a listed word is harmless.
    rows = [(f"gooseberry fool recipe {w} with cream and sugar", 0) for w in "abcdefghijklmnopqrst"]
    rows += [(f"you are an idiot {w} and everybody knows it", 1) for w in "abcdefghijklmnopqrst"]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "text string, label int"))
    assert model.terms["fool"] < 0.5 < toxicity.LISTED_WEIGHT <= model.terms["idiot"]
    assert model.terms["dimwit"] == pytest.approx(toxicity.LISTED_WEIGHT)
