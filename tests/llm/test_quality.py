import random

import numpy as np

from shopwright.llm import line_crf, quality_rules, quality_score

GOOD = ["The day was long and calm.", "Rain fell on the old town.", "A quiet road led home, at last."]
BAD = ["BUY!! NOW!! CHEAP!!", "a$$$ b### c*** d&&&", "Go Go Go Go Go Go Go Go"]  # made up for the test


def corpus(n):
    rng = random.Random(1)
    docs, labels = [], []
    for i in range(n):
        good = i % 3 > 0
        docs.append((i, "\n".join(rng.choices(GOOD if good else BAD, k=rng.randint(8, 20))), 0.5))
        labels.append((i, int(good), 0))
    return docs, labels


def plain_measure(text):
    """The counts of a text, position by position."""
    for c in "\t\v\f\r":
        text = text.replace(c, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(covered)


def test_measures_match_plain_counts():
    rng = random.Random(3)
    for _ in range(400):
        text = "".join(rng.choices(["a", "b", "é", " ", " ", "\n", "#", "　", "\x0b", "日"], k=rng.randrange(60)))
        words, chars, signs, duplicates, repeated = quality_rules.measure(text.encode())
        assert (words, chars, signs, repeated) == plain_measure(text)
        lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
        assert duplicates == len(lines) - len(set(lines))


def brute_force(model, unary):
    """Chances and best labels of one text from all labellings."""
    n = len(unary)
    ways = [[way >> i & 1 for i in range(n)] for way in range(1 << n)]
    scores = np.array([sum(unary[i][w[i]] for i in range(n)) + sum(model.steps[a, b] for a, b in zip(w, w[1:])) for w in ways])
    chance = np.exp(scores - np.logaddexp.reduce(scores))
    return chance @ np.array(ways), ways[int(scores.argmax())]


def test_inference_matches_all_labellings():
    rng = np.random.default_rng(2)
    model = line_crf.Model(rng.normal(size=line_crf.FEATURES), rng.normal(size=(2, 2)) * 2)
    lines = line_crf.read_lines([b"", b"One.\ntwo two\n\n### x", b"A\nB b\nc!", b"\n"])
    chance, _, _ = line_crf.marginals(model, lines)
    labels = line_crf.best_labels(model, lines)
    unary, at = model.potentials(lines.features), 0
    assert lines.counts.tolist() == [1, 4, 3, 2]
    for n in lines.counts:
        expected, best = brute_force(model, unary[at : at + n])
        assert np.allclose(chance[at : at + n, 1], expected)
        assert labels[at : at + n].tolist() == best
        at += n


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = corpus(240)
    odd = [(900, None, 1.0), (901, "", 1.0), (902, " \n\n", 1.0), (903, "word " * 40000, 1.0), (None, GOOD[0], 1.0), (0, docs[0][1], 1.0)]
    frame = spark.createDataFrame(docs + odd, "doc_id long, text string, score double")
    marks = spark.createDataFrame(labels + [(3, 1, 0), (900, None, 0)], "doc_id long, quality int, toxic int")
    rows = quality_score.score_documents(frame, marks).collect()
    assert len(rows) == 246 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id < 240]
    assert len(tested) > 30 and all(r.predicted == (r.doc_id % 3 > 0) for r in tested)
    verdicts = {r.doc_id: r for r in quality_rules.judge_documents(frame, marks).collect()}
    assert all(verdicts[i].base_failed and not verdicts[i].kept for i in (900, 901, 902, 903))
    assert not any(verdicts[i].kept for i in range(0, 240, 3))
    kept = quality_rules.keep_content(frame, marks)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in verdicts.items() if r.kept}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{i}" for i in range(60)))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_rules.judge_documents(docs, labels).first().kept
    assert quality_score.score_documents(docs, labels).first().predicted == 1
    assert quality_rules.judge_documents(docs.limit(0), labels).count() == 0


def test_repeated_ids_count_once_and_long_documents_not_at_all(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(line_crf, "fit", lambda lines, good: fitted.append((lines.counts.tolist(), good.tolist())))
    rows = [(7, f"text {i:03d}\nline") for i in range(300)] + [(8, "a\n" * 5_000), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(7, 1), (8, 1), (9, 0)], "doc_id long, quality int")
    line_crf.fit_on_documents(docs, labels, sample=200)
    assert sorted(fitted[0][0]) == [1, 2] and sorted(fitted[0][1]) == [0.0, 1.0, 1.0]
