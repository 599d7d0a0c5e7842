import random
import zlib

from shopwright.llm import language

WORDS = {
    "xx": ["thorn", "the", "which", "water", "with", "this", "shore"],
    "yy": ["für", "zwischen", "schön", "über", "nicht", "größe", "ich"],
    "zz": ["вода", "река", "город", "снег", "утро"],
}


def test_predictions_on_held_out_documents(spark):
    rng = random.Random(1)
    docs = [(i, " ".join(rng.choices(WORDS[k], k=rng.randint(5, 80))), k) for i in range(300) for k in [rng.choice([*WORDS])]]
    odd = [(900, None, "xx"), (901, "", None), (902, "12 ½² !?", "yy"), (903, "the water " * 30000, None), (None, "the shore", None)]
    frame = spark.createDataFrame([(*d, 1) for d in docs + odd], "doc_id long, text string, lang string, score int")
    rows = {r.doc_id: r for r in language.identify(frame).collect()}
    assert len(rows) == 305
    tested = [(rows[i].lang_pred, k) for i, _, k in docs if rows[i].held_out]
    assert len(tested) > 40 and all(a == b for a, b in tested)
    assert [rows[i].lang_pred for i in (900, 901, 902, 903, None)] == ["und", "und", "und", "xx", "xx"]
    assert all(0 <= r.score <= 1 for r in rows.values()) and rows[902].score == 0
    kept = language.keep_identified(frame)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if not r.rejected}
    assert not rows[docs[0][0]].rejected and rows[900].rejected


def test_nothing_to_learn_from(spark):
    frame = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.identify(frame).first().lang_pred == "und"
    assert language.identify(frame.limit(0)).count() == 0


def test_foreign_text_is_rejected():
    texts = [" ".join(random.Random(i).choices(WORDS["xx"], k=30)) for i in range(20)]
    counts = language.count_ngrams(texts)
    names, _, rejected = language.predict(language.fit(counts, ["xx"] * 20), [texts[0], "снег утро город"])
    assert names == ["xx", "xx"] and rejected.tolist() == [False, True]


def made_up_texts(name: str, seed: int, count: int, size: int = 40) -> list[str]:
    """Texts in an invented language: words put together from its own syllables."""
    own = random.Random(name)
    syllables = ["".join(own.choices("bcdfglmnprst", k=1) + own.choices("aeiou", k=1) + own.choices(["", "n", "r", "s"], k=1)) for _ in range(25)]
    rng = random.Random(f"{name}{seed}")
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(size)) for _ in range(count)]


def test_one_stray_text_does_not_open_a_language_to_others():
    known = {name: made_up_texts(name, 1, 150) for name in ("one", "two")}
    texts = [*known["one"], "qqq xxx zzz", *known["two"]]
    model = language.fit(language.count_ngrams(texts), ["one"] * 151 + ["two"] * 150)
    clean = made_up_texts("one", 2, 300) + made_up_texts("two", 2, 300)
    names, _, rejected = language.predict(model, clean)
    assert names == ["one"] * 300 + ["two"] * 300 and not rejected.any()
    foreign = [t for name in ("six", "ten", "elf") for t in made_up_texts(name, 3, 50)]
    assert language.predict(model, foreign)[2].mean() > 0.9


def test_repeated_ids_are_learned_from_once(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(language, "fit", lambda counts, names: fitted.append(names))
    known = [i for i in range(60) if zlib.crc32(str(i).encode()) % 4 != 2]
    rows = [(known[0], f"text {chr(97 + i % 26)}", "xx") for i in range(400)] + [(i, "other", "xx") for i in known[1:8]] + [(known[9], "words", "yy")]
    language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=5)
    assert fitted == [["xx"] * 5 + ["yy"]]
