import random

from ledgerlens.llm.language import identify, keep_identified, train
from tests.llm.rows import frame, odd_rows

# Invented words from syllables that are typical of each language.
SYLLABLES = {"xx": ["the", "ing", "tion", "wh", "er"], "yy": ["eau", "que", "oi", "ér", "ment"], "zz": ["sch", "ung", "ei", "ü", "ver"]}


def text(lang: str, seed: int, n: int) -> str:
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(n))


def test_held_out_accuracy_and_rejection(spark):
    rows = [(i, text(lang, i, 3 + i % 40), lang, None) for i, lang in enumerate(list(SYLLABLES) * 60)]
    model = train(frame(spark, rows + [(999, None, "xx", None), (998, "no label", None, None)]))
    assert model.languages == ["xx", "yy", "zz"]
    new = [(i, text(lang, 5000 + i, 4 + i % 50), lang, None) for i, lang in enumerate(list(SYLLABLES) * 40)]
    got = {r.doc_id: r for r in identify(frame(spark, new), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in new) >= 0.98 * len(new)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert len(keep_identified(frame(spark, new), model).collect()) >= 0.98 * len(new)


def test_odd_rows(spark):
    model = train(frame(spark, [(i, text(lang, i, 20), lang, None) for i, lang in enumerate(list(SYLLABLES) * 5)]))
    rows = [*odd_rows(), (30, "123 ... !")]
    got = identify(frame(spark, rows), model).collect()
    assert len(got) == len(rows)
    wordless = {r.doc_id for r in got if r.lang_pred == "und"}
    assert wordless == {1, 2, 3, 30}
    assert keep_identified(frame(spark, rows), model).columns == frame(spark, rows).columns


def test_nothing_to_learn_from(spark):
    model = train(frame(spark, [(1, "a")]).limit(0))
    assert [(r.lang_pred, r.rejected) for r in identify(frame(spark, [(1, "a")]), model).collect()] == [("und", True)]
