import corpus_pipeline
from tests.llm.rows import frame, odd_rows, words


def test_stages_follow_each_other(spark):
    docs = frame(spark, [(i, words(i, 40), "xx" if i % 2 else "yy", "s") for i in range(60)] + [(*r, None, None) for r in odd_rows()])
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.count()
        docs = stage(spark, docs, "unused")
        assert docs.columns == columns, name
        assert docs.count() <= before
    ids = {r.doc_id for r in docs.collect()}
    assert set(range(20, 60)) <= ids, "clean documents stay"
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "unused")
    assert {r.doc_id for r in packed.collect()} == ids
