from ledgerlens.llm.line_dedup import remove_repeated_lines
from tests.llm.rows import frame, odd_rows, words


def brute(rows):
    """Windows of three solid lines in order of doc_id; later ones cover their lines."""
    first, kept = {}, {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        solid = [i for i, x in enumerate(lines) if x.strip(" \t\r\v\f")]
        gone = set()
        for a, b, c in zip(solid, solid[1:], solid[2:], strict=False):
            window = lines[a], lines[b], lines[c]
            if window not in first:
                first[window] = doc_id, c
            else:
                begin = max(a, first[window][1] + 1) if first[window][0] == doc_id else a
                gone |= set(range(begin, c + 1))
        kept[doc_id] = "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return kept


def test_matches_brute_force(spark):
    p = [words(i, 6) for i in range(12)]
    rows = [
        (1, "\n".join(p[:6])), (2, "\n".join(["new start", *p[1:5], "new end"])), (3, "\n".join([p[0], p[1], "between", p[2]])),
        (4, "\n".join([p[3], "", " ", p[4], p[5], "after"])), (5, "a\na\na\na\na\na"), (6, "x\na\na\na\ny"), (7, "\n\n\n\n"),
        (8, "\n".join([*p[6:9], "gap", *p[6:9]])), (9, "one line"), (10, "\n".join(p[:6])), (11, ""),
        (12, "\n".join(words(1000 + i, 4) for i in range(3000)) + "\n"),
        (13, "r\r\n\r\n\r\n\r\ns"), (14, "t\r\n\r\n\r\n\r\nu\n\t\n \t\n\v\f\nv"), (15, "\t\n \t\n\v\f\n\t\n"),
    ]
    got = {r.doc_id: r.text for r in remove_repeated_lines(frame(spark, rows)).collect()}
    assert got == brute(rows)
    assert got[2] == "new start\nnew end" and got[10] == "" and got[8].endswith("gap")
    assert [got[i] for i in (13, 14, 15)] == [text for i, text in rows if i in (13, 14, 15)]


def test_odd_rows_stay(spark):
    df = frame(spark, odd_rows())
    got = remove_repeated_lines(df)
    assert got.columns == df.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, df.collect()))
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_no_python_in_the_plan(spark):
    plan = remove_repeated_lines(frame(spark, [(1, "a\nb\nc")]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan and "Arrow" not in plan
