"""Boilerplate lines against counting by hand."""

from collections import defaultdict

from questlog.llm.lines import drop_boilerplate_lines

SCHEMA = "doc_id long, text string, source string, lines int, page string"


def plain(rows, ratio, least):
    pages, totals = defaultdict(set), defaultdict(int)
    for n, (_, text, site, *_) in enumerate(rows):
        totals[site] += 1
        for line in (text or "").split("\n"):
            pages[site, line.strip(" ")].add(n)

    def kept(line, site):
        n = len(pages[site, line.strip(" ")])
        return site is None or not line.strip(" ") or n < least or n <= ratio * totals[site]

    return [
        (i, text and "\n".join(x for x in text.split("\n") if kept(x, site)), site)
        for i, text, site, *_ in rows
    ]


def made_up_pages():
    rows = []
    for i in range(200):
        site = ("a", "a", "a", "b", None)[i % 5]
        lines = [f"own {i}", "menu" if i % 3 else " menu ", "", "rare" if i % 40 == 0 else "x" * (i % 7)]
        rows.append((i, "\n".join(lines), site, 1, "p"))
    rows += [(900, None, "a", 1, "p"), (901, "", "a", 1, "p"), (902, "menu", "c", 1, "p"), (0, *rows[0][1:])]
    return rows


def test_matches_counting_by_hand(spark):
    rows = made_up_pages()
    found = drop_boilerplate_lines(spark.createDataFrame(rows, SCHEMA).repartition(3), max_ratio=0.2)
    assert found.columns == ["doc_id", "text", "source", "lines", "page"]
    key = lambda r: (r[0], str(r[1]))
    assert sorted((tuple(r)[:3] for r in found.collect()), key=key) == sorted(plain(rows, 0.2, 5), key=key)


def test_counts_removed_lines(spark):
    pages = spark.createDataFrame(made_up_pages(), SCHEMA)
    found = {r.doc_id: r.removed for r in drop_boilerplate_lines(pages, max_ratio=0.3, count_col="removed").collect()}
    assert found[1] == 1 and found[4] == found[900] == found[902] == 0


def test_no_python_on_the_executors(spark):
    pages = spark.createDataFrame(made_up_pages(), SCHEMA)
    plan = drop_boilerplate_lines(pages)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_empty_table(spark):
    assert drop_boilerplate_lines(spark.createDataFrame([], SCHEMA)).count() == 0
