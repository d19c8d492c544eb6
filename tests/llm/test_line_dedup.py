from __future__ import annotations

import random

from droughtlens.llm.line_dedup import align, common_blocks, short_runs, without_repeated_lines


def longest_common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_alignment_is_common_ordered_and_complete_for_unique_lines():
    draw = random.Random(6)
    for _ in range(300):
        unique = draw.random() < 0.5
        a, b = ([draw.randrange(15) for _ in range(draw.randrange(14))] for _ in range(2))
        if unique:
            a, b = list(dict.fromkeys(a)), list(dict.fromkeys(b))
        pairs = align(a, b)
        assert all(a[x] == b[y] for x, y in pairs)
        assert all(x < u and y < v for (x, y), (u, v) in zip(pairs, pairs[1:], strict=False))
        if unique:
            assert len(pairs) == longest_common(a, b)


def test_blocks_need_enough_words():
    assert common_blocks([1, 2, 3], [2, 2, 9], [1, 2, 7]) == []
    assert common_blocks([1, None, 2, 3], [3, 0, 2, 9], [1, None, None, 2, 7]) == [0, 1, 2]
    assert common_blocks([], [], [1]) == []


def test_later_documents_lose_what_earlier_ones_have(spark, odd_docs, empty_docs, prose):
    passage = "\n".join(f"passage line {k} with words of its own" for k in range(4))
    notice = "this notice stands in very many documents"
    own = [f"document {k} speaks of matter {k * k} and nothing else" for k in range(300)]
    rows = [(k, f"{own[k]}\n{notice}\nyes\n" + (passage if k % 50 == 7 else "end")) for k in range(300)]
    rows += [(1000, rows[7][1]), (1001, None), (None, rows[7][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS id", "'y' AS gone")
    got = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert got[0].text == rows[0][1] and got[7].text == f"{own[7]}\n{passage}"
    assert got[57].text == own[57] and got[8].text == own[8]
    assert set(got[1000].text.split("\n")) <= {"yes", ""} and got[1001].text is None and got[None].text == rows[7][1]
    plain = {r.doc_id: r.text for r in without_repeated_lines(odd_docs).collect()}
    assert plain[50] and not plain[51].strip() and without_repeated_lines(odd_docs).count() == odd_docs.count()
    assert without_repeated_lines(empty_docs).count() == 0


def test_short_runs_cover_every_passage_with_enough_words():
    draw = random.Random(8)
    for _ in range(200):
        lines = [draw.choice([None, k, k, k]) for k in range(draw.randrange(12))]
        words = [draw.randint(1, 6) for _ in lines]
        runs = short_runs(lines, words)
        for i, j in ((i, j) for j in range(len(lines)) for i in range(j + 1)):
            inside = [k for k in range(i, j + 1) if lines[k] is not None]
            covered = {k for a, b in runs if i <= a and b <= j for k in range(a, b + 1)}
            assert covered.issuperset(inside) == (sum(words[k] for k in inside) >= 5 or not inside)


def test_frequent_passages_of_short_lines_go_whole(spark):
    # A made-up notice in lines of up to four words, with a blank line between two longer ones.
    notice = "all rights are reserved\nby the\npublisher\nfive words are in this\n\nand five words in this"
    docs = spark.createDataFrame([(k, f"own {k}\n{notice}\nend {k}") for k in range(12)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {k: f"own {k}\nend {k}" if k else f"own 0\n{notice}\nend 0" for k in range(12)}


def test_very_many_repeated_lines_go_in_linear_time(spark):
    lines = [f"line {k} of a very long list" for k in range(150_000)]
    own = [f"only here {k}" for k in range(0, 150_000, 3)]
    mixed = [x for k in range(0, 150_000, 3) for x in (lines[k], "", lines[k + 1], own[k // 3], lines[k + 2])]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(mixed))], "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    assert got[1].lines_removed == 0 and got[2].lines_removed == 200_000
    assert got[2].text.split("\n") == own


def test_passage_is_found_where_its_lines_stand_alone_in_older_documents(spark):
    passage = ["red green", "blue white", "black grey"]
    rows = [(k, f"old {k}\n{line}\nend {k}") for k, line in enumerate(passage)]
    rows += [(k, "\n".join([f"own {k}", *passage, f"last {k}"])) for k in (10, 11)]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {11: "own 11\nlast 11"}


def test_repeated_and_moved_passages_are_common_too():
    assert common_blocks([1, 2, 8, 1, 2], [3, 3, 1, 3, 3], [7, 1, 2, 9]) == [0, 1, 3, 4]
    assert common_blocks([8, 1, 2, 9], [1, 3, 3, 1], [1, 2, 6, 1, 2]) == [1, 2]
    assert common_blocks([1, 2, 3, 4], [3, 3, 3, 3], [3, 4, 1, 2]) == [0, 1, 2, 3]


def test_every_passage_of_an_earlier_document_goes_and_nothing_else(spark):
    draw = random.Random(9)
    texts = [[draw.randrange(9) for _ in range(draw.randrange(1, 12))] for _ in range(80)]
    words = [1, 2, 3, 4, 6, 1, 2, 3, 2]
    seen, want = set(), {}
    for k, lines in enumerate(texts):
        blocks = {(i, j): tuple(lines[i:j]) for j in range(len(lines) + 1) for i in range(j) if sum(words[x] for x in lines[i:j]) >= 5}
        gone = {x for (i, j), block in blocks.items() if block in seen for x in range(i, j)}
        want[k] = [x for place, x in enumerate(lines) if place not in gone]
        seen.update(blocks.values())

    def text(lines):
        return "\n".join(" ".join([f"line{x}"] * words[x]) for x in lines)

    docs = spark.createDataFrame([(k, text(lines)) for k, lines in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == {k: text(lines) for k, lines in want.items()}
