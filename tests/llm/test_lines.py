from __future__ import annotations

import difflib
import random

from logrill.llm import lines


def test_alignment_finds_common_blocks():
    assert lines.aligned("abcdef", "xbcdy") == {1, 2, 3}
    assert lines.aligned("aabcc", "aabcc") == {0, 1, 2, 3, 4}
    assert lines.aligned("abc", "cab") == {1, 2}            # only lines in the same order
    assert lines.aligned("", "abc") == set() == lines.aligned("abc", "")
    assert lines.aligned("aaa", "aaa") == set()             # nothing unique to start from
    pick = random.Random(4)
    for _ in range(300):
        earlier = [pick.randrange(30) for _ in range(pick.randrange(25))]
        later = earlier[pick.randrange(9):][:pick.randrange(25)] + [pick.randrange(60) for _ in range(5)]
        found = sorted(lines.aligned(earlier, later))
        # What is aligned reads the same, in order, in the earlier document.
        rest = iter(earlier)
        assert all(later[j] in rest for j in found)


def test_lines_in_another_order_are_found():
    assert lines.held_lines("abc", "cab", [True] * 3) == {0, 1, 2}
    assert lines.held_lines("a-b+c", "c.b+a-", [c in "abc" for c in "c.b+a-"]) == {0, 2, 3, 4, 5}
    assert lines.held_lines("ab-", "-ba", [False, True, True]) == {1, 2}
    assert lines.held_lines("", "a", [True]) == set()
    pick = random.Random(5)
    for _ in range(300):
        earlier = [pick.randrange(30) for _ in range(pick.randrange(25))]
        later = [pick.randrange(40) for _ in range(pick.randrange(25))]
        found = lines.held_lines(earlier, later, [line % 3 > 0 for line in later])
        assert lines.aligned(earlier, later) <= found
        assert {later[j] for j in found} <= set(earlier)
        assert all(j in found for j, line in enumerate(later) if line % 3 and line in earlier)


def test_repeated_lines_are_found():
    assert lines.held_lines("aaa", "aaa", [True] * 3) == {0, 1, 2}
    assert lines.held_lines("a-b", "a-b.a-b", [c in "ab" for c in "a-b.a-b"]) == {0, 1, 2, 4, 5, 6}
    # Each occurrence takes the lines next to its own counterpart.
    assert lines.held_lines("a-.a+", "!a-!a+!+-", [c == "a" for c in "!a-!a+!+-"]) == {1, 2, 4, 5}


def test_repeated_passages_are_removed(spark):
    # Made-up lines: a passage that stands twice in a document, or is all it has.
    passage = "a passage of several words\nyes\nand the end of it"
    texts = [f"own\n{passage}", f"{passage}\nother\n{passage}", f"{passage}\n{passage}",
             "again and again\nagain and again", "again and again\nagain and again"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: (r["n_removed"], r["text"]) for r in lines.remove_known_lines(docs).collect()}
    assert found == {0: (0, texts[0]), 1: (6, "other"), 2: (6, ""), 3: (0, texts[3]), 4: (2, "")}


def test_lines_without_blanks_are_removed(spark):
    # Made-up lines in languages that put no blanks between words.
    copied = ["这一行文字同时出现在两篇不同的文章里", "この行は二つの文書に同じ形で現れます。", "บรรทัดนี้ปรากฏอยู่ในเอกสารสองฉบับ"]
    rule = "=" * 40
    texts = [*copied, "\n".join(copied), f"另一篇\n{copied[0]}", f"{rule}\nown", f"other\n{rule}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r["text"] for r in lines.remove_known_lines(docs).orderBy("doc_id").collect()]
    assert found == [*copied, "", "另一篇", *texts[5:]]


def test_no_shared_line_stays_in_a_later_document(spark):
    # Made-up passages that every document has in another order.
    passages = [f"passage number {i} of many" for i in range(6)]
    orders = [random.Random(i).sample(passages, 6) for i in range(8)]
    docs = spark.createDataFrame([(i, "\n".join([f"own {i}", *order])) for i, order in enumerate(orders)],
                                 "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in lines.remove_known_lines(docs).collect()}
    assert found == {0: "\n".join(["own 0", *orders[0]])} | {i: f"own {i}" for i in range(1, 8)}


def test_later_documents_lose_shared_blocks(spark):
    # Made-up lines: a notice that many documents carry, and an article copied into another.
    notice = "all rights are reserved here"
    article = [f"paragraph number {i} of it" for i in range(6)]
    texts = {1: "\n".join(["first one opens it", *article, notice]), 2: "own text of two\n" + notice,
             3: "\n".join(["third", *article[1:4], "ends in another way"]), 4: "yes\nno", 5: "yes\nno", 6: "", 7: None}
    rows = [(i, t, 0) for i, t in texts.items()] + [(2, texts[2], 0), (None, notice, 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_lines int").repartition(3)
    found = sorted((tuple(r) for r in lines.remove_known_lines(docs).collect()), key=str)
    assert found == sorted([
        (1, 8, 0, texts[1]), (2, 2, 1, "own text of two"), (2, 2, 1, "own text of two"),
        (3, 5, 3, "third\nends in another way"), (4, 2, 0, "yes\nno"), (5, 2, 0, "yes\nno"), (6, 1, 0, ""),
        (7, 0, 0, None), (None, 1, 0, notice)], key=str)


def test_removed_lines_stay_in_an_earlier_document(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    result = {r["doc_id"]: r for r in lines.remove_known_lines(docs).collect()}
    assert result.keys() == texts.keys()
    seen: set[str] = set()
    removed = 0
    for doc_id in sorted(texts):
        before, after = texts[doc_id].split("\n"), result[doc_id]["text"].split("\n")
        gone = [line[2:] for line in difflib.ndiff(before, after) if line.startswith("- ")] if before != after else []
        assert set(gone) <= seen
        assert not any(line in seen for line in after if len(line.encode().split()) >= lines.MARK_WORDS)
        removed += len(gone)
        seen |= set(before)
    assert removed > 100


def test_odd_rows(docs, repeated_docs, no_docs):
    assert lines.remove_known_lines(no_docs).count() == 0
    once = {tuple(r) for r in lines.remove_known_lines(docs).collect()}
    twice = [tuple(r) for r in lines.remove_known_lines(repeated_docs).collect()]
    assert {r for r in twice if r[0] is not None} == once and len(twice) == 2 * docs.count() + 1
