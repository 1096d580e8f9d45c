"""Tokens, word counts and text-file reading."""

from logrill.operators.scan import running_count

# Lines and the tokens the batch and the streaming splitters give for them.
TOKEN_CASES = [
    ("a b", ["a", "b"], ["a", "b"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    (" a", ["", "a"], ["a"]),
    ("a ", ["a"], ["a"]),
    ("a  ", ["a"], ["a"]),
    ("", [""], []),
    (" ", [], []),
    ("a\tb", ["a\tb"], ["a\tb"]),
    ("a\t", ["a\t"], ["a\t"]),
    ("a b\r", ["a", "b"], ["a", "b"]),
    ("x　y z", ["x　y z"], ["x　y z"]),
]


def test_running_word_counts_per_row(spark):
    tokens = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "a")], "seq long, word string")
    rows = running_count(tokens, ["word"], ["seq"], out="n", num_blocks=3).orderBy("seq").collect()
    assert [(r.word, r.n) for r in rows] == [("a", 1), ("a", 2), ("b", 1), ("a", 3)]
