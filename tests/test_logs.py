"""Log-line field extraction, search and rewriting."""

from logrill.functions.fields import COMMA, SPACE_OR_COMMA
from logrill.operators.logs import delete_lines, derive_fields, extract_fields, rewrite, search


# Log lines below are made up for these tests.
def _lines(spark, values):
    return spark.createDataFrame([("p", i, v) for i, v in enumerate(values)], "path string, line_no long, value string")


def test_blank_fields(spark):
    df = _lines(spark, ["a b  c\td e", "  x  ", "", "one two three"])
    got = [r.out for r in extract_fields(df, [1, 4]).orderBy("line_no").collect()]
    assert got == ["a d", "x ", " ", "one "]


def test_multi_delimiter_fields(spark):
    df = _lines(spark, ["a,b c", ",x", "a  b", "a\tb,c", ""])
    got = [r.out for r in extract_fields(df, [1, 2], separator=SPACE_OR_COMMA).orderBy("line_no").collect()]
    assert got == ["a b", " x", "a ", "a\tb c", " "]


def test_comma_fields(spark):
    df = _lines(spark, ["sink_ms, node-000d, 125.21", "plain", "a,b,c"])
    got = [r.out for r in extract_fields(df, [1, 2], separator=COMMA).orderBy("line_no").collect()]
    assert got == ["sink_ms  node-000d", "plain ", "a b"]


def test_derived_fields(spark):
    df = _lines(spark, ["2024-03-04 00:01", "10.12.3.4 - -", "heap_mb,x", "", "\tat x", "-5", "1e3", "3.14159265",
                        "123456.7", "0.0000123"])
    got = [(r.f1, r.plus_one, r.quoted) for r in derive_fields(df).orderBy("line_no").collect()]
    assert got == [("2024-03-04", "2025", '"2024-03-04"'), ("10.12.3.4", "11.12", '"10.12.3.4"'),
                   ("heap_mb,x", "1", '"heap_mb,x"'), ("", "1", '""'), ("at", "1", '"at"'),
                   ("-5", "-4", '"-5"'), ("1e3", "1001", '"1e3"'), ("3.14159265", "4.14159", '"3.14159265"'),
                   ("123456.7", "123458", '"123456.7"'), ("0.0000123", "1.00001", '"0.0000123"')]


def test_search_invert_and_rewrite(spark):
    df = _lines(spark, ["an ERROR here", "error lower", "DEBUG x", "", "mid=mid_0012 and mid_9 mid_x",
                        "\tat com.x(Y.java:1)", " \tat not a frame"])
    assert [r.line_no for r in search(df, "ERROR").collect()] == [0]
    assert sorted(r.line_no for r in search(df, "DEBUG", invert=True).collect()) == [0, 1, 3, 4, 5, 6]
    masked = {r.line_no: r.value for r in rewrite(df, r"mid_[0-9]+", "mid_*").collect()}
    assert masked[4] == "mid=mid_* and mid_* mid_x"
    assert sorted(r.line_no for r in delete_lines(df, r"^\tat ").collect()) == [0, 1, 2, 3, 4, 6]


def test_add_and_change_lines(spark):
    from logrill.operators.logs import add_lines, change_lines
    df = _lines(spark, ["a ERROR", "b", "c ERROR", ""])
    after = [(r.line_no, r.sub, r.value) for r in add_lines(df, "ERROR", "--").orderBy("line_no", "sub").collect()]
    assert after == [(0, 0, "a ERROR"), (0, 1, "--"), (1, 0, "b"), (2, 0, "c ERROR"), (2, 1, "--"), (3, 0, "")]
    before = [r.value for r in add_lines(df, "^b", ">>", where="before").orderBy("line_no", "sub").collect()]
    assert before == ["a ERROR", ">>", "b", "c ERROR", ""]
    changed = [r.value for r in change_lines(df, "ERROR", "[hidden]").orderBy("line_no").collect()]
    assert changed == ["[hidden]", "b", "[hidden]", ""]
