"""Decoding of start-up messages and key-time lines."""

import json

from logrill.operators.decode import (
    classify_startup_rejects, decode_keyed_lines, decode_startup, keyed_line_rejects, message_field_maps, startup_rejects)
from tests.brute import decode_startup as brute_decode

# Message values, some deliberately malformed, made up for these tests.
MESSAGES = [
    '{"mid":"m1","uid":"7","area":"北京","ch":"appstore","ts":1000}',
    '{"ch":"AppStore","ts":2000}',
    '{"uid":7,"ts":"3000","extra":true}',
    '{"ch":"web"}',
    '{bad',
    '',
    '{"ts":"x"}',
    '{"ch":"a","ch":" b ","ts":5}',
    '{"CH":"x","Mid":"y","ts":6}',
    '{"ts":7.0}',
    '{"ts":7.5}',
    '{"ts":"7.0"}',
    '{"ts":null,"ch":null}',
    '{"ts":99999999999999999999}',
    '{"ts":true}',
    '[1,2]',
    '  {"ts": 8}  ',
    '{"ts":9} trailing',
    '{"\\u0063h":"esc\\n","ext":{"k":[1,2]}, "uid": 1.5}',
    '{\n  "ts": 10,\n  "ch": "pretty"\n}',
    None,
]


def _messages(spark):
    rows = [(0, i, None if m is None else m.encode("utf-8")) for i, m in enumerate(MESSAGES)]
    return spark.createDataFrame(rows, "partition int, offset long, value binary")


def test_decode_matches_the_rules(spark):
    got = {r.offset: r.asDict() for r in decode_startup(_messages(spark), keep=("offset",)).collect()}
    want = {}
    for i, m in enumerate(MESSAGES):
        rec = brute_decode(None if m is None else m.encode("utf-8"))
        if rec is not None:
            want[i] = {"offset": i, **rec}
    assert got == want
    assert got[0]["area"] == "北京" and got[2]["uid"] == "7" and got[2]["ts"] == 3000
    assert got[3]["ts"] == 0 and got[7]["ch"] == " b " and got[8]["ch"] is None
    assert got[9]["ts"] == 7 and 10 not in got and 11 not in got and 17 not in got


def test_valid_and_rejected_partition_the_input(spark):
    messages = _messages(spark)
    valid = {r.offset for r in decode_startup(messages, keep=("offset",)).collect()}
    rejected = {r.offset: r.raw for r in startup_rejects(messages).collect()}
    assert valid.isdisjoint(rejected) and valid | set(rejected) == set(range(len(MESSAGES)))
    assert rejected[4] == "{bad" and rejected[len(MESSAGES) - 1] is None


def test_fail_mode_stops_on_a_bad_message(spark):
    import pytest
    with pytest.raises(Exception):
        decode_startup(_messages(spark), keep=("offset",), on_bad="fail").collect()


def test_field_maps(spark):
    got = {r.offset: r.fields for r in message_field_maps(_messages(spark), keep=("offset",)).collect()}
    assert got[2] == {"uid": "7", "ts": "3000", "extra": "true"}
    assert got[7]["ch"] == " b "
    assert got[18]["ch"] == "esc\n" and json.loads(got[18]["ext"]) == {"k": [1, 2]}
    assert got[12] == {"ts": None, "ch": None}
    assert got[9] == {"ts": "7.0"} and got[13] == {"ts": "99999999999999999999"} and got[10] == {"ts": "7.5"}
    assert 4 not in got and 15 not in got and 20 not in got


def test_field_maps_of_odd_messages_are_built_once(spark):
    # Made up for this test, some of them damaged on purpose.
    wanted = {
        '{"b":{"y":[1.50,null,{}],"x":"\\"q\\""},"a":[],"":"","n":null,"t":false}':
            {"b": '{"x":"\\"q\\"","y":[1.50,null,{}]}', "a": "[]", "": "", "n": None, "t": "false"},
        '{"a":1,"a":null}': {"a": None}, '{"a":null,"a":"2024-01-01 00:00:00"}': {"a": "2024-01-01 00:00:00"},
        '\t{"a":12345678901234567890.10}\n': {"a": "12345678901234567890.10"}, "{}": {}, '{"a":{}}': {"a": "{}"},
        '{"a":1}{"b":2}': None, '{"a":1}}': None, '[{"a":1}]': None, "null": None, '"{}"': None, "": None, '{"a":\x03}': None}
    rows = [(i, text.encode()) for i, text in enumerate(wanted)] * 2 + [(99, None), (99, b'{"a":"\xff"}')]
    maps = message_field_maps(spark.createDataFrame(rows, "offset long, value binary"), keep=("offset",))
    assert sorted(((r.offset, r.fields) for r in maps.collect()), key=lambda row: row[0]) == [
        (i, fields) for i, fields in enumerate(wanted.values()) if fields is not None for _ in range(2)]
    plan = maps._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("transform_values(") == 1


# Numbers in every place a message can have them, made up for this test.
WRITTEN = ["1.50", "1e3", "-0", "0", "12.0", "2E+05", "0.10", "-7.250e-3", "123456789012345678901234567890123456789012", "-1.0"]


def test_numbers_keep_their_text(spark):
    values = ['{"uid": %s, "ext":{"k":[%s, "1.50, 2.0"],"s":"\\\\"},"mid":"a\\\" :1.50,", "vs":[ %s], "ts":5}' % (n, n, n) for n in WRITTEN]
    messages = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(values)], "offset long, value binary")
    decoded = {r.offset: r for r in decode_startup(messages, keep=("offset",)).collect()}
    maps = {r.offset: r.fields for r in message_field_maps(messages, keep=("offset",)).collect()}
    for i, number in enumerate(WRITTEN):
        assert (decoded[i].uid, decoded[i].vs, decoded[i].mid) == (number, f"[{number}]", 'a" :1.50,')
        assert maps[i] == {"uid": number, "ext": '{"k":[%s,"1.50, 2.0"],"s":"\\\\"}' % number, "mid": 'a" :1.50,',
                           "vs": f"[{number}]", "ts": "5"}


def test_marked_numbers_make_nothing_valid_and_count_as_times(spark):
    times = {'{"ts":1.5e3}': 1500, '{"ts":-0}': 0, '{"ts":[1.0]}': None, '{"ts":01.0}': None, '{"ts":1.}': None,
             '{1.5:2,"ts":3}': None, '{"ts":1.0.0}': None, '{"ts":1.5}': None, '{"ts":7.000}': 7, '{"a":1.5 2.5}': None}
    messages = spark.createDataFrame([(i, v.encode()) for i, v in enumerate(times)], "offset long, value binary")
    decoded = {r.offset: r.ts for r in decode_startup(messages, keep=("offset",)).collect()}
    assert [decoded.get(i) for i in range(len(times))] == list(times.values())


def test_reject_reasons(spark):
    values = [None, b"\xff", b"{bad", b'{"ts":1}{"ts":2}', b'{"ts":1} x', b'{"ts":"x"}', b'{"ts":1}', b"[1]"]
    messages = spark.createDataFrame(list(enumerate(values)), "offset long, value binary")
    reasons = {r.offset: r.reason for r in classify_startup_rejects(messages, keep=("offset",)).collect()}
    broken = "not one json object"
    assert reasons == {0: "null value", 1: "not utf-8", 2: broken, 3: broken, 4: broken, 5: "bad ts", 7: broken}


# Key-time lines, several deliberately malformed.
LINES = ["a 1000", "gate_01 1709528119726 ", " gate_01 1", "gate_00  17", "k\t5", "k 5\r", "", "k",
         "k +12", "k -3", "k 99999999999999999999", "k 7 extra tokens", "K 1.5", "ключ 42"]


def test_keyed_lines(spark):
    lines = spark.createDataFrame(list(enumerate(LINES)), "seq long, value string")
    got = {r.seq: (r.key, r.ts, r.n) for r in decode_keyed_lines(lines).collect()}
    assert got == {0: ("a", 1000, 1), 1: ("gate_01", 1709528119726, 1), 8: ("k", 12, 1),
                   9: ("k", -3, 1), 11: ("k", 7, 1), 13: ("ключ", 42, 1)}
    rejected = {r.seq for r in keyed_line_rejects(lines).collect()}
    assert rejected == set(range(len(LINES))) - set(got)


def test_keyed_lines_fail_mode(spark):
    import pytest
    lines = spark.createDataFrame([(1, "a 1"), (2, "broken")], "seq long, value string")
    assert decode_keyed_lines(lines.where("seq = 1"), on_bad="fail").count() == 1
    with pytest.raises(Exception):
        decode_keyed_lines(lines, on_bad="fail").collect()
