"""Laws the operators keep, checked on generated inputs."""

import collections

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F
from logrill.operators.routing import select_tag, tag_channel, union_streams
from logrill.operators.scan import running_count
from logrill.operators.windows import sliding_counts

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
channels = st.one_of(st.none(), st.sampled_from(["appstore", "AppStore", " appstore", "", "web"]))


@SETTINGS
@given(st.lists(channels, min_size=1, max_size=40))
def test_routing_then_merging_restores_the_input(spark, chs):
    df = spark.createDataFrame(list(enumerate(chs)), "id long, ch string")
    routed = tag_channel(df)
    merged = union_streams(select_tag(routed, "appstore"), select_tag(routed, "other")).collect()
    assert sorted((r.id, r.ch) for r in merged) == sorted(enumerate(chs), key=lambda x: x[0])
    assert all((r.ch == "appstore") == ("appstore" in r.tags) for r in merged)


@SETTINGS
@given(st.lists(channels, min_size=1, max_size=60), st.integers(min_value=1, max_value=6))
def test_last_running_total_is_the_batch_total(spark, chs, blocks):
    df = spark.createDataFrame(list(enumerate(chs)), "seq long, ch string")
    counted = running_count(df, ["ch"], ["seq"], num_blocks=blocks).collect()
    last = collections.defaultdict(int)
    for r in counted:
        last[r.ch] = max(last[r.ch], r.n)
    assert dict(last) == dict(collections.Counter(chs))


@SETTINGS
@given(st.lists(st.integers(min_value=-50_000, max_value=50_000), min_size=1, max_size=50))
def test_sliding_counts_add_up_to_twice_the_rows(spark, times):
    df = spark.createDataFrame([("k", t) for t in times], "ch string, t long")
    total = sliding_counts(df, ["ch"], "t", 10_000, 5_000).agg(F.sum("n")).first()[0]
    assert total == 2 * len(times)


line_text = st.text(alphabet=st.sampled_from(list("ab \t 　é,")), max_size=12)


field_text = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list("a,\\\t\nN0 é\r")), max_size=8))
