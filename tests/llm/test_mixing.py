from __future__ import annotations

import pytest

from logrill.llm import mixing
from tests.llm.conftest import texts_by_id


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3) -> dict:
    """Reshare what exceeds the limits until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        over = {s for s in names if target[s] > most * sizes[s] + 1e-9}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1000, "b": 1, "c": 5, "é": 70, None: 300}, {"a": 0, "b": 10}, {None: 7},
    {f"s{i:02}": (i * 37) % 90 + 1 for i in range(25)}])
def test_targets(spark, sizes):
    totals = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    found = {r["source"]: r["target"] for r in mixing.source_targets(totals).collect()}
    assert found == pytest.approx(plain_targets(sizes))


def test_mixed_words_come_near_the_targets(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = mixing.mix(docs, mixing.mixing_rates(docs)).collect()
    assert len(rows) == docs.count()
    dealt = docs.repartition(7)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(dealt, mixing.mixing_rates(dealt)).collect()))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.05)
        assert {r["copies"] for r in own} <= {0, 1, 2, 3}


def test_odd_rows(docs, repeated_docs, no_docs):
    assert mixing.mix(no_docs, mixing.mixing_rates(no_docs)).count() == 0
    texts = texts_by_id(docs)
    rates = mixing.mixing_rates(repeated_docs)
    rows = mixing.mix(repeated_docs, rates).collect()
    taken = mixing.take(repeated_docs, rates)
    assert taken.columns == docs.columns and taken.count() == sum(row["copies"] for row in rows)
    for row in rows:
        assert row["size"] == len((texts.get(row["doc_id"]) or "").encode().split())
        assert 0 <= row["copies"] <= 3
