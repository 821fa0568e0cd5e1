"""Connected components of small link tables."""

from memberflow.llm import components
from memberflow.llm.components import connected


def test_links_that_point_at_roots_need_no_step(spark, monkeypatch):
    """They are written once, as they came."""
    written = []
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or df.localCheckpoint())
    got = connected(spark.createDataFrame([(1, 5), (7, 1), (2, 3), (2, 2)], "a long, b long"))
    assert sorted(map(tuple, got.collect())) == [(1, 1), (2, 2), (3, 2), (5, 1), (7, 1)]
    assert len(written) == 1


def test_a_chain_gets_its_smallest_node(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(40, 30), (30, 40), (40, 35)]
    got = connected(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, got.collect())) == {**dict.fromkeys(range(1, 21), 1), 30: 30, 35: 30, 40: 30}


def test_few_links_are_written_in_one_file(spark):
    """Also where Spark does not join small shuffle partitions."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        got = connected(spark.createDataFrame([(i, i + 1) for i in range(1, 40)], "a long, b long"))
        assert len(got.inputFiles()) == 1 and got.where("root = 1").count() == 40
    finally:
        spark.conf.set(key, before)
