"""Repeated lines of small made-up documents."""

from pyspark.sql import functions as F

from memberflow.llm.line_dedup import _halves, remove_repeated_lines


def test_line_keys_are_compiled(spark, capsys):
    """Every line gets these keys, so Spark must not interpret them."""
    spark.range(1).select(_halves(F.col("id").cast("string"))).explain()
    assert "lambda" not in capsys.readouterr().out


def test_lines_within_one_edit_go_and_blank_lines_stay(spark):
    line = "a line of more than twenty characters"
    docs = [(1, f"{line}\n \t\x0b\x0c\r\nshort"), (2, f"{line[:9]}X{line[9:]}\n \t\x0b\x0c\r\nshort\nshore"), (3, f"{line[:30]}é{line[31:]}\n\xa0\n\xa0"), (4, None)]
    got = {r.doc_id: r.removed for r in remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == {1: [], 2: [0, 2], 3: [0, 2], 4: []}
