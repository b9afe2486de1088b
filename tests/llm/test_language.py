"""Language by compression: accuracy on documents that weren't learned from, and odd rows."""

from feedtables.llm import language
from feedtables.sources.tables import read_table


def test_held_out_accuracy(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    found = language.language_report(docs).join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null").collect()
    assert len(found) > 100
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_rows(spark):
    # short phrases made up for the test
    english, german = "the house and the garden of the king ", "das haus und der garten des königs "
    rows = [(i, english * (i % 4 + 1), "en") for i in range(20)] + [(i, german * (i % 4 + 1), "de") for i in range(20, 30)]
    model = language.learn(spark.createDataFrame([*rows, (50, None, "en"), (51, "123", "xx"), (52, english, None)], "doc_id long, text string, lang string"))
    assert list(model.samples) == ["en", "de"]
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 :-)"), (4, "THE GARDEN"), (5, german * 30_000), (None, "und der garten des königs und das haus"), (4, "THE GARDEN")],
                                "doc_id long, text string").selectExpr("*", "'mine' AS score")
    found = [(r.doc_id, r.lang_pred) for r in language.identify(odd, model).collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (None, "de"), (4, "en")]
    assert language.identify(odd.limit(0), model).collect() == []
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert {(r.lang_pred, r.score) for r in language.identify(odd, nothing).collect()} == {("und", 0.0)}


def test_narrow_margins_are_rejected(spark):
    model = language.Languages({"a": b"lorem ipsum dolor sit amet", "b": b"lorem ipsum dolor sit amet"})
    row = language.identify(spark.createDataFrame([("lorem ipsum dolor",)], "text string"), model).first()
    assert (row.lang_pred, row.score, row.rejected) == ("a", 0.0, True)
