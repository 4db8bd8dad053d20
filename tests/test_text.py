
from weir.functions.text import is_unsigned_int, split_dropping_trailing, words
from weir.plans import text
from tests.oracle import assert_same


def test_words_edge_cases(spark):
    df = spark.createDataFrame([("a  b ",), ("   ",), ("",), (" x\t ",)], "value string")
    got = [r[0] for r in df.select(words("value")).collect()]
    assert got == [["a", "", "b"], [], [""], ["", "x\t"]]


def test_word_count_matches_sql(spark, sf001):
    assert assert_same(text.word_count(spark, sf001), text.WORD_COUNT_SQL, sf001) > 0


def test_word_count_small(spark):
    df = spark.createDataFrame([("red  fox",), ("a fox \r",), ("12\r",)], "value string")
    got = {r["word"]: r["count"] for r in text.word_counts(df).collect()}
    assert got == {"red": 1, "": 1, "fox": 2, "a": 1, "\r": 1, "12\r": 1}


def test_separators_before_a_carriage_return(spark):
    df = spark.createDataFrame([("a  \r",), ("a\r",), ("12\r",), ("12",)], "t string")
    rows = df.select(split_dropping_trailing("t", " "), is_unsigned_int("t")).collect()
    assert [tuple(r) for r in rows] == [(["a", "", "\r"], False), (["a\r"], False), (["12\r"], False), (["12"], True)]


def test_inverted_index_example(spark):
    df = spark.createDataFrame([("d1", "x y x"), ("d2", "x y y")], "file_name string, value string")
    got = {r["word"]: r["postings"] for r in text.inverted_index(df).collect()}
    assert got == {"x": "d1:2,d2:1", "y": "d2:2,d1:1"}


def test_inverted_index_matches_sql(spark, sf001):
    assert_same(text.inverted_index_job(spark, sf001), text.INVERTED_INDEX_SQL, sf001)


def test_word_lengths_matches_sql(spark, sf001):
    assert_same(text.word_lengths_job(spark, sf001), text.WORD_LENGTHS_SQL, sf001)


def test_word_count_by_initial_matches_sql(spark, sf001):
    assert_same(text.word_count_by_initial(spark, sf001), text.WORD_COUNT_BY_INITIAL_SQL, sf001)


def test_route_lines_matches_sql(spark, sf001):
    got = text.route_lines_by_keyword(spark, sf001)
    # Positions of equal lines may swap; compare (route, position) sets and (route, value) bags.
    assert_same(got.select("route", "value"), "SELECT route, value FROM (" + text.ROUTE_LINES_BY_KEYWORD_SQL + ")", sf001)
    assert_same(got.select("route", "position"), "SELECT route, position FROM (" + text.ROUTE_LINES_BY_KEYWORD_SQL + ")", sf001)
    ordered = got.select("route", "position", "value").collect()
    by_route = {}
    for r in sorted(ordered, key=lambda r: (r[0], r[1])):
        by_route.setdefault(r[0], []).append(r[2])
    for values in by_route.values():
        assert values == sorted(values, key=lambda s: s.encode("utf-8"))
