import datetime as dt
from decimal import Decimal


from marquee.functions.display import star_rating
from marquee.functions.masking import mask_email, mask_name
from marquee.functions.parsing import parse_age, store_rating, whole_seconds
from marquee.functions.scores import dot, interaction_score


def _one(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_mask_email(spark):
    # made-up addresses for the test
    out = _one(spark, ["zelda@test.invalid", "", None, "A@x", "a@x"], "e string", mask_email("e"))
    assert out[0] == "7c5d3d37da925127"
    assert out[1] == "" and out[2] is None
    assert out[3] != out[4] and len(out[3]) == 16


def test_mask_name(spark):
    names = [None, "", "A", "Éva", "Sá", " Ana", "John", "Doe"]
    out = _one(spark, names, "n string", mask_name("n"))
    assert out == [None, "", "***", "É**", "S*", " ***", "J***", "D**"]


def test_star_rating(spark):
    out = _one(spark, [9.3, 8.8, 9.0, 10.0, 1.0, None], "x double", star_rating("x", 10.0))
    assert out == ["★★★★½", "★★★★☆", "★★★★½", "★★★★★", "½☆☆☆☆", None]
    five = _one(spark, [4.6, 3.5, 2.49], "x double", star_rating("x", 5.0))
    assert five == ["★★★★½", "★★★½☆", "★★☆☆☆"]


def test_parse_age(spark):
    texts = ["", "abc", "25.5", " 31 ", "+27", "-3", "٣٥", "0035", None, "99999999999", "42"]
    assert _one(spark, texts, "a string", parse_age("a")) == [0, 0, 0, 0, 0, 0, 35, 35, 0, 0, 42]


def test_store_rating_rounds_shortest_decimal_half_up(spark):
    out = _one(spark, [3.96, 4.25, 1.04, 1.05, 5.0, 10.0], "r double", store_rating("r"))
    assert out == [Decimal("4.0"), Decimal("4.3"), Decimal("1.0"), Decimal("1.1"), Decimal("5.0"), None]


def test_whole_seconds(spark):
    ts = dt.datetime(2024, 3, 10, 2, 30, 15, 999999)
    df = spark.createDataFrame([(ts,), (None,)], "t timestamp_ntz")
    out = [r[0] for r in df.select(whole_seconds("t")).collect()]
    assert out == [dt.datetime(2024, 3, 10, 2, 30, 15), None]


def test_interaction_score_and_dot(spark):
    df = spark.createDataFrame([(5.0, True), (None, True), (4.0, None), (5.0, False)], "r double, l boolean")
    zero = [r[0] for r in df.select(interaction_score("r", "l")).collect()]
    assert zero == [0.7 * 5.0 + 0.3 * 1.0, 0.3, 0.7 * 4.0, 3.5]
    strict = [r[0] for r in df.select(interaction_score("r", "l", nulls_as_zero=False)).collect()]
    assert strict[1] is None and strict[2] is None
    d = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0])], "a array<double>, b array<double>")
    assert d.select(dot("a", "b")).first()[0] == 32.0
