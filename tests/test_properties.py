import decimal
import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.functions.masking import mask_name
from marquee.functions.parsing import parse_age, store_rating

SETTINGS = settings(max_examples=5, deadline=None)


def _column(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@SETTINGS
@given(st.lists(st.floats(min_value=1.0, max_value=5.0, allow_nan=False), min_size=200, max_size=200))
def test_store_rating_rounds_the_shortest_decimal_half_up(spark, values):
    want = [decimal.Decimal(repr(v)).quantize(decimal.Decimal("0.1"), rounding=decimal.ROUND_HALF_UP)
            for v in values]
    assert _column(spark, values, "r double", store_rating("r")) == want


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=200, max_size=200))
def test_mask_name_keeps_first_code_point(spark, values):
    def rule(v):
        if v is None or v == "":
            return v
        return "***" if len(v) == 1 else v[0] + "*" * (len(v) - 1)
    assert _column(spark, values, "n string", mask_name("n")) == [rule(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from("0123456789٠١٢٣٤٥٦٧٨٩०१२३ +-.a "),
                                              max_size=6)), min_size=200, max_size=200))
def test_parse_age_reads_decimal_digits_of_any_script(spark, values):
    def rule(v):
        if not v or not all(unicodedata.category(c) == "Nd" for c in v):
            return 0
        n = int("".join(str(unicodedata.decimal(c)) for c in v))
        return n if n < 2 ** 31 else 0
    assert _column(spark, values, "a string", parse_age("a")) == [rule(v) for v in values]
