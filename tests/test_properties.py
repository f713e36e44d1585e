"""Property tests: column rules against plain Python on generated values."""

from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.ratios import pct, trunc_pct_change
from quarry.functions.tin import ITIN_GROUPS, ssn_reason, valid_ein_prefix, INVALID_EIN_PREFIXES

money = st.decimals(min_value=Decimal("-99999999.999999"), max_value=Decimal("99999999.999999"), places=6)


def _py_pct(n, d, scale):
    if n is None or d is None or d <= 0:
        return None
    q = Decimal(100) * n / d
    return q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


def _py_trunc(c, b):
    if b is None or b == 0:
        return None
    return (Decimal(100) * (c - b) / b).quantize(Decimal("0.01"), rounding=ROUND_DOWN)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(money, money), min_size=200, max_size=200))
def test_pct_and_trunc_match_decimal_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "a decimal(18,6), b decimal(18,6)")
    got = df.select("a", "b", pct(F.col("a"), F.col("b")).alias("p2"), pct(F.col("a"), F.col("b"), scale=4)
                    .alias("p4"), trunc_pct_change(F.col("a"), F.col("b")).alias("t")).collect()
    for r in got:
        assert r.p2 == _py_pct(r.a, r.b, 2)
        assert r.p4 == _py_pct(r.a, r.b, 4)
        assert r.t == _py_trunc(r.a, r.b)


def _py_reason(t):
    import re
    if t is None:
        return "null"
    if not (re.fullmatch(r"\d{9}", t) or re.fullmatch(r"\d{3}-\d{2}-\d{4}", t)):
        return "malformed"
    d = t.replace("-", "")
    a, g, s = int(d[:3]), int(d[3:5]), int(d[5:])
    if a >= 900 and g in ITIN_GROUPS:
        return "itin"
    if a in (0, 666) or a >= 900:
        return "area"
    return "group" if g == 0 else "serial" if s == 0 else "valid"


digits9 = st.integers(0, 999_999_999).map(lambda v: f"{v:09d}")
tins = st.one_of(digits9, digits9.map(lambda t: f"{t[:3]}-{t[3:5]}-{t[5:]}"),
                 st.text(alphabet="0123456789- a", max_size=12), st.none())


@settings(max_examples=1, deadline=None)
@given(st.lists(tins, min_size=300, max_size=300))
def test_tin_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "tin string")
    for r in df.select("tin", ssn_reason(F.col("tin")).alias("r"), valid_ein_prefix(F.col("tin")).alias("e")) \
            .collect():
        assert r.r == _py_reason(r.tin), r.tin
        import re
        ok = r.tin is not None and (re.fullmatch(r"\d{9}", r.tin) or re.fullmatch(r"\d{2}-\d{7}", r.tin))
        assert r.e == ((r.tin[:2] not in INVALID_EIN_PREFIXES) if ok else None), r.tin
