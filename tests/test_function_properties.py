"""Column expressions agree with plain Python on arbitrary strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newslens.functions import parse_score, publish_day, tokens

TEXT = st.text(alphabet=st.sampled_from(list("ab oO,.-é́ \t")), max_size=12)
SCORE = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.sampled_from(["n/a", "0,25", "", " 1.5 ", "1e5", "-.5", "+2.", "1.2.3", "e5", " -1.0e-3"]),
    st.text(alphabet=st.sampled_from(list("0123456789.eE+- ,")), max_size=8),
)
PATTERN = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_score(s):
    t = s.strip(" ")
    return float(t) if PATTERN.fullmatch(t) else None


@settings(max_examples=30, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=20))
def test_tokens_and_day_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(tokens("t").alias("w"), publish_day("t").alias("d")).collect()
    assert [r.w for r in got] == [t.split(" ") for t in texts]
    assert [r.d for r in got] == [t.split(" ", 1)[0] for t in texts]


@settings(max_examples=30, deadline=None)
@given(st.lists(SCORE, min_size=1, max_size=20))
def test_scores_match_python(spark, scores):
    df = spark.createDataFrame([(s,) for s in scores], "s string")
    got = [r[0] for r in df.select(parse_score(F.col("s"))).collect()]
    assert got == [python_score(s) for s in scores]
