"""Column expressions on small rows built here, odd values included."""

from pyspark.sql import functions as F

from newslens.functions import (
    decimal_text,
    normalize_platform,
    parse_score,
    platform_of,
    publish_day,
    published_at,
    title_key,
    tokens,
    topic_of,
)


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_tokens_keep_empty_tokens_and_case(spark):
    got = one_col(spark, ["Oil price, up", "oil  up ", "", None, "oil"], tokens)
    assert got == [["Oil", "price,", "up"], ["oil", "", "up", ""], [""], None, ["oil"]]


def test_publish_day_is_text_before_first_space(spark):
    got = one_col(spark, ["2025-01-02 03:04:05", "2025-01-02", "2025-01-02T03:04:05", None],
                  publish_day)
    assert got == ["2025-01-02", "2025-01-02", "2025-01-02T03:04:05", None]


def test_published_at_accepts_two_exact_forms(spark):
    got = one_col(spark, ["2025-01-02 03:04:05", "2025-01-02", "2025-01-02T03:04:05",
                          "2025-02-30 00:00:00", None], lambda c: F.date_format(
        published_at(c), "yyyy-MM-dd HH:mm:ss"))
    assert got == ["2025-01-02 03:04:05", "2025-01-02 00:00:00", None, None, None]


def test_scores(spark):
    values = ["0.5", " -0.25 ", "1.5e-3", "-1.833e-02", ".5", "n/a", "0,25", "", None, "1e5"]
    got = one_col(spark, values, parse_score)
    assert got == [0.5, -0.25, 0.0015, -0.01833, 0.5, None, None, None, None, 100000.0]


def test_platform_names(spark):
    got = one_col(spark, ["Facebook", " facebook ", "Google+", "googleplus", "LinkedIn",
                          "MySpace", None], normalize_platform)
    assert got == ["Facebook", "Facebook", "GooglePlus", "GooglePlus", "LinkedIn", None, None]
    assert one_col(spark, ["Facebook_Economy", "LinkedIn_Obama", "nounderscore"], platform_of) == [
        "Facebook", "LinkedIn", "nounderscore"]
    assert one_col(spark, ["Facebook_Economy", "nounderscore"], topic_of) == ["economy", None]


def test_decimal_text_reads_back(spark):
    values = [4.5, -1.0, 0.020833333333333332, 12345678.958333334, 1e7, 0.0, 73.5, None]
    got = one_col(spark, values, decimal_text, "double")
    assert got[:3] == ["4.5", "-1.0", "0.020833333333333332"]
    for v, text in zip(values, got):
        if v is None:
            assert text is None
        else:
            assert "E" not in text and float(text) == v


def test_title_key_normalises_case_accents_and_spaces(spark):
    # Made-up titles: the same words in composed and decomposed accents, spacing and case.
    composed = "Café  Prices\tRise "
    decomposed = "café prices rise"
    got = one_col(spark, [composed, decomposed], title_key)
    assert got[0] == got[1] == "café prices rise"
