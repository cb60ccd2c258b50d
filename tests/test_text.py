"""Text column expressions on hand-made rows, including odd ones."""

import datetime

from pyspark.sql import functions as F

from quillspark.functions.text import letter_tokens, plural_stem, publish_date, word_count


def test_word_count_splits_on_single_spaces(spark):
    rows = [("a b c",), ("a b c ",), ("",), (" ",), ("a  b",), ("a\tb c",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(word_count("t")).collect()]
    assert got == [3, 3, 0, 0, 3, 2, None]


def test_letter_tokens_are_lower_case_letter_runs(spark):
    df = spark.createDataFrame([("Nil-by-mouth, 12% ÉCOLE don’t",)], "t string")
    assert df.select(letter_tokens("t")).first()[0] == ["nil", "by", "mouth", "école", "don", "t"]


def test_plural_stem(spark):
    words = ["studies", "boxes", "cases", "staff", "bus", "class", "waits", "toes"]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [r[0] for r in df.select(plural_stem("w")).collect()]
    assert got == ["study", "boxe", "case", "staff", "bus", "class", "wait", "toe"]


def test_publish_date_accepts_only_real_day_month_year(spark):
    rows = ["01/04/2019", "1/4/2019", "31/02/2019", "00/04/2019", "2019-04-01", "29/02/2020",
            "1/4/19", None]
    df = spark.createDataFrame([(r,) for r in rows], "s string")
    got = [r[0] for r in df.select(publish_date("s")).collect()]
    assert got == [datetime.date(2019, 4, 1), datetime.date(2019, 4, 1), None, None, None,
                   datetime.date(2020, 2, 29), None, None]
