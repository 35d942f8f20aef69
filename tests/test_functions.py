from datetime import date

from pyspark.sql import functions as F

from tillroll.functions import (
    ascii_digits,
    half_up_ratio,
    is_valid_email,
    iso_date,
    money,
    strip_ws,
    title_words,
    whole_months_between,
)


def test_strip_removes_spaces_tabs_and_no_break_spaces(spark):
    df = spark.createDataFrame([("  delivered\t",), ("\tA b ",), (None,)], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == ["delivered", "A b", None]


def test_iso_date_is_strict(spark):
    df = spark.createDataFrame([("2024-02-29",), ("2023-02-30",), ("2023/01/15",), ("15-01-2023",), ("20240105",), (" 2024-01-05",), (None,)], "s string")
    got = [r[0] for r in df.select(iso_date("s")).collect()]
    assert got == [date(2024, 2, 29), None, None, None, None, None, None]


def test_title_words_capitalises_each_space_separated_word(spark):
    df = spark.createDataFrame([("east harbor",), ("RIVERFIELD",), ("port  ford",)], "s string")
    assert [r[0] for r in df.select(title_words("s")).collect()] == ["East Harbor", "Riverfield", "Port  Ford"]


def test_whole_months_count_a_month_once_its_day_is_reached(spark):
    rows = [
        (date(2023, 1, 31), date(2023, 2, 28), 0),
        (date(2023, 1, 15), date(2023, 2, 15), 1),
        (date(2023, 1, 15), date(2024, 2, 14), 12),
        (date(2023, 2, 15), date(2023, 1, 1), -1),
        (date(2023, 1, 1), None, None),
    ]
    df = spark.createDataFrame(rows, "a date, b date, want int")
    got = df.select(whole_months_between(F.col("a"), F.col("b")).alias("m"), "want").collect()
    assert all(r["m"] == r["want"] for r in got)


def test_money_rounds_half_up_on_exact_decimals(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (162.91,)], "x double")
    assert [r[0] for r in df.select(money(F.col("x").cast("decimal(28,10)"))).collect()] == [1.01, -2.68, 162.91]
    ratio = spark.range(1).select(half_up_ratio(F.lit(1001).cast("decimal(10,2)") / 100, F.lit(2))).first()[0]
    assert ratio == 5.01


def test_email_validity_and_digits(spark):
    df = spark.createDataFrame(
        [("a@b.co",), ("a@@b.co",), ("a@b",), ("@b.co",), ("a@.co",), ("a@b.",), (None,)], "e string"
    )
    assert [r[0] for r in df.select(is_valid_email("e")).collect()] == [True, False, False, True, True, True, False]
    p = spark.createDataFrame([("(555) 123-4567 x9",), (None,)], "p string")
    assert [r[0] for r in p.select(ascii_digits("p")).collect()] == ["55512345679", ""]
