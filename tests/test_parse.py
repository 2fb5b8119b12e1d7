import datetime

from cinelake.functions.parse import parse_date, parse_double, parse_int
from cinelake.functions.text import full_name, name_token


def test_numbers_and_dates_convert_only_from_their_shape(spark):
    rows = [
        (" 12.5 ", " 7 ", "2019-02-03"),
        ("1e3", "+42", " 2019-02-03\t"),
        ("-0.5E-2", "-3", "2019-02-30"),
        ("12,500,000", "12,500,000", "02/05/2019"),
        ("n/a", "unknown", ""),
        ("", "", None),
        (None, "99999999999", "2019-2-3"),
        ("12.", "1.0", "2019-02-03T00:00"),
    ]
    df = spark.createDataFrame(rows, "d string, i string, t string")
    got = df.select(parse_double("d"), parse_int("i"), parse_date("t")).collect()
    assert [tuple(r) for r in got] == [
        (12.5, 7, datetime.date(2019, 2, 3)),
        (1000.0, 42, datetime.date(2019, 2, 3)),
        (-0.005, -3, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
        (None, None, None),
    ]


def test_full_name_is_null_when_a_part_is_null(spark):
    # Made-up names for the test.
    df = spark.createDataFrame(
        [(" Ana ", "de la Vega"), (None, "Solo"), ("Mono", None)], "f string, s string"
    )
    assert [r[0] for r in df.select(full_name("f", "s")).collect()] == [" Ana  de la Vega", None, None]


def test_name_tokens_count_empty_pieces_and_never_fail(spark):
    df = spark.createDataFrame([("a b c d",), ("a  b",), ("solo",), (None,), ("",)], "n string")
    got = df.select(name_token("n", 0), name_token("n", 2)).collect()
    assert [tuple(r) for r in got] == [("a", "c"), ("a", "b"), ("solo", None), (None, None), ("", None)]


def test_cluster_settings_scale_with_input():
    from cinelake.config import cluster_settings

    small = cluster_settings(10 * 1024**2, cores=8)
    large = cluster_settings(100 * 1024**4, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
