"""Delivered files made up for the tests: unknown layouts, changed layouts and records cut off on purpose."""

import pytest

from cinelake.plans import delivered_files
from cinelake.plans.ingest import FeedConflictError
from cinelake.sources.text_files import array_elements, by_header, csv_records, json_array_records, json_line_records, read_headed_csv

DAY = "2025-03-03"


def _file(tmp_path, name, text):
    path = tmp_path / name
    path.write_text(text, newline="")
    return str(path)


def test_profile_of_a_csv_with_unknown_columns(spark, tmp_path):
    path = _file(tmp_path, "a.csv", 'Id,a title,day\n1,"x,\n""y"" ",2020-02-30\n 2 ,,2020-02-29\n1e3,"",n/a\n')
    rows = {r.column_name: tuple(r)[1:] for r in delivered_files.profile_film_files(spark, {DAY: path}).collect()}
    assert rows == {
        "Id": (1, "Id", 3, 3, 3, 3, 3, 0), "a title": (2, "a title", 3, 1, 1, 7, 0, 0), "day": (3, "day", 3, 3, 3, 10, 0, 1),
    }


def test_null_and_empty_text_stay_apart(spark, tmp_path):
    path = _file(tmp_path, "a.csv", 'a,b\n,""\n" ",\n')
    assert [tuple(r) for r in read_headed_csv(spark, path).collect()] == [(None, ""), (" ", None)]


def test_broken_csv_records_come_back_whole(spark, tmp_path):
    path = _file(tmp_path, "a.csv", 'a,b,c\n1,"two\nlines",x\n2,"cut\noff"\n3,,\n4,x,y,z\n')
    rows = [tuple(r) for r in csv_records(spark, path, ["a", "b", "c"]).collect()]
    assert [r[:3] for r in rows if r[3] is None] == [("1", "two\nlines", "x"), ("3", None, None)]
    assert [r[3] for r in rows if r[3] is not None] == ['2,"cut\noff"', "4,x,y,z"]


def test_broken_json_lines_come_back_whole(spark, tmp_path):
    path = _file(tmp_path, "a.json", '{"a":1,"b":"x"}\n{"a":2,"b":"y"\n{"a":"n/a"}\n')
    rows = [tuple(r) for r in json_line_records(spark, path, ["a", "b"]).collect()]
    assert [r[:2] for r in rows if r[2] is None] == [("1", "x"), ("n/a", None)]
    assert [r[2] for r in rows if r[2] is not None] == ['{"a":2,"b":"y"']


@pytest.mark.parametrize("text, whole, rest", [
    ('[\n {"a": 1,\n  "b": "}, {"},\n {"a": 2}\n]\n', 2, []), ('[{"a":1},{"a":2', 1, ['{"a":2']), ("[]", 0, []), ("", 0, []), ('{"a":1}', 1, []), ('[{"a":1},', 1, []),
])
def test_array_that_breaks_off_keeps_earlier_records(spark, tmp_path, text, whole, rest):
    elements = list(array_elements(text))
    assert (sum(w for _, w in elements), [t for t, w in elements if not w]) == (whole, rest)
    if text:
        rows = json_array_records(spark, _file(tmp_path, "a.json", text), ["a", "b"]).collect()
        assert sorted(r.a for r in rows if r[2] is None) == [str(i + 1) for i in range(whole)]
        assert [r[2] for r in rows if r[2] is not None] == rest


def test_array_in_parts_is_read_whole(spark, tmp_path):
    # Made up, with the last record cut off on purpose.
    for name, text in (("part-0", '[\n{"a":1},\n{"a":2},\n'), ("part-1", '{"a":3},\n'), ("part-2", '{"a":4},\n{"a":5')):
        _file(tmp_path, name, text)
    rows = json_array_records(spark, str(tmp_path), ["a"]).collect()
    assert (sorted(r.a for r in rows if r[1] is None), [r[1] for r in rows if r[1] is not None]) == (["1", "2", "3", "4"], ['{"a":5'])


def test_columns_are_found_by_header(spark):
    rows = spark.createDataFrame([("1", "2", "3")], ["B", "other", "aa"])
    assert [tuple(r) for r in by_header(rows, ["a", "b", "c"], {"aa": "a"}).collect()] == [("3", "1", None)]
    with pytest.raises(ValueError, match="both name"):
        by_header(rows, ["a", "b"], {"aa": "b"})


def test_film_layouts_load_into_one_table(spark, lake, tmp_path):
    first = _file(tmp_path, "a.csv", "renueve,Title,movieId,ReleaseDate\n5,A ,1,2020-01-02\n5,A ,1,2020-01-02\n")
    second = _file(tmp_path, "b.csv", "movieId,title,movieStatus,yearRealeseDate\n1,A,Released,2020\nx,,,\n")
    films = delivered_files.load_film_layouts(spark, lake, {"2025-03-03": first, "2025-03-10": second})
    got = sorted((r.file_date, r.movie_id or 0, r.title, r.revenue, str(r.release_date), r.year_release_date, r.movie_status) for r in films.collect())
    assert got == [
        ("2025-03-03", 1, "A ", 5.0, "2020-01-02", None, None), ("2025-03-10", 0, None, None, "None", None, None), ("2025-03-10", 1, "A", None, "None", 2020, "Released"),
    ]
    third = _file(tmp_path, "c.csv", "movieId,title\n1,A\n1,B\n")
    with pytest.raises(FeedConflictError):
        delivered_files.load_film_layouts(spark, lake, {"2025-03-17": third})
    assert films.count() == 3


def test_damaged_files_are_loaded_and_set_aside(spark, lake, tmp_path):
    lines = _file(tmp_path, "a.json", '{"movieId":1,"genreId":"junk"}\n{"movieId":2\n{"movieId":3}\n')
    array = _file(tmp_path, "b.json", '[{"movieId":1,"countryId":2},\n{"movieId":1,"coun')
    counts = delivered_files.load_damaged_files(spark, lake, {"movie_genre": {DAY: lines}, "production_country": {DAY: array}})
    assert sorted(tuple(r) for r in counts.collect()) == [("raw_movie_genre", DAY, 2, 1), ("raw_production_country", DAY, 1, 1)]
    links = spark.read.parquet(lake.path("bronze", "raw_movie_genre"))
    assert sorted((r.movieId, r.genreId) for r in links.collect()) == [(1, None), (3, None)]
    aside = spark.read.parquet(lake.path("bronze", "quarantine"))
    assert {r.record for r in aside.collect()} == {'{"movieId":2', '{"movieId":1,"coun'}
