"""Credits per film and drop, and name changes, on rows built here, against brute-force counts."""

from collections import defaultdict

from cinelake.operators.dimensions import name_changes
from cinelake.plans import monitoring
from cinelake.plans.monitoring import credits_by_person, credits_per_film

FILMS = [(1, "d1"), (1, "d1"), (2, "d1"), (3, "d2"), (None, "d2")]
# Made-up credits: a repeated row, NULL performer and character, a film the
# film feed never delivered, and a credit with no film id.
CAST = [
    (1, 10, "Hero", "d1"), (1, 10, "Hero", "d1"), (1, 10, "Villain", "d1"), (1, None, None, "d1"),
    (1, None, None, "d1"), (1, 11, None, "d1"), (3, 12, "Lead", "d1"), (None, 13, "Extra", "d2"),
]


def brute_force_credits():
    films = {f for f in FILMS if f[0] is not None}
    credits, people = defaultdict(set), defaultdict(set)
    for m, p, c, d in CAST:
        credits[(m, d)].add((p, c))
        if p is not None:
            people[(m, d)].add(p)
    keys = films | set(credits)
    return sorted(((m, d, len(credits[(m, d)]), len(people[(m, d)]), (m, d) in films) for m, d in keys),
                  key=lambda r: (r[0] is None, r[0] or 0, r[1]))


def test_credits_per_film_counts_distinct_credits_and_keeps_films_without_any(spark):
    films = spark.createDataFrame(FILMS, "movie_id bigint, file_date string")
    cast = spark.createDataFrame(CAST, "movie_id bigint, person_id bigint, character_name string, file_date string")
    got = [tuple(r) for r in credits_per_film(films, cast).collect()]
    assert sorted(got, key=lambda r: (r[0] is None, r[0] or 0, r[1])) == brute_force_credits()
    assert (2, "d1", 0, 0, True) in got
    assert (3, "d1", 1, 1, False) in got


def test_name_changes_list_each_change_between_delivering_drops(spark):
    # Made-up company names, with a NULL name, a case slip and two names in one drop.
    rows = [
        (1, "Acme", "d1"), (1, "Acme", "d2"), (1, "ACME", "d3"), (1, "ACME", "d5"),
        (2, None, "d1"), (2, "Beta", "d2"), (2, None, "d3"),
        (3, "Zed", "d1"), (3, "Able", "d1"), (3, "Able", "d2"),
        (None, "Nobody", "d1"), (None, "Other", "d2"),
    ]
    df = spark.createDataFrame(rows, "company_id bigint, company_name string, file_date string")
    got = sorted(tuple(r) for r in name_changes(df, "company_id", "company_name").collect())
    assert got == [
        (1, "d2", "d3", "Acme", "ACME"),
        (2, "d1", "d2", None, "Beta"),
        (2, "d2", "d3", "Beta", None),
    ]


def test_credits_by_person_counts_over_all_drops_with_the_latest_name(spark):
    cast = spark.createDataFrame(CAST, "movie_id bigint, person_id bigint, character_name string, file_date string")
    # Made-up people: a rename in a later drop and a NULL surname.
    people = spark.createDataFrame(
        [(10, "Ann Lee", "d1"), (10, "Ann Lee-Park", "d2"), (11, None, "d1"), (12, "Bo Chen", "d1")],
        "person_id bigint, name string, file_date string")
    got = {r.person_id: tuple(r)[1:] for r in credits_by_person(cast, people).collect()}
    expected = {}
    for p in {c[1] for c in CAST}:
        mine = [c for c in CAST if c[1] == p]
        expected[p] = (len({(m, ch) for m, _, ch, _ in mine}), len({m for m, *_ in mine if m is not None}),
                       len({d for *_, d in mine}))
    assert {p: v[1:] for p, v in got.items()} == expected
    assert got[10][0] == "Ann Lee-Park" and got[11][0] is None and got[None][0] is None


def test_credits_are_dealt_evenly_before_distinct_values_are_gathered(spark):
    credits = spark.range(20000).selectExpr("id % 10 AS movie_id", "id AS person_id", "'x' AS character_name", "'d1' AS file_date").coalesce(1)
    films, people = spark.createDataFrame(FILMS, "movie_id bigint, file_date string"), spark.createDataFrame([], "person_id bigint, name string, file_date string")
    for counted in (credits_per_film(films, credits), credits_by_person(credits, people)):
        assert "REPARTITION_BY_NUM" in counted._jdf.queryExecution().toString()


def test_more_credits_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(monitoring, "CREDITS_AT_ONCE", 10)
    rows = spark.range(1000).selectExpr("id AS person_id", "id % 7 AS movie_id")
    assert monitoring._spread(rows, "person_id").rdd.getNumPartitions() == 100
