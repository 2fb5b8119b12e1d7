import math

from pyspark.sql import functions as F

from data_paths import data_dir
from cinelake.plans import monitoring
from cinelake.plans.silver import latest_films
from cinelake.sources.raw import read_raw_table

FOLDER = data_dir("sf0.01")


def test_approx_distinct_within_five_percent(spark):
    got = {r.file_date: r for r in monitoring.run_approx_distinct_films_per_drop(spark, FOLDER).collect()}
    exact = {}
    for table, col, field in (("raw_movie", "movieId", "films"), ("raw_movie_cast", "personId", "people"),
                              ("raw_movie_company", "companyId", "companies")):
        for r in read_raw_table(spark, FOLDER, table).groupBy("file_date").agg(F.count_distinct(col)).collect():
            exact[(r[0], field)] = r[1]
    for (drop, field), n in exact.items():
        if drop in got:
            assert abs(got[drop][field] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark):
    films = latest_films(spark, FOLDER).where(F.col("year_release_date").isNotNull() & (F.col("budget") > 0))
    by_year = {}
    for r in films.select("year_release_date", "budget").collect():
        by_year.setdefault(r[0], []).append(r[1])
    for r in monitoring.run_approx_budget_quantiles_by_year(spark, FOLDER).collect():
        values = sorted(by_year[r.year_release_date])
        n = len(values)
        assert r.films == n
        for q, got in ((0.5, r.p50_budget), (0.9, r.p90_budget)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0)
