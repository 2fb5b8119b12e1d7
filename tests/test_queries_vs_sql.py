"""Each job over raw tables against its reference SQL, on the smallest tables and on the odd ones."""

import os

import pytest

from data_paths import data_dir
from oracle import assert_same
from cinelake.plans import  filmography, history, ingest, reports

# Jobs that load the film or person feed fail on purpose when a drop holds two
# different rows for one id, which the odd tables contain.
CLEAN_ONLY = {
    "ingest_all_drops_incremental": (ingest.run_ingest_all_drops_incremental, ingest.INGEST_ALL_DROPS_INCREMENTAL_SQL),
    "mart_filmography": (filmography.run_filmography, filmography.FILMOGRAPHY_SQL),
    "report_original_language": (reports.run_original_language, reports.ORIGINAL_LANGUAGE_SQL),
}


@pytest.mark.parametrize("name", sorted(CLEAN_ONLY))
def test_loading_job_matches_sql(spark, name):
    job, query = CLEAN_ONLY[name]
    folder = data_dir("sf0.001")
    assert_same(job(spark, folder), folder, query)


ODD = data_dir("odd")
