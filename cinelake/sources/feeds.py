"""The twelve feeds of a drop, declared once.

Each :class:`Feed` states how a delivery is read (file name, format, options,
declared schema), how its rows become silver rows (column expressions), and how
a drop is written (replace the drop's partition, or upsert on a key that
includes the drop).  One generic job loads any feed from its declaration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.functions.parse import parse_date, parse_double, parse_int
from cinelake.functions.text import full_name

REPLACE = "replace"
UPSERT = "upsert"

DROP_COLUMN = "file_date"
AUDIT_COLUMNS = ("ingestion_date", "environment", "file_date")


def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text, which readers accept directly; this needs no
    Spark session at import time."""
    return ddl


@dataclass(frozen=True)
class Delivery:
    """How a drop of a feed arrives as files under ``<root>/<file_date>/``."""

    path: str
    format: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Feed:
    """One feed: raw shape, silver shape and write mode."""

    name: str
    raw_table: str
    raw_schema: str  # DDL, in file order
    delivery: Delivery
    columns: tuple  # (silver column, expression builder) pairs
    mode: str = REPLACE
    key: tuple = ()
    conflict_check: bool = False
    # Upsert feeds keep one copy of each row: of each delivered row when
    # ``distinct_delivered`` (so two different deliveries stay apart), else of
    # each converted row.
    distinct_delivered: bool = False
    raw_key: tuple = ()

    def silver_columns(self) -> list[Column]:
        return [build().alias(name) for name, build in self.columns]

    @property
    def business_columns(self) -> list[str]:
        return [name for name, _ in self.columns]


def _c(name):
    return lambda: F.col(name)


#: Text fields may hold line breaks, and quotes that are doubled.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"'}

MOVIE = Feed(
    name="movie",
    raw_table="raw_movie",
    raw_schema=_schema(
        "movieId BIGINT, title STRING, budget STRING, homepage STRING, overview STRING, "
        "popularity STRING, yearReleaseDate STRING, releaseDate STRING, revenue STRING, "
        "durationTime STRING, movieStatus STRING, tagline STRING, voteAverage STRING, "
        "voteCount STRING, file_date STRING"
    ),
    delivery=Delivery("movie.csv", "csv", CSV_OPTIONS),
    columns=(
        ("movie_id", _c("movieId")),
        ("title", _c("title")),
        ("budget", lambda: parse_double("budget")),
        ("popularity", lambda: parse_double("popularity")),
        ("year_release_date", lambda: parse_int("yearReleaseDate")),
        ("release_date", lambda: parse_date("releaseDate")),
        ("revenue", lambda: parse_double("revenue")),
        ("vote_average", lambda: parse_double("voteAverage")),
        ("duration_time", lambda: parse_int("durationTime")),
        ("vote_count", lambda: parse_int("voteCount")),
    ),
    mode=UPSERT,
    key=("movie_id",),
    conflict_check=True,
)

LANGUAGE = Feed(
    name="language",
    raw_table="raw_language",
    raw_schema=_schema("languageId BIGINT, languageCode STRING, languageName STRING, file_date STRING"),
    delivery=Delivery("language.csv", "csv", CSV_OPTIONS),
    columns=(("language_id", _c("languageId")), ("language_name", _c("languageName"))),
)

GENRE = Feed(
    name="genre",
    raw_table="raw_genre",
    raw_schema=_schema("genreId BIGINT, genreName STRING, file_date STRING"),
    delivery=Delivery("genre.csv", "csv", CSV_OPTIONS),
    columns=(("genre_id", _c("genreId")), ("genre_name", _c("genreName"))),
)

COUNTRY = Feed(
    name="country",
    raw_table="raw_country",
    raw_schema=_schema("countryId BIGINT, countryIsoCode STRING, countryName STRING, file_date STRING"),
    delivery=Delivery("country.json", "json", {"multiLine": "true"}),
    columns=(("country_id", _c("countryId")), ("country_name", _c("countryName"))),
)

PERSON = Feed(
    name="person",
    raw_table="raw_person",
    raw_schema=_schema(
        "personId BIGINT, personName STRUCT<forename: STRING, surname: STRING>, file_date STRING"
    ),
    delivery=Delivery("person.json", "json"),
    columns=(
        ("person_id", _c("personId")),
        ("name", lambda: full_name("personName.forename", "personName.surname")),
    ),
    mode=UPSERT,
    key=("person_id",),
    conflict_check=True,
    distinct_delivered=True,
    raw_key=("personId",),
)

MOVIE_GENRE = Feed(
    name="movie_genre",
    raw_table="raw_movie_genre",
    raw_schema=_schema("movieId BIGINT, genreId BIGINT, file_date STRING"),
    delivery=Delivery("movie_genre.json", "json"),
    columns=(("movie_id", _c("movieId")), ("genre_id", _c("genreId"))),
    mode=UPSERT,
    key=("movie_id", "genre_id"),
)

MOVIE_CAST = Feed(
    name="movie_cast",
    raw_table="raw_movie_cast",
    raw_schema=_schema(
        "movieId BIGINT, personId BIGINT, characterName STRING, genderId INT, castOrder STRING, "
        "file_date STRING"
    ),
    delivery=Delivery("movie_cast.json", "json", {"multiLine": "true"}),
    columns=(
        ("movie_id", _c("movieId")),
        ("person_id", _c("personId")),
        ("character_name", _c("characterName")),
    ),
)

LANGUAGE_ROLE = Feed(
    name="language_role",
    raw_table="raw_language_role",
    raw_schema=_schema("roleId BIGINT, languageRole STRING, ingestion_date DATE, file_date STRING"),
    delivery=Delivery("language_role.json", "json", {"multiLine": "true"}),
    columns=(("role_id", _c("roleId")), ("language_role", _c("languageRole"))),
)

PRODUCTION_COMPANY = Feed(
    name="production_company",
    raw_table="raw_production_company",
    raw_schema=_schema("companyId BIGINT, companyName STRING, file_date STRING"),
    delivery=Delivery("production_company", "csv", CSV_OPTIONS),
    columns=(("company_id", _c("companyId")), ("company_name", _c("companyName"))),
)

MOVIE_COMPANY = Feed(
    name="movie_company",
    raw_table="raw_movie_company",
    raw_schema=_schema("movieId BIGINT, companyId BIGINT, file_date STRING"),
    delivery=Delivery("movie_company", "csv", CSV_OPTIONS),
    columns=(("movie_id", _c("movieId")), ("company_id", _c("companyId"))),
)

MOVIE_LANGUAGE = Feed(
    name="movie_language",
    raw_table="raw_movie_language",
    raw_schema=_schema("movieId BIGINT, languageId BIGINT, languageRoleId BIGINT, file_date STRING"),
    delivery=Delivery("movie_language", "json", {"multiLine": "true"}),
    columns=(("movie_id", _c("movieId")), ("language_id", _c("languageId"))),
)

PRODUCTION_COUNTRY = Feed(
    name="production_country",
    raw_table="raw_production_country",
    raw_schema=_schema("movieId BIGINT, countryId BIGINT, file_date STRING"),
    delivery=Delivery("production_country", "json", {"multiLine": "true"}),
    columns=(("movie_id", _c("movieId")), ("country_id", _c("countryId"))),
)

# Load order of a drop, as the silver table names.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (
        MOVIE,
        LANGUAGE,
        GENRE,
        COUNTRY,
        PERSON,
        MOVIE_GENRE,
        MOVIE_CAST,
        LANGUAGE_ROLE,
        PRODUCTION_COMPANY,
        MOVIE_COMPANY,
        MOVIE_LANGUAGE,
        PRODUCTION_COUNTRY,
    )
}

RAW_TABLES = [f.raw_table for f in FEEDS.values()]

# Link feeds: bridge raw table -> (its other id column, the feed delivering that id, that feed's id column).
BRIDGES = {
    "raw_movie_genre": ("genreId", "raw_genre", "genreId"),
    "raw_movie_cast": ("personId", "raw_person", "personId"),
    "raw_movie_company": ("companyId", "raw_production_company", "companyId"),
    "raw_movie_language": ("languageId", "raw_language", "languageId"),
    "raw_production_country": ("countryId", "raw_country", "countryId"),
}


def silver_schema(feed: Feed) -> str:
    """The silver table's schema: business columns then the audit columns."""
    types = {
        "movie_id": "BIGINT", "title": "STRING", "budget": "DOUBLE", "popularity": "DOUBLE",
        "year_release_date": "INT", "release_date": "DATE", "revenue": "DOUBLE",
        "vote_average": "DOUBLE", "duration_time": "INT", "vote_count": "INT",
        "person_id": "BIGINT", "name": "STRING", "character_name": "STRING",
        "genre_id": "BIGINT", "genre_name": "STRING", "language_id": "BIGINT",
        "language_name": "STRING", "country_id": "BIGINT", "country_name": "STRING",
        "role_id": "BIGINT", "language_role": "STRING", "company_id": "BIGINT",
        "company_name": "STRING",
    }
    cols = [f"{c} {types[c]}" for c in feed.business_columns]
    cols += ["ingestion_date TIMESTAMP", "environment STRING", "file_date STRING"]
    return _schema(", ".join(cols))
