"""Builders for small made-up inputs shared by the tests."""

from __future__ import annotations

import datetime as dt

from marquee.sources.tables import FILM_COLUMNS

FEED_DDL = (
    "source_file string, landed_at timestamp_ntz, reported_at timestamp_ntz, title string, genre string, "
    "director string, release_year string, release_date string, production_budget string, us_box_office string, "
    "global_box_office string, opening_day_sales string, first_week_us_sales string, imdb_rating string, "
    "rotten_tomatoes_score string"
)
RATING_DDL = "source_file string, landed_at timestamp_ntz, title string, rating string, year string, category string"
LANDING_DDL = "file_id bigint, source string, file_name string, landed_at timestamp_ntz, content string"

T0 = dt.datetime(2024, 1, 1)

# A made-up film file: spaced first header, a repeated line, blanks, junk.
EDGE_CSV = """ Title ,Genre,Director,Release Year,Release Date,Production Budget,US Box Office,Global Box Office,Opening Day Sales,First Week US Sales,IMDb Rating,Rotten Tomatoes Score
Alpha,Action,Ames,1999,1999-12-31,100,200,400,30,90,8.0,90
Alpha,Action,Ames,1999,1999-12-31,100,200,400,30,90,8.0,90
Beta,Action,Ames,2000,2000-03-01,200,100,200,8,40,,55
Gamma,Drama,Brook,2009,2009-08-31,50,1000,1500,79,300,7.0,N/A
Delta,Drama,,2010,2010-09-01,100,50,,0,,6.0,40
Epsilon,Drama,Brook,2015,TBD,N/A,100,300,149,,5.0,
Zeta,Comedy,Cole,2020,2020-02-29,,0,90,5,10,6.5,70
Zeta,Comedy,Cole,2020,2020-02-29,0,0,90,5,10,6.5,70
,Action,Ames,2001,2001-05-05,10,10,10,1,1,5.0,50
Eta,,Ames,2001,2001-05-05,10,10,10,1,1,5.0,50
Theta,Action,Ames,unknown,2001-05-05,10,10,10,1,1,5.0,50
"""


def feed_rows(values, source_file="f1.csv", landed_at=T0, reported_at=T0):
    """Feed rows from tuples of the twelve film columns."""
    return [(source_file, landed_at, reported_at, *v) for v in values]


def film(title, genre="Drama", director="D", year="2020", date="2020-01-01", budget="100", us="100",
         world="200", opening="10", week="20", imdb="7.0", rt="80"):
    return (title, genre, director, year, date, budget, us, world, opening, week, imdb, rt)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, FEED_DDL)


def edge_feed(spark):
    """The edge CSV parsed by the landed-file reader, as feed rows."""
    from marquee.sources.landed_csv import read_landed_films

    files = spark.createDataFrame([(1, "films", "edge.csv", T0, EDGE_CSV)], LANDING_DDL)
    return read_landed_films(files).drop("file_id").select(*FILM_COLUMNS)
