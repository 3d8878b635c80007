"""Parsing landed CSV text: quoting, line ends, headers, ragged lines."""

import csv
import io

from marquee.sources.landed_csv import read_landed_films, validate_landed_headers
from marquee.sources.tables import FILM_COLUMNS
from tests.helpers import LANDING_DDL, T0

HEADER = "Title,Genre,Director,Release Year,Release Date,Production Budget,US Box Office,Global Box Office,Opening Day Sales,First Week US Sales,IMDb Rating,Rotten Tomatoes Score"

# Made-up landed files covering the dialect's corners.
FILES = [
    (1, "films", "quoted.csv", HEADER + '\n"Comma, Title",Drama,"Doe ""DJ"" Jr",2020,2020-01-01,1,2,3,4,5,6.5,70\n'
     '"Line\nBreak",Drama,X,2021,,1,2,3,4,5,6,7\n'),
    (2, "films", "crlf_bom.csv", "﻿" + HEADER + "\r\nA,Drama,X,2020,2020-01-01,1,2,3,4,5,6,7\r\n\r\nB,Comedy,Y,2021,,,,,,,,\r\n"),
    (3, "films", "ragged.csv", HEADER + "\nShort,Drama\nNoEnd,Drama,Z,2019,2019-05-05,1,2,3,4,5,6,7"),
    (4, "films", "snake.csv", ",".join(FILM_COLUMNS) + ",distributor\n  Padded  ,drama,W,2018,,1,2,3,4,5,6,7,Acme\n"),
    (5, "films", "collide.csv", HEADER + ",release_year\nC,Drama,X,2020,,1,2,3,4,5,6,7,2020\n"),
    (6, "films", "header_only.csv", HEADER + "\n"),
    (7, "films", "no_director.csv", HEADER.replace("Director,", "") + "\nN,Drama,2020,,1,2,3,4,5,6,7\n"),
    (8, "ratings", "r.csv", "Title,Rating,Year\nA,6.5,2020\n"),
    (9, "films", "empty.csv", ""),
    (10, "films", "repeat.csv", HEADER + "\nR,Drama,X,2020,,1,2,3,4,5,6,7\nR,Drama,X,2020,,1,2,3,4,5,6,7\n"),
    (11, "films", "empty_first.csv", HEADER + "\n,Drama,X,2020,,1,2,3,4,5,6,7\n,,,,,,,,,,,\n"),
]


def python_reference(files):
    """Expected rows from Python's csv module and the same column rules."""
    out = []
    for file_id, source, _, content in files:
        if source != "films":
            continue
        text = content[1:] if content.startswith("﻿") else content
        records = [r for r in csv.reader(io.StringIO(text, newline="")) if r and r != [""]]
        if not records:
            continue
        names = [n.strip().lower().replace(" ", "_") for n in records[0]]
        if len(set(names)) < len(names):
            continue
        for rec in records[1:]:
            row = [file_id]
            for c in FILM_COLUMNS:
                v = rec[names.index(c)] if c in names and names.index(c) < len(rec) else None
                row.append(None if v == "" else v)
            out.append(tuple(row))
    return sorted(out, key=repr)


def landing(spark):
    return spark.createDataFrame([(i, s, n, T0, c) for i, s, n, c in FILES], LANDING_DDL)


def test_rows_match_python_csv(spark):
    got = sorted((tuple(r) for r in read_landed_films(landing(spark)).collect()), key=repr)
    assert got == python_reference(FILES)
    titles = {r[1] for r in got}
    assert {"Comma, Title", "Line\nBreak", "  Padded  ", "NoEnd", "Short"} <= titles
    assert [r for r in got if r[1] == "Comma, Title"][0][3] == 'Doe "DJ" Jr'
    assert sum(1 for r in got if r[1] == "R") == 2


def test_quoted_empty_field_is_an_empty_string(spark):
    files = spark.createDataFrame([(1, "films", "q.csv", T0, HEADER + '\n"",Drama,Y,2021,,,,,,,,\n')], LANDING_DDL)
    (row,) = read_landed_films(files).collect()
    assert row.title == "" and row.genre == "Drama" and row.release_date is None


def test_header_validation(spark):
    got = {r.file_id: (r.status, list(r.problem_columns)) for r in validate_landed_headers(landing(spark)).collect()}
    assert got[1] == ("ok", [])
    assert got[2] == ("ok", [])
    assert got[5] == ("collision", ["release_year"])
    assert got[6] == ("ok", [])
    assert got[7] == ("missing", ["director"])
    assert got[8] == ("ok", [])
    assert got[9][0] == "missing"
