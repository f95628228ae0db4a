"""Test CSV parsing with per-file headers. The files are synthetic, and some are deliberately malformed."""

from hooplake.sources.crawler import crawl_schema
from hooplake.sources.csv_archive import (
    parse_archived_gamelogs,
    parse_archive_lines,
    select_malformed_lines,
)
from tests.rows import make_feed_df, values


def files(spark, *csv_texts):
    rows = [
        {"file_path": f"x/gamelogs/s{i}/t/day.csv", "csv_text": text}
        for i, text in enumerate(csv_texts)
    ]
    return make_feed_df(spark, "gamelog_files", rows)


def test_columns_are_mapped_by_per_file_header(spark):
    archive_df = files(
        spark,
        "GAME_ID,PTS,pts,NEW\r\n007,240.0,1,x\r\n",
        'Pts,"TEAM_NAME"\n9," a, ""b"" "',
        "",
        "PTS\n",
    )
    assert values(
        parse_archived_gamelogs(archive_df),
        "partition_0",
        "game_id",
        "pts",
        "team_name",
    ) == [
        ("s0", "007", 240, None),
        ("s1", None, 9, ' a, "b" '),
    ]


def test_invalid_or_out_of_range_numbers_are_null(spark):
    raw_values = [
        "9007199254740993.0",
        "-1",
        "2.5",
        "n/a",
        "1e3",
        " 1",
        "99999999999999999999",
    ]
    archive_df = files(
        spark,
        "GAME_ID,TEAM_ID,FG_PCT\n"
        + "\n".join(f"{text},{text},{text}" for text in raw_values),
    )
    rows = (
        parse_archived_gamelogs(archive_df)
        .select("game_id", "team_id", "fg_pct")
        .collect()
    )
    assert {text: numbers for text, *numbers in rows} == {
        "9007199254740993.0": [2**53 + 1, float(2**53)],
        "-1": [-1, -1.0],
        "2.5": [None, 2.5],
        "99999999999999999999": [None, 1e20],
    } | dict.fromkeys(["n/a", "1e3", " 1"], [None, None])


def test_malformed_line_is_rejected_without_affecting_next_line(spark):
    archive_df = files(
        spark, 'PTS,TEAM_NAME\n1,"cut off\n2,whole\n3\n4,a,b\n5,"open""\n'
    )
    assert values(parse_archived_gamelogs(archive_df), "pts") == [(2,)]
    assert values(
        select_malformed_lines(parse_archive_lines(archive_df)), "line", "problem"
    ) == [
        ('1,"cut off', "unclosed quote"),
        ("3", "field count"),
        ("4,a,b", "field count"),
        ('5,"open""', "unclosed quote"),
    ]


def test_long_quoted_field_is_not_truncated(spark):
    archive_df = files(spark, 'TEAM_NAME,PTS\n"' + 'a"",' * 50_000 + '",1')
    assert values(parse_archived_gamelogs(archive_df), "team_name") == [
        ('a",' * 50_000,)
    ]


def test_crawler_reports_schema_drift_and_infers_zero_padded_ids_as_strings(spark):
    archive_df = files(spark, "ID,MIN,PTS\n01,240,0\n2,240.0,\n", "PTS,NEW\n")
    assert values(
        crawl_schema(archive_df),
        "column_name",
        "files",
        "first_season",
        "last_season",
        "inferred_type",
    ) == [
        ("id", 1, "s0", "s0", "string"),
        ("min", 1, "s0", "s0", "double"),
        ("new", 1, "s1", "s1", "string"),
        ("pts", 2, "s0", "s1", "bigint"),
    ]
