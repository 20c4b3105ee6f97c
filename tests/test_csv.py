"""Tests for CSV file I/O and parsing CSV text columns. Corrupted files are synthetic test data."""

import csv
import io
from collections import Counter

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import col, element_at, size

from searchtide import BY_DATE, BY_REGION, KeywordList
from searchtide.functions.csv_text import parse_csv_records, parse_bigint
from searchtide.operators.handoff import to_csv_lines, infer_column_types, parse_files
from searchtide.sources.files import (
    read_csv,
    read_keyword_files,
    write_csv,
    write_keyword_files,
)
from tests.support import august, collect_row_multiset, make_dataframe

EDGE_CASE_FIELDS = [
    *("", " ", " a ", "\t", "a\nb", "a\r\nb", "\r"),
    *('"', '""', ",", "\\", '\\"', "#", "\\N", "🌊"),
]
edge_case_text = st.text(alphabet='a,"\\ \t\r\n#é🌊', max_size=6)


@given(st.lists(st.none() | edge_case_text, min_size=40, max_size=40))
@example([*EDGE_CASE_FIELDS, None, "x" * 100_000])
def test_csv_files_round_trip(spark, tmp_path, texts):
    rows = [(text, index, text) for index, text in enumerate(texts)]
    schema = "first string, number bigint, last string"
    path = write_csv(make_dataframe(spark, schema, rows), str(tmp_path), "rows")
    assert collect_row_multiset(read_csv(spark, path, schema)) == Counter(rows)


def test_write_csv_overwrites_only_its_own_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    date_path = write_csv(spark.range(3), str(tmp_path), "date")
    region_path = write_csv(spark.range(2), str(tmp_path), "region")
    write_csv(spark.range(0), str(tmp_path), "date")
    assert read_csv(spark, date_path, "id bigint").count() == 0
    assert read_csv(spark, region_path, "id bigint").count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_read_csv_rejects_header_schema_mismatch(spark, tmp_path):
    path = write_csv(spark.range(1), str(tmp_path), "date")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_csv(spark, path, "other bigint").collect()


def test_read_csv_infers_schema_and_drops_index_column(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(',geoName,a b\n0,Córdoba,100\n1,"Tierra, ""TDF""",\n', "utf-8")
    df = read_csv(spark, str(path))
    assert df.dtypes == [("geoName", "string"), ("a b", "int")]
    assert set(collect_row_multiset(df)) == {("Córdoba", 100), ('Tierra, "TDF"', None)}


@given(
    st.lists(
        st.lists(st.lists(edge_case_text, min_size=1, max_size=3), max_size=3),
        min_size=30,
    )
)
@example([[EDGE_CASE_FIELDS], [[text] for text in EDGE_CASE_FIELDS]])
def test_parses_stdlib_csv_writer_output(spark, tables):
    bodies = []
    for table in tables:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(table)
        bodies.append(buffer.getvalue())
    files_df = make_dataframe(spark, "number int, body string", enumerate(bodies))
    parsed = dict(files_df.select("number", parse_csv_records(col("body"))).collect())
    for index, table in enumerate(tables):
        assert parsed[index] == [
            [field or None for field in record] for record in table
        ]


def test_parse_files_flags_only_well_formed_files_as_tables(spark):
    valid = ["a", "a,b\n\n1,2\r\n\r\n", '\n""\n""', 'a\n"1\n\n2"']
    malformed = [
        None,
        "",
        "\n",
        'a\n"open',
        'a\nin"side',
        'a\n"closed"early',
        "a,b\n1",
        "a\rb",
        ' "a"',
    ]
    files_df = make_dataframe(
        spark, "body string", [(body,) for body in valid + malformed]
    )
    is_table_by_body = dict(parse_files(files_df).select("body", "is_table").collect())
    assert is_table_by_body == {body: body in valid for body in valid + malformed}


def test_parses_large_file_without_truncation(spark):
    body = "a,b\n" + '1,"x,y"\n' * 50_000 + '2,"' + '""z' * 200_000 + '"\n'
    parsed_df = parse_files(make_dataframe(spark, "body string", [(body,)]))
    record_count, last_record = parsed_df.select(
        size("records"), element_at("records", -1)
    ).first()
    assert (record_count, last_record) == (50_001, ["2", '"z' * 200_000])


def test_parse_bigint_accepts_digits_with_optional_minus_and_zero_decimal(spark):
    expected = {"37": 37, "37.0": 37, "-007": -7}
    expected |= dict.fromkeys(
        ["37.5", "37.", "<1", "+7", " 7", "7\n", "1e2", "٣", "9" * 30]
    )
    fields_df = make_dataframe(spark, "field string", [(text,) for text in expected])
    assert (
        dict(fields_df.select("field", parse_bigint(col("field"))).collect())
        == expected
    )


def test_infers_narrowest_type_for_each_column(spark):
    body = ",whole,real,flag,day,none\n0,1,1,True,2023-08-01,\n1,,2.5,False,7,\n"
    types_df = infer_column_types(
        make_dataframe(spark, "file_id bigint, body string", [(1, body)])
    )
    assert sorted(collect_row_multiset(types_df.drop("file_id"))) == [
        (2, "whole", "integer", 1, 1),
        (3, "real", "double", 2, 0),
        (4, "flag", "boolean", 2, 0),
        (5, "day", "string", 2, 0),
        (6, "none", "empty", 0, 2),
    ]


def test_file_with_keyword_headers_round_trips(spark, tmp_path):
    keyword_list = KeywordList(['a,"b"', "two\nlines", "c d"])
    regions = [
        (name, "AR-X", index, None, -7, "Aug")
        for index, name in enumerate(EDGE_CASE_FIELDS[1:])
    ]
    columns = ["geoname", "geocode", "score_1", "score_2", "score_3", "mes"]
    rows = [
        {"watchlist_id": 0, "as_of": august(1), **dict(zip(columns, row))}
        for row in regions
    ]
    wide_df = make_dataframe(spark, BY_REGION.handoff_schema, rows)

    lines_df = to_csv_lines(wide_df, keyword_list.as_watchlist(spark), BY_REGION)
    write_keyword_files(lines_df, str(tmp_path), "region")
    (written_file,) = read_keyword_files(spark, str(tmp_path)).collect()
    result_df = keyword_list.read_handoff(spark, str(tmp_path), BY_REGION)

    assert written_file.body.startswith(
        ',geoName,geoCode,"a,""b""","two\nlines",c d,Mes\n0,'
    )
    assert result_df.columns == [
        "geoname",
        "geocode",
        'a,"b"',
        "two\nlines",
        "c_d",
        "mes",
    ]
    assert collect_row_multiset(result_df) == Counter(regions)


def make_numbered_lines(spark, num_files, line_expr="CAST(id AS string)"):
    return spark.range(2 * num_files).selectExpr(
        f"id % {num_files} AS watchlist_id", "id AS line_no", f"{line_expr} AS line"
    )


def test_lists_and_reads_many_small_files_with_few_tasks(spark, tmp_path):
    write_keyword_files(make_numbered_lines(spark, 400), str(tmp_path), "date")
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        files = collect_row_multiset(
            read_keyword_files(spark, str(tmp_path)), "watchlist_id", "body"
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

    assert files == {(i, f"{i}\n{i + 400}\n"): 1 for i in range(400)}
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(tmp_path.name))
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= 8
    )


def test_failed_export_leaves_no_visible_files_and_can_be_retried(spark, tmp_path):
    failing_df = make_numbered_lines(
        spark, 20, "if(id = 7, raise_error('broken'), 'a')"
    )
    with pytest.raises(Exception, match="broken"):
        write_keyword_files(failing_df, str(tmp_path), "date")
    write_keyword_files(make_numbered_lines(spark, 1), f"file://{tmp_path}", "date")
    assert collect_row_multiset(
        read_keyword_files(spark, str(tmp_path)), "kind", "body"
    ) == {("date", "0\n1\n"): 1}


def test_writes_same_files_to_mounted_and_unmounted_storage(
    spark, tmp_path, monkeypatch
):
    write_keyword_files(make_numbered_lines(spark, 3), str(tmp_path), "date")
    monkeypatch.setattr("searchtide.sources.files.mounted_path", lambda *_: None)
    write_keyword_files(make_numbered_lines(spark, 3), str(tmp_path), "region")
    files = collect_row_multiset(
        read_keyword_files(spark, str(tmp_path)), "watchlist_id", "body"
    )
    assert files == {(i, f"{i}\n{i + 3}\n"): 2 for i in range(3)}


def test_read_handoff_preserves_duplicate_dates_with_over_ten_keywords(spark, tmp_path):
    keywords = "abcdefghijkl"
    scores = [range(12), range(50, 62)]
    lines = [["date", *keywords], *(["2023-08-01", *map(str, row)] for row in scores)]
    (tmp_path / "days.csv").write_text("\n".join(map(",".join, lines)))
    result_df = KeywordList(list(keywords)).read_handoff(spark, str(tmp_path), BY_DATE)
    assert collect_row_multiset(result_df) == {
        ("2023-08-01", *row): 1 for row in scores
    }


@pytest.mark.parametrize(
    "body, reason",
    [(",date,b\n0,2023-08-01,1\n", "bad_header"), ("date,a\nx,<1\n", "not_a_score")],
)
def test_read_handoff_rejects_invalid_file(spark, tmp_path, body, reason):
    (tmp_path / "days.csv").write_text(body)
    with pytest.raises(Exception, match=reason):
        KeywordList(["a"]).read_handoff(spark, str(tmp_path), BY_DATE)
