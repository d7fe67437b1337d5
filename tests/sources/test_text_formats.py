import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from terrace.sources.csv_text import parse_csv_records
from terrace.sources.json_text import (
    explode_json_records,
    parse_json_files,
    parse_json_lines,
)
from tests.support import assert_rows_equal, collect_dicts, make_df, parse_utc, values

cells = st.text('ab,"\r\n é\\', max_size=6)
csv_tables = st.tuples(
    st.permutations(["a", "b", "other"]),
    st.lists(st.lists(cells, min_size=1, max_size=4)),
)


def files(spark, *contents):
    return make_df(spark, "file INT, content STRING", list(enumerate(contents)))


def test_each_csv_file_is_parsed_with_its_own_header(spark):
    contents = [
        "a,b\n1,2\n",
        '\r\n"b",extra,a\r\n\r\n" x,\n""y""",0,\r\n3\r\n4,5,6,7',
        "A,b\n8,9",
        "a,b\n",
        "",
    ]
    assert_rows_equal(
        parse_csv_records(files(spark, *contents), ["a", "b"]),
        [
            (0, "1", "2"),
            (1, None, ' x,\n"y"'),
            (1, None, "3"),
            (1, "6", "4"),
            (2, None, "9"),
        ],
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(csv_tables, min_size=5, max_size=20))
def test_csv_writer_output_round_trips(spark, tables):
    contents, expected = [], []
    for file_id, (header, rows) in enumerate(tables):
        buffer = io.StringIO(newline="")
        csv.writer(buffer).writerows([header, *rows])
        contents.append(buffer.getvalue())
        expected += [
            (file_id, *(dict(zip(header, row)).get(name) or None for name in "ab"))
            for row in rows
        ]
    assert_rows_equal(parse_csv_records(files(spark, *contents), ["a", "b"]), expected)


def test_csv_parser_preserves_long_fields_and_tolerates_unclosed_quotes(spark):
    long_field = 'line, "quoted"\n' * 50_000
    # The second file is synthetic and contains an unclosed quote.
    parsed_df = parse_csv_records(
        files(spark, 'a\n"' + long_field.replace('"', '""') + '"\n', 'a\n"open,1\n2'),
        ["a"],
    )
    assert [
        record["a"] for record in collect_dicts(parsed_df) if record["file"] == 0
    ] == [long_field]


def test_json_file_must_be_single_complete_array_of_objects(spark):
    valid_contents = ['[{"a": "x", "more": {"a": 1}}, {"A": "y"}]', " [\n] "]
    # Synthetic files that are truncated, have trailing content, or are not an array of objects.
    invalid_contents = ['[{"a": "x"}, {"a"', '[{"a": "x"}] [', '[{"a": "x"}],[{}]']
    invalid_contents += ['{"a": "x"}', '[{"a": "x"}, 1]', "[null]", " "]
    parsed_df = parse_json_files(
        files(spark, *valid_contents, *invalid_contents), ["a"]
    )
    assert values(parsed_df.where("objects IS NOT NULL"), "file") == [0, 1]
    assert_rows_equal(explode_json_records(parsed_df), [(0, "x"), (0, None)])


def test_json_lines_are_classified_as_ok_bad_type_or_malformed(spark):
    schema = StructType.fromDDL("id STRING, riders INT, fare DOUBLE, at TIMESTAMP")
    full_payload = '{"at": "2025-01-31T08:00:00Z", "fare": 3, "riders": 2, "id": " é\\n", "more": [{}]}'
    # The invalid lines are synthetic.
    payloads_by_status = {
        "ok": [full_payload, "{}", ' {"fare": null} '],
        "bad_type": [
            '{"riders": 1.5}',
            '{"fare": true}',
            '{"fare": {"usd": 1}}',
            '{"at": "soon"}',
            '{"fare": ""}',
        ],
        "malformed": [
            '{"id": "a"',
            '{"id": "a"} x',
            "{}{}",
            "{},{}",
            "{}]}",
            "[{}]",
            "[]",
            "null",
            "7",
            '"a"',
            "\t",
        ],
    }
    expected = {
        payload: status
        for status, payloads in payloads_by_status.items()
        for payload in payloads
    }
    lines_df = parse_json_lines(
        make_df(
            spark, "payload STRING", [(payload,) for payload in (*expected, "", "  ")]
        ),
        schema,
    )
    parsed = {line.pop("payload"): line for line in collect_dicts(lines_df)}
    assert {payload: line["status"] for payload, line in parsed.items()} == expected
    assert parsed[full_payload] == {
        "status": "ok",
        "id": " é\n",
        "riders": 2,
        "fare": 3.0,
        "at": parse_utc("2025-01-31 08:00"),
    }
