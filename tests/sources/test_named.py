import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from terrace.sources.named import DEFAULT_SOURCE, read_source, read_stamped
from tests.support import assert_rows_equal, hour, trip, trips

RECORDS = (trip(1), trip(1), trip(2, fare_amount=None))


@pytest.fixture
def default_view(spark):
    trips(spark, *RECORDS).createTempView(DEFAULT_SOURCE)
    yield DEFAULT_SOURCE
    spark.catalog.dropTempView(DEFAULT_SOURCE)


def test_reads_source_from_dataframe_name_path_or_default(
    spark, table, tmp_path, default_view
):
    df = trips(spark, *RECORDS)
    parquet_path = str(tmp_path / "plain")
    df.write.parquet(parquet_path)
    table.append(df)
    for source in (df, default_view, None, parquet_path, table.path):
        assert_rows_equal(
            read_stamped(spark, source, hour(5)),
            [{**record, "stamp": hour(5)} for record in RECORDS],
        )


def test_unknown_source_name_raises(spark):
    with pytest.raises(AnalysisException):
        read_source(spark, "no_such_table")


@pytest.mark.parametrize(
    ("name", "content"),
    [
        ("rows.CSV", 'fare,zip\n1.5,00501\n,"a ""b""\nc"\n'),
        ("rows.json", '[{"fare": 1.5, "zip": "00501"},\n {"zip": "a \\"b\\"\\nc"}]'),
        ("rows.jsonl", '{"fare": 1.5, "zip": "00501"}\n{"zip": "a \\"b\\"\\nc"}\n'),
    ],
)
def test_infers_text_format_from_extension_and_matches_schema_by_name(
    spark, tmp_path, name, content
):
    (tmp_path / name).write_text(content)
    df = read_source(
        spark, str(tmp_path / name), StructType.fromDDL("zip STRING, fare DOUBLE")
    )
    assert_rows_equal(df, [("00501", 1.5), ('a "b"\nc', None)])
