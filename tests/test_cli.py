import pytest

from terrace.cli import main
from terrace.config import Config, load_config
from tests.support import assert_rows_equal, make_df, hour, trip, trips, values

SALES_CONFIG = """
keys = ["sale"]
order = ["sold_at"]

[fact]
group = ["shop"]
amount = "price"
quantity = "items"
ratio = "unit_price"
count = "sales"

[[expectations]]
name = "has_shop"
condition = "shop IS NOT NULL"
action = "drop"
"""


@pytest.fixture
def terrace(store, capsys):
    """Return a helper that runs a CLI command against the store and returns its stdout."""

    def run_cli(*args):
        main(["--store", store.root, *map(str, args)])
        return capsys.readouterr().out

    return run_cli


def test_cli_refreshes_merges_inspects_and_exports_layers(
    spark, store, terrace, tmp_path
):
    trips(spark, trip(1), trip(2, pickup_zip=None)).write.parquet(
        str(tmp_path / "trips")
    )
    trips(spark, trip(1, fare_amount=12.75)).write.parquet(
        str(tmp_path / "corrections")
    )
    terrace("refresh", "--source", tmp_path / "trips", "--run-time", "2025-01-10T09:00")
    assert values(store.read("reporting"), "last_updated") == [hour(9)]
    terrace("merge", "--source", tmp_path / "corrections", "--batch", 1)

    assert "12.75" in terrace("sql", "SELECT total_revenue FROM reporting")
    assert "has_pickup_zip" in terrace("expectations")
    assert "files_after=1" in terrace("compact", "bronze")
    assert len(terrace("unused", "gold", "--keep-versions", 1).splitlines()) == 1
    assert (
        spark.read.parquet(
            terrace("export", "gold", "--partition-by", "pickup_zip").strip()
        ).count()
        == 1
    )
    terrace("publish", "reporting", "published_zones")
    assert_rows_equal(spark.table("published_zones"), store.read("reporting"))
    spark.sql("DROP VIEW published_zones")
    terrace("ddl", "DROP TABLE gold")
    assert terrace("tables", "gold*").split() == ["gold_export"]


def test_update_supports_custom_dataset_via_config_file(
    spark, store, terrace, tmp_path
):
    sales = [
        (1, "a", 9.0, 3, hour(1)),
        (1, "a", 5.0, 1, hour(2)),
        (2, None, 1.0, 1, hour(1)),
    ]
    schema = "sale INT, shop STRING, price DOUBLE, items INT, sold_at TIMESTAMP"
    make_df(spark, schema, sales).write.parquet(str(tmp_path / "sales"))
    (tmp_path / "sales.toml").write_text(SALES_CONFIG)
    terrace(
        "--config", tmp_path / "sales.toml", "update", "--source", tmp_path / "sales"
    )
    assert_rows_equal(
        store.read("reporting").select("shop", "sales", "total_revenue"),
        [("a", 1, 9.0)],
    )


@pytest.mark.parametrize(
    ("command", "file_format"), [("stream", "parquet"), ("load-files", "csv")]
)
def test_landing_folder_is_ingested_through_to_gold(
    spark, store, terrace, tmp_path, command, file_format
):
    trips(spark, trip(1), trip(2)).write.save(
        str(tmp_path / "landing"), file_format, header=True
    )
    terrace(command, tmp_path / "landing")
    assert values(store.read("gold"), "total_revenue") == [20.0]


def test_empty_config_uses_defaults_and_unknown_key_is_rejected(tmp_path):
    path = tmp_path / "job.toml"
    path.write_text("")
    assert load_config(str(path)) == Config()
    path.write_text('[fact]\namuont = "price"')
    with pytest.raises(ValueError, match="amuont"):
        load_config(str(path))
