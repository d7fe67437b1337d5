"""Input dataset fixtures for the built-in jobs."""

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.jobs import town as made_up


@dataclass(frozen=True)
class Inputs:
    path: str

    def rows(self, table_name="raw_trips"):
        return pq.read_table(f"{self.path}/{table_name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def town(tmp_path_factory):
    """Write only the synthetic ``town`` dataset."""
    folder = tmp_path_factory.mktemp("town")
    for name, table in made_up.tables().items():
        pq.write_table(table, folder / f"{name}.parquet")
    return Inputs(str(folder))


@pytest.fixture(scope="session")
def city(samples, town, tmp_path_factory):
    """Write the smallest sample dataset, appending the synthetic trips and corrections with negative record IDs."""
    folder = tmp_path_factory.mktemp("city")
    for path in (samples / "sf0.001").glob("*.parquet"):
        table = pq.read_table(path)
        if path.stem in ("raw_trips", "trip_corrections"):
            synthetic = pq.read_table(f"{town.path}/{path.name}").cast(table.schema)
            table = pa.concat_tables(
                [
                    table,
                    synthetic.set_column(
                        0, table.field(0), pc.subtract(-1, synthetic["record_id"])
                    ),
                ]
            )
        pq.write_table(table, folder / path.name)
    return Inputs(str(folder))


@pytest.fixture(scope="session")
def no_rows(samples, tmp_path_factory):
    """Write an empty copy of every sample table."""
    folder = tmp_path_factory.mktemp("no_rows")
    for path in (samples / "sf0.001").glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return Inputs(str(folder))
