"""Table definitions and schema evolution on write."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import StructField, StructType

from terrace.functions.sqltext import literal, quote, quote_all, type_name

# Table properties used by the writers: compact small files within a single write, compact small
# files across writes, and the target file size.
SIZED_WRITES = "terrace.sizedWrites"
AUTO_COMPACT = "terrace.autoCompact"
FILE_BYTES = "terrace.fileBytes"

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

# Reserved for the metadata columns that identify each row's location on read.
_RESERVED_NAMES = ("_folder", "_write", "_metadata")

# Each type can be losslessly upcast to any later type in its chain.
_TYPE_WIDENING_CHAINS = (
    ("TINYINT", "SMALLINT", "INT", "BIGINT"),
    ("TINYINT", "SMALLINT", "INT", "DOUBLE"),
    ("FLOAT", "DOUBLE"),
)


class SchemaConflictError(ValueError):
    """The incoming schema is incompatible with the table schema. Nothing was written."""


@dataclass(frozen=True)
class Definition:
    """A table's schema, partition columns, comment and properties.

    All columns are nullable. Timestamp partition columns are partitioned by UTC date.
    """

    schema: StructType
    partition_by: tuple[str, ...] = ()
    comment: str = ""
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        object.__setattr__(self, "schema", self.schema.toNullable())
        object.__setattr__(self, "partition_by", tuple(self.partition_by))
        if any(name.lower() in _RESERVED_NAMES for name in self.schema.names):
            raise ValueError(f"a column cannot have one of the names {_RESERVED_NAMES}")
        unknown_columns = [
            name for name in self.partition_by if name not in self.schema.names
        ]
        if unknown_columns:
            raise ValueError(f"unknown partition columns: {unknown_columns}")
        if set(self.partition_by) == set(self.schema.names):
            raise ValueError("a table needs a column that it is not partitioned by")

    @property
    def file_bytes(self) -> int:
        return int(self.properties.get(FILE_BYTES, DEFAULT_FILE_BYTES))

    @property
    def partition_columns(self) -> list[StructField]:
        return [self.schema[name] for name in self.partition_by]

    def is_on(self, property_name: str) -> bool:
        return self.properties.get(property_name, "").lower() == "true"

    def widened(self, incoming_schema: StructType) -> Definition:
        """Return the evolved definition: new columns are appended, and existing columns must keep their type.

        Column names are matched case-insensitively, as in Spark.
        """
        existing_types = {
            column.name.lower(): type_name(column.dataType) for column in self.schema
        }
        new_fields = []
        for column in incoming_schema:
            source_type = type_name(column.dataType)
            target_type = existing_types.get(column.name.lower())
            if target_type is None:
                new_fields.append(StructField(column.name, column.dataType))
            elif not _can_upcast(source_type, target_type):
                raise SchemaConflictError(
                    f"column {column.name!r} is {target_type} in the table but {source_type} in the rows"
                )
        return replace(self, schema=StructType([*self.schema, *new_fields]))

    def require_room_for(self, incoming_schema: StructType) -> None:
        """Raise SchemaConflictError unless the incoming schema is compatible without schema evolution."""
        new_columns = self.widened(incoming_schema).schema.names[len(self.schema) :]
        if new_columns:
            raise SchemaConflictError(f"the table lacks the columns {new_columns}")

    def in_order(self, column_names: Iterable[str]) -> Definition:
        """Return the definition with its columns in the given order."""
        fields_by_name = {column.name.lower(): column for column in self.schema}
        return replace(
            self,
            schema=StructType([fields_by_name[name.lower()] for name in column_names]),
        )

    def column_list(self, column_names: Iterable[str]) -> str:
        """Return the DDL definitions of the given columns."""
        return ",\n".join(
            f"    {quote(name)} {type_name(self.schema[name].dataType)}"
            for name in column_names
        )

    def clauses(self) -> str:
        """Return the CREATE TABLE clauses that follow the table name."""
        clauses = [f"(\n{self.column_list(self.schema.names)}\n)", "USING parquet"]
        if self.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(quote_all(self.partition_by))})"
            )
        if self.comment:
            clauses.append(f"COMMENT {literal(self.comment)}")
        if self.properties:
            pairs = ", ".join(
                f"{literal(key)} = {literal(value)}"
                for key, value in self.properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({pairs})")
        return "\n".join(clauses)

    def to_dict(self) -> dict:
        return {
            **vars(self),
            "schema": self.schema.jsonValue(),
            "properties": dict(self.properties),
        }

    @classmethod
    def from_dict(cls, data: dict) -> Definition:
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})


def _can_upcast(source_type: str, target_type: str) -> bool:
    return source_type in (target_type, "VOID") or any(
        target_type in chain[chain.index(source_type) :]
        for chain in _TYPE_WIDENING_CHAINS
        if source_type in chain
    )
