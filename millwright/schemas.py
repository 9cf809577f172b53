"""Schemas for the four factory logs: column names, data types and string length limits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
DOUBLE = DoubleType()

RECEIVED_AT = "RECEIVED_AT"


@dataclass(frozen=True)
class Field:
    """A reporting table column. ``limit`` is the maximum string length, in code points."""

    name: str
    type: DataType = TEXT
    limit: int | None = None


@dataclass(frozen=True)
class LogSpec:
    """Schema definition for a manually maintained log and its reporting table.

    ``sheet`` lists the source columns, starting with the row ID, and ``derived`` lists those added during cleaning.
    ``date_column`` holds the event date, and the sum of ``control_column`` is the table's control total.
    """

    name: str
    sheet: tuple[Field, ...]
    derived: tuple[Field, ...]
    date_column: str
    control_column: str

    @property
    def raw_name(self) -> str:
        return f"{self.name}_log"

    @property
    def id_column(self) -> str:
        return self.sheet[0].name

    @property
    def fields(self) -> tuple[Field, ...]:
        return self.sheet + self.derived

    @property
    def sheet_columns(self) -> list[str]:
        return [field.name for field in self.sheet]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def limits(self) -> dict[str, int]:
        return {field.name: field.limit for field in self.sheet if field.limit}

    @property
    def sheet_schema(self) -> StructType:
        """The typed schema of the source columns, as used in a lightly cleaned export."""
        return StructType([StructField(field.name, field.type) for field in self.sheet])

    @property
    def schema(self) -> StructType:
        """The reporting table schema, including derived columns."""
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def ddl(self) -> str:
        """``schema`` as a DDL string, for building schemas with additional columns."""
        return ", ".join(
            f"{field.name} {field.type.simpleString()}" for field in self.fields
        )


# Column names, types and length limits of the four reporting tables, in table order.
HEALTH = LogSpec(
    name="machine_health",
    sheet=(
        Field("LOG_ID", limit=20),
        Field("MACHINE_ID", limit=10),
        Field("MACHINE_NAME", limit=50),
        Field("LOCATION", limit=20),
        Field("DATE", DATE),
        Field("SHIFT", limit=20),
        Field("STATUS", limit=20),
        Field("UPTIME_HOURS", DOUBLE),
        Field("DOWNTIME_HOURS", DOUBLE),
        Field("ERROR_CODE", limit=20),
        Field("OPERATOR_ID", limit=10),
        Field("NOTES"),
    ),
    derived=(),
    date_column="DATE",
    control_column="UPTIME_HOURS",
)

PRODUCTION = LogSpec(
    name="production_output",
    sheet=(
        Field("RECORD_ID", limit=20),
        Field("DATE", DATE),
        Field("SHIFT", limit=20),
        Field("LINE_ID", limit=20),
        Field("PRODUCT_TYPE", limit=30),
        Field("UNITS_PLANNED", INT),
        Field("UNITS_PRODUCED", INT),
        Field("UNITS_FAILED", INT),
        Field("OPERATOR_ID", limit=10),
        Field("CYCLE_TIME_MIN", DOUBLE),
        Field("NOTES"),
    ),
    derived=(Field("PASS_RATE_PCT", DOUBLE), Field("EFFICIENCY_PCT", DOUBLE)),
    date_column="DATE",
    control_column="UNITS_PRODUCED",
)

WORKORDERS = LogSpec(
    name="maintenance_workorders",
    sheet=(
        Field("WO_ID", limit=10),
        Field("MACHINE_ID", limit=10),
        Field("MACHINE_NAME", limit=50),
        Field("WO_TYPE", limit=20),
        Field("PRIORITY", limit=20),
        Field("REPORTED_DATE", DATE),
        Field("SCHEDULED_DATE", DATE),
        Field("COMPLETED_DATE", DATE),
        Field("TECHNICIAN_ID", limit=10),
        Field("PARTS_USED", limit=30),
        Field("LABOR_HOURS", DOUBLE),
        Field("STATUS", limit=20),
        Field("ROOT_CAUSE", limit=50),
        Field("COST_USD", DOUBLE),
    ),
    derived=(Field("RESOLUTION_DAYS", INT), Field("OVERDUE_FLAG", INT)),
    date_column="REPORTED_DATE",
    control_column="COST_USD",
)

DEFECTS = LogSpec(
    name="quality_defects",
    sheet=(
        Field("DEFECT_ID", limit=20),
        Field("DATE", DATE),
        Field("SHIFT", limit=20),
        Field("LINE_ID", limit=20),
        Field("MACHINE_ID", limit=10),
        Field("PRODUCT_TYPE", limit=30),
        Field("DEFECT_TYPE", limit=30),
        Field("SEVERITY", limit=20),
        Field("UNITS_AFFECTED", INT),
        Field("INSPECTOR_ID", limit=10),
        Field("DISPOSITION", limit=20),
        Field("REWORK_HOURS", DOUBLE),
        Field("COST_USD", DOUBLE),
        Field("NOTES"),
    ),
    derived=(Field("SEVERITY_SCORE", INT),),
    date_column="DATE",
    control_column="COST_USD",
)

LOGS = (HEALTH, PRODUCTION, WORKORDERS, DEFECTS)
LOGS_BY_NAME = {log.name: log for log in LOGS}
