"""Schema definitions for raw dump records, staged rows and the star schema."""

from __future__ import annotations

from dataclasses import dataclass

UNKNOWN = "Unknown"
UNKNOWN_MATCH = "unknown"
UNKNOWN_KEY = 0


@dataclass(frozen=True)
class Field:
    """A dump column's CSV header, raw and staged names, and cleaning rules."""

    header: str
    raw: str
    staged: str
    limit: int | None = None
    lowered: bool = False


# The tracker's export columns in file order, with their character limits in the warehouse.
FIELDS = (
    Field("Id", "bug_id", "bug_id"),
    Field("Project", "project", "project_name", 255),
    Field("Reporter", "reporter", "reporter_name", 100),
    Field("Assigned To", "assigned_to", "assignee_name", 100),
    Field("Priority", "priority", "priority_name", 50, lowered=True),
    Field("Severity", "severity", "severity_name", 50, lowered=True),
    Field(
        "Reproducibility", "reproducibility", "reproducibility_name", 100, lowered=True
    ),
    Field("Product Version", "product_version", "product_version_name", 100),
    Field("Category", "category", "category_name", 100, lowered=True),
    Field("Date Submitted", "date_submitted", "date_submitted"),
    Field("OS", "os", "os_name", 100),
    Field("OS Version", "os_version", "os_version", 100),
    Field("Platform", "platform", "os_platform", 100),
    Field("View Status", "view_status", "view_status_name", 50, lowered=True),
    Field("Updated", "updated", "date_updated"),
    Field("Summary", "summary", "summary", 500),
    Field("Status", "status", "status_name", 50, lowered=True),
    Field("Resolution", "resolution", "resolution_name", 50, lowered=True),
    Field("Fixed in Version", "fixed_in_version", "version_fixed_name", 100),
)
TEXT_FIELDS = tuple(field for field in FIELDS if field.limit)
DATE_FIELDS = tuple(field for field in FIELDS if field.staged.startswith("date_"))


@dataclass(frozen=True)
class Dimension:
    """An insert-only dimension table with a surrogate key. Key 0 is the Unknown member."""

    name: str
    key: str
    columns: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


PROJECT = Dimension("project", "project_id", ("project_name",))
USER = Dimension("user", "user_id", ("username",))
PRIORITY = Dimension("priority", "priority_id", ("priority_name",))
SEVERITY = Dimension("severity", "severity_id", ("severity_name",))
REPRODUCIBILITY = Dimension(
    "reproducibility", "reproducibility_id", ("reproducibility_name",)
)
VERSION = Dimension("version", "version_id", ("version_name",))
CATEGORY = Dimension("category", "category_id", ("category_name",))
OS = Dimension("os", "os_id", ("os_platform", "os_name", "os_version"))
STATUS = Dimension("status", "status_id", ("status_name",))
CALENDAR = Dimension(
    "calendar", "date_id", ("cal_date", "cal_day", "cal_month", "cal_year")
)

RATINGS = (PRIORITY, SEVERITY, REPRODUCIBILITY)
NAME_DIMENSIONS = (PROJECT, USER, *RATINGS, VERSION, CATEGORY, OS, STATUS)
DIMENSIONS = (*NAME_DIMENSIONS, CALENDAR)


@dataclass(frozen=True)
class Role:
    """A dimension role: a fact table foreign key and aliases for the dimension's ``columns``."""

    name: str
    key: str
    dimension: Dimension
    columns: tuple[str, ...]


def _name_role(name: str, dimension: Dimension) -> Role:
    return Role(name, f"{name}_id", dimension, (f"{name}_name",))


def _date_role(name: str, key: str) -> Role:
    return Role(
        name, key, CALENDAR, tuple(f"{name}_{column}" for column in CALENDAR.columns)
    )


NAME_ROLES = (
    _name_role("project", PROJECT),
    _name_role("reporter", USER),
    _name_role("assignee", USER),
    _name_role("priority", PRIORITY),
    _name_role("severity", SEVERITY),
    _name_role("reproducibility", REPRODUCIBILITY),
    _name_role("product_version", VERSION),
    _name_role("version_fixed", VERSION),
    _name_role("category", CATEGORY),
    Role("os", "os_id", OS, OS.columns),
    _name_role("view_status", STATUS),
    _name_role("status", STATUS),
    _name_role("resolution", STATUS),
)
DATE_ROLES = (
    _date_role("start", "start_date_id"),
    _date_role("end", "end_date_id"),
    _date_role("submitted", "date_submitted_id"),
    _date_role("updated", "date_updated_id"),
)
ROLES = {role.name: role for role in (*DATE_ROLES, *NAME_ROLES)}

NAME_KEYS = tuple(role.key for role in NAME_ROLES)
NAME_COLUMNS = tuple(column for role in NAME_ROLES for column in role.columns)
STAGED_KEY = ("snapshot_date", "bug_id")
STAGED_VALUES = (*NAME_COLUMNS, "summary", "date_submitted", "date_updated")


def get_dimension_roles(dimension: Dimension) -> list[Role]:
    """Return the roles that reference ``dimension``."""
    return [role for role in ROLES.values() if role.dimension == dimension]


def to_ddl(column_types: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(
        f"{column} {type_name}" for column, type_name in column_types.items()
    )


RAW_TYPES = {
    "file_name": "string",
    "fetched_at": "timestamp_ntz",
    "bug_id": "bigint",
    **{field.raw: "string" for field in FIELDS[1:]},
}

STAGED_TYPES = {
    "snapshot_date": "date",
    "bug_id": "bigint",
    **dict.fromkeys((*NAME_COLUMNS, "summary"), "string"),
    "date_submitted": "timestamp_ntz",
    "date_updated": "timestamp_ntz",
}

FACT_TABLE = "fact_bug"
FACT_TYPES = {
    "bug_fact_key": "bigint",
    "bug_id": "bigint",
    "start_date_id": "bigint",
    "end_date_id": "bigint",
    "is_current": "boolean",
    "summary": "string",
    "date_submitted_id": "bigint",
    "date_updated_id": "bigint",
    **dict.fromkeys(NAME_KEYS, "bigint"),
}

WAREHOUSE_TYPES = {
    **{
        dimension.table: {
            dimension.key: "bigint",
            **dict.fromkeys(dimension.columns, "string"),
        }
        for dimension in NAME_DIMENSIONS
    },
    CALENDAR.table: {
        "date_id": "bigint",
        "cal_date": "date",
        "cal_day": "int",
        "cal_month": "int",
        "cal_year": "int",
    },
    FACT_TABLE: FACT_TYPES,
}
