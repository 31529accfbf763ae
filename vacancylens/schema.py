"""Declared layout of the vacancy store.

The store holds one flat row per collected vacancy.  Each column is declared
once here with the JSON path it is read from in a search reply item and its
Spark type; every reader, converter and checker derives from this list, so the
Spark schema, the projection of a reply and the type checks cannot drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

BIGINT = "bigint"
STRING = "string"
DOUBLE = "double"
TIMESTAMP = "timestamp"
DATE = "date"

_SPARK_TYPES = {
    BIGINT: T.LongType(),
    STRING: T.StringType(),
    DOUBLE: T.DoubleType(),
    TIMESTAMP: T.TimestampType(),
    DATE: T.DateType(),
}


@dataclass(frozen=True)
class Field:
    """One stored column: its name, the path of its value in a reply item, and its type."""

    name: str
    path: tuple[str, ...]
    type: str

    @property
    def spark_type(self) -> T.DataType:
        return _SPARK_TYPES[self.type]

    @property
    def json_path(self) -> str:
        return "$" + "".join(f"['{p}']" for p in self.path)


def _f(name: str, path: str, type_: str) -> Field:
    return Field(name, tuple(path.split(".")), type_)


# The 66 columns read from a reply item, in stored order, with the dotted path
# of each value inside the item and the stored type.  Flags are stored as 0/1.
ITEM_FIELDS: tuple[Field, ...] = (
    _f("id", "id", BIGINT),
    _f("premium", "premium", BIGINT),
    _f("name", "name", STRING),
    _f("department_id", "department.id", STRING),
    _f("department_name", "department.name", STRING),
    _f("has_test", "has_test", BIGINT),
    _f("response_letter_required", "response_letter_required", BIGINT),
    _f("area_id", "area.id", BIGINT),
    _f("area_name", "area.name", STRING),
    _f("area_url", "area.url", STRING),
    _f("salary_from", "salary.from", BIGINT),
    _f("salary_to", "salary.to", BIGINT),
    _f("salary_gross", "salary.gross", BIGINT),
    _f("salary_currency", "salary.currency", STRING),
    _f("type_id", "type.id", STRING),
    _f("type_name", "type.name", STRING),
    _f("address_city", "address.city", STRING),
    _f("address_street", "address.street", STRING),
    _f("address_building", "address.building", STRING),
    _f("address_description", "address.description", STRING),
    _f("address_lat", "address.lat", DOUBLE),
    _f("address_lng", "address.lng", DOUBLE),
    _f("address_raw", "address.raw", STRING),
    _f("address_id", "address.id", BIGINT),
    _f("address_metro_station_id", "address.metro.station_id", STRING),
    _f("address_metro_station_name", "address.metro.station_name", STRING),
    _f("address_metro_line_id", "address.metro.line_id", STRING),
    _f("address_metro_line_name", "address.metro.line_name", STRING),
    _f("address_metro_lat", "address.metro.lat", DOUBLE),
    _f("address_metro_lng", "address.metro.lng", DOUBLE),
    _f("response_url", "response_url", STRING),
    _f("sort_point_distance", "sort_point_distance", STRING),
    _f("published_at", "published_at", TIMESTAMP),
    _f("created_at", "created_at", TIMESTAMP),
    _f("archived", "archived", BIGINT),
    _f("apply_alternate_url", "apply_alternate_url", STRING),
    _f("insider_interview_id", "insider_interview.id", STRING),
    _f("insider_interview_url", "insider_interview.url", STRING),
    _f("alternate_url", "alternate_url", STRING),
    _f("employer_id", "employer.id", BIGINT),
    _f("employer_name", "employer.name", STRING),
    _f("employer_type", "employer.type", STRING),
    _f("employer_site_url", "employer.site_url", STRING),
    _f("employer_discription", "employer.discription", STRING),
    _f("employer_url", "employer.url", STRING),
    _f("employer_branded_description", "employer.branded_description", STRING),
    _f("employer_vacancies_url", "employer.vacancies_url", STRING),
    _f("employer_open_vacancies", "employer.open_vacancies", BIGINT),
    _f("employer_trusted", "employer.trusted", BIGINT),
    _f("employer_alternate_url", "employer.alternate_url", STRING),
    _f("employer_logo_urls_original", "employer.logo_urls.original", STRING),
    _f("employer_logo_urls_240", "employer.logo_urls.240", STRING),
    _f("employer_logo_urls_90", "employer.logo_urls.90", STRING),
    _f("employer_area_id", "employer.area.id", BIGINT),
    _f("employer_area_name", "employer.area.name", STRING),
    _f("employer_area_url", "employer.area.url", STRING),
    _f("employer_blacklisted", "employer.blacklisted", BIGINT),
    _f("snippet_requirement", "snippet.requirement", STRING),
    _f("snippet_responsibility", "snippet.responsibility", STRING),
    _f("counters_responses", "counters.responses", BIGINT),
    _f("contacts_name", "contacts.name", STRING),
    _f("contacts_email", "contacts.email", STRING),
    _f("schedule_id", "schedule.id", STRING),
    _f("schedule_name", "schedule.name", STRING),
    _f("accept_temporary", "accept_temporary", BIGINT),
    _f("url", "url", STRING),
)

# The store adds the local publication day, derived from the text of published_at.
PUBLISHED_DATE = Field("published_date", ("published_at",), DATE)

VACANCY_FIELDS: tuple[Field, ...] = ITEM_FIELDS + (PUBLISHED_DATE,)
VACANCY_COLUMNS: tuple[str, ...] = tuple(f.name for f in VACANCY_FIELDS)

VACANCY_SCHEMA = T.StructType([T.StructField(f.name, f.spark_type, True) for f in VACANCY_FIELDS])

# Recorded replies of the search service, one row per request.
API_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("area", T.LongType(), False),
        T.StructField("page", T.IntegerType(), False),
        T.StructField("status", T.IntegerType(), False),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("body", T.StringType(), True),
    ]
)

# The profession list, one line per row.
SEARCH_TERMS_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("term", T.StringType(), False),
    ]
)

# The city every city-level analysis is about, as the service spells it.
HOME_CITY = "Санкт-Петербург"
# The search region of the city and its suburbs.
HOME_AREA = 2

# Work-schedule names as the service spells them, with English labels, in stacking order.
SCHEDULE_LABELS: tuple[tuple[str, str], ...] = (
    ("Вахтовый метод", "Fly-in fly-out"),
    ("Гибкий график", "Flexible schedule"),
    ("Полный день", "Full day"),
    ("Сменный график", "Shift schedule"),
    ("Удаленная работа", "Remote work"),
)


def field(name: str) -> Field:
    for f in VACANCY_FIELDS:
        if f.name == name:
            return f
    raise KeyError(name)
