"""The data model, written as data.

Two layers:

* **Raw sheets** (``RAW_SCHEMAS``): one table per spreadsheet sheet, as the
  load job receives it. Dates are timestamps without a time zone; the model
  uses their calendar day.
* **Model tables** (``MODEL_TABLES``): the 14 typed tables with primary keys,
  required columns and allowed values. Each is built from one raw sheet.

``REFERENCES`` lists the foreign keys between raw sheets with the model table
each one guards; ``MODEL_REFERENCES`` adds those between tables of one sheet. ``CASCADES`` lists which references follow a parent on
delete or key update; all others refuse the change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, B, TS, D = StringType(), IntegerType(), BooleanType(), TimestampNTZType(), DateType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "vaccine_types": _struct(("id", S), ("name", S), ("requireddoses", I),
                             ("tempmin", I), ("tempmax", I)),
    "manufacturers": _struct(("id", S), ("phone", S), ("country", S), ("vaccine", S)),
    "symptoms": _struct(("name", S), ("criticality", B)),
    "sites": _struct(("name", S), ("address", S), ("phone", S)),
    "staff": _struct(("ssno", S), ("name", S), ("birthday", TS), ("phone", S),
                     ("role", S), ("vaccinationstatus", B), ("vaccinationpoint", S)),
    "shifts": _struct(("weekday", S), ("employee", S)),
    "batches": _struct(("id", S), ("vaccine", S), ("amount", I), ("manufacturer", S),
                       ("productiondate", TS), ("expirydate", TS), ("location", S)),
    "transports": _struct(("batch", S), ("departuredate", TS), ("departurepoint", S),
                          ("arrivaldate", TS), ("arrivalpoint", S)),
    "vaccination_events": _struct(("date", TS), ("vaccinationpoint", S), ("batch", S)),
    "patients": _struct(("ssno", S), ("name", S), ("birthday", TS), ("gender", S)),
    "appointments": _struct(("patient", S), ("date", TS), ("vaccinationpoint", S)),
    "diagnoses": _struct(("patient", S), ("symptom", S), ("date", TS)),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Logger data that arrives beside the sheets and is not part of the load.
LOGGER_SCHEMAS: dict[str, StructType] = {
    "temperature_readings": _struct(("batch", S), ("departuredate", TS), ("readat", TS),
                                    ("temperature", DoubleType())),
}
TABLE_SCHEMAS = RAW_SCHEMAS | LOGGER_SCHEMAS


@dataclass(frozen=True)
class ModelTable:
    """One table of the typed model and the raw sheet it is built from.

    ``columns`` maps each model column to its raw column; timestamp columns
    become dates. ``key`` is the primary key, ``nullable`` the columns that
    may be missing, ``allowed`` the closed value sets. ``meets`` is the part of the
    key that brings rows together in one task when they are checked (default: all).
    """

    name: str
    raw: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    meets: tuple[str, ...] = ()

    @property
    def shuffle_by(self) -> tuple[str, ...]:
        return self.meets or self.key

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.columns)

    @property
    def key_is_whole_row(self) -> bool:
        """True when the key spans every column: distinct rows never share it."""
        return set(self.key) == set(self.column_names)


def _same(*names: str) -> tuple[tuple[str, str], ...]:
    return tuple((n, n) for n in names)


# Closed value sets of the model.
ALLOWED_ROLES = ("doctor", "nurse")
ALLOWED_WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday")
ALLOWED_GENDERS = ("F", "M", "O")

# Parents first: this is the order in which the load writes the tables.
MODEL_TABLES: tuple[ModelTable, ...] = (
    ModelTable("manufacturer", "manufacturers", _same("id", "phone"), ("id",)),
    ModelTable("productionfacility", "manufacturers",
               (("manufacturer", "id"), ("country", "country")),
               ("manufacturer", "country")),
    ModelTable("vaccine", "vaccine_types",
               _same("id", "name", "requireddoses", "tempmin", "tempmax"), ("id",)),
    ModelTable("license", "manufacturers",
               (("manufacturer", "id"), ("vaccine", "vaccine")),
               ("manufacturer", "vaccine")),
    ModelTable("vaccinationpoint", "sites", _same("name", "address", "phone"), ("name",)),
    ModelTable("batch", "batches",
               _same("id", "vaccine", "amount", "manufacturer", "productiondate",
                     "expirydate", "location"),
               ("id",), nullable=("location",)),
    ModelTable("transportationlog", "transports",
               _same("batch", "departuredate", "departurepoint", "arrivaldate",
                     "arrivalpoint"),
               ("batch", "arrivaldate", "arrivalpoint"), meets=("batch",)),
    ModelTable("employee", "staff",
               _same("ssno", "name", "birthday", "phone", "role", "vaccinationstatus",
                     "vaccinationpoint"),
               ("ssno",), allowed={"role": ALLOWED_ROLES}),
    ModelTable("shift", "shifts", _same("weekday", "employee"), ("weekday", "employee"),
               allowed={"weekday": ALLOWED_WEEKDAYS}, meets=("employee",)),
    ModelTable("vaccinationevent", "vaccination_events",
               _same("date", "vaccinationpoint", "batch"), ("date", "vaccinationpoint")),
    ModelTable("patient", "patients", _same("ssno", "name", "birthday", "gender"),
               ("ssno",), allowed={"gender": ALLOWED_GENDERS}),
    ModelTable("vaccinationappointment", "appointments",
               _same("patient", "date", "vaccinationpoint"),
               ("patient", "date", "vaccinationpoint"), meets=("patient",)),
    ModelTable("symptom", "symptoms", _same("name", "criticality"), ("name",)),
    ModelTable("diagnosis", "diagnoses", _same("patient", "symptom", "date"),
               ("patient", "symptom", "date"), meets=("patient",)),
)

MODEL = {t.name: t for t in MODEL_TABLES}


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``child.columns`` must match ``parent.key`` unless null.

    ``child`` and ``parent`` are raw sheets; ``model_child`` and
    ``model_parent`` are the model tables the same reference links.
    Timestamp columns are compared by calendar day.
    """

    child: str
    columns: tuple[str, ...]
    parent: str
    key: tuple[str, ...]
    model_child: str
    model_parent: str
    model_columns: tuple[str, ...]
    model_key: tuple[str, ...]

    @property
    def name(self) -> str:
        return f"{self.child}.{'+'.join(self.columns)}->{self.parent}"


def _ref(child, columns, parent, key, model_child, model_parent, model_columns=None,
         model_key=None) -> Reference:
    return Reference(child, tuple(columns), parent, tuple(key), model_child, model_parent,
                     tuple(model_columns or columns), tuple(model_key or key))


REFERENCES: tuple[Reference, ...] = (
    _ref("manufacturers", ["vaccine"], "vaccine_types", ["id"], "license", "vaccine"),
    _ref("batches", ["vaccine"], "vaccine_types", ["id"], "batch", "vaccine"),
    _ref("batches", ["manufacturer"], "manufacturers", ["id"], "batch", "manufacturer"),
    _ref("batches", ["location"], "sites", ["name"], "batch", "vaccinationpoint"),
    _ref("transports", ["batch"], "batches", ["id"], "transportationlog", "batch"),
    _ref("transports", ["departurepoint"], "sites", ["name"], "transportationlog",
         "vaccinationpoint"),
    _ref("transports", ["arrivalpoint"], "sites", ["name"], "transportationlog",
         "vaccinationpoint"),
    _ref("staff", ["vaccinationpoint"], "sites", ["name"], "employee", "vaccinationpoint"),
    _ref("shifts", ["employee"], "staff", ["ssno"], "shift", "employee"),
    _ref("vaccination_events", ["vaccinationpoint"], "sites", ["name"], "vaccinationevent",
         "vaccinationpoint"),
    _ref("vaccination_events", ["batch"], "batches", ["id"], "vaccinationevent", "batch"),
    _ref("appointments", ["patient"], "patients", ["ssno"], "vaccinationappointment",
         "patient"),
    _ref("appointments", ["date", "vaccinationpoint"], "vaccination_events",
         ["date", "vaccinationpoint"], "vaccinationappointment", "vaccinationevent"),
    _ref("diagnoses", ["patient"], "patients", ["ssno"], "diagnosis", "patient"),
    _ref("diagnoses", ["symptom"], "symptoms", ["name"], "diagnosis", "symptom"),
)

# All references of the model. The last two link tables that come from the same
# sheet, so they hold between its raw rows by themselves and matter in the load only.
MODEL_REFERENCES: tuple[Reference, ...] = REFERENCES + (
    _ref("manufacturers", ["id"], "manufacturers", ["id"], "productionfacility", "manufacturer",
         ["manufacturer"]),
    _ref("manufacturers", ["id"], "manufacturers", ["id"], "license", "manufacturer",
         ["manufacturer"]),
)

# Model references that follow their parent: (child table, child columns) ->
# actions. "delete" removes dependent rows, "update" rewrites them; any other
# reference to a changed parent key refuses the change.
CASCADES: dict[tuple[str, tuple[str, ...]], frozenset[str]] = {
    ("productionfacility", ("manufacturer",)): frozenset({"delete", "update"}),
    ("license", ("manufacturer",)): frozenset({"delete", "update"}),
    ("license", ("vaccine",)): frozenset({"delete", "update"}),
    ("batch", ("vaccine",)): frozenset({"update"}),
    ("batch", ("manufacturer",)): frozenset({"update"}),
    ("transportationlog", ("departurepoint",)): frozenset({"update"}),
    ("transportationlog", ("arrivalpoint",)): frozenset({"update"}),
    ("shift", ("employee",)): frozenset({"delete"}),
    ("vaccinationevent", ("vaccinationpoint",)): frozenset({"delete", "update"}),
    ("vaccinationappointment", ("patient",)): frozenset({"delete"}),
    ("diagnosis", ("patient",)): frozenset({"delete"}),
}


def model_schema(table: ModelTable) -> StructType:
    """Spark schema of a model table: raw types, timestamps as dates."""
    raw = RAW_SCHEMAS[table.raw]
    fields = []
    for name, source in table.columns:
        dtype = raw[source].dataType
        if isinstance(dtype, TimestampNTZType):
            dtype = D
        fields.append(StructField(name, dtype, name in table.nullable))
    return StructType(fields)


def timestamp_columns(raw_table: str) -> tuple[str, ...]:
    return tuple(f.name for f in RAW_SCHEMAS[raw_table].fields
                 if isinstance(f.dataType, TimestampNTZType))
