"""The three entity types stored in the lake and their declared columns."""

PATIENTS = "patients"
OBSERVATIONS = "observations"
ENCOUNTERS = "encounters"
ENTITIES = (PATIENTS, OBSERVATIONS, ENCOUNTERS)

# Fallback for files whose name matches no known entity.
UNKNOWN_ENTITY = "other"

# Data columns are ingested from CSV, so they are all strings until a job casts them.
DATA_COLUMNS = {
    PATIENTS: (
        "patient",
        "birthdate",
        "first",
        "last",
        "gender",
        "record_no",
        "member_no",
        "city",
    ),
    OBSERVATIONS: (
        "id",
        "observed_at",
        "patient",
        "encounter",
        "code",
        "value",
        "units",
    ),
    ENCOUNTERS: (
        "id",
        "started_at",
        "stopped_at",
        "patient",
        "code",
        "description",
        "facility",
    ),
}

# Metadata columns added to each routed row: its source file, the values of any undeclared
# columns, and the declared columns missing from the source file.
SOURCE_FILE = "_source_file"
EXTRA_FIELDS = "_other_cells"
ABSENT_COLUMNS = "_absent"

INPATIENT = "inpatient"
ACUTE_CODES = ("emergency", INPATIENT)


def get_data_columns(entity: str) -> tuple[str, ...]:
    """Return the entity's data columns, or an empty tuple for an unknown entity."""
    return DATA_COLUMNS.get(entity, ())
