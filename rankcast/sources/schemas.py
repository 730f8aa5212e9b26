"""Schemas for the input tables, including their CSV headers, and for the feature table."""

from typing import NamedTuple

from rankcast.domain import CAR_KEY, HISTORY_FEATURES, LABEL, TEAM_KEY


class Field(NamedTuple):
    """A column definition. `header` is its name in CSV files; an `optional` column may be absent from the input."""

    name: str
    data_type: str
    header: str | None = None
    nullable: bool = True
    optional: bool = False


class Table(NamedTuple):
    """An input table definition. For each `key`, the row with the highest `version` takes precedence."""

    name: str
    fields: list[Field]
    key: list[str]
    version: str | None = None
    file_kind: str | None = None

    @property
    def needed_fields(self) -> list[Field]:
        return [field for field in self.fields if not field.optional]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)

    def path(self, folder: str, file_format: str = "parquet") -> str:
        return f"{folder}/{self.name}.{file_format}"


_RACE_ID = Field("race_id", "bigint", "raceId", nullable=False)
_DRIVER_ID = Field("driver_id", "bigint", "driverId", nullable=False)
_CONSTRUCTOR_ID = Field("constructor_id", "bigint", "constructorId", nullable=False)
_SEASON = Field("season", "int", "year")
_ROUND = Field("round_no", "int", "round")
_GRID = Field("grid", "int", "grid")
_FINISH_FIELDS = [
    Field("position_order", "int", "positionOrder"),
    Field("status_id", "bigint", "statusId"),
]
_STANDING_FIELDS = [
    Field("points", "double", "points"),
    Field("standing_position", "int", "position"),
]
_MODEL_INPUT_FIELDS = [_GRID, *(Field(name, "double") for name in HISTORY_FEATURES)]

RACES = Table(
    "races",
    [
        _RACE_ID,
        _SEASON,
        _ROUND,
        Field("race_date", "date", "date"),
        Field("circuit_id", "bigint", "circuitId"),
        Field("series_id", "bigint", "seriesId", optional=True),
    ],
    key=["race_id"],
    file_kind="races",
)
RESULTS = Table(
    "race_results",
    [
        Field("result_id", "bigint", "resultId", nullable=False, optional=True),
        _RACE_ID,
        _DRIVER_ID,
        _CONSTRUCTOR_ID,
        _GRID,
        *_FINISH_FIELDS,
        Field("published_at", "timestamp_ntz", optional=True),
    ],
    key=CAR_KEY,
    version="result_id",
    file_kind="results",
)
DRIVER_STANDINGS = Table(
    "driver_standings",
    [
        Field(
            "standing_id", "bigint", "driverStandingsId", nullable=False, optional=True
        ),
        _RACE_ID,
        _DRIVER_ID,
        *_STANDING_FIELDS,
    ],
    key=CAR_KEY,
    version="standing_id",
    file_kind="driver_standings",
)
CONSTRUCTOR_STANDINGS = Table(
    "constructor_standings",
    [
        Field(
            "standing_id",
            "bigint",
            "constructorStandingsId",
            nullable=False,
            optional=True,
        ),
        _RACE_ID,
        _CONSTRUCTOR_ID,
        *_STANDING_FIELDS,
    ],
    key=TEAM_KEY,
    version="standing_id",
    file_kind="constructor_standings",
)
RACE_TABLES = [RACES, RESULTS, DRIVER_STANDINGS, CONSTRUCTOR_STANDINGS]

CORRECTIONS = Table(
    "result_corrections",
    [
        Field("correction_id", "bigint", nullable=False),
        _RACE_ID,
        _DRIVER_ID,
        _CONSTRUCTOR_ID,
        _GRID,
        *_FINISH_FIELDS,
        Field("withdrawn", "boolean", nullable=False),
        Field("issued_at", "timestamp_ntz", nullable=False),
    ],
    key=["correction_id"],
)
STARTING_GRIDS = Table(
    "starting_grids",
    [
        Field("start_id", "bigint", nullable=False, optional=True),
        _RACE_ID,
        _DRIVER_ID,
        _CONSTRUCTOR_ID,
        _GRID,
    ],
    key=CAR_KEY,
    version="start_id",
)
FORECASTS = Table(
    "race_forecasts",
    [
        Field("forecast_id", "bigint", nullable=False),
        _RACE_ID,
        _DRIVER_ID,
        Field("forecaster", "string", nullable=False),
        Field("probability", "double"),
    ],
    key=["forecaster", *CAR_KEY],
    version="forecast_id",
)
REQUESTS = Table(
    "score_requests",
    [
        Field("request_id", "bigint", nullable=False),
        Field("received_at", "timestamp_ntz", nullable=False),
        Field("payload", "string"),
    ],
    key=["request_id"],
)
FORM_ENTRIES = Table(
    "form_entries",
    [Field("entry_id", "bigint", nullable=False), *_MODEL_INPUT_FIELDS],
    key=["entry_id"],
)
UPLOADS = Table(
    "csv_uploads",
    [
        Field("upload_id", "bigint", nullable=False),
        Field("file_kind", "string", nullable=False),
        Field("file_text", "string"),
    ],
    key=["upload_id"],
)
FEATURE_TABLE = Table(
    "features",
    [
        _RACE_ID,
        _SEASON,
        _ROUND,
        _DRIVER_ID,
        _CONSTRUCTOR_ID,
        Field(LABEL, "int", nullable=False),
        *_MODEL_INPUT_FIELDS,
    ],
    key=CAR_KEY,
)
