"""Domain definitions shared by all jobs: key columns, feature names and default rules."""

from dataclasses import dataclass

CAR_KEY = ["race_id", "driver_id"]
TEAM_KEY = ["race_id", "constructor_id"]
ENTRY_COLUMNS = ["race_id", "driver_id", "constructor_id"]

# Input features, in the order the model expects. "std" stands for championship standings.
FEATURES = [
    "grid",
    "driver_form_last5",
    "constructor_form_last5",
    "driver_points_std",
    "driver_std_position",
    "constructor_points_std",
    "constructor_std_position",
]
HISTORY_FEATURES = FEATURES[1:]
LABEL = "podium"

PODIUM_PLACES = 3
FORM_RACES = 5
FIRST_SEASON = 2018
FIRST_TEST_SEASON = 2023
DECISION_THRESHOLD = 0.5
SEED = 42

# Valid grid positions for scoring. Training data also includes pit-lane starts and larger grids.
MIN_GRID = 1
MAX_GRID = 24

# Report labels for the two classes and for the podium class's precision, recall and F-score.
CLASS_NAMES = ["no podium", "podium"]
PODIUM_METRICS = ["podium_precision", "podium_recall", "podium_f_score"]


@dataclass(frozen=True)
class FeatureRules:
    """Settings for building feature rows from results. Column names do not depend on these settings.

    Form is the mean finishing position over up to `form_races` prior races and requires `min_places` non-null positions.
    Seasons before `first_season` produce no output rows but are still used as history.
    """

    first_season: int = FIRST_SEASON
    form_races: int = FORM_RACES
    min_places: int = 1
    podium_places: int = PODIUM_PLACES

    def __post_init__(self) -> None:
        if min(self.form_races, self.min_places, self.podium_places) < 1:
            raise ValueError(f"Race and place counts must be at least 1: {self}.")


DEFAULT_RULES = FeatureRules()
