"""DuckDB reference queries for validating the deterministic preprocessing steps."""

from rankcast.domain import FEATURES
from rankcast.features.sql import HISTORY_CTES

_SPLIT_CTES = f"{HISTORY_CTES}, sides AS (SELECT *, if(season < 2023, 'train', 'test') AS side FROM features)"


def _standardize_sql(name: str) -> str:
    train_value = f"if(side = 'train', {name}, NULL)"
    stddev = f"if(count(DISTINCT {train_value}) OVER () > 1, stddev_pop({train_value}) OVER (), 1)"
    return f"({name} - avg({train_value}) OVER ()) / {stddev} AS {name}"


SPLIT_SIZES = f"""
    WITH {_SPLIT_CTES}
    SELECT side, count(*) AS row_count, sum(podium)::BIGINT AS podiums, count(DISTINCT race_id) AS race_count,
           min(season) AS first_season, max(season) AS last_season
    FROM sides GROUP BY side"""

CLASS_WEIGHTS = f"""
    WITH {_SPLIT_CTES}
    SELECT podium, count(*) AS row_count, sum(count(*)) OVER () / (count(*) * count(*) OVER ()) AS weight
    FROM sides WHERE side = 'train' GROUP BY podium"""

STANDARDIZED_FEATURES = f"""
    WITH {_SPLIT_CTES} SELECT race_id, driver_id, side, podium, {", ".join(map(_standardize_sql, FEATURES))} FROM sides"""
