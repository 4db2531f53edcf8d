"""Default divisions, used when no ``leagues`` table is provided."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Main European divisions: code in result files -> league name on fixture pages.
MAIN_LEAGUES = {
    "E0": "Premier League",
    "E1": "Championship",
    "E2": "League One",
    "E3": "League Two",
    "SC0": "Scottish Premiership",
    "SC1": "Scottish Championship",
    "SC2": "Scottish League One",
    "SC3": "Scottish League Two",
    "D1": "German Bundesliga",
    "D2": "German 2. Bundesliga",
    "I1": "Italian Serie A",
    "I2": "Italian Serie B",
    "SP1": "Spanish La Liga",
    "SP2": "Spanish Segunda",
    "F1": "French Ligue 1",
    "F2": "French Ligue 2",
    "N1": "Dutch Eredivisie",
    "B1": "Belgian Pro League",
    "P1": "Portuguese Primeira",
    "T1": "Turkish Super League",
    "G1": "Greek Super League",
}


def main_leagues(spark: SparkSession) -> DataFrame:
    """Return ``MAIN_LEAGUES`` as a DataFrame with ``div_code`` and ``league`` columns."""
    columns = {"div_code": list(MAIN_LEAGUES), "league": list(MAIN_LEAGUES.values())}
    return spark.createDataFrame(pa.table(columns))
