"""Ad hoc SQL queries against the stored tables."""

from typing import Any

from pyspark.sql import DataFrame

from matchform.jobs.refresh import FORM_TABLE, SEASON_TABLE
from matchform.operators.standings import with_league_name
from matchform.sources.store import Store

LEAGUES = "leagues"
STANDINGS_VIEWS = {"standings": FORM_TABLE, "season_standings": SEASON_TABLE}


def stored_views(store: Store) -> dict[str, DataFrame]:
    """Return all stored tables by name, plus standings views enriched with league names."""
    views = {name: store.read(name) for name in store.names()}
    for view_name, table_name in STANDINGS_VIEWS.items():
        if table_name in views and LEAGUES in views:
            views[view_name] = with_league_name(views[table_name], views[LEAGUES])
    return views


def query_tables(
    store: Store, statement: str, parameters: dict[str, Any] | None = None
) -> DataFrame:
    """Register ``stored_views`` as session-scoped temporary views and run a SQL statement.

    Values for ``:name`` markers are bound as parameters, never interpolated into the statement.
    """
    for name, view in stored_views(store).items():
        view.createOrReplaceTempView(name)
    return store.spark.sql(statement, args=parameters)
