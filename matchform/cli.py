"""Command-line interface for running queries and table maintenance jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from matchform.functions.dates import DATE_RULES
from matchform.jobs import alias_upkeep, maintenance, publishing, refresh, stored_sql
from matchform.models import forecasts, goals
from matchform.operators.team_results import FORM_GAMES, SEASON_GAMES
from matchform.plans import (
    board,
    fixtures,
    history,
    models,
    names,
    page_requests,
    results,
    standings,
    streams,
)
from matchform.plans.steps import board_steps, name_steps, page_steps, table_steps
from matchform.schemas import CURRENT_SEASON, SOURCE_SCHEMAS
from matchform.session import build_session
from matchform.sources.leagues import main_leagues
from matchform.sources.pages import read_page_folder
from matchform.sources.result_files import read_result_tree
from matchform.sources.store import Store
from matchform.sources.tables import read_source, read_sources

QUERY_MODULES = (
    *(
        results,
        standings,
        fixtures,
        names,
        board,
        page_requests,
        history,
        models,
        streams,
    ),
    *(table_steps, page_steps, name_steps, board_steps),
)
MODELS = {
    "outcomes": forecasts.learn_outcomes,
    "totals": forecasts.learn_totals,
    "goals": goals.learn_strengths,
}


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions that require only ``spark`` and ``data_dir``, by name."""
    return {
        name: func
        for module in QUERY_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and _required_parameters(func) == ["spark", "data_dir"]
    }


def list_queries(_: argparse.Namespace) -> None:
    """List the available queries and their descriptions."""
    lines = [
        f"{name:28}{inspect.getdoc(query)}\n"
        for name, query in available_queries().items()
    ]
    print("".join(lines), end="")


def run_query(arguments: argparse.Namespace) -> None:
    """Run a query on the source tables. Repeat --set for each value of a list parameter."""
    query = available_queries()[arguments.name]
    parameters = inspect.signature(query).parameters
    options = {}
    for name, value in arguments.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{arguments.name} has no parameter {name!r}")
        default = parameters[name].default
        if isinstance(default, tuple):
            options[name] = (*options.get(name, ()), value)
        else:
            options[name] = (
                json.loads(value) if isinstance(default, int | float) else value
            )
    _write_or_show(query(_session(), arguments.data, **options), arguments.out)


def run_sql(arguments: argparse.Namespace) -> None:
    """Run SQL against the stored tables and the standings views."""
    df = stored_sql.query_tables(
        _store(arguments), arguments.statement, dict(arguments.set)
    )
    _write_or_show(df, arguments.out)


def run_refresh(arguments: argparse.Namespace) -> None:
    """Rebuild the stored fixtures, team results and league tables from files and pages."""
    data_dir = arguments.data
    csv_dir = arguments.csv_tree
    page_dir = arguments.page_folder
    if not data_dir and not (csv_dir and page_dir):
        raise SystemExit("refresh needs --data, or both --csv-tree and --page-folder")
    spark, store = _session(), _store(arguments)
    if csv_dir:
        files = read_result_tree(spark, csv_dir, arguments.season)
    else:
        files = read_source(spark, data_dir, "result_files")
    if page_dir:
        pages = read_page_folder(spark, page_dir)
    else:
        pages = read_source(spark, data_dir, "fixture_pages")
    leagues = (
        read_source(spark, data_dir, "leagues") if data_dir else main_leagues(spark)
    )
    windows = (
        arguments.form_games,
        None if arguments.form_only else arguments.season_games,
    )
    refresh.refresh(
        store, files, pages, leagues, arguments.season, *windows, arguments.date_rule
    )
    store.replace(stored_sql.LEAGUES, leagues)


def run_board(arguments: argparse.Namespace) -> None:
    """Publish ratings and previews for the fixtures in a refreshed store."""
    store = _store(arguments)
    if arguments.data:
        aliases = read_source(store.spark, arguments.data, "team_aliases")
    elif store.has(alias_upkeep.ALIASES):
        aliases = store.read(alias_upkeep.ALIASES)
    else:
        aliases = store.spark.createDataFrame([], SOURCE_SCHEMAS["team_aliases"])
    publishing.publish_board(store, aliases, store.read(stored_sql.LEAGUES))


def run_validate(arguments: argparse.Namespace) -> None:
    """Split the loaded results into a clean table and a quarantine table."""
    store = _store(arguments)
    maintenance.validate_results(
        store, read_source(store.spark, arguments.data, "match_results")
    )


def run_update(arguments: argparse.Namespace) -> None:
    """Merge result updates into the stored matches and incrementally update the form table."""
    store = _store(arguments)
    if not store.has(maintenance.MATCHES):
        maintenance.load_matches(
            store, read_source(store.spark, arguments.data, "match_results")
        )
    if not store.has(maintenance.UPDATED_FORM_TABLE):
        maintenance.build_form_table(store)
    maintenance.update_form_table(
        store, read_source(store.spark, arguments.data, "result_updates")
    )


def run_reload(arguments: argparse.Namespace) -> None:
    """Overwrite the stored result lines for divisions that have a new download."""
    store = _store(arguments)
    if not store.has(maintenance.RESULT_LINES):
        matches = read_source(store.spark, arguments.data, "match_results")
        maintenance.load_result_lines(store, matches)
    maintenance.reload_divisions(
        store, read_source(store.spark, arguments.data, "result_files")
    )


def run_aliases(arguments: argparse.Namespace) -> None:
    """Add high-confidence matches to the stored alias lookup and list unmapped names for review."""
    store = _store(arguments)
    if not store.has(alias_upkeep.ALIASES):
        alias_upkeep.initialize_aliases(
            store, read_source(store.spark, arguments.data, "team_aliases")
        )
    inputs = read_sources(
        store.spark, arguments.data, "fixture_list", "match_results", "leagues"
    )
    alias_upkeep.upsert_aliases(store, *inputs, arguments.min_score, arguments.season)


def run_train(arguments: argparse.Namespace) -> None:
    """Fit a model and store it for later scoring."""
    store = _store(arguments)
    matches = read_source(store.spark, arguments.data, "match_results")
    MODELS[arguments.model](store, matches, arguments.season)


def run_stream(arguments: argparse.Namespace) -> None:
    """Start or resume the streaming query that maintains a stored table."""
    options = (arguments.interval, arguments.files_per_batch)
    streams.start(
        _store(arguments), arguments.table, arguments.data, *options
    ).awaitTermination()


def list_superseded(arguments: argparse.Namespace) -> None:
    """List the store's superseded directories so a retention policy can expire them."""
    print(
        "".join(f"{folder}\n" for folder in _store(arguments).superseded_folders()),
        end="",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="matchform", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    common_options = {
        "--data": dict(required=True, help="folder of the source tables"),
        "--store": dict(required=True, help="folder of the stored tables"),
        "--season": dict(default=CURRENT_SEASON),
        "--out": dict(
            help="new folder for all rows as Parquet; otherwise the first are shown"
        ),
        "--set": dict(
            nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
        ),
    }

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **common_options[option])
        return subparser

    add_command("list", list_queries)
    query_cmd = add_command("query", run_query, "--data", "--set", "--out")
    query_cmd.add_argument("name", choices=available_queries(), metavar="NAME")
    add_command("sql", run_sql, "--store", "--set", "--out").add_argument("statement")

    refresh_cmd = add_command("refresh", run_refresh, "--store", "--season")
    refresh_cmd.add_argument(
        "--data", help="folder of the source tables; else follow the main leagues"
    )
    refresh_cmd.add_argument(
        "--page-folder", help="read saved .html pages from this folder"
    )
    refresh_cmd.add_argument(
        "--csv-tree", help="read SEASON/DIVISION.csv files under this folder"
    )
    refresh_cmd.add_argument(
        "--form-games", type=int, default=FORM_GAMES, help="0 for all games"
    )
    refresh_cmd.add_argument(
        "--season-games", type=int, default=SEASON_GAMES, help="0 for all games"
    )
    refresh_cmd.add_argument(
        "--form-only", action="store_true", help="leave out the season tables"
    )
    refresh_cmd.add_argument("--date-rule", choices=DATE_RULES, default=DATE_RULES[0])

    board_cmd = add_command("board", run_board, "--store")
    board_cmd.add_argument(
        "--data", help="folder with team_aliases; else use the stored ones, if any"
    )

    add_command("validate", run_validate, "--data", "--store")
    add_command("update", run_update, "--data", "--store")
    add_command("reload", run_reload, "--data", "--store")
    aliases_cmd = add_command("aliases", run_aliases, "--data", "--store", "--season")
    aliases_cmd.add_argument(
        "--min-score", type=int, default=alias_upkeep.MIN_SIMILARITY_SCORE
    )

    train_cmd = add_command("train", run_train, "--data", "--store", "--season")
    train_cmd.add_argument("model", choices=MODELS)

    stream_cmd = add_command("stream", run_stream, "--data", "--store")
    stream_cmd.add_argument("table", choices=streams.STREAMS)
    stream_cmd.add_argument(
        "--interval", help="such as '1 minute'; otherwise stop once caught up"
    )
    stream_cmd.add_argument(
        "--files-per-batch", type=int, default=streams.FILES_PER_BATCH
    )

    add_command("superseded", list_superseded, "--store")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = build_parser().parse_args(argv)
    arguments.run(arguments)


def _required_parameters(func: Callable) -> list[str]:
    parameters = inspect.signature(func).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _store(arguments: argparse.Namespace) -> Store:
    return Store(_session(), arguments.store)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)
