"""Command-line interface: run the full analysis on text files, or any query on stored tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from difflib import get_close_matches

from ratinglab.plans.full_analysis import FullAnalysis
from ratinglab.plans.settings import AnalysisSettings
from ratinglab.queries import get_available_queries
from ratinglab.session import build_session
from ratinglab.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given by ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ratinglab").setLevel(logging.INFO)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ratinglab", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL; by default left to spark-submit"
    )
    commands = parser.add_subparsers(required=True)

    analyse = commands.add_parser(
        "analyse", help="from text files to reports, model and ranking"
    )
    analyse.add_argument(
        "ratings", help="file or folder of user_id::item_id::rating::epoch_s"
    )
    analyse.add_argument("movies", help="file or folder of item_id::title::genres")
    analyse.add_argument(
        "output", help="output folder; give the same one again to resume"
    )
    defaults = AnalysisSettings()
    analyse.add_argument(
        "--seed", type=int, default=defaults.seed, help="of the splits and folds"
    )
    analyse.add_argument(
        "--share", type=float, default=defaults.share, help="to hold out, twice"
    )
    analyse.add_argument(
        "--folds", type=int, default=defaults.n_folds, help="of cross-validation"
    )
    analyse.add_argument(
        "--grid", type=float, nargs="+", default=defaults.lams, help="of shrinkages"
    )
    analyse.add_argument(
        "--exclude", nargs="+", default=(), help="primary genres not to model"
    )
    analyse.set_defaults(command=_run_analysis)

    query = commands.add_parser(
        "query", help="run one query on a folder of stored tables"
    )
    query.add_argument(
        "name", type=_validate_query_name, help="one of the names that 'list' prints"
    )
    query.add_argument(
        "tables", help="folder that holds ratings.parquet and the other tables"
    )
    query.add_argument(
        "--output", help="keep the result, and all that the query writes, here"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to print")
    query.set_defaults(command=_run_query)

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _validate_query_name(name: str) -> str:
    if name not in get_available_queries():
        (closest,) = get_close_matches(name, get_available_queries(), n=1, cutoff=0)
        raise argparse.ArgumentTypeError(
            f"there is no query {name}; did you mean {closest}?"
        )
    return name


def _run_analysis(args: argparse.Namespace) -> None:
    grid = tuple(args.grid)
    excluded_genres = tuple(args.exclude)
    settings = AnalysisSettings(
        args.seed, args.share, args.folds, grid, excluded_genres
    )
    spark = build_session(args.master)
    analysis = FullAnalysis(spark, args.ratings, args.movies, args.output, settings)
    analysis.run().orderBy("position").show(truncate=False)


def _run_query(args: argparse.Namespace) -> None:
    query = get_available_queries()[args.name]
    accepts_output = "output" in inspect.signature(query).parameters
    options = {"output": args.output} if accepts_output else {}
    result_df = query(build_session(args.master), args.tables, **options)
    if args.output:
        result_df = write_table(result_df, args.output, "result")
    result_df.show(args.rows)


def _list_queries(args: argparse.Namespace) -> None:
    for name, query in sorted(get_available_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
