"""Shared CLI option groups and helpers that build settings objects from parsed arguments."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter

from rankcast.catalog import QUERIES
from rankcast.domain import DEFAULT_RULES, FIRST_TEST_SEASON, SEED, FeatureRules
from rankcast.models.classifiers import DEFAULT_FOREST, ForestModel, ForestSettings
from rankcast.models.experiments import CANDIDATE_DEPTHS
from rankcast.plans.features import FILE_FORMATS
from rankcast.plans.training import MODEL_KINDS
from rankcast.sources.tables import STREAM_FORMATS


def _add_int_option(
    parser: ArgumentParser, flag: str, default: int, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=int,
        default=default,
        metavar="N",
        help=f"{help_text} (default: {default})",
    )


def _add_choice_option(
    parser: ArgumentParser,
    flag: str,
    choices: tuple[str, ...],
    default: str,
    help_text: str,
) -> None:
    parser.add_argument(
        flag, choices=choices, default=default, help=f"{help_text} (default: {default})"
    )


def source(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, metavar="FOLDER", help="where the input tables are"
    )


def target(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        required=True,
        metavar="FOLDER",
        help="where the job puts its named outputs",
    )


def model(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--model",
        required=True,
        metavar="FOLDER",
        help="the output folder of a training job",
    )


def keyed_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--table",
        required=True,
        metavar="FOLDER",
        help="a table that a job keeps up to date",
    )


def rules(parser: ArgumentParser) -> None:
    _add_int_option(
        parser,
        "--first-season",
        DEFAULT_RULES.first_season,
        "earlier seasons count only as history",
    )
    _add_int_option(
        parser,
        "--form-races",
        DEFAULT_RULES.form_races,
        "earlier races that make up form",
    )
    _add_int_option(
        parser, "--min-places", DEFAULT_RULES.min_places, "known places that form needs"
    )
    _add_int_option(
        parser,
        "--podium-places",
        DEFAULT_RULES.podium_places,
        "places that count as a podium",
    )


def feature_format(parser: ArgumentParser) -> None:
    _add_choice_option(
        parser, "--format", FILE_FORMATS, "csv", "format of the feature file"
    )


def by_car(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--by-car",
        action="store_true",
        help="step constructor history by car, which leaks outcomes",
    )


def from_season(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--from-season",
        type=int,
        required=True,
        metavar="N",
        help="the first season to write",
    )


def split(parser: ArgumentParser) -> None:
    _add_int_option(
        parser,
        "--first-test-season",
        FIRST_TEST_SEASON,
        "this season and later ones are never trained on",
    )


def seed(parser: ArgumentParser) -> None:
    _add_int_option(parser, "--seed", SEED, "the same seed gives the same output")


def trees(parser: ArgumentParser) -> None:
    _add_int_option(parser, "--trees", DEFAULT_FOREST.trees, "trees in the forest")
    _add_int_option(
        parser,
        "--max-bins",
        DEFAULT_FOREST.max_bins,
        "ranges of each feature between which trees can split",
    )
    _add_int_option(
        parser,
        "--max-rows",
        DEFAULT_FOREST.max_rows,
        "labelled rows that each 25 trees learn from, at most",
    )
    seed(parser)


def forest(parser: ArgumentParser) -> None:
    trees(parser)
    _add_int_option(
        parser, "--max-depth", DEFAULT_FOREST.max_depth, "depth of the trees, up to 30"
    )


def depths(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--depths",
        type=int,
        nargs="+",
        default=CANDIDATE_DEPTHS,
        metavar="N",
        help="forests to try",
    )


def keep(parser: ArgumentParser) -> None:
    _add_choice_option(
        parser, "--keep", MODEL_KINDS, ForestModel.kind, "the model to save"
    )


def leagues(parser: ArgumentParser) -> None:
    _add_int_option(parser, "--leagues", 1, "championships of 2,800 results each")


def trigger(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep running, with a batch every such time, e.g. '1 minute'"
    )
    _add_choice_option(
        parser,
        "--input-format",
        STREAM_FORMATS,
        "parquet",
        "format of the arriving files",
    )


def query_name(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="write the rows to FOLDER/NAME.parquet"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "queries:\n" + "\n".join(
        f"  {name}: {query.__doc__}" for name, query in QUERIES.items()
    )


def get_feature_rules(args: Namespace) -> FeatureRules:
    return FeatureRules(
        args.first_season, args.form_races, args.min_places, args.podium_places
    )


def get_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(
        **{
            name: value
            for name, value in vars(args).items()
            if name in ForestSettings._fields
        }
    )
