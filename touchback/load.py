"""Command-line loader: one landed dataset into the lake.

    python -m touchback.load --data plays --source /landed --lake /lake \\
        --seasons 2021 2022 --file-format json --dry-run

``--seasons`` takes integers or ``all`` (1999-2022); plays default to the
current season.  Other datasets are full refreshes.
"""

from __future__ import annotations

import argparse

from touchback.plans.lake import load_dataset
from touchback.session import build_session
from touchback.sources.lake import FORMATS
from touchback.sources.tables import current_season

DATASETS = ("plays", "player_weeks", "player_seasons", "rosters", "game_lines", "win_totals",
            "teams")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, choices=DATASETS)
    parser.add_argument("--source", required=True, help="folder of landed tables")
    parser.add_argument("--lake", required=True, help="lake root to write into")
    parser.add_argument("--seasons", nargs="*", default=None)
    parser.add_argument("--file-format", default="json", choices=FORMATS)
    parser.add_argument("--current-season", type=int, default=None)
    parser.add_argument("--dry-run", action="store_true")
    args = parser.parse_args(argv)
    current = args.current_season or current_season()
    if not args.seasons:
        seasons = [current]
    elif args.seasons == ["all"]:
        seasons = "all"
    else:
        seasons = [int(s) for s in args.seasons]
    spark = build_session("touchback-load")
    result = load_dataset(spark, args.data, args.source, args.lake, seasons, args.file_format,
                          args.dry_run, current)
    result.show(100, truncate=False)


if __name__ == "__main__":
    main()
