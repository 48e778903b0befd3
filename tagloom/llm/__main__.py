"""Run one corpus report on a directory of tables and write the result as Parquet."""

import argparse

from tagloom.llm.queries import REPORTS
from tagloom.scratch import clear_scratch
from tagloom.session import build_session


def main() -> None:
    """Parse the command-line arguments and run the selected report."""
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="python -m tagloom.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    with build_session("tagloom-corpus") as spark:
        try:
            reports[args.report](spark, args.data_dir).write.parquet(args.output)
        finally:
            clear_scratch()


if __name__ == "__main__":
    main()
