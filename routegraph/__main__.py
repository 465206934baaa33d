"""Write the cheapest route from a start node to every other node of an edge list, nearest first."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from routegraph.jobs.route_report import run_route_report


def main(argv: Sequence[str] | None = None) -> None:
    """Run the route report job. The master URL and all Spark configuration come from the launcher."""
    parser = argparse.ArgumentParser(prog="routegraph", description=__doc__)
    parser.add_argument("start", help="id of the start node")
    parser.add_argument(
        "input_path", help="file, folder or glob of src,dst,weight lines"
    )
    parser.add_argument("output_path", help="folder for the report")
    parser.add_argument(
        "--overwrite", action="store_true", help="replace an existing report"
    )
    parser.add_argument(
        "--max-hops", type=int, help="allow only routes of at most this many edges"
    )
    args = parser.parse_args(argv)
    run_route_report(
        SparkSession.builder.appName("routegraph").getOrCreate(), **vars(args)
    )


if __name__ == "__main__":
    main()
