"""Command line: refresh the warehouse from a source folder and print the reports.

    python -m riskatlas SOURCE_DIR [--files] [--crlf] [--root WAREHOUSE_DIR] [--master URL] [--large-input]

With ``--files`` the folder holds ``.sql`` dumps and labelled CSV extracts instead of tables.

Exits with status 1, running no report, when the load is refused; the
previously published facts stay current.
"""

from __future__ import annotations

import argparse
import sys

from riskatlas.plans import etl
from riskatlas.plans.from_files import refresh_from_files
from riskatlas.plans.warehouse import LoadError
from riskatlas.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riskatlas", description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="folder holding the delivered source tables")
    parser.add_argument("--files", action="store_true", help="load .sql dumps and CSV extracts as delivered")
    parser.add_argument("--crlf", action="store_true", help="the dumps' lines end in CRLF")
    parser.add_argument("--root", help="warehouse folder (default: under spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--large-input", action="store_true",
                        help="use the sizing settings for very large inputs")
    args = parser.parse_args(argv)
    spark = build_session(args.master, large_input=args.large_input)
    try:
        if args.files:
            etl.show_reports(refresh_from_files(spark, args.source_dir, args.root, ";\r\n" if args.crlf else ";\n"))
        else:
            etl.etl_run(spark, args.source_dir, args.root)
    except LoadError as exc:
        print(f"load refused: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
