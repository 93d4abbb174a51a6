"""Run one corpus query over a data folder, and write its result to OUT_DIR/QUERY as Parquet."""

import argparse
from collections.abc import Sequence

from playtally.llm.queries import QUERIES
from playtally.runtime import get_session
from playtally.sources.table import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="playtally.llm", description=__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "--data-dir", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--out-dir", required=True, help="the folder for the result")
    args = parser.parse_args(argv)
    result = queries[args.query](get_session(), args.data_dir)
    write_table(result, args.query, args.out_dir)


if __name__ == "__main__":
    main()
