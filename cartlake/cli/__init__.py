"""Command-line interface. Exits with 1 if a check or copy fails, or 2 if the command is rejected."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cartlake.cli.arguments import build_parser
from cartlake.plans.ingest import IngestRejectedError
from cartlake.session import start_session
from cartlake.storage.tables import MissingTableError

log = logging.getLogger("cartlake")


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return (
            0
            if args.run(SparkSession.getActiveSession() or start_session(), args)
            else 1
        )
    except (IngestRejectedError, MissingTableError) as exc:
        log.error("%s", exc)
        return 2
