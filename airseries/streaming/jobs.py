"""Command-line entry points of the live jobs.

``python -m airseries.streaming.jobs <source-host> <source-port> <dest-host> <dest-port>`` reads the
reading feed from a TCP socket in one-second micro-batches, reports each accepted reading with the
running mean PM2.5 over all cities and POSTs every report to ``http://<dest-host>:<dest-port>/submit``.
Add ``--by-city`` for per-city means and ``--markers`` for the plain line-marker job.
Options: ``--checkpoint DIR`` (default: a new folder under ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import sys

USAGE = "Usage: airseries-live <source-hostname> <source-port> <dest-hostname> <dest-port> [--by-city|--markers]"


def parse_args(argv: list[str]) -> dict:
    flags = [a for a in argv if a.startswith("--")]
    positional = [a for a in argv if not a.startswith("--")]
    checkpoint = None
    if "--checkpoint" in argv:
        i = argv.index("--checkpoint")
        checkpoint = argv[i + 1] if i + 1 < len(argv) else None
        positional = [a for a in positional if a != checkpoint]
    if len(positional) < 4:
        raise SystemExit(USAGE)
    return {
        "source_host": positional[0],
        "source_port": int(positional[1]),
        "dest_host": positional[2],
        "dest_port": int(positional[3]),
        "by_city": "--by-city" in flags,
        "markers": "--markers" in flags,
        "checkpoint": checkpoint,
    }


def main(argv: list[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    try:
        args = parse_args(argv)
    except SystemExit as exc:
        print(exc.code, file=sys.stderr)
        raise SystemExit(1) from None

    from airseries.plans.live import LineMarkerBatches
    from airseries.session import get_session, new_work_dir
    from airseries.streaming import delivery
    from airseries.streaming.running import RunningReportBatches
    from airseries.streaming.sinks import skip_empty, start_micro_batches
    from airseries.streaming.sources import socket_lines

    spark = get_session("airseries-live")
    work = args["checkpoint"] or new_work_dir(spark, "live")
    lines = socket_lines(spark, args["source_host"], args["source_port"])
    if args["markers"]:
        # Markers keep no state between batches, so empty batches can be skipped.
        handler = skip_empty(LineMarkerBatches(f"{work}/pairs"))
    else:
        # Running totals are carried through every epoch, empty ones included.
        handler = RunningReportBatches(
            f"{work}/state",
            f"{work}/reports",
            keys=("name",) if args["by_city"] else (),
            url=delivery.submit_url(args["dest_host"], args["dest_port"]),
            transport=delivery.HttpTransport(),
            quarantine_dir=f"{work}/quarantine",
        )
    query = start_micro_batches(lines, _numbered(handler), f"{work}/checkpoint")
    query.awaitTermination()


def _numbered(handler):
    """Give bare socket lines their batch and line ids before the handler runs."""
    from airseries.streaming.sources import number_lines

    def run(batch, epoch_id):
        handler(number_lines(batch, epoch_id), epoch_id)

    return run


if __name__ == "__main__":
    main()
