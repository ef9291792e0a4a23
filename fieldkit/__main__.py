"""``python -m fieldkit <job> <paths...>``: run one command-line job (see fieldkit.jobs),
or ``python -m fieldkit stream-<name> <landing> <output> <checkpoint>`` for a streaming job."""

from __future__ import annotations

import argparse

from fieldkit.jobs import JOBS
from fieldkit.session import build_session
from fieldkit.streaming import jobs as streaming

STREAMS = {
    "stream-group-averages": streaming.stream_group_averages,
    "stream-word-counts": streaming.stream_word_counts,
    "stream-daily-comment-counts": streaming.stream_daily_comment_counts,
    "stream-popular-pages": streaming.stream_popular_pages,
    "stream-host-totals": streaming.stream_host_totals,
    "stream-weather-etl": streaming.stream_weather_etl,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="fieldkit", description=__doc__)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (fn, args) in JOBS.items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().split("\n")[0])
        for a in args:
            p.add_argument(a)
    for name, fn in STREAMS.items():
        p = sub.add_parser(name, help=(fn.__doc__ or "").strip().split("\n")[0])
        for a in ("landing", "output", "checkpoint"):
            p.add_argument(a)
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
        p.add_argument("--interval", default="1 minute")
    ns = parser.parse_args(argv)
    spark = build_session(f"fieldkit-{ns.job}")
    if ns.job in STREAMS:
        q = STREAMS[ns.job](spark, ns.landing, ns.output, ns.checkpoint, available_now=not ns.continuous,
                            processing_time=ns.interval)
        streaming.run(q)
        return
    fn, args = JOBS[ns.job]
    fn(spark, *[getattr(ns, a) for a in args])


if __name__ == "__main__":
    main()
