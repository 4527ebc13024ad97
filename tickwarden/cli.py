"""Run the monitor's jobs and queries. Any options may come from a settings file, named as @FILE."""

from __future__ import annotations

import shlex
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickwarden.jobs.archive import QuoteArchive
from tickwarden.jobs.decode import (
    quarantine_records,
    rebuild_latest_quotes,
    store_typed_quotes,
)
from tickwarden.jobs.history import RunOutput, backfill, replay_history, resume_history
from tickwarden.jobs.publish import (
    DEFAULT_SHARDS,
    publish_alarms,
    publish_averages,
    publish_quotes,
)
from tickwarden.jobs.restatement import restate_windows
from tickwarden.jobs.tolerance_history import ToleranceHistory
from tickwarden.jobs.upkeep import reshard_quotes, trim_averages
from tickwarden.operators.feeds import AVERAGES, QUOTES, RESPONSES, Feed
from tickwarden.operators.monitor import Monitor
from tickwarden.operators.windows import Clock, TimeUnit
from tickwarden.plans.catalog import QUERIES
from tickwarden.rules import Rules, WindowRule, build_rule_set, rules_from_table
from tickwarden.session import build_session
from tickwarden.sources import schemas
from tickwarden.sources.folders import Folder
from tickwarden.sources.logs import Log, TopicLog, open_log, enforce_schema
from tickwarden.streaming.alerts import AlarmConfirmer, AlarmThrottle, PriceBoard
from tickwarden.streaming.chain import (
    DeviationAlarmer,
    LatestQuoteKeeper,
    QuoteDeduplicator,
    RunningAverager,
)
from tickwarden.streaming.chart import AverageChart
from tickwarden.streaming.ewma import EwmaAlarmer
from tickwarden.streaming.feed_watch import HeavyKeyWatch, SilenceWatch
from tickwarden.streaming.job import StreamJob
from tickwarden.streaming.live_rules import LiveRulesMonitor, RuleBook
from tickwarden.streaming.monitor import PriceMonitor, QuotePublisher
from tickwarden.streaming.windows import HoppingAverager, TumblingAverager, WindowCloser

# The streaming jobs that need only a folder and perhaps rules: command, job and whether it takes rules.
_FOLLOWERS: dict[str, tuple[Callable[..., StreamJob], bool]] = {
    "stream-tumbling": (TumblingAverager, True),
    "stream-closed": (WindowCloser, True),
    "stream-hopping": (HoppingAverager, False),
    "stream-ewma": (EwmaAlarmer, False),
    "stream-silence": (SilenceWatch, False),
    "stream-heavy-keys": (HeavyKeyWatch, False),
    "stream-board": (PriceBoard, True),
    "stream-chart": (AverageChart, False),
    "stream-throttle": (AlarmThrottle, True),
    "stream-confirm": (AlarmConfirmer, True),
}


class Run:
    """One invocation: its options, and the session that they are resolved against. Each command is a method."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options

    @property
    def output(self) -> Folder:
        """The folder that the command writes to."""
        return Folder(self.spark, self.options.output)

    @property
    def rules(self) -> Rules:
        """The checked window rules, of which there must be at least one."""
        if self.options.rule:
            return build_rule_set(self.options.rule)
        rules = rules_from_table(
            self._table(self.options.rules_table, schemas.WINDOW_RULES)
        )
        if not rules:
            raise ValueError(f"{self.options.rules_table} holds no rule")
        return rules

    def _stored(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path, recursiveFileLookup=True)

    def _table(self, path: str, schema: str) -> DataFrame:
        return enforce_schema(schema, self._stored(path))

    def _input_log(self, feed: Feed) -> Log:
        return open_log(self.spark, self.options.input, feed.keyed or feed.typed)

    def _input(self, feed: Feed) -> DataFrame:
        log = self._input_log(feed)
        return feed.typed_rows(
            log.read()
            if isinstance(log, TopicLog)
            else self._stored(self.options.input)
        )

    def _watchlist(self) -> DataFrame:
        return self._table(self.options.watchlist, schemas.WATCHLIST)

    def _log(self, location: str | None, schema: str) -> Log | None:
        return None if location is None else open_log(self.spark, location, schema)

    def _monitor(self) -> Monitor:
        return Monitor(
            self._input(QUOTES), self.rules, self.options.clock, self.options.time_unit
        )

    def _follow(self, job: StreamJob) -> None:
        job.start(self._input_log(job.feed), self.options.every).awaitTermination()

    def publish(self) -> None:
        """Turn landed provider responses into a raw quote log."""
        log = self._log(self.options.log, schemas.QUOTE_LOG)
        publish_quotes(
            self._input(RESPONSES),
            self._watchlist(),
            self.output,
            self.options.shards,
            log,
        )

    def decode(self) -> None:
        """Turn a raw quote log into typed quotes, rejects and the latest quote per key."""
        log = self._input(Feed(schemas.QUOTE_LOG))
        for job in (store_typed_quotes, quarantine_records, rebuild_latest_quotes):
            job(log, self.output)

    def replay(self) -> None:
        """Replay stored quotes into averages and alarms."""
        replay_history(self._monitor(), self.output)

    def resume(self) -> None:
        """Replay stored quotes from the state that an earlier run left."""
        if self.options.after:
            earlier = RunOutput(Folder(self.spark, self.options.after))
            if not earlier.last_quotes.versions() or not earlier.baselines.versions():
                raise ValueError(f"{self.options.after} holds no finished run's state")
            state = earlier.last_quotes.read(), earlier.baselines.read()
        else:
            last_quotes, averages = self.options.state
            state = self._table(last_quotes, schemas.QUOTE_STORE), self._table(
                averages, schemas.AVERAGE_LOG
            )
        resume_history(self._input(QUOTES), self.rules, *state, self.output)

    def backfill(self) -> None:
        """Run every stage from landed provider responses to alarms."""
        backfill(self._input(RESPONSES), self._watchlist(), self.rules, self.output)

    def publish_averages(self) -> None:
        """Write the running averages of stored quotes as keyed JSON records, to a folder or a topic."""
        publish_averages(
            self._monitor(), self._log(self.options.output, schemas.SERIES_RECORDS)
        )

    def publish_alarms(self) -> None:
        """Write the alarms in a stored averages log as keyed JSON records, to a folder or a topic."""
        publish_alarms(
            self._input(AVERAGES),
            self.rules,
            self._log(self.options.output, schemas.SERIES_RECORDS),
        )

    def trim_averages(self) -> None:
        """Copy the recent part of an averages log, with the baselines that it needs."""
        trim_averages(self._input(AVERAGES), self.output, self.options.cutoff)

    def reshard(self) -> None:
        """Copy stored quotes evenly into a new number of shards, splitting no key or entity."""
        reshard_quotes(
            self._input(Feed(schemas.RAW_QUOTES)), self.output, self.options.shards
        )

    def restate(self) -> None:
        """Store window averages and correct them with late quotes."""
        restate_windows(self._monitor(), self.output)

    def archive(self) -> None:
        """Add a load of quotes to the day-by-day archive."""
        QuoteArchive(self.output).load(self._input(QUOTES))

    def load_tolerances(self) -> None:
        """Merge a load of tolerance edits into the tolerance history."""
        ToleranceHistory(self.output).load(self._input(Feed(schemas.TOLERANCE_CHANGES)))

    def stream_publish(self) -> None:
        """Keep publishing quotes as provider responses land."""
        log = self._log(self.options.log, schemas.QUOTE_LOG)
        job = QuotePublisher(self.output, self._watchlist(), log, self.options.shards)
        self._follow(job)

    def stream_monitor(self) -> None:
        """Run the whole monitor on a raw quote log."""
        logs = {
            name: self._log(getattr(self.options, name), schemas.SERIES_RECORDS)
            for name in ("averages", "alarms")
        }
        logs["kept_quotes"] = self._log(self.options.kept_quotes, schemas.QUOTE_LOG)
        job = PriceMonitor(
            self.output, self.rules, self.options.clock, self.options.time_unit, **logs
        )
        if self.options.history:
            job.publish_history(self._stored(self.options.history))
        self._follow(job)

    def stream_dedup(self) -> None:
        """The first stage alone: drop repeated quotes."""
        logs = [
            self._log(location, schemas.QUOTE_LOG)
            for location in (self.options.kept_quotes, self.options.latest)
        ]
        self._follow(QuoteDeduplicator(self.output, *logs))

    def stream_averages(self) -> None:
        """The second stage alone: publish running window averages."""
        self._follow(
            RunningAverager(
                self.output,
                self.rules,
                self._log(self.options.averages, schemas.SERIES_RECORDS),
            )
        )

    def stream_alarms(self) -> None:
        """The third stage alone: raise alarms from published averages."""
        self._follow(
            DeviationAlarmer(
                self.output,
                self.rules,
                self._log(self.options.alarms, schemas.SERIES_RECORDS),
            )
        )

    def stream_latest(self) -> None:
        """Keep the table of each key's last accepted quote current."""
        job = LatestQuoteKeeper(self.output)
        if self.options.quote_store:
            job.restore(self._table(self.options.quote_store, schemas.QUOTE_STORE))
        self._follow(job)

    def stream_live_rules(self) -> None:
        """Raise alarms by rules that set-rules can change meanwhile."""
        rule_book = RuleBook(Folder(self.spark, self.options.rule_book))
        if not rule_book.read():
            raise ValueError(f"{self.options.rule_book} holds no rule; see set-rules")
        self._follow(LiveRulesMonitor(self.output, rule_book))

    def set_rules(self) -> None:
        """Put a complete set of named rules in force in a rule book."""
        RuleBook(self.output).write(dict(self.options.named_rules))

    def follow(self) -> None:
        """Run one of the jobs that have no options of their own."""
        job, takes_rules = _FOLLOWERS[self.options.command]
        self._follow(job(self.output, self.rules) if takes_rules else job(self.output))

    def query(self) -> None:
        """Run a named query on a data folder, and show or store its result."""
        result = QUERIES[self.options.name](self.spark, self.options.input)
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=False)


class _Parser(ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _rule(text: str) -> WindowRule:
    try:
        return WindowRule.parse(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _named_rule(text: str) -> tuple[str, WindowRule]:
    name, _, rule = text.partition("=")
    return name, _rule(rule)


def _build_parser() -> ArgumentParser:
    paths, rules, timing, watchlist, shards, stream = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    paths.add_argument(
        "--input",
        required=True,
        help="Parquet path; a keyed log may be kafka://HOST:PORT/TOPIC",
    )
    paths.add_argument(
        "--output",
        required=True,
        help="folder for the job's outputs, state and checkpoint",
    )
    rule_source = rules.add_mutually_exclusive_group(required=True)
    rule_source.add_argument(
        "--rule",
        type=_rule,
        action="append",
        help="MINUTES:TOLERANCE[:GRACE]; may be repeated",
    )
    rule_source.add_argument(
        "--rules-table", help="Parquet table of windowtime, grace and tolerance"
    )
    timing.add_argument(
        "--clock",
        type=Clock,
        default=Clock.SHARD,
        help="shard (default), entity or single",
    )
    timing.add_argument(
        "--time-unit", type=TimeUnit, default=TimeUnit.SECONDS, help="s (default) or ms"
    )
    watchlist.add_argument(
        "--watchlist", required=True, help="Parquet table of the symbols to monitor"
    )
    shards.add_argument(
        "--shards",
        type=int,
        default=DEFAULT_SHARDS,
        help="number of shards of a folder log",
    )
    stream.add_argument(
        "--every",
        help='trigger interval, such as "10 seconds"; without it, stop when caught up',
    )

    parser = _Parser(prog="tickwarden", description=__doc__, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        action: Callable[[Run], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__.replace("_", "-"), parents=parents, help=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    log_help = "folder or kafka://HOST:PORT/TOPIC for keyed JSON; by default a log inside the output folder"
    command(Run.publish, paths, watchlist, shards).add_argument("--log", help=log_help)
    command(Run.decode, paths)
    command(Run.replay, paths, rules, timing)
    state = command(Run.resume, paths, rules).add_mutually_exclusive_group(
        required=True
    )
    state.add_argument("--after", help="output folder of an earlier replay or resume")
    state.add_argument(
        "--state",
        nargs=2,
        metavar=("QUOTES", "AVERAGES"),
        help="tables of last quotes and averages",
    )
    command(Run.backfill, paths, watchlist, rules)
    command(Run.publish_averages, paths, rules, timing)
    command(Run.publish_alarms, paths, rules)
    trim = command(Run.trim_averages, paths)
    trim.add_argument(
        "--cutoff",
        required=True,
        type=_instant,
        help="ISO date or time; UTC unless it names an offset",
    )
    command(Run.reshard, paths, shards)
    command(Run.restate, paths, rules, timing)
    command(Run.archive, paths)
    command(Run.load_tolerances, paths)

    command(Run.stream_publish, paths, watchlist, shards, stream).add_argument(
        "--log", help=log_help
    )
    monitor = command(Run.stream_monitor, paths, rules, timing, stream)
    for log in ("--kept-quotes", "--averages", "--alarms"):
        monitor.add_argument(log, help=log_help)
    monitor.add_argument(
        "--history", help="stored quotes to publish in bulk, once, before going live"
    )
    dedup = command(Run.stream_dedup, paths, stream)
    dedup.add_argument("--kept-quotes", help=log_help)
    dedup.add_argument(
        "--latest", help="second folder or compacted topic for the kept quotes"
    )
    command(Run.stream_averages, paths, rules, stream).add_argument(
        "--averages", help=log_help
    )
    command(Run.stream_alarms, paths, rules, stream).add_argument(
        "--alarms", help=log_help
    )
    command(Run.stream_latest, paths, stream).add_argument(
        "--quote-store", help="table to begin from"
    )
    command(Run.stream_live_rules, paths, stream).add_argument(
        "--rule-book", required=True, help="see set-rules"
    )
    set_rules = command(Run.set_rules)
    set_rules.add_argument("output", metavar="RULE_BOOK")
    set_rules.add_argument(
        "named_rules", nargs="+", type=_named_rule, metavar="NAME=MINUTES:TOLERANCE"
    )
    for name, (job, takes_rules) in _FOLLOWERS.items():
        parents = [paths, rules, stream] if takes_rules else [paths, stream]
        summary = job.__doc__.splitlines()[0].replace("``", "")
        commands.add_parser(name, parents=parents, help=summary).set_defaults(
            action=Run.follow
        )

    query = command(Run.query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument(
        "--input", required=True, help="folder that holds the tables as NAME.parquet"
    )
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Check the options, and only then start Spark and run the command."""
    options = _build_parser().parse_args(arguments)
    options.action(
        Run(spark or build_session(f"tickwarden {options.command}"), options)
    )
