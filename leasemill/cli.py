"""Command-line interface: ``python -m leasemill JOB DATA_DIR [options]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from leasemill.catalog import JOBS
from leasemill.presets import RENTAL_SITE, SiteConfig
from leasemill.session import build_session
from leasemill.sources.database import Database
from leasemill.sources.workspace import scratch_scope
from leasemill.streaming.runner import REPLAY

Jobs = Mapping[str, Callable[..., DataFrame]]
Options = Mapping[str, Mapping[str, object]]

_CREDENTIAL_VARIABLES = {
    "user": "LEASEMILL_DB_USER",
    "password": "LEASEMILL_DB_PASSWORD",
}


def _load_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _site(path: str) -> SiteConfig:
    return replace(RENTAL_SITE, **_load_json_file(path))


def _parse_database_url(url: str) -> Database:
    """Build a ``Database``, reading credentials from the environment to keep them out of ``ps`` and shell history."""
    credentials = {
        option: os.environ[name]
        for option, name in _CREDENTIAL_VARIABLES.items()
        if name in os.environ
    }
    return Database(url, credentials)


def _parse_days(number: str) -> timedelta:
    return timedelta(days=float(number))


class _IntakeFieldAction(argparse.Action):
    """Argparse action that collects the streaming input options into a single ``intake`` config."""

    def __call__(self, parser, namespace, value, option_string=None) -> None:
        field_name = self.option_strings[0].removeprefix("--").replace("-", "_")
        namespace.intake = replace(
            getattr(namespace, "intake", REPLAY), **{field_name: value}
        )


def _build_intake_option(
    help: str, type: Callable[[str], object] = str
) -> dict[str, object]:
    return {
        "dest": "intake",
        "action": _IntakeFieldAction,
        "metavar": "VALUE",
        "type": type,
        "help": help,
    }


# A job exposes an option if its entry point has a parameter matching the option's 'dest' (by default, its name).
_JOB_OPTIONS = {
    "target": {
        "help": "folder for the tables that the job writes (default: a new one in spark.checkpoint.dir)"
    },
    "site": {
        "type": _site,
        "help": "JSON file with the Site fields that differ from the preset",
    },
    "start_page": {"type": int, "help": "first index page"},
    "end_page": {"type": int, "help": "last index page"},
    "resume": {
        "action": "store_true",
        "help": "use the listing store that an earlier run wrote",
    },
    "n_batches": {"type": int, "help": "number of batches to load the records in"},
    "narrow_post": {
        "action": "store_true",
        "help": "write only the declared columns of the post table",
    },
    "wide_post": {
        "action": "store_true",
        "help": "load all cleaned columns into the post table",
    },
    "source": {
        "type": _load_json_file,
        "help": "JSON file with the format and options of a document source",
    },
    "sink": {
        "type": _load_json_file,
        "help": "JSON file with the format and options of a document sink",
    },
    "agent": {"help": "name under which the crawler fetches"},
    "robots_files": {
        "type": _load_json_file,
        "help": "JSON file with the robots.txt of each origin",
    },
    "max_age": {
        "type": _parse_days,
        "help": "days without a visit after which a posting is stale",
    },
    "max_lateness": {
        "type": _parse_days,
        "help": "days after which a late row may be dropped, which bounds the state",
    },
    "remember_for": {
        "type": _parse_days,
        "help": "days for which a request is remembered, which bounds the state",
    },
    "inbox": _build_intake_option(
        "folder in which Parquet files arrive (default: replay the stored table)"
    ),
    "interval": _build_intake_option(
        "keep running and look for files this often, such as '1 minute'"
    ),
    "batch_bytes": _build_intake_option("most bytes of input in one batch", int),
    "state_partitions": _build_intake_option(
        "partitions of the stream's state, fixed by its first run", int
    ),
    "deliveries": _build_intake_option(
        "number of parts in which a stored table is replayed", int
    ),
    "keywords": {
        "type": _load_json_file,
        "help": "JSON file with a list of amenity keywords per category",
    },
    "first": {
        "type": _load_json_file,
        "help": "JSON file with a selector per column that takes the first match",
    },
    "every": {
        "type": _load_json_file,
        "help": "JSON file with a selector per column that takes all matches",
    },
    "database": {
        "type": _parse_database_url,
        "help": f"JDBC URL; log in with {' and '.join(_CREDENTIAL_VARIABLES.values())}",
    },
}


def _build_parser(jobs: Jobs, job_options: Options) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leasemill", description="Run a job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder that holds the input tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output",
            help="new folder to write the result to, instead of showing its first rows",
        )
        for option, kwargs in job_options.items():
            if kwargs.get("dest", option) in inspect.signature(job).parameters:
                subparser.add_argument(
                    "--" + option.replace("_", "-"), default=argparse.SUPPRESS, **kwargs
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Jobs = JOBS,
    job_options: Options = _JOB_OPTIONS,
) -> None:
    """Run the job named on the command line."""
    options = vars(_build_parser(jobs, job_options).parse_args(argv))
    name = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leasemill").setLevel(logging.INFO)
    with scratch_scope():
        result = jobs[name](build_session(f"leasemill {name}"), **options)
        if output:
            result.write.parquet(output)
        else:
            result.show(truncate=40)
