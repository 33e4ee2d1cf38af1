"""Command line: ``python -m rxledger <job> <place>`` prints a job's result; ``--list`` names the jobs.

Dashboard jobs take a selection: ``--years 2023 2024 --statuses Denied``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from . import jobs

SELECTIONS = {"years": int, "therapy_areas": str, "payer_types": str, "statuses": str}


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
    )


def parsed(argv: list[str]) -> tuple[str, str, dict]:
    """The job, the place of its tables and the selection of a command line; exits with status 2 if it is wrong."""
    parser = argparse.ArgumentParser(prog="python -m rxledger", usage="%(prog)s <job> <place> [selection] | --list")
    parser.add_argument("job", choices=job_names(), metavar="job")
    parser.add_argument("place", help="a folder, csv:<folder> or warehouse:<name>")
    for name, kind in SELECTIONS.items():
        parser.add_argument(f"--{name.replace('_', '-')}", nargs="*", type=kind, help="default: all" if name != "statuses" else "default: all but Reversed")
    given = vars(parser.parse_args(argv))
    job, place = given.pop("job"), given.pop("place")
    selection = {name: values for name, values in given.items() if values is not None}
    if selection and "selection" not in inspect.signature(getattr(jobs, job)).parameters:
        parser.error(f"{job} takes no selection")
    return job, place, selection


def main(argv: list[str]) -> int:
    if argv == ["--list"]:
        print("\n".join(job_names()))
        return 0
    try:
        job, place, selection = parsed(argv)
    except SystemExit as stop:
        return int(stop.code or 0)
    from .session import local_session

    getattr(jobs, job)(local_session(), place, **selection).show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
