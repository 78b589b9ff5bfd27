"""A recovery drill: crash the scanner at the worst moment and see that nothing is lost or doubled.

Run it once against a new file system or cluster before trusting the scanner to it.
"""

from __future__ import annotations

from pyspark.errors import StreamingQueryException

from tidebook.jobs.cycle import POLLS_PER_PASS
from tidebook.sources.environment import BOOK_REGIONS, HISTORY, Environment
from tidebook.streaming.scanner import start_directory_scan


class PlannedCrash(RuntimeError):
    """The stop that the drill causes."""


def with_publish_failure(
    environment: Environment, from_version: int = 0
) -> Environment:
    """``environment`` changed so that it writes an accepted poll's data but fails to publish it.

    Versions before ``from_version``, and those that only log skipped polls, are published as usual.
    """

    class Crashing(Environment):
        def publish(self) -> None:
            if self.has_changed(BOOK_REGIONS) and self.version + 1 >= from_version:
                raise PlannedCrash(
                    f"stopped before publishing version {self.version + 1}"
                )
            super().publish()

    return Crashing(environment.spark, environment.root, environment.name)


def run_crash_recovery_test(environment: Environment, data_dir: str) -> bool:
    """Scan ``data_dir`` into a fresh environment with one crash and two restarts.

    The crash comes when the first accepted polls are written but not yet published. The first
    restart finishes the work and the second must find none. Says whether there was a crash, which
    there is unless every poll is skipped.

    Whatever is judged but not published before the crash has to be judged again, so the scanner
    that will crash begins with one poll instead of the whole backlog.
    """

    def scan(target: Environment, first_pass: int = POLLS_PER_PASS) -> int:
        start_directory_scan(
            target, data_dir, None, first_pass=first_pass
        ).awaitTermination()
        return environment.reopened().version

    try:
        scan(with_publish_failure(environment), first_pass=1)
        return False
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
    stopped = environment.reopened()
    if any(
        stopped.parts(table) != environment.parts(table)
        for table in (BOOK_REGIONS, HISTORY)
    ):
        raise RuntimeError(
            "Readers did not see the last published state during the stop."
        )
    if scan(environment) != scan(environment):
        raise RuntimeError("A restart without new input changed the tables.")
    return True
