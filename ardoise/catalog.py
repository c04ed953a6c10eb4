"""Registry of all jobs and tables in the library, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ardoise.plans import (
    accounts,
    audits,
    concurrent,
    decoding,
    directory,
    downloads,
    history,
    ledger_changes,
    models,
    products,
    publishing,
    querying,
    refresh,
    repair,
    statements,
    sync,
)
from ardoise.sources.tables import Table
from ardoise.streaming import directory as directory_stream
from ardoise.streaming import landings, ledger, monitoring, pages, watchdog

_MODULES = (
    refresh,
    concurrent,
    ledger_changes,
    directory,
    decoding,
    statements,
    downloads,
    accounts,
    audits,
    products,
    publishing,
    repair,
    querying,
    sync,
    history,
    models,
    ledger,
    directory_stream,
    pages,
    landings,
    watchdog,
    monitoring,
)
_JOB_PARAMETERS = ["spark", "data_dir", "store_dir"]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and not name.startswith("_")
    and list(inspect.signature(member).parameters)[:3] == _JOB_PARAMETERS
}

TABLES: dict[str, Table] = {
    member.name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if isinstance(member, Table) and not name.startswith("_")
} | {
    table.name: table
    for targets in history.MIGRATION_TARGETS.values()
    for table in targets
}
