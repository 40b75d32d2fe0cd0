"""Registry of all jobs by name, used by the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cratekeep.learning import jobs as learning
from cratekeep.plans.audit import jobs as audit
from cratekeep.plans.catalog import jobs as catalog
from cratekeep.plans.covers import jobs as covers
from cratekeep.plans.edits import jobs as edits
from cratekeep.plans.ingest import jobs as ingest
from cratekeep.plans.lookups import jobs as lookups
from cratekeep.plans.profile import jobs as profile
from cratekeep.plans.repair import jobs as repair
from cratekeep.plans.review import jobs as review
from cratekeep.plans.years import jobs as years
from cratekeep.streaming import jobs as streaming

_JOB_MODULES = (
    ingest,
    catalog,
    audit,
    lookups,
    years,
    covers,
    repair,
    review,
    edits,
    profile,
    streaming,
    learning,
)

# A job is any public function in these modules whose first two parameters are ``spark`` and ``data_dir``.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
