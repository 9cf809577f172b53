"""Registry of predefined queries by name: every public function in the query modules, each taking (spark, source)."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from millwright.audit import previews
from millwright.audit import queries as audits
from millwright.dashboards import queries as dashboards
from millwright.dashboards import tiles
from millwright.models import queries as models
from millwright.plans import queries as jobs
from millwright.reports import queries as reports
from millwright.streaming import queries as streams

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (jobs, audits, previews, reports, dashboards, tiles, models, streams)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
