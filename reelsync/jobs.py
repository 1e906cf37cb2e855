"""Registry of all jobs, keyed by name."""

from reelsync import streaming
from reelsync.plans import (
    bulk,
    changelog,
    learning,
    migration,
    network,
    reports,
    search,
    sync,
    text,
)

JOB_MODULES = (
    migration,
    sync,
    changelog,
    bulk,
    text,
    search,
    reports,
    network,
    learning,
    streaming,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}
