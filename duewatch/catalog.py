"""Job discovery. Jobs are named after their modules, so new modules need no registration."""

import pkgutil
from importlib import import_module
from types import ModuleType

from duewatch import plans, streaming


def batch_jobs() -> dict[str, ModuleType]:
    """Return the batch job modules (those exposing `run`), keyed by job name."""
    return _find_modules_with(plans, "run")


def streaming_jobs() -> dict[str, ModuleType]:
    """Return the streaming job modules (those exposing `start`), keyed by job name."""
    return _find_modules_with(streaming, "start")


def _find_modules_with(package: ModuleType, entry_point: str) -> dict[str, ModuleType]:
    module_infos = pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    modules = (import_module(info.name) for info in module_infos)
    return {
        job.__name__.rpartition(".")[2]: job
        for job in modules
        if hasattr(job, entry_point)
    }
