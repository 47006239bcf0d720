"""``python -m airloom JOB [options]`` runs one of the modules in ``airloom.jobs``."""

import argparse
import importlib
import pkgutil
from collections.abc import Sequence
from types import ModuleType

from airloom import jobs
from airloom.jobs import command


def available_jobs() -> dict[str, ModuleType]:
    """Return the job modules, keyed by command name."""
    names = (module_info.name for module_info in pkgutil.iter_modules(jobs.__path__))
    modules = {
        name: importlib.import_module(f"{jobs.__name__}.{name}") for name in names
    }
    return {
        name.replace("_", "-"): job
        for name, job in modules.items()
        if hasattr(job, "run")
    }


def main(argv: Sequence[str] | None = None) -> None:
    job_modules = available_jobs()
    parser = argparse.ArgumentParser(
        "airloom",
        epilog="\n".join(
            f"  {name:<22}{job.__doc__}" for name, job in job_modules.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=job_modules, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "options", nargs=argparse.REMAINDER, help="see airloom JOB --help"
    )
    args = parser.parse_args(argv)
    command.main(job_modules[args.job].run, args.options, f"airloom {args.job}")


if __name__ == "__main__":
    main()
