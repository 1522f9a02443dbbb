"""Command-line interface: ``python -m podsift <job> --data-dir <tables> [options]``.

Each job is exposed as a subcommand, with its keyword arguments as options.
"""

import argparse
import dataclasses
import importlib
import inspect
import logging
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from podsift import plans, streaming
from podsift.runtime.scratch import temporary_scratch
from podsift.runtime.session import build_session


def discover_jobs() -> dict[str, Callable]:
    """Return the jobs that the batch and streaming modules export in ``__all__``, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="podsift", description="Run a job and show the first rows of its result."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir", default=".", help="the folder of the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to show"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in ``argv``, looked up in ``jobs`` (podsift's built-in jobs by default)."""
    args = build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("podsift").setLevel(logging.INFO)
    with temporary_scratch():
        args.job(build_session(), args.data_dir, **_parse_options(args, args.job)).show(
            args.show, truncate=40
        )


def _get_optional_parameters(func: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(func).parameters.values()
        if param.default is not param.empty
    ]


def _add_options(parser: argparse.ArgumentParser, func: Callable) -> None:
    for param in _get_optional_parameters(func):
        param_type = param.annotation
        if isinstance(param_type, types.UnionType):
            param_type = typing.get_args(param_type)[0]
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        if param_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        elif typing.get_origin(param_type) is Sequence:
            kwargs = {"nargs": "+", "type": typing.get_args(param_type)[0]}
        else:
            kwargs = {"type": param_type}
        flag = "--" + param.name.replace("_", "-")
        parser.add_argument(
            flag, default=param.default, help="default: %(default)s", **kwargs
        )


def _parse_options(args: argparse.Namespace, func: Callable) -> dict:
    def get_value(param: inspect.Parameter):
        if dataclasses.is_dataclass(param.annotation):
            return param.annotation(**_parse_options(args, param.annotation))
        return getattr(args, param.name)

    return {param.name: get_value(param) for param in _get_optional_parameters(func)}
